"""Tests for scratch directories, versioned tables, file layouts, formats, catalog tables and databases."""

import os
from datetime import date, datetime
from functools import partial
from unittest.mock import MagicMock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, to_date, when, xxhash64

from martwork.lake.landing_zone import read_received_files
from martwork.model.feeds import (
    UPDATE_DATE_COLUMN,
    filter_updated_after,
    filter_updated_between,
)
from martwork.operators.changes import upsert
from martwork.operators.compaction import compact
from martwork.sources import files, layout, versioned
from martwork.sources.catalog import ExternalTable
from martwork.sources.csv_files import read_csv, write_csv
from martwork.sources.journal import Journal
from martwork.sources.tables import read_table
from martwork.sources.versioned import (
    AppendOnlyTable,
    VersionedTable,
    shard_by_id_range,
)
from tests.support import (
    list_parquet_files,
    make_df,
    sort_rows,
    make_order_change,
    get_physical_plan,
    collect_sorted_rows,
    setting,
    stopping_at,
)

VERSIONED_SCHEMA = "id long, version long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a,"b"\\',
    "two\nlines",
    "Новарель \U0001f600",
    "x" * 40_000,
]

upsert_by_version = partial(upsert, keys=["id"], version=["version"])


def session_without_shared_folder(master):
    spark = MagicMock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_scratch_folders_are_unique_and_under_configured_shared_folder(spark, tmp_path):
    with patch.object(type(spark.conf), "get", return_value=str(tmp_path)):
        first_path, second_path = (
            files.scratch_folder(spark, "test") for _ in range(2)
        )
    assert first_path != second_path and first_path.startswith(f"file:{tmp_path}/")


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        VERSIONED_SCHEMA,
        shard_by_id_range("id", ids_per_shard=10),
    )
    table.merge(
        make_df(
            spark, VERSIONED_SCHEMA, [(n, 1) for n in (-15, 1, 11, 21, 31, 41, None)]
        ),
        upsert_by_version,
    )
    return table


def test_merge_rewrites_only_affected_shards(spark, table, tmp_path):
    snapshot_df = table.read()
    table.merge(make_df(spark, VERSIONED_SCHEMA, [(11, 2), (12, 2)]), upsert_by_version)
    assert collect_sorted_rows(table.read().filter("version = 2")) == [(11, 2), (12, 2)]
    assert (table.read().count(), snapshot_df.count()) == (8, 7)
    old_version_dir, new_version_dir = sorted(tmp_path.glob("version-*"))
    assert {path.parent.name for path in list_parquet_files(new_version_dir)} == {
        "shard=1"
    }
    assert table.superseded_folders() == [f"{old_version_dir}/shard=1"]


def test_append_compacts_shard_only_when_folder_limit_is_exceeded(
    spark, table, tmp_path
):
    def append_version(version):
        table.merge(
            make_df(spark, VERSIONED_SCHEMA, [(12, version)]), load_id=f"load{version}"
        )

    rows_before = collect_sorted_rows(table.read())
    with patch.object(versioned, "MAX_FOLDERS_PER_SHARD", 3):
        for version in (2, 3, 2):
            append_version(version)
        assert not table.superseded_folders()
        assert collect_sorted_rows(table.read([1])) == [(11, 1), (12, 2), (12, 3)]
        append_version(4)
    assert len(table.superseded_folders()) == 3
    expected = sort_rows([*rows_before, (12, 2), (12, 3), (12, 4)])
    assert collect_sorted_rows(versioned.read_dataset(spark, str(tmp_path))) == expected


def test_merge_combines_all_folders_of_shard_and_preserves_other_shards(spark, table):
    table.merge(make_df(spark, VERSIONED_SCHEMA, [(12, 1), (22, 1)]))
    table.merge(make_df(spark, VERSIONED_SCHEMA, [(12, 2)]), upsert_by_version)
    assert collect_sorted_rows(table.read([1, 2])) == [
        (11, 1),
        (12, 2),
        (21, 1),
        (22, 1),
    ]


def test_uncommitted_merge_is_invisible_and_can_be_retried(spark, table):
    rows_before = collect_sorted_rows(table.read())
    batch_df = make_df(spark, VERSIONED_SCHEMA, [(1, 2), (21, 2)])
    with stopping_at(Journal, "add"):
        table.merge(batch_df, upsert_by_version, load_id="night")
    assert (
        collect_sorted_rows(table.read()) == rows_before
        and not table.superseded_folders()
    )
    table.merge(batch_df, upsert_by_version, load_id="night")
    assert collect_sorted_rows(table.read().filter("version = 2")) == [(1, 2), (21, 2)]


def test_merge_folder_listing_does_not_grow_with_table_history(spark, table):
    def spy_find(*args):
        listings.append(files.find(*args))
        return listings[-1]

    listings = []
    batch_df = make_df(spark, VERSIONED_SCHEMA, [(1, 2)])
    with patch.object(versioned, "find", spy_find):
        for load_number in range(2, 51):
            table.merge(
                batch_df,
                lambda _, source_df: source_df,
                f"load{load_number}",
                touched=[0],
            )
        table.merge(
            batch_df, lambda target_df, source_df: target_df.union(source_df), "load2"
        )
        assert collect_sorted_rows(table.read([0])) == [(1, 2)]
    assert [len(folders) for folders in listings] == [1] * 49


def test_second_writer_cannot_overwrite_journal_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for version in range(9):
        assert journal.latest() == (version, {"n": version} if version else {})
        journal.add(version, {"n": version + 1})
    with pytest.raises(FileExistsError):
        journal.add(8, {})


def test_merge_is_idempotent_per_load_id(spark, table):
    for load_id in ("a-1", "a-1", "1"):
        table.merge(
            make_df(spark, VERSIONED_SCHEMA, [(5, 0)]),
            lambda target_df, source_df: target_df.union(source_df),
            load_id,
        )
    assert table.read().filter("id = 5").count() == 2


def test_add_column_does_not_rewrite_files(table, tmp_path):
    files_before = list_parquet_files(tmp_path)
    assert set(
        collect_sorted_rows(table.add_column("flag", "int", default=0).read(), "flag")
    ) == {(0,)}
    assert list_parquet_files(tmp_path) == files_before


def test_append_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), VERSIONED_SCHEMA)
    for load_id, value in (("a", 1), ("a", 2), ("b", 3)):
        table.append(make_df(spark, VERSIONED_SCHEMA, [(value, 0)]), load_id)
    (tmp_path / "load-b" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read(), "id") == [(1,)]
    table.append(make_df(spark, VERSIONED_SCHEMA, [(4, 0)]), "b")
    assert collect_sorted_rows(table.read(), "id") == [(1,), (4,)]


@pytest.mark.parametrize("load_id", ["..", "a/b", "*", "_hidden"])
def test_append_rejects_path_unsafe_load_id(spark, tmp_path, load_id):
    with pytest.raises(ValueError, match="letters and digits"):
        AppendOnlyTable(spark, str(tmp_path), VERSIONED_SCHEMA).append(
            make_df(spark, VERSIONED_SCHEMA, []), load_id
        )


def corrupt_files(paths):
    """Overwrite files with invalid Parquet data so that any attempt to read them fails."""
    for path in paths:
        path.write_bytes(b"not a Parquet file")


def test_date_range_read_prunes_other_month_partitions(spark, tmp_path):
    days = [
        date(2025, 2, 28),
        date(2025, 3, 1),
        date(2025, 3, 31),
        date(2025, 4, 1),
        None,
    ]
    fact_table = layout.DatePartitionedTable(
        spark, str(tmp_path), "id long, day date", "day"
    )
    fact_table.replace(make_df(spark, fact_table.schema, enumerate(days)))
    assert collect_sorted_rows(fact_table.read()) == list(enumerate(days))
    corrupt_files(
        list_parquet_files(tmp_path)
        - list_parquet_files(tmp_path / "year_month=2025-03")
    )
    assert collect_sorted_rows(
        fact_table.read_days(date(2025, 3, 1), date(2025, 3, 31)), "id"
    ) == [(1,), (2,)]


def test_incremental_feed_reads_prune_older_date_partitions(spark, tmp_path):
    feed_df = make_df(
        spark, "order_feed", [make_order_change(day, day, day) for day in (1, 2, 3)]
    )
    writer = feed_df.withColumn(
        UPDATE_DATE_COLUMN, to_date("updated_at")
    ).write.partitionBy(UPDATE_DATE_COLUMN)
    writer.parquet(str(tmp_path / "order_feed.parquet"))
    corrupt_files(
        list_parquet_files(
            tmp_path / "order_feed.parquet" / f"{UPDATE_DATE_COLUMN}=2025-03-01"
        )
    )
    stored_df = read_table(spark, str(tmp_path), "order_feed")
    assert collect_sorted_rows(
        filter_updated_after(stored_df, datetime(2025, 3, 2, 12)), "order_id"
    ) == [(3,)]
    assert collect_sorted_rows(
        filter_updated_between(stored_df, date(2025, 3, 2), date(2025, 3, 2)),
        "order_id",
    ) == [(2,)]


def test_write_clustered_range_partitions_files_and_splits_hot_key(spark, tmp_path):
    skewed_key = when(col("id") % 2 == 0, 500).otherwise(col("id") % 1000)
    df = spark.range(1_500_000).select("id", skewed_key.alias("key"))
    stored_df = layout.write_clustered(
        df, str(tmp_path), "key", spread_by=xxhash64("id")
    )
    keys_per_file = [
        pq.read_table(path)["key"].to_pylist()
        for path in sorted(list_parquet_files(tmp_path))
    ]
    assert sum(keys_per_file, []) == sorted(sum(keys_per_file, []))
    assert sum(500 in file_keys for file_keys in keys_per_file) > 1
    assert "PushedFilters: [In(key, [3,7])]" in get_physical_plan(
        stored_df.filter("key IN (3, 7)")
    )


def test_write_sorted_orders_rows_globally_in_file_name_order(spark, tmp_path):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        layout.write_sorted(spark.range(5_000).repartition(5), str(tmp_path), "id")
    paths = sorted(list_parquet_files(tmp_path))
    assert len(paths) > 1
    assert [n for path in paths for n in pq.read_table(path)["id"].to_pylist()] == [
        *range(5_000)
    ]


def test_compaction_bounds_file_sizes_even_for_identical_rows(spark, tmp_path):
    partition_col = when(col("id") < 950, "big").when(col("id") < 990, "small")
    df = spark.range(0, 1000, 1, 40).select(
        lit(1).alias("n"), partition_col.alias("part")
    )
    source_df = files.write_and_read_back(df, f"{tmp_path}/in")
    report_df = compact(source_df, f"{tmp_path}/out", "part", max_rows=100)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out")
    ) == collect_sorted_rows(source_df)
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in list_parquet_files(tmp_path / "out" / "part=big")
    ]
    assert max(row_counts) <= 100 and len(row_counts) <= 20
    assert collect_sorted_rows(report_df) == [
        ("big", 950, 38, len(row_counts)),
        ("small", 40, 2, 1),
        (None, 10, 1, 1),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        compact(source_df, f"{tmp_path}/in", "part", max_rows=100)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = "text string, day date, amount double"
    rows = [(text, date(2025, 1, 2), 0.1 + 0.2) for text in EDGE_CASE_TEXTS]
    for _ in range(2):
        write_csv(make_df(spark, schema, rows), str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), schema, multiline=True)
    ) == sort_rows(rows)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path), "other string, day date, amount double"
        ).collect()


def test_read_received_files_returns_landing_zone_rows(spark, tmp_path):
    (tmp_path / "response.json").write_text('[{"région": 1}]', encoding="utf-8")
    os.utime(tmp_path / "response.json", (86_400, 86_400))
    landed_df = read_received_files(
        spark, str(tmp_path), "countries_api", status_code=200
    )
    assert landed_df.dtypes == make_df(spark, "landed_files", []).dtypes
    expected = ("countries_api", datetime(1970, 1, 2), 200, '[{"région": 1}]')
    assert collect_sorted_rows(landed_df.drop("file_id")) == [expected]


def test_external_table_supports_overwrite_schema_evolution_truncate_and_drop(
    spark, tmp_path
):
    table = ExternalTable(spark, "test_named_table", os.path.relpath(tmp_path / "rows"))
    assert [
        table.load(make_df(spark, VERSIONED_SCHEMA, [(1, 1)])) for _ in range(2)
    ] == [1, 1]
    assert list_parquet_files(tmp_path / "rows")
    table.add_column("flag", "int", default_sql="0")
    table.append(make_df(spark, "extra string, flag int, id long", [("drifted", 1, 2)]))
    table.append(make_df(spark, "version long, id long", [(9, 3)]))
    assert collect_sorted_rows(table.read()) == [(1, 1, 0), (2, None, 1), (3, 9, 0)]
    table.empty()
    assert table.read().columns == ["id", "version", "flag"] and table.read().isEmpty()
    table.drop()
    assert not spark.catalog.tableExists(table.name)
