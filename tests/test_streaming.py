"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import datetime, timedelta
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from martwork.queries import equivalent_sql
from martwork.sources.files import empty_dataframe
from martwork.sources.versioned import IDS_PER_SHARD, AppendOnlyTable, VersionedTable
from martwork.streaming import matching, orders, payments, shop
from martwork.streaming.hourly import HourlyTotals
from martwork.streaming.runner import (
    build_foreach_batch_writer,
    run_streams,
    stream_table,
    build_parquet_writer,
)
from martwork.streaming.sinks import append_new_keys
from tests.support import (
    Stop,
    make_arrow_table,
    query_duckdb,
    assert_same_rows,
    list_parquet_files,
    make_df,
    make_order_change,
    get_physical_plan,
    collect_sorted_rows,
)

READINGS_SCHEMA = "time timestamp_ntz, kind string, amount long"


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds a Parquet file to a source table under ``tmp_path``."""
    file_counter = count()

    def add_file(table_name, rows):
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{next(file_counter)}.parquet",
        )

    return add_file


def fail_after_write(target, method_name):
    """Patch a write method to raise after it succeeds, forcing the micro-batch to be replayed."""
    original_write = getattr(target, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise Stop("stopped on purpose")

    return patch.object(target, method_name, write_then_fail)


@pytest.mark.parametrize(
    ("query", "table", "last_write"),
    [
        (orders.stream_orders_ingest, "order_feed", None),
        (orders.stream_orders_dedup, "order_feed", (AppendOnlyTable, "append")),
        (orders.stream_fact_upsert, "order_feed", (VersionedTable, "merge")),
        (payments.stream_hourly_totals, "payments", (AppendOnlyTable, "append")),
        (payments.stream_hourly_totals, "payments", (VersionedTable, "merge")),
        (shop.stream_medallion_gold, "shop_orders", (AppendOnlyTable, "append")),
        (shop.stream_medallion_gold, "shop_orders", (VersionedTable, "merge")),
    ],
)
def test_out_of_order_input_and_restart_do_not_affect_results(
    spark, awkward_rows, awkward_dir, tmp_path, deliver, query, table, last_write
):
    rows = random.Random(0).sample(awkward_rows[table], len(awkward_rows[table]))
    with patch(
        f"{query.__module__}.scratch_folder", return_value=str(tmp_path / "root")
    ):
        deliver(table, rows[0::3])
        query(spark, str(tmp_path))
        deliver(table, rows[1::3])
        if last_write:
            with fail_after_write(*last_write), pytest.raises(
                Exception, match="stopped on purpose"
            ):
                query(spark, str(tmp_path))
        deliver(table, rows[2::3])
        result_df = query(spark, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(result_df),
        query_duckdb(awkward_dir, equivalent_sql(query))[1],
    )


def test_new_checkpoint_generates_new_load_ids(spark, tmp_path, deliver):
    deliver("order_feed", [make_order_change(1, 10, 2)])
    stream_df = stream_table(spark, str(tmp_path), "order_feed")
    load_ids = set()
    for job in ("old", "new"):
        run_streams(
            [
                build_foreach_batch_writer(
                    stream_df,
                    str(tmp_path),
                    job,
                    lambda _, load_id: load_ids.add(load_id),
                )
            ]
        )
    assert len(load_ids) == 2


def test_backlog_split_into_micro_batches_closes_same_hourly_windows(
    spark, awkward_rows, awkward_dir, tmp_path, deliver
):
    rows = random.Random(0).sample(
        awkward_rows["order_feed"], len(awkward_rows["order_feed"])
    )
    for file_index in range(8):
        deliver("order_feed", rows[file_index::8])
    stream_df = stream_table(spark, str(tmp_path), "order_feed", max_bytes_per_batch=1)
    hourly_df = orders.count_hourly_changes(stream_df, str(tmp_path / "lake"))
    assert (
        tmp_path / "lake" / "checkpoints" / "count_hourly_changes" / "commits" / "7"
    ).exists()
    assert (
        collect_sorted_rows(hourly_df)
        == query_duckdb(awkward_dir, equivalent_sql(orders.stream_closed_hours))[1]
    )


@pytest.fixture
def hours(spark, tmp_path):
    """Return hourly totals of readings with all windows before noon on 1 March 2025 closed."""
    initial_df = make_df(spark, READINGS_SCHEMA, [(datetime(2025, 3, 1, 13), "a", 1)])
    measures = {"total": col("amount")}
    totals = HourlyTotals(
        initial_df, str(tmp_path), "readings", "time", measures, ["kind"]
    )
    totals.add(initial_df, "first")
    totals.close(timedelta(hours=1))
    return totals


def test_batch_is_scanned_twice_for_totals_and_quarantine(spark, hours):
    def count_row(row):
        rows_read.add(1)
        return row

    rows_read = spark.sparkContext.accumulator(0)
    rows = [
        (event_time, "a", 1)
        for event_time in (datetime(2025, 3, 2), datetime(2025, 2, 1), None)
    ]
    batch_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 1).map(count_row), READINGS_SCHEMA
    )
    hours.add(batch_df, "second")
    assert rows_read.value == 2 * len(rows)


def test_duplicates_and_nulls_are_aggregated_or_quarantined_intact(spark, hours):
    noon = datetime(2025, 3, 1, 12)
    april = datetime(2025, 4, 1)
    late_rows = [(noon - timedelta(microseconds=1), None, 5)] * 2
    null_time_rows = [(None, "", 7), (None, None, None), (None, None, None)]
    on_time_rows = [(noon, None, 2), (noon, None, 2), (april, "a", None)]
    for _ in range(2):
        hours.add(
            make_df(spark, READINGS_SCHEMA, late_rows + null_time_rows + on_time_rows),
            "second",
        )
    hours.close(timedelta(0))
    assert (
        collect_sorted_rows(hours.late.read()),
        collect_sorted_rows(hours.undated.read()),
    ) == (late_rows, null_time_rows)
    assert collect_sorted_rows(
        hours.account(), "hour_start", "kind", "timely.total", "is_closed"
    ) == [
        (datetime(2025, 3, 1, 11), None, None, True),
        (noon, None, 4, True),
        (datetime(2025, 3, 1, 13), "a", 1, True),
        (april, "a", None, False),
    ]


def test_batch_without_on_time_rows_does_not_rewrite_totals(spark, hours, tmp_path):
    files_before = list_parquet_files(tmp_path)
    hours.add(empty_dataframe(spark, READINGS_SCHEMA), "empty")
    assert list_parquet_files(tmp_path) == files_before
    hours.add(
        make_df(
            spark, READINGS_SCHEMA, [(datetime(2025, 3, 1), "a", 1), (None, "a", 1)]
        ),
        "odd",
    )
    assert list_parquet_files(tmp_path) - files_before == list_parquet_files(
        tmp_path / "quarantine"
    )


def test_deduplicating_redelivered_key_reads_only_its_shard(spark, tmp_path):
    def append(load_id, *keys):
        return collect_sorted_rows(
            append_new_keys(table, make_df(spark, "id long", zip(keys)), "id", load_id)
        )

    table = AppendOnlyTable(spark, str(tmp_path), "id long")
    append("first", 1, IDS_PER_SHARD, 2 * IDS_PER_SHARD)
    for path in list_parquet_files(tmp_path):
        if path.parent.name != "shard=0":
            path.write_bytes(b"made-up garbage, on which any read would fail")
    assert append("second", 1, 3 * IDS_PER_SHARD) == [(3 * IDS_PER_SHARD,)]


def test_new_keys_are_stored_without_rewriting_seen_keys(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id long")
    for batch_id, keys in enumerate([(1, 2), (2, 3), (1,), (4,)]):
        append_new_keys(
            table, make_df(spark, "id long", zip(keys)), "id", f"batch{batch_id}"
        )
    all_written_keys_df = spark.read.parquet(
        *map(str, list_parquet_files(tmp_path / "_seen_keys"))
    )
    assert collect_sorted_rows(all_written_keys_df) == [(1,), (2,), (3,), (4,)]


def test_batch_key_range_is_pushed_down_to_seen_keys_scan(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id long")
    append_new_keys(table, spark.range(6), "id", "first")
    original_append = AppendOnlyTable.append
    with patch.object(
        AppendOnlyTable, "append", autospec=True, side_effect=original_append
    ) as mock_append:
        assert collect_sorted_rows(
            append_new_keys(table, spark.range(5, 8), "id", "second")
        ) == [(6,), (7,)]
    _, new_keys_df, _ = mock_append.call_args.args
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,7)" in get_physical_plan(
        new_keys_df
    )


def test_append_new_keys_handles_edge_case_keys_and_empty_batches(spark, tmp_path):
    def append(load_id, *rows):
        batch_df = (
            make_df(spark, table.schema, rows)
            if rows
            else empty_dataframe(spark, table.schema)
        )
        return collect_sorted_rows(append_new_keys(table, batch_df, "id", load_id))

    table = AppendOnlyTable(spark, str(tmp_path), "id long, text string")
    rows = [(-(2**63), ""), (1, "a"), (1, None), (2**63 - 1, "b"), (None, None)]
    assert append("none-yet") == []
    assert append("first", *rows, *rows) == rows
    assert append("none-more") == []
    assert append("second", *rows, (1, "c"), (2, "d")) == [(2, "d"), (None, None)]
    assert append("third", (2, "d")) == []
    assert append("fourth", (None, "e")) == [(None, "e")]


def test_payments_match_orders_regardless_of_arrival_order(
    spark, awkward_rows, awkward_dir, tmp_path, deliver
):
    query = matching.stream_order_payment_match
    order_changes = awkward_rows["order_feed"]
    payment_rows = awkward_rows["payments"]
    with patch.object(matching, "scratch_folder", return_value=str(tmp_path / "root")):
        deliver("payments", payment_rows[::2])
        deliver("order_feed", order_changes[1::2])
        with fail_after_write(VersionedTable, "merge"), pytest.raises(
            Exception, match="on purpose"
        ):
            query(spark, str(tmp_path))
        deliver("payments", payment_rows)
        deliver("order_feed", order_changes[::2])
        result_df = query(spark, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(result_df),
        query_duckdb(awkward_dir, equivalent_sql(query))[1],
    )


def test_failing_stream_stops_other_streams(spark, tmp_path, deliver):
    def fail_batch(_batch_df, _load_id):
        raise Stop("stopped on purpose")

    deliver("order_feed", [make_order_change(1, 10, 2)])
    stream_df = stream_table(spark, str(tmp_path), "order_feed")
    root = str(tmp_path / "lake")
    writers = [
        build_parquet_writer(stream_df, root, "copy"),
        build_foreach_batch_writer(stream_df, root, "job", fail_batch),
    ]
    with pytest.raises(Exception, match="stopped on purpose"):
        run_streams(writers, every="1 second")
    assert not spark.streams.active
