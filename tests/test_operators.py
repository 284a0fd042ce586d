"""Tests for ranking, deduplication, quality rules, upserts and dimensions on synthetic data."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    percentile,
    spark_partition_id,
)

from martwork.operators import (
    changes,
    dedup,
    dimensions,
    profiling,
    quality,
    ranking,
    skew,
)
from martwork.operators.ordering import asc, desc
from tests.support import make_df, sort_rows, get_physical_plan, collect_sorted_rows

SCORE_DESC_ORDER = [desc("score"), asc("id")]


@pytest.fixture
def scores(spark):
    rows = [
        (1, "a", 5),
        (2, "a", 9),
        (3, "a", 9),
        (4, "a", 5),
        (5, None, 1),
        (6, None, None),
    ]
    return make_df(spark, "id long, team string, score long", rows)


def test_top_n_supports_offset(scores):
    top_df = ranking.top_n(scores, SCORE_DESC_ORDER, 2, skip=1)
    assert collect_sorted_rows(top_df, "position", "id") == [(2, 3), (3, 1)]


def test_top_position_leaves_null_measures_unranked(scores):
    ranked_df = scores.withColumn(
        "place", ranking.top_position(scores, [asc("score"), asc("id")], 9)
    )
    assert collect_sorted_rows(ranked_df, "id", "place") == [
        (1, 2),
        (2, 4),
        (3, 5),
        (4, 3),
        (5, 1),
        (6, None),
    ]


def test_filter_by_dense_rank_returns_all_tied_rows(scores):
    second_rank_df = ranking.filter_by_dense_rank(
        scores, ["team"], desc("score"), 2, spread_by="id"
    )
    assert collect_sorted_rows(second_rank_df, "id") == [(1,), (4,)]


def test_top_per_group_applies_limit_before_shuffle(scores):
    for top_df in (
        ranking.top_n_per_group(scores, ["team"], SCORE_DESC_ORDER, 1),
        ranking.top_per_group_with_ties(scores, ["team"], desc("score")),
    ):
        pre_shuffle_plan = get_physical_plan(top_df).partition("Exchange")[2]
        assert "WindowGroupLimit" in pre_shuffle_plan


def test_tied_top_rows_stay_distributed_across_partitions(spark):
    df = spark.range(0, 9_000, 1, 6).selectExpr(
        "id", "id div 9000 AS team", "id % 3 AS score"
    )
    top_df = ranking.top_per_group_with_ties(df, ["team"], desc("score"))
    actual = collect_sorted_rows(
        top_df.withColumn("task", spark_partition_id()), "id", "task"
    )
    assert [row_id for row_id, _ in actual] == list(range(2, 9_000, 3))
    assert len({partition_id for _, partition_id in actual}) == 6


def test_latest_per_key_returns_entire_row_using_partial_aggregation(spark):
    versions = [(1, 1, "old"), (1, 2, None), (1, None, "undated")]
    df = make_df(spark, "key long, time long, value string", versions)
    latest_df = dedup.latest_per_key(df, ["key"], ["time"], count("*").alias("rows"))
    assert "partial_max" in get_physical_plan(latest_df).partition("Exchange")[2]
    assert collect_sorted_rows(latest_df) == [(1, 2, None, 3)]


@pytest.mark.parametrize(
    ("ids", "counts"), [([1, 1, 2, None, None], (5, 2, 2)), ([], (0, 0, 0))]
)
def test_count_duplicates_uses_one_key_only_shuffle_when_keys_identify_rows(
    spark, ids, counts
):
    df = make_df(spark, "id long, value long", zip(ids, ids, strict=True))
    counts_df = dedup.count_duplicates(df, ["id"], keys_identify_rows=True)
    assert get_physical_plan(counts_df).count(
        "hashpartitioning"
    ) <= 1 and "value#" not in get_physical_plan(counts_df)
    assert (
        collect_sorted_rows(counts_df)
        == collect_sorted_rows(dedup.count_duplicates(df, ["id"]))
        == [counts]
    )


def make_key_value_df(spark, key_expr, value_expr):
    """Build 30,000 rows with ``key`` and ``value`` computed from SQL expressions over ``id``."""
    return spark.range(0, 30_000, 1, 4).selectExpr(
        f"{key_expr} AS key", f"{value_expr} AS value"
    )


def test_count_duplicates_shuffles_rows_once(spark):
    counts_df = dedup.count_duplicates(
        make_key_value_df(spark, "id % 20000", "id div 25000"), ["key"]
    )
    assert get_physical_plan(counts_df).count("hashpartitioning") == 1
    assert collect_sorted_rows(counts_df) == [(30_000, 5_000, 10_000)]


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.parametrize(("value", "whole_row_copies"), [("id", 0), ("id % 5", 5_999)])
def test_count_duplicates_handles_hot_key(spark, hot_key, value, whole_row_copies):
    df = make_key_value_df(spark, f"if(id % 5 = 0, {hot_key}, id)", value)
    assert collect_sorted_rows(dedup.count_duplicates(df, ["key"])) == [
        (30_000, whole_row_copies, 5_999)
    ]


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_in_dense_bucket_flags_hot_key_with_few_false_positives(spark, hot_key):
    df = make_key_value_df(spark, f"if(id % 5 = 0, {hot_key}, id)", "id % 5")
    dense_df = df.filter(skew.in_dense_bucket(df, ["key"]))
    assert dense_df.filter("value = 0").count() == 6_000 and dense_df.count() < 6_500


def test_in_dense_bucket_flags_all_rows_when_all_keys_are_frequent(spark):
    df = make_key_value_df(spark, "id div 20", "1")
    assert df.filter(~skew.in_dense_bucket(df, ["key"])).isEmpty()


@pytest.mark.parametrize("n_others", [0, 30_000])
def test_count_duplicates_is_null_safe_and_compares_strings_exactly(spark, n_others):
    keys = [(None, None), (None, ""), (-1, None), (-1, "a"), (-1, "A"), (-1, "a ")]
    values = [None, None, 0.0, -0.0, float("nan"), float("nan"), 1.0]
    edge_case_rows = [(*key, value) for key in keys for value in values]
    unique_df = spark.range(n_others).selectExpr("id", "'a'", "1D")
    df = make_df(spark, "id long, text string, value double", edge_case_rows).union(
        unique_df
    )
    assert collect_sorted_rows(dedup.count_duplicates(df, ["id", "text"])) == [
        (n_others + 42, 18, 36)
    ]
    assert collect_sorted_rows(dedup.count_duplicates(df, df.columns)) == [
        (n_others + 42, 18, 18)
    ]


def test_count_duplicates_supports_non_orderable_columns(spark):
    df = make_key_value_df(spark, "id % 20000", "map('n', id div 25000)")
    assert collect_sorted_rows(dedup.count_duplicates(df, ["key"])) == [
        (30_000, 5_000, 10_000)
    ]


def test_split_by_rules_classifies_every_row_as_valid_or_invalid(scores):
    rules = {
        "no_team": isnull("team"),
        "out_of_range": quality.is_out_of_range("score", low=2, high=5),
        "never": lit(None).cast("boolean"),
    }
    valid_df, invalid_df = quality.split_by_rules(scores, rules)
    assert collect_sorted_rows(valid_df, "id") == [(1,), (4,)]
    assert collect_sorted_rows(invalid_df, "id", "failed_rules") == [
        (2, "out_of_range"),
        (3, "out_of_range"),
        (5, "no_team,out_of_range"),
        (6, "no_team"),
    ]
    counts_df = quality.count_failures_per_rule(invalid_df, list(rules))
    assert collect_sorted_rows(counts_df) == [
        ("never", 0),
        ("no_team", 2),
        ("out_of_range", 3),
    ]


def test_quartiles_are_exact_for_high_cardinality_column(spark):
    squares_df = spark.range(10_002).select((col("id") * col("id")).alias("square"))
    expected = squares_df.agg(percentile("square", [0.25, 0.5, 0.75])).first()[0]
    stats_df = profiling.describe_exact(squares_df, ["square"])
    assert collect_sorted_rows(stats_df, "p25", "p50", "p75") == [tuple(expected)]


def test_update_where_evaluates_assignments_against_original_row(spark):
    df = make_df(spark, "a long, b long", [(1, 2), (5, 6), (None, 7)])
    swapped_df = changes.update_where(df, col("a") < 2, {"a": col("b"), "b": col("a")})
    assert collect_sorted_rows(swapped_df) == [(2, 1), (5, 6), (None, 7)]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 20), max_size=12), min_size=2, max_size=3))
def test_incremental_upserts_match_full_load(spark, batches):
    schema = "key long, version long, value string"

    def make_change(version):
        return (version % 5, version, None if version % 3 else f"v{version}")

    target_df = make_df(spark, schema, [])
    for batch in [*batches, batches[0]]:
        batch_df = make_df(spark, schema, map(make_change, batch))
        target_df = changes.upsert(target_df, batch_df, ["key"], ["version"])
    latest_by_key = {
        version % 5: make_change(version) for version in sorted(sum(batches, []))
    }
    assert collect_sorted_rows(target_df) == sort_rows(latest_by_key.values())


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    for assign_keys in (
        dimensions.assign_unique_keys,
        dimensions.assign_consecutive_keys,
    ):
        results = [
            collect_sorted_rows(
                assign_keys(
                    spark.range(0, 9_000, 3, num_partitions), ["id"], "key", after=100
                )
            )
            for num_partitions in (1, 7)
        ]
        assert results[0] == results[1]
        keys = {key for _, key in results[0]}
        assert len(keys) == 3_000 and min(keys) > 100


def test_upsert_preserves_existing_surrogate_keys_and_assigns_new_keys_in_one_shuffle(
    spark,
):
    target_df = spark.range(2_000).selectExpr("id + 1 AS key", "id", "'old' AS state")
    results = []
    for num_partitions in (1, 7):
        batch_df = spark.range(1_000, 3_000, 1, num_partitions).selectExpr(
            "id", "string(NULL) AS state"
        )
        merged_df = dimensions.upsert_preserving_surrogate_keys(
            target_df, batch_df, ["id"], "key", lambda n: n + 2_000
        )
        assert get_physical_plan(merged_df).count("Exchange") == 1
        results.append(collect_sorted_rows(merged_df, "id", "key", "state"))
    assert results[0] == results[1]
    assert results[0][:2_000] == [
        (n, n + 1, "old" if n < 1_000 else None) for n in range(2_000)
    ]
    new_keys = {key for _, key, _ in results[0][2_000:]}
    assert len(new_keys) == 1_000 and min(new_keys) > 2_000


def test_scd2_rejects_backdated_change(spark):
    schema = f"key long, id long, city string, {dimensions.VALIDITY_SCHEMA}"
    dimension_df = make_df(
        spark, schema, [(1, 7, "Velmora", date(2025, 6, 1), None, 1)]
    )
    updates_df = make_df(spark, "id long, city string", [(7, "Tarnwick")])
    backdated_df = dimensions.apply_scd2_changes(
        dimension_df,
        updates_df,
        ["id"],
        as_of=date(2025, 1, 1),
        surrogate="key",
        after=1,
    )
    with pytest.raises(PySparkException, match="cannot end"):
        backdated_df.collect()
