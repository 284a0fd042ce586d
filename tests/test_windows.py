"""Tests that SplitWindow matches native Spark windows for any range boundaries and splits skewed partitions."""

import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    dense_rank,
    first,
    lag,
    last,
    lead,
    lit,
    ntile,
    rank,
    row_number,
    when,
)

from martwork.operators.ordering import asc, desc, sort_columns
from martwork.operators.skew import sample_range_boundaries
from martwork.operators.windows import SplitWindow
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

SCHEMA = "id long, team string, coarse string, fine timestamp_ntz, amount long"
ASCENDING_ORDER = [asc("coarse"), asc("fine"), asc("id")]
MIXED_ORDER = [desc("coarse"), asc("fine", nulls_first=False), desc("id")]


def random_rows(seed, count):
    choice = random.Random(seed).choice
    teams = [None, None, "hot", "hot", "hot", ""]
    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30),
        *[datetime(2025, 3, 9, 2, 30, 0, 1)] * 3,
    ]
    return [
        (
            n,
            choice([*teams, f"t{n % 9}"]),
            choice([None, "", 'é"']),
            choice(timestamps),
            choice([None, -2, 5]),
        )
        for n in range(count)
    ]


def apply_split_window_functions(df, partition_by, order_by, num_segments):
    return (
        SplitWindow(df, partition_by, order_by, num_segments)
        .row_number("row_number")
        .rank("rank", ties="fine")
        .dense_rank("dense_rank", ties="fine")
        .ntile("tile", 7)
        .total("total", "amount")
        .running_sum("by_row", "amount")
        .running_sum("by_tie", "amount", ties="fine")
        .running_sum("restarting", "amount", ties="fine", restart="coarse")
        .running_max("highest", "amount")
        .previous("previous", "amount")
        .next("next", "amount")
        .first("first", "amount")
        .last("last", "amount")
        .moving_average("moving", "amount", 4)
        .result()
    )


def apply_native_window_functions(df, partition_by, order_by):
    row_window = Window.partitionBy(*partition_by).orderBy(*sort_columns(order_by))
    tie_window = Window.partitionBy(*partition_by).orderBy(*sort_columns(order_by[:2]))
    unbounded_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        row_number().over(row_window),
        rank().over(tie_window),
        dense_rank().over(tie_window),
        ntile(7).over(row_window),
        F.sum("amount").over(unbounded_window),
        F.sum("amount").over(row_window),
        F.sum("amount").over(tie_window),
        F.sum("amount").over(
            Window.partitionBy(*partition_by, "coarse").orderBy(order_by[1].column())
        ),
        F.max("amount").over(row_window),
        lag("amount").over(row_window),
        lead("amount").over(row_window),
        first("amount").over(unbounded_window),
        last("amount").over(unbounded_window),
        avg("amount").over(row_window.rowsBetween(-3, 0)),
    )


@pytest.mark.parametrize(
    ("by", "order", "count", "segments"),
    [
        (["team"], ASCENDING_ORDER, 200, 1),
        (["team"], ASCENDING_ORDER, 200, 13),
        (["team"], MIXED_ORDER, 200, 64),
        (["team"], MIXED_ORDER, 60, 60),
        ([], ASCENDING_ORDER, 200, 100),
        ([], MIXED_ORDER, 200, 5),
        ([], ASCENDING_ORDER, 3, 3),
    ],
)
def test_split_window_functions_match_native_window_functions(
    spark, by, order, count, segments
):
    df = make_df(spark, SCHEMA, random_rows(segments, count))
    actual = collect_sorted_rows(apply_split_window_functions(df, by, order, segments))
    assert_same_rows(
        actual, collect_sorted_rows(apply_native_window_functions(df, by, order))
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with half of the rows in one team, all tied on ``amount``."""
    team = when(col("id") < 20_000, 0).otherwise(col("id") % 500)
    return spark.range(40_000).select("id", team.alias("team"), lit(1).alias("amount"))


@pytest.mark.parametrize("by", [["team"], []])
def test_segment_sizes_are_bounded_for_skewed_data(skewed, by):
    boundaries = sample_range_boundaries(
        skewed, by, [desc("amount"), asc("id")], segments=50
    )
    segment_sizes_df = (
        boundaries.number_segments(skewed, "segment").groupBy(*by, "segment").count()
    )
    assert segment_sizes_df.agg(F.max("count")).first()[0] < 40_000 * 3 / 50


def test_plan_uses_native_window_without_skew(spark):
    df = spark.range(40_000).withColumn("team", col("id") % 5_000)
    plan = get_physical_plan(
        SplitWindow(df, ["team"], [asc("id")]).running_sum("total", "id").result()
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_boundary_rows_are_selected_before_shuffle(skewed):
    result_df = (
        SplitWindow(skewed, ["team"], [asc("id")]).previous("before", "id").result()
    )
    assert "1, Partial" in get_physical_plan(result_df)


def test_planning_scales_to_thousands_of_range_boundaries(spark):
    df = spark.range(50_000).withColumn("day", col("id") % 7)
    order_by = [desc("day"), asc("id")]
    numbered_df = (
        SplitWindow(df, [], order_by, segments=10_000).row_number("position").result()
    )
    native_row_number = row_number().over(Window.orderBy(*sort_columns(order_by)))
    assert (
        numbered_df.withColumn("plain", native_row_number)
        .filter("plain <> position")
        .count()
        == 0
    )
