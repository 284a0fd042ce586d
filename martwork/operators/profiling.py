"""Data profiling: column types, null counts and value distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from martwork.operators.ordering import asc
from martwork.operators.windows import SplitWindow
from martwork.sources.files import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Quartiles have a rank error of at most 0.01%, and distinct counts a standard error of 0.4%.
_QUANTILE_ACCURACY = 10_000
_DISTINCT_SKETCH_BITS = 16


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, row count and null count, in one pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return _aggregate_to_rows(df, column_stats)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each non-null value in a column."""
    return df.dropna(subset=column).groupBy(column).agg(count("*").alias("row_count"))


def describe_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles of numeric columns.

    Spark's exact ``percentile`` collects all distinct values in one task. To avoid that, each
    distinct value's rank range is derived from a distributed cumulative count.
    """
    numeric_df = _cast_to_double(df, columns)
    stats = _aggregate_to_rows(
        numeric_df,
        [
            struct(
                *_basic_stats(name),
                avg(name).alias("mean_value"),
                stddev_samp(name).alias("std_dev"),
            )
            for name in columns
        ],
    )
    values = numeric_df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    frequencies = materialize(values.groupBy("column_name", "value").count())
    cumulative_counts = (
        SplitWindow(frequencies, by=["column_name"], order=[asc("value")])
        .running_sum("values_through", "count")
        .total("value_count", "count")
        .result()
    )
    quartiles = cumulative_counts.groupBy("column_name").agg(
        *(_interpolated(quantile).alias(name) for name, quantile in QUARTILES.items())
    )
    return stats.join(quartiles, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact count, min and max, and estimate quartiles and distinct counts, in one pass."""

    def build_stats(name: str) -> Column:
        value_hash = when(isnotnull(name), xxhash64(name))
        distinct_count = hll_sketch_estimate(
            hll_sketch_agg(value_hash, _DISTINCT_SKETCH_BITS)
        )
        quartiles = percentile_approx(
            name, list(QUARTILES.values()), _QUANTILE_ACCURACY
        )
        return struct(
            *_basic_stats(name),
            distinct_count.alias("distinct_count"),
            *(quartiles[index].alias(label) for index, label in enumerate(QUARTILES)),
        )

    return _aggregate_to_rows(
        _cast_to_double(df, columns), [build_stats(name) for name in columns]
    )


def _cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(col(name).cast("double") for name in columns))


def _basic_stats(name: str) -> list[Column]:
    return [
        lit(name).alias("column_name"),
        count(name).alias("value_count"),
        F.min(name).alias("min_value"),
        F.max(name).alias("max_value"),
    ]


def _aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Evaluate structs of aggregates in a single aggregation and return one row per struct."""
    return df.agg(array(*agg_structs).alias("summaries")).select(inline("summaries"))


def _interpolated(quantile: float) -> Column:
    """Return an aggregate expression for the linearly interpolated ``quantile``."""
    position = (col("value_count") - 1) * quantile

    def value_at(index: Column) -> Column:
        return F.min(when(col("values_through") > index, col("value")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.min(position - floor(position))
