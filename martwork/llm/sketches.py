"""Mergeable quantile sketches stored as small DataFrames.

Implements DDSketch (Masson, Rim and Lee, 2019): values are counted in buckets whose width grows
geometrically, so every quantile is accurate to within ``RELATIVE_ERROR``. Sketches are merged by
summing counts. Unlike sampling-based sketches, the result does not depend on row or merge order.

A sketch has any grouping columns plus ``bucket`` and ``count``. Values from 1e-6 to 1e6 need 2,764
buckets, so the number of rows per group is bounded regardless of data size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, log, when, zeroifnull

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a non-negative column. Nulls are skipped; zeros go in the null bucket."""
    bucket = ceil(log(_BUCKET_GROWTH_FACTOR, value_col)).alias("bucket")
    return df.filter(isnotnull(value_col)).groupBy(*group_cols, bucket).count()


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple runs into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and one column per named quantile for each group.

    Each estimate is the smallest bucket value whose cumulative fraction reaches the quantile.
    """
    window = Window.partitionBy(*group_cols)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    bucket_value = zeroifnull(
        F.pow(_BUCKET_GROWTH_FACTOR, "bucket") * (1 - RELATIVE_ERROR)
    )
    quantile_exprs = [
        F.min(when(col("covered") >= quantile, bucket_value)).alias(name)
        for name, quantile in quantiles.items()
    ]
    buckets = merge_sketches(sketches, group_cols).withColumn(
        "covered", cumulative_fraction
    )
    return buckets.groupBy(*group_cols).agg(
        F.sum("count").alias("n_values"), *quantile_exprs
    )
