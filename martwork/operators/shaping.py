"""DataFrame reshaping: unions, pivots, null filling and audit timestamps."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from martwork.functions.dates import timestamp_literal


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames by column name, with each one's label in a leading ``label_col`` column."""
    labelled = [
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    names_by_value: Mapping[Any, str],
    agg_expr: Column,
    *,
    rest: str,
) -> DataFrame:
    """Pivot into one column per listed value, aggregating all other rows into ``rest``."""
    pivot_label = coalesce(
        *(when(col(column) == value, name) for value, name in names_by_value.items()),
        lit(rest),
    )
    grouped = df.withColumn("_heading", pivot_label).groupBy(*keys)
    return grouped.pivot("_heading", [*names_by_value.values(), rest]).agg(agg_expr)


def flag_and_fill_nulls(
    df: DataFrame, column: str, flag_col: str, default: Any
) -> DataFrame:
    """Fill nulls with ``default``, recording in ``flag_col`` whether the original was non-null."""
    return df.withColumns(
        {flag_col: isnotnull(column), column: coalesce(column, lit(default))}
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in audit columns and logs."""
    return datetime.now(UTC).replace(tzinfo=None)


def add_processed_at(df: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Add ``processed_at`` as a literal so that retried tasks write the same timestamp."""
    return df.withColumn("processed_at", timestamp_literal(processed_at or utc_now()))
