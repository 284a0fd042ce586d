"""Data quality rules and checks.

A rule is a name and a condition that is true for an *invalid* row; a null condition passes.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    split,
    when,
)

from martwork.operators.joins import lookup_join
from martwork.sources.files import materialize

FAILED_RULES = "failed_rules"

Rules = Mapping[str, Column]


def is_out_of_range(
    column: str, *, low: float | None = None, high: float | None = None
) -> Column:
    """Return a condition matching values outside the inclusive range. Nulls never match."""
    below_min = lit(False) if low is None else col(column) < low
    return below_min if high is None else below_min | (col(column) > high)


def split_by_rules(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows, adding comma-separated ``failed_rules`` to the latter."""
    is_invalid = reduce(
        Column.__or__, (condition.eqNullSafe(True) for condition in rules.values())
    )
    failed_rules = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        FAILED_RULES, failed_rules
    )


def count_failures_per_rule(
    invalid_df: DataFrame, rule_names: Sequence[str]
) -> DataFrame:
    """Count the invalid rows from ``split_by_rules`` per rule, including rules with no failures."""
    failed = split(FAILED_RULES, ",")
    counts = invalid_df.agg(
        *(count_if(array_contains(failed, n)).alias(n) for n in rule_names)
    )
    return counts.unpivot([], list(rule_names), "rule_name", "failed_rows")


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if a row with a smaller ``order_col`` has the same non-null key.

    Only duplicate keys are joined back, and clean data has few of them.
    """
    first_position = F.min(order_col).alias("_first")
    duplicate_keys = find_duplicate_keys(
        df.dropna(subset=list(keys)), keys, first_position
    )
    first_occurrences = materialize(duplicate_keys.select(*keys, "_first"))
    joined = lookup_join(df, first_occurrences, keys, "left", spread_by=order_col)
    is_duplicate = (col(order_col) > col("_first")).eqNullSafe(True)
    return joined.select(*df.columns, is_duplicate.alias(flag_col))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return keys that occur more than once, with ``row_count`` and any additional aggregates."""
    counts = df.groupBy(*keys).agg(count("*").alias("row_count"), *agg_exprs)
    return counts.filter(col("row_count") > 1)


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child keys with no match in ``parent_df``, including nulls, with their ``row_count``.

    Both sides are reduced to one row per key first, so hot keys cannot skew the join.
    """
    counts = child_df.groupBy(*keys).agg(count("*").alias("row_count"))
    return counts.join(parent_df.select(*keys).distinct(), list(keys), "left_anti")
