"""Deduplicate rows by key and count duplicates.

Deduplication uses an aggregate so that Spark can apply partial aggregation before the shuffle.
Even a key with a billion duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, zeroifnull

from martwork.operators.skew import in_dense_bucket


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key, plus any per-key aggregates.

    Null is a valid key and sorts lowest. The remaining columns break ties, so the result does not
    depend on partitioning. All columns are shuffled, so select only those needed beforehand.
    """
    return _select_one_per_key(df, keys, order_by, F.max, aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values per key. See ``latest_per_key``."""
    return _select_one_per_key(df, keys, order_by, F.min, aggregates)


def count_duplicates(
    df: DataFrame, keys: Sequence[str], *, keys_identify_rows: bool = False
) -> DataFrame:
    """Return one row with ``row_count`` and the numbers of full-row duplicates and key duplicates.

    First occurrences do not count as duplicates. Both counts share one shuffle by key. Hot and
    heavily duplicated keys are detected in an initial pass over the key columns and counted
    separately to avoid skew.

    With ``keys_identify_rows``, rows that share a key are assumed identical and are not compared.
    """
    value_columns = [name for name in df.columns if name not in keys]
    if keys_identify_rows or not value_columns:
        counts = df.groupBy(*keys).agg(*_alias_counts(count("*"), lit(1), lit(1)))
    elif "map<" in df.schema.simpleString():
        # Spark can group by a map column but cannot sort by one.
        counts = _count_by_grouping(df, keys)
    else:
        is_skewed = in_dense_bucket(df, keys)
        skewed_counts = _count_by_grouping(df.filter(is_skewed), keys)
        counts = _count_by_sorting(
            df.filter(~is_skewed), keys, value_columns
        ).unionByName(skewed_counts)
    row_count = zeroifnull(F.sum("_rows"))
    return counts.agg(
        row_count.alias("row_count"),
        (row_count - zeroifnull(F.sum("_distinct_rows"))).alias("whole_row_copies"),
        (row_count - zeroifnull(F.sum("_keys"))).alias("key_copies"),
    )


def _count_by_sorting(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Count with a window in one shuffle. A row is a first occurrence if its row number equals its rank."""
    window = Window.partitionBy(*keys).orderBy(*value_columns)
    row_number = F.row_number().over(window)
    rank = F.rank().over(window)
    return df.select(
        *_alias_counts(
            lit(1), (row_number == rank).cast("int"), (row_number == 1).cast("int")
        )
    )


def _count_by_grouping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count in two shuffles, combining duplicates map-side and spreading each key across tasks."""
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("_rows"))
    key_counts = distinct_df.groupBy(*keys).agg(
        *_alias_counts(F.sum("_rows"), count("*"), lit(1))
    )
    return key_counts.drop(*keys)


def _alias_counts(
    n_rows: Column, n_distinct_rows: Column, n_keys: Column
) -> list[Column]:
    return [
        n_rows.alias("_rows"),
        n_distinct_rows.alias("_distinct_rows"),
        n_keys.alias("_keys"),
    ]


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *value_columns)).alias("_row"), *aggregates
    )
    columns = [
        name if name in keys else col("_row")[name].alias(name) for name in df.columns
    ]
    return deduped_df.select(*columns, *deduped_df.columns[len(keys) + 1 :])
