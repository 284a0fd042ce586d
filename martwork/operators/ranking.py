"""Top-N selection, overall or per group, without fully sorting a table or group.

Each task keeps only its local top rows before the shuffle. To rank every row, see
``martwork.operators.windows``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    greatest,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    struct,
    transform,
    try_element_at,
)

from martwork.operators.joins import join_on, lookup_join, materialize_for_size_estimate
from martwork.operators.ordering import Order, SortKey, precedes, sort_columns


def top_n(df: DataFrame, order: Order, n: int, *, skip: int = 0) -> DataFrame:
    """Return the top ``n`` rows after offset ``skip``, with their overall 1-based ``position``."""
    top_rows = _top_n_as_array(df, order, n, skip)
    ranked = top_rows.select(posexplode("leaders").alias("index", "row"))
    return ranked.select((col("index") + (skip + 1)).alias("position"), "row.*")


def top_position(df: DataFrame, order: Order, n: int) -> Column:
    """Return a column for ``df`` with the rank of each of the top ``n`` rows, and null otherwise.

    The last sort column must be unique. Rows with a null in any sort column are not ranked.
    """
    key = order[-1].name
    # Sorting these rows last, rather than filtering them out, keeps the subquery's plan equal to
    # the input's, so Spark reuses the shuffle instead of scanning twice.
    is_excluded = greatest(lit(False), *(isnull(column.name) for column in order))
    eligible_first = [SortKey("_excluded", descending=False, nulls_first=False), *order]
    top_rows = _top_n_as_array(
        df.withColumn("_excluded", is_excluded), eligible_first, n
    )
    eligible_rows = F.filter("leaders", lambda row: ~row["_excluded"])
    rank_entries = transform(
        eligible_rows, lambda row, index: struct(row[key], index + 1)
    )
    return try_element_at(
        top_rows.select(map_from_entries(rank_entries)).scalar(), col(key)
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based ``position``."""
    window = Window.partitionBy(*by).orderBy(*sort_columns(order))
    ranked = df.withColumn("position", row_number().over(window))
    return ranked.filter(col("position") <= n)


def top_per_group_with_ties(
    df: DataFrame, by: Sequence[str], sort_key: SortKey
) -> DataFrame:
    """Return the top-ranked rows of each group, including all ties.

    Only one row per task and group is ranked. Ties are then found with a semi join, which Spark
    can broadcast or split by size, whereas a window would shuffle them all to one task.
    """
    join_keys = [*by, sort_key.name]
    top_values = top_n_per_group(df.select(*join_keys), by, [sort_key], 1).select(
        *join_keys
    )
    return join_on(df, top_values, join_keys, "left_semi", null_safe=True)


def filter_by_dense_rank(
    df: DataFrame, by: Sequence[str], sort_key: SortKey, n: int, *, spread_by: str
) -> DataFrame:
    """Return all rows with the ``n``-th distinct non-null value of their group."""
    join_keys = [*by, sort_key.name]
    values = df.select(*join_keys).dropna(subset=sort_key.name).distinct()
    nth_values = (
        top_n_per_group(values, by, [sort_key], n)
        .filter(col("position") == n)
        .select(*join_keys)
    )
    return lookup_join(
        df,
        materialize_for_size_estimate(nth_values),
        join_keys,
        "left_semi",
        spread_by=spread_by,
        null_safe=True,
    )


def first_value_as_scalar(df: DataFrame, order: Order, column: str) -> Column:
    """Return the first row's ``column`` as a scalar subquery, which is null if ``df`` is empty."""
    return df.orderBy(*sort_columns(order)).limit(1).select(column).scalar()


def _top_n_as_array(df: DataFrame, order: Order, n: int, skip: int = 0) -> DataFrame:
    """Collect the top ``n`` rows after ``skip`` into one row with a sorted ``leaders`` array."""

    def compare(left: Column, right: Column) -> Column:
        return precedes(right, left, order).cast("int") - precedes(
            left, right, order
        ).cast("int")

    top_rows = df.orderBy(*sort_columns(order)).offset(skip).limit(n)
    collected = top_rows.agg(collect_list(struct(*df.columns)).alias("leaders"))
    return collected.select(array_sort("leaders", compare).alias("leaders"))
