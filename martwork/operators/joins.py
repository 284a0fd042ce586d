"""Join helpers that handle skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from martwork.operators.skew import (
    MAX_SALTS,
    get_balanced_split_count,
    find_hot_key_hashes,
    key_hash_in,
)
from martwork.session import fits_broadcast
from martwork.sources.files import materialize

_SALT = "_salt"
_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on identically named columns, keeping one copy of each join key.

    With ``null_safe``, null keys match each other, as they do in a ``groupBy``.
    """
    if not null_safe:
        return left.join(right, list(keys), how)
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    joined_df = left.join(right.withColumnsRenamed(key_aliases), condition, how)
    if how not in _LOOKUP_JOIN_TYPES:
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined_df.drop(*key_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    The lookup is broadcast if it is known to be small. Otherwise, hot keys are salted to spread
    their rows across tasks, and only the lookup rows for those keys are replicated.

    Args:
        keys: Join keys, which must have the same name and type on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: A column of ``df`` that varies within a key, such as the row id. The salt is
            derived from its hash rather than a random value, so task retries are deterministic.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"A lookup join is one of {_LOOKUP_JOIN_TYPES}, not {how!r}")
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(f"The keys {list(keys)} must have the same types on both sides")
    if fits_broadcast(lookup):
        return join_on(df, broadcast(lookup), keys, how, null_safe=null_safe)

    is_hot_key = key_hash_in(keys, find_hot_key_hashes(df, keys))
    n_salts = when(
        is_hot_key, min(get_balanced_split_count(df.sparkSession), MAX_SALTS)
    ).otherwise(1)
    salted_df = df.withColumn(_SALT, pmod(F.hash(spread_by), n_salts))
    replicated_lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    return join_on(
        salted_df, replicated_lookup, [*keys, _SALT], how, null_safe=null_safe
    ).drop(_SALT)


def materialize_for_size_estimate(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate to get an accurate size estimate, unless it can already be broadcast.

    Spark estimates an aggregate at about the size of its input. Materializing it exposes its
    actual size, which usually enables a broadcast join and avoids shuffling the other side.
    """
    return agg_df if fits_broadcast(agg_df) else materialize(agg_df)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: str
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task."""
    agg_df = materialize_for_size_estimate(df.groupBy(*keys).agg(*aggregates))
    return lookup_join(df, agg_df, keys, spread_by=spread_by, null_safe=True)


def scalar_aggregates(df: DataFrame, **aggregates: Column) -> Column:
    """Return global aggregates as a struct-valued scalar subquery, usable with any DataFrame."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.agg(struct(*agg_exprs)).scalar()


def roll_up(
    facts: DataFrame,
    join_path: Sequence[tuple[str, DataFrame, str]],
    group_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Join facts through a sequence of dimensions and sum ``measures`` by the ``group_by`` columns.

    Each ``join_path`` entry is ``(foreign key, dimension, unique dimension key)``. Measures are
    pre-aggregated by foreign key before each join, which shrinks successive joins and avoids skew.
    """
    facts = facts.withColumns(dict(measures))
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    for foreign_key, dimension, dimension_key in join_path:
        available_columns = [name for name in group_by if name in facts.columns]
        facts = facts.groupBy(foreign_key, *available_columns).agg(*sum_exprs)
        facts = facts.join(
            dimension.withColumnRenamed(dimension_key, foreign_key), foreign_key
        )
    return facts.groupBy(*group_by).agg(*sum_exprs)
