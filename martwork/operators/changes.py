"""Apply and detect row changes: upserts, updates, soft deletes and snapshot diffs.

A *version* is a list of columns, such as update time and log position, that orders the rows of a
key from oldest to newest. Conflicts are resolved by version rather than arrival order, so replayed
and late batches are safe to apply. Each batch is deduplicated to one row per key before joining,
so all joins are one-to-one and cannot be skewed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from martwork.operators.dedup import latest_per_key

AUDIT_SCHEMA = "last_load_id string, last_action string"


def join_old_and_new(
    old: DataFrame, new: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join two tables on unique keys into ``old`` and ``new`` structs; an unmatched side is null."""

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        value_columns = [name for name in df.columns if name not in keys]
        return df.select(*keys, struct(*value_columns).alias(side))

    return pack_values(old, "old").join(pack_values(new, "new"), list(keys), how)


def any_column_changed(columns: Sequence[str]) -> Column:
    """Check whether any of ``columns`` differs between ``old`` and ``new`` (null-safe)."""
    return ~_struct_from_side("old", columns).eqNullSafe(
        _struct_from_side("new", columns)
    )


def is_newer(version: Sequence[str]) -> Column:
    """Check whether ``new`` is present and has a higher version than ``old``."""
    return isnotnull("new") & (
        _struct_from_side("new", version) > _struct_from_side("old", version)
    )


def upsert(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Insert new keys and fully replace existing rows with newer versions."""
    return latest_per_key(
        stored.unionByName(batch.select(*stored.columns)), keys, version
    )


def audited_upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    load_id: str,
) -> DataFrame:
    """Upsert into a table with the ``AUDIT_SCHEMA`` columns, recording the action per batch key.

    The action is ``inserted``, ``replaced``, or ``stale`` if the stored row was at least as new.
    """
    pairs = join_old_and_new(stored, latest_per_key(batch, keys, version), keys)
    is_inserted = isnull("old")
    is_replaced = is_newer(version)
    action = (
        when(is_inserted, "inserted")
        .when(is_replaced, "replaced")
        .when(isnotnull("new"), "stale")
    )
    columns = [name for name in batch.columns if name not in keys]
    return _merge_pairs(
        pairs, keys, dict.fromkeys(columns, is_inserted | is_replaced), action, load_id
    )


def upsert_scd1(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    attributes: Sequence[str],
    load_id: str,
) -> DataFrame:
    """Upsert into an SCD Type 1 dimension, overwriting only ``attributes`` and ``version`` columns.

    The table must have the ``AUDIT_SCHEMA`` columns. The action is ``inserted``, or ``updated`` if
    an attribute value changed, including to or from null.
    """
    pairs = join_old_and_new(stored, latest_per_key(batch, keys, version), keys)
    is_inserted = isnull("old")
    has_newer_version = is_newer(version)
    action = when(is_inserted, "inserted").when(
        has_newer_version & any_column_changed(attributes), "updated"
    )
    update_conditions = {
        name: (
            is_inserted | has_newer_version
            if name in (*attributes, *version)
            else is_inserted
        )
        for name in batch.columns
        if name not in keys
    }
    return _merge_pairs(pairs, keys, update_conditions, action, load_id)


def get_load_action(load_id: str, otherwise: str) -> Column:
    """Return a row's last audit action if ``load_id`` recorded it, else ``otherwise``."""
    return when(col("last_load_id") == load_id, col("last_action")).otherwise(otherwise)


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply a SQL-style ``UPDATE``, evaluating the condition and assignments on the original row."""
    return rows.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    rows: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    condition: Column,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Conditionally update rows with a match in ``source``, which must have one row per key.

    The condition and assignments can reference the matching row as the struct ``source``.
    """
    source_structs = source.select(*keys, struct(*source.columns).alias("source"))
    joined_df = rows.join(source_structs, list(keys), "left")
    return update_where(joined_df, isnotnull("source") & condition, assignments).select(
        *rows.columns
    )


def soft_delete(
    rows: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    flag: str = "is_deleted",
) -> DataFrame:
    """Flag rows as deleted when a newer delete request exists.

    Flagged rows take the request's version so that downstream incremental loads pick up the delete.
    """
    latest_df = latest_per_key(requests.select(*keys, *version), keys, version)
    assignments = {flag: lit(1)} | {name: col("source")[name] for name in version}
    return update_from(
        rows,
        latest_df,
        keys,
        _struct_from_side("source", version) > struct(*version),
        assignments,
    )


def pair_previous_and_latest(
    changes: DataFrame, keys: Sequence[str], version: Sequence[str], in_baseline: Column
) -> DataFrame:
    """Pair each key's latest change matching ``in_baseline`` with its latest overall, in one pass."""
    value_columns = [name for name in changes.columns if name not in (*keys, *version)]
    state = struct(*version, *value_columns)
    old = F.max(when(in_baseline, state))
    new = F.max(state)
    return changes.groupBy(*keys).agg(old.alias("old"), new.alias("new"))


def classify_changes(pairs: DataFrame, compare_columns: Sequence[str]) -> DataFrame:
    """Return changed pairs with a ``change_type`` of ``insert``, ``update`` or ``delete``."""
    change_type = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(any_column_changed(compare_columns), "update")
    )
    non_null_pairs = pairs.dropna("all", subset=["old", "new"])
    return non_null_pairs.withColumn("change_type", change_type).filter(
        isnotnull("change_type")
    )


def _struct_from_side(side: str, columns: Sequence[str]) -> Column:
    return struct(*(col(side)[name].alias(name) for name in columns))


def _merge_pairs(
    pairs: DataFrame,
    keys: Sequence[str],
    update_conditions: Mapping[str, Column],
    action: Column,
    load_id: str,
) -> DataFrame:
    """Merge each pair into one audited row, taking a column from ``new`` when its condition is true."""
    old, new = col("old"), col("new")
    return pairs.select(
        *keys,
        *(
            when(update_conditions[c], new[c]).otherwise(old[c]).alias(c)
            for c in update_conditions
        ),
        when(action.isNotNull(), load_id)
        .otherwise(old["last_load_id"])
        .alias("last_load_id"),
        coalesce(action, old["last_action"]).alias("last_action"),
    )
