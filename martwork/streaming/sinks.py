"""Micro-batch sinks whose results are correct regardless of how late data arrives.

Spark's stateful operators either keep every key in executor state indefinitely, or require a
watermark and drop late data. These sinks keep all their state in the target table instead.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwork.sources.files import join_path
from martwork.sources.versioned import (
    AppendOnlyTable,
    VersionedTable,
    shard_by_id_range,
)


def append_new_keys(
    table: AppendOnlyTable, batch: DataFrame, key: str, load_id: str
) -> DataFrame:
    """Append one row for each key not already in the table, and return this load's rows.

    Rows sharing a key must be exact duplicates, and the key must be numeric and non-null. Seen
    keys are sharded by range, so a batch reads only the shards covering its own keys. Each load
    writes separate files to those shards, so files outside the batch's key range are skipped.
    """
    path = join_path(table.path, "_seen_keys")
    key_index = VersionedTable(
        table.spark, path, f"{key} bigint", shard_by_id_range(key)
    )
    key_range = Observation()
    shards = key_index.shards_of(
        batch.observe(key_range, F.min(key).alias("low"), F.max(key).alias("high"))
    )
    existing_keys = key_index.read(shards).filter(
        col(key).between(key_range.get["low"], key_range.get["high"])
    )
    new_rows = batch.distinct().join(existing_keys, key, "left_anti")
    appended = table.append(new_rows, load_id)
    key_index.merge(appended.select(key), load_id=load_id, touched=shards)
    return appended


def add_to_totals(
    totals: VersionedTable,
    increments: DataFrame,
    keys: Sequence[str],
    load_id: str,
    affected_shards: Collection[int] | None = None,
) -> None:
    """Add all non-key columns to the stored totals, exactly once per ``load_id``.

    Pass ``affected_shards``, if known, to avoid computing the increments twice.
    """

    def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in existing.columns if name not in keys
        ]
        return existing.unionByName(incoming).groupBy(*keys).agg(*sums)

    totals.merge(increments, merge_totals, load_id, affected_shards)
