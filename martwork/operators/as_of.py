"""Point-in-time joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from martwork.operators.dedup import latest_per_key
from martwork.operators.ordering import asc
from martwork.operators.windows import SplitWindow
from martwork.sources.files import materialize


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    fact_order: tuple[str, str],
    version_order: tuple[str, str],
    output_column: str = "version",
) -> DataFrame:
    """Join each fact to the latest version of its key at or before the fact's timestamp.

    A range join would compare every fact of a key with every version of that key. Instead, this
    unions both inputs into one timeline and forward-fills the latest version, which takes a
    single sort even for a key with millions of facts and versions.

    Null keys and null timestamps never match. Unmatched facts are retained.

    Args:
        fact_order: The fact's timestamp and unique id columns.
        version_order: The version's effective-from and tiebreaker columns. Among versions with
            the same timestamp, the one with the highest tiebreaker is used.
        output_column: Name of the struct column that holds the matched version.
    """
    version_time, version_id = version_order
    attributes = [
        column for column in versions.columns if column not in (*keys, *version_order)
    ]
    valid_versions = versions.dropna(subset=[*keys, version_time])
    version_events = latest_per_key(
        valid_versions, [*keys, version_time], [version_id]
    ).select(
        *keys,
        col(version_time).alias("_time"),
        lit(False).alias("_is_fact"),
        struct(*version_order, *attributes).alias("_version"),
    )
    fact_events = facts.withColumns(
        {"_time": col(fact_order[0]), "_is_fact": lit(True), "_id": col(fact_order[1])}
    )
    timeline = materialize(
        fact_events.unionByName(version_events, allowMissingColumns=True)
    )
    return (
        SplitWindow(
            timeline, by=keys, order=[asc("_time"), asc("_is_fact"), asc("_id")]
        )
        .running_max(output_column, "_version")
        .result()
        .filter("_is_fact")
        .select(*facts.columns, output_column)
    )
