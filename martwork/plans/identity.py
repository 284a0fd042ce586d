"""Identity resolution for customers with duplicate accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, least, trim

from martwork.functions.text import ascii_lower, extract_digits, empty_as_null
from martwork.model.feeds import get_latest_customers
from martwork.operators.components import find_connected_components
from martwork.operators.joins import (
    lookup_join,
    materialize_for_size_estimate,
    with_group_aggregates,
)
from martwork.operators.quality import find_duplicate_keys
from martwork.sources.files import materialize
from martwork.sources.tables import read_table


def resolve_identities(df: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """Group records that share a non-null value in any key, directly or transitively.

    Each record gets ``master_id``, the smallest id in its group, and ``group_size``.

    Each duplicate value is represented by the minimum id of the records that contain it. Only
    records whose values map to different minimum ids connect nodes, so a placeholder shared by
    millions of records is a single graph node and never generates pairwise edges.
    """
    df = materialize(df.select(id_col, *keys))
    min_id_cols = [f"_first_{key}" for key in keys]
    with_min_ids = df
    for key, min_id_col in zip(keys, min_id_cols, strict=True):
        duplicates = find_duplicate_keys(
            df.dropna(subset=key), [key], F.min(id_col).alias(min_id_col)
        )
        lookup = materialize_for_size_estimate(duplicates.select(key, min_id_col))
        with_min_ids = lookup_join(
            with_min_ids, lookup, [key], "left", spread_by=id_col
        )
    node_id = least(id_col, *min_id_cols).alias("node")
    with_nodes = materialize(with_min_ids.select(id_col, node_id, *min_id_cols))

    edges = with_nodes.select("node", explode(array(*min_id_cols)).alias("holder"))
    components = find_connected_components(edges, "node", "holder")
    with_roots = lookup_join(with_nodes, components, ["node"], "left", spread_by=id_col)
    members = with_roots.select(id_col, coalesce("root", "node").alias("master_id"))
    group_size = count("*").alias("group_size")
    return with_group_aggregates(members, ["master_id"], group_size, spread_by=id_col)


def customer_identity_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customers by their latest normalized email or phone number."""
    customers = get_latest_customers(
        read_table(spark, data_dir, "customer_feed"), "email", "phone"
    )
    contacts = customers.withColumns(
        {
            "email": empty_as_null(ascii_lower(trim("email"))),
            "phone": empty_as_null(extract_digits("phone")),
        }
    )
    return resolve_identities(contacts, "customer_id", ["email", "phone"])
