"""Connected components, for resolving transitive links between records.

Implements the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of edges never grows, and a chain of n
nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from martwork.operators.joins import lookup_join, materialize_for_size_estimate
from martwork.sources.files import materialize


def find_connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component.

    Root nodes and isolated nodes have no row in the output.
    """
    edges = links.filter(col(left) != col(right)).select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    edges = materialize(edges.distinct())
    while True:
        has_chains, has_forks = _check_convergence(edges)
        if not (has_chains or has_forks):
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        if has_chains:
            edges = materialize(_large_star(edges))
        if has_forks:
            edges = materialize(_small_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize_for_size_estimate(
        _find_min_neighbours(edges).withColumnRenamed("high", "low")
    )
    joined_df = lookup_join(edges, min_neighbours, ["low"], "left", spread_by="high")
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    edges = edges.distinct()
    joined_df = lookup_join(
        edges,
        materialize_for_size_estimate(_find_min_neighbours(edges)),
        ["high"],
        spread_by="low",
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _check_convergence(edges: DataFrame) -> Row:
    """Return whether the graph has any chains and whether it has any forks.

    A chain node has both a smaller and a larger neighbour; a fork has multiple smaller neighbours.
    When neither exists, every component is a star centred on its smallest node.
    """
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    n_smaller, n_larger = (count_if(col("side") == side) for side in ("high", "low"))
    nodes = endpoints.groupBy("node").agg(
        ((n_smaller > 0) & (n_larger > 0)).alias("in_chain"),
        (n_smaller > 1).alias("is_fork"),
    )
    return nodes.agg(bool_or("in_chain"), bool_or("is_fork")).first()
