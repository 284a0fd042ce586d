"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so any number of exact duplicates becomes a single point. The
top levels of a vantage-point tree partition the points into overlapping shards of bounded size,
each task searches its shard using the lower levels, and the edges found are merged into connected
components. The sample used to build the tree only affects how work is distributed: every pair
within the distance threshold is found regardless.
"""

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lower,
    lpad,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from martwork.llm.rows import (
    DOCUMENT_KEY,
    join_by_key,
    wrap_keyed_rows,
    select_keyed_texts,
    anti_join_by_key,
)
from martwork.llm.tasks import Batches, split_batches, map_batches
from martwork.llm.vantage import RoutingTree, find_pairs_within_distance
from martwork.operators.components import find_connected_components
from martwork.operators.joins import lookup_join
from martwork.sources.files import materialize

HASH_SEED = 42
POINTS_PER_SHARD = 65_536
MAX_SAMPLE_SIZE = 1_000_000

_SAMPLES_PER_SHARD = 64
_SHINGLE_BATCH_SIZE = 32_768


def group_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_points: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id`` and ``is_first`` flag.

    Rows are connected if their fingerprints are within Hamming distance ``max_distance``. The
    component id is the smallest ``doc_id`` in the component, and ``is_first`` marks that row.

    Null or empty text has fingerprint zero and is matched like any other. Matching uses only the
    text, so a shared id does not connect rows. Null ids sort last, and ties are broken by text
    hash. Duplicate rows are preserved. Other columns are ignored. Empty input gives empty output.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    sort_key = struct(isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_spanning_edges(
        points.select("fingerprint"), max_distance, shard_points
    )
    roots = find_connected_components(edges, "left", "right").withColumnRenamed(
        "node", "fingerprint"
    )
    representatives = _assign_component_representatives(points, roots)
    labelled = lookup_join(
        fingerprints,
        representatives,
        ["fingerprint"],
        spread_by=xxhash64(*DOCUMENT_KEY),
    )
    return labelled.select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(documents: DataFrame, **grouping_options) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the first, with all columns unchanged."""
    key_counts = (
        group_near_duplicates(documents, **grouping_options)
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
    )
    duplicates = materialize(key_counts.filter("NOT is_first OR count > 1"))
    unique_rows = anti_join_by_key(documents, duplicates)
    tied_keys = duplicates.filter("is_first").select(*DOCUMENT_KEY)
    if tied_keys.isEmpty():
        return unique_rows
    tied_rows = join_by_key(wrap_keyed_rows(documents), tied_keys, "left_semi")
    deduplicated = tied_rows.groupBy(*DOCUMENT_KEY).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's key and its 64-bit SimHash ``fingerprint``, stored as a signed integer."""

    def hash_chunks(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            texts = chunk["text"].cast(pa.binary()).to_pylist()
            fingerprints = pa.array(
                [_compute_simhash(text, shingle_words) for text in texts], pa.int64()
            )
            yield chunk.select(DOCUMENT_KEY).append_column("fingerprint", fingerprints)

    schema = "doc_id bigint, digest bigint, fingerprint bigint"
    return map_batches(select_keyed_texts(documents), hash_chunks, schema)


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), 16, "0")


def find_spanning_edges(
    points: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Return ``left, right`` edges that span each near-duplicate group of distinct fingerprints.

    Each shard emits at most one edge per point, so output stays linear even for dense clusters.
    """
    tree = _build_routing_tree(points, max_distance, shard_points)
    broadcast_tree = points.sparkSession.sparkContext.broadcast(tree)

    def assign_shards(batches: Batches) -> Batches:
        for batch in batches:
            for shard_ids, fingerprints in broadcast_tree.value.route(
                _to_uint64(batch["fingerprint"])
            ):
                yield pa.record_batch(
                    {"shard": shard_ids, "fingerprint": fingerprints.view(np.int64)}
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        fingerprints = np.sort(shard["fingerprint"].to_numpy())
        parents = np.arange(len(fingerprints))
        for left, right in find_pairs_within_distance(
            fingerprints.view(np.uint64), max_distance
        ):
            _union_sets(parents, left, right)
        non_roots = np.flatnonzero(parents != np.arange(len(fingerprints)))
        return pa.table(
            {
                "left": fingerprints[non_roots],
                "right": fingerprints[_find_roots(parents, non_roots)],
            }
        )

    sharded = map_batches(points, assign_shards, "shard bigint, fingerprint bigint")
    return sharded.groupBy("shard").applyInArrow(
        find_shard_edges, "left bigint, right bigint"
    )


def _build_routing_tree(
    points: DataFrame, max_distance: int, shard_points: int
) -> RoutingTree:
    """Build a tree from up to about ``MAX_SAMPLE_SIZE`` points, which also bounds its size."""
    sample_modulus = max(
        1,
        shard_points // _SAMPLES_PER_SHARD,
        math.ceil(points.count() / MAX_SAMPLE_SIZE),
    )
    sample = points.filter(pmod(xxhash64("fingerprint"), sample_modulus) == 0).toArrow()
    sorted_sample = np.sort(_to_uint64(sample["fingerprint"]))
    return RoutingTree.grown_from(
        sorted_sample, min(shard_points, _SAMPLES_PER_SHARD), max_distance
    )


def _assign_component_representatives(points: DataFrame, roots: DataFrame) -> DataFrame:
    """Label each point with the ``first`` row of its connected component."""
    joined = points.join(roots, "fingerprint", "left")
    members = materialize(joined.withColumn("root", coalesce("root", "fingerprint")))
    components = members.groupBy("root").agg(
        F.min("first").alias("earliest"), count("*").alias("n")
    )
    representatives = materialize(components.filter("n > 1").drop("n"))
    labelled = lookup_join(
        members, representatives, ["root"], "left", spread_by="fingerprint"
    )
    return labelled.select("fingerprint", coalesce("earliest", "first").alias("first"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its word shingle hashes."""
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge many pairs at once in a union-find forest where each root is its set's minimum."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes
