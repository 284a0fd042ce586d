from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from martwork.llm import queries
from martwork.llm.simhash import to_hex, group_near_duplicates, find_spanning_edges
from martwork.llm.vantage import RoutingTree, find_pairs_within_distance
from tests.llm.corpus import (
    row_counts,
    documents,
    ascii_lower,
    edge_case_rows,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import make_df, collect_sorted_rows, smallest_connected


def compute_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def brute_force_clusters(rows):
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    points = {value for _, value in fingerprints}
    edges = [
        (left, right)
        for left, right in combinations(points, 2)
        if (left ^ right).bit_count() <= 2
    ]
    roots = smallest_connected(points, edges)
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(roots[value], doc_id)
    return Counter(
        (doc_id, f"{value:016x}", min_doc_ids.get(roots[value]))
        for doc_id, value in fingerprints
    )


def generate_fingerprints():
    """Generate random fingerprints, neighbours at Hamming distance 1 to 3, and one dense cluster."""
    rng = np.random.default_rng(2)
    layers = [rng.integers(2**64, size=700, dtype=np.uint64)]
    for _ in range(3):
        layers.append(
            layers[-1] ^ np.uint64(1) << rng.integers(64, size=700, dtype=np.uint64)
        )
    cluster = layers[0][0] ^ rng.integers(2**13, size=1200, dtype=np.uint64)
    return np.unique(np.concatenate([*layers, cluster]))


def all_close_pairs(points, max_distance):
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    return set(map(tuple, np.argwhere(is_close).tolist()))


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_vantage_point_tree_pairs_match_brute_force(reach):
    points = generate_fingerprints()
    actual = {
        pair
        for left, right in find_pairs_within_distance(points, reach)
        for pair in zip(left, right)
    }
    assert actual == all_close_pairs(points, reach)


def test_routing_bounds_shard_size_and_colocates_close_pairs():
    points = generate_fingerprints()
    shards_by_point = {point: set() for point in points}
    for shards, routed_points in RoutingTree.grown_from(points[::8], 64, 2).route(
        points
    ):
        for shard, point in zip(shards, routed_points):
            shards_by_point[point].add(shard)
    assert (
        max(
            Counter(
                shard
                for point_shards in shards_by_point.values()
                for shard in point_shards
            ).values()
        )
        < 1000
    )
    assert all(
        shards_by_point[points[a]] & shards_by_point[points[b]]
        for a, b in all_close_pairs(points, 2)
    )


def test_spanning_edges_preserve_connected_components_across_shards(spark):
    points = generate_fingerprints()
    signed_points = points.view(np.int64).tolist()
    pairs = [
        (signed_points[left], signed_points[right])
        for left, right in all_close_pairs(points, 2)
    ]
    edges = collect_sorted_rows(
        find_spanning_edges(
            make_df(spark, "fingerprint bigint", zip(signed_points)), 2, 1500
        )
    )
    assert smallest_connected(signed_points, edges) == smallest_connected(
        signed_points, pairs
    )
    assert len(edges) < len(pairs)


def test_groups_transitive_near_duplicates_and_edge_cases(spark):
    words = prose(7, 700).split()
    rows = [(100 - shift, " ".join(words[shift:][:500])) for shift in range(0, 90, 2)]
    rows += [
        *edge_case_rows(),
        (None, rows[0][1]),
        (5, "ONE"),
        (6, "one\ttwo"),
        (7, "É"),
        (8, "é"),
    ]
    groups_df = group_near_duplicates(documents(spark, rows), shard_points=16)
    actual = row_counts(groups_df, "doc_id", to_hex("fingerprint"), "component_id")
    assert actual == brute_force_clusters(rows)
    assert len({row[2] for row in actual}) + 5 < len({row[1] for row in actual})


def test_sample_results_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert row_counts(queries.near_copy_groups(spark, sample_dir), "*") == expected
