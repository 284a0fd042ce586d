"""Tests for skew-safe joins and connected components, checked against plain joins and brute force."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from martwork.operators import components
from martwork.operators.as_of import as_of_join
from martwork.operators.joins import join_on, lookup_join
from martwork.plans.identity import resolve_identities
from tests.support import (
    make_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    setting,
    smallest_connected,
)


@pytest.fixture
def no_broadcast(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def facts(spark):
    return make_df(
        spark, "id long, key string", enumerate(["hot", None, "hot", "a", "lost"] * 200)
    )


@pytest.fixture
def lookup(spark):
    rows = [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("unused", 5)]
    return make_df(spark, "key string, label long", rows)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(no_broadcast, facts, lookup, how, null_safe):
    salted_df = lookup_join(
        facts, lookup, ["key"], how, spread_by="id", null_safe=null_safe
    )
    join_condition = (
        facts.key.eqNullSafe(lookup.key) if null_safe else facts.key == lookup.key
    )
    expected_df = facts.join(lookup, join_condition, how).drop(lookup.key)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, no_broadcast, facts, lookup
):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = lookup_join(facts, lookup, ["key"], spread_by="id")
        hot_key_df = joined_df.withColumn("task", spark_partition_id()).filter(
            "key = 'hot'"
        )
        assert len(set(collect_sorted_rows(hot_key_df, "task"))) >= 4


def test_small_lookup_is_broadcast(facts, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts, lookup, ["key"], spread_by="id")
    )


def test_lookup_join_rejects_full_join_and_mismatched_key_types(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, lookup, ["key"], "full", spread_by="id")
    with pytest.raises(TypeError, match="same types"):
        lookup_join(facts, lookup.withColumn("key", lit(1)), ["key"], spread_by="id")


def test_null_safe_full_join_coalesces_join_keys(spark):
    left_df = make_df(spark, "key string, a long", [(None, 1), ("x", 2)])
    right_df = make_df(spark, "key string, b long", [(None, 3), ("y", 4)])
    joined_df = join_on(left_df, right_df, ["key"], "full", null_safe=True)
    assert collect_sorted_rows(joined_df) == [
        ("x", 2, None),
        ("y", None, 4),
        (None, 1, 3),
    ]


def test_as_of_join_matches_brute_force_search(spark):
    choice = random.Random(0).choice
    keys = [None, 1, 1, 1, 1, 2, 3]
    times = [None, *range(400)]
    facts = [(row_id, choice([*keys, 4]), choice(times)) for row_id in range(3000)]
    versions = [
        (row_id, choice(keys), choice(times), choice([None, "x", "y"]))
        for row_id in range(60)
    ]
    versions += [(99, 1, 7, "wins"), (98, 1, 7, "loses"), *versions[:5]]

    def get_version_as_of(key, time):
        candidates = [
            (start, row_id, city)
            for row_id, version_key, start, city in versions
            if None not in (key, time, start) and version_key == key and start <= time
        ]
        return max(
            candidates, key=lambda version: version[:2], default=(None, None, None)
        )

    joined_df = as_of_join(
        make_df(spark, "id long, key long, time long", facts),
        make_df(spark, "number long, key long, start long, city string", versions),
        ["key"],
        fact_order=("time", "id"),
        version_order=("start", "number"),
    )
    expected = [(row_id, *get_version_as_of(key, time)) for row_id, key, time in facts]
    assert collect_sorted_rows(joined_df, "id", "version.*") == expected


def collect_component_roots(spark, edges):
    return collect_sorted_rows(
        components.find_connected_components(
            make_df(spark, "a long, b long", edges), "a", "b"
        )
    )


def test_connected_components_match_brute_force_on_random_graph(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(-9, 200), rng.randrange(-9, 200)) for _ in range(150)]
    labels = smallest_connected(range(-9, 200), edges)
    expected = [(node, root) for node, root in labels.items() if node != root]
    assert collect_component_roots(spark, [*edges, (5, 5), (None, 1)]) == sort_rows(
        expected
    )


def test_connected_components_converge_quickly_on_long_chain(spark):
    chain = [(node, node + 1) for node in range(255)]
    with patch.object(
        components, "materialize", wraps=components.materialize
    ) as materialize_spy:
        assert collect_component_roots(spark, chain) == [
            (node, 0) for node in range(1, 256)
        ]
    assert materialize_spy.call_count <= 20


def test_resolve_identities_groups_records_sharing_hot_key(spark, no_broadcast):
    phone = when(col("id") < 20_000, "placeholder")
    email = when(col("id").isin(19_999, 20_000), "shared")
    records_df = spark.range(20_002).select(
        "id", phone.alias("phone"), email.alias("email")
    )
    groups_df = (
        resolve_identities(records_df, "id", ["phone", "email"]).drop("id").distinct()
    )
    assert collect_sorted_rows(groups_df) == [(0, 20_001), (20_001, 1)]
