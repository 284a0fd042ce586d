import random
import re
from collections import Counter

import pytest

from martwork.llm import queries
from martwork.llm.decontamination import find_contamination
from martwork.llm.tables import SCHEMAS
from tests.llm.corpus import (
    row_counts,
    documents,
    edge_case_rows,
    prose,
    read_sample_rows,
)
from tests.support import make_df, setting

COLUMNS = ("doc_id", "item_id", "n_shared", "n_shingles")


def brute_force_overlaps(rows, items):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        } - {()}

    shingled_items = [(item_id, get_shingles(text)) for item_id, text in set(items)]
    return Counter(
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text)) for doc_id, text in set(rows)
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    )


@pytest.mark.parametrize("broadcast_limit", [10_000_000, -1])
def test_find_contamination_matches_brute_force(spark, assert_native, broadcast_limit):
    rng = random.Random(3)
    items = [
        (size, prose(size, size)) for size in (5, 6, 9, 14, 20, 21, 36, 37, 54, 130)
    ]
    rows = [*edge_case_rows(), (1, "Yes, sir!"), (2, "yes sir " + prose(0, 30))]
    for size, text in items:
        for offset in range(size // 4 + 2):
            passage = " ".join(text.split()[offset:])
            rows.append(
                (1000 * size + offset, f"{prose(offset, rng.randrange(900))} {passage}")
            )
        rows += [(None, f"{prose(1000, 20_000 * (size == 5))}\n“{text.upper()}”")] * 2
        rows.append((size, " ".join(text.split()[: size // 2] * 9)))
    items += [items[3], (None, items[4][1]), (200, None), (201, "?!"), (202, "yes sir")]
    tables = documents(spark, rows), make_df(spark, SCHEMAS["benchmark"], items)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", str(broadcast_limit)):
        result = find_contamination(*tables, max_broadcast_hashes=broadcast_limit)
        actual = row_counts(result, *COLUMNS)
    assert actual == brute_force_overlaps(rows, items)
    assert (14_002, 14, 8, 10) in actual and (1, 202, 1, 1) in actual
    assert_native(result)


def test_empty_benchmark_returns_no_matches(spark):
    tables = documents(spark, edge_case_rows()), make_df(
        spark, SCHEMAS["benchmark"], []
    )
    assert find_contamination(*tables).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = brute_force_overlaps(
        rows, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    assert (
        expected
        and row_counts(queries.benchmark_contamination(spark, sample_dir), *COLUMNS)
        == expected
    )
