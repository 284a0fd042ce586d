import math
import random
from collections import Counter

import pytest

from martwork.llm import queries
from martwork.llm.quality import drop_low_quality_documents, evaluate_quality
from martwork.llm.sketches import (
    RELATIVE_ERROR,
    merge_sketches,
    estimate_quantiles,
    build_sketch,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    row_counts,
    documents,
    edge_case_rows,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows, setting

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    word_chars = sum(map(len, words))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_sketches_merge_exactly_and_bound_relative_error(spark):
    rng = random.Random(1)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)])
    df = make_df(
        spark, "part int, x double", [(rng.randrange(3), x) for x in [*values, None]]
    )
    sketches_df = build_sketch(df, ["part"], "x")
    assert collect_sorted_rows(merge_sketches(sketches_df, [])) == collect_sorted_rows(
        build_sketch(df, [], "x")
    )
    quantiles = {"low": 0.1, "middle": 0.5, "top": 1.0}
    expected = [2000, *(values[math.ceil(q * 2000) - 1] for q in quantiles.values())]
    assert list(
        estimate_quantiles(sketches_df, [], quantiles).first()
    ) == pytest.approx(expected, rel=RELATIVE_ERROR)


def test_quality_counts_match_brute_force_on_edge_cases(spark):
    phrase = prose(1, 15)
    at_limit, over_limit = (
        f"{phrase} {prose(2, n_words)} {phrase}" for n_words in (70, 69)
    )
    rows = [
        *edge_case_rows(),
        (1, at_limit),
        (2, over_limit),
        (3, "a\n \n \na\na \na"),
        (4, "x " * 9),
    ]
    actual = row_counts(
        evaluate_quality(documents(spark, rows)), "doc_id", *COUNT_COLUMNS, "kept"
    )
    expected = [
        (doc_id, *compute_quality_counts(text), not compute_quality_counts(text)[-1])
        for doc_id, text in rows
    ]
    assert actual == Counter(expected)
    assert (
        not compute_quality_counts(at_limit)[-1]
        and compute_quality_counts(over_limit)[-1]
    )


def test_outlier_thresholds_adapt_to_language_and_source(spark):
    def make_long_words(seed):
        return " ".join(word + "heitsungen" for word in prose(seed, 50).split())

    def make_code(seed):
        return " ".join(f"${word}" for word in prose(seed, 50).split())

    baseline_rows = [
        *((0, prose(seed, 50), "en", "news") for seed in range(120)),
        *((0, make_code(seed), "en", "code") for seed in range(30)),
        *((0, make_long_words(seed), "de", None) for seed in range(30)),
    ]
    cases = {
        (1, make_code(99), "en", "news"): ["symbols"],
        (2, make_long_words(99), "en", "news"): ["word_length"],
        (3, prose(99, 50), "de", None): ["word_length"],
        (4, prose(99, 50).upper(), "en", "code"): ["capitals"],
        (5, prose(99, 50) + " for $5", "en", "news"): [],
        (6, make_long_words(98), "de", "rare source"): [],
        (7, make_long_words(98), "rare language", "news"): ["word_length"],
        (8, "".join(f"{word} " * 3 for word in prose(97, 50).split()), "en", "news"): [
            "stutter"
        ],
        (9, prose(97, 50) + " it is very very good", "en", "news"): [],
    }
    quality_df = evaluate_quality(
        documents(spark, [*baseline_rows, *cases]), min_documents=25
    )
    actual = {(row.doc_id, row.kept, *row.outliers) for row in quality_df.collect()}
    assert actual == {
        (0, True),
        *((row[0], not outliers, *outliers) for row, outliers in cases.items()),
    }


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_filter_matches_evaluation_and_avoids_shuffle_when_thresholds_are_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("martwork.llm.rows.MAX_BROADCAST_KEYS", 0)
    df = documents(
        spark, [*edge_case_rows(), (907, prose(1, 50).upper(), "en", "news")]
    )
    expected = row_counts(evaluate_quality(df).filter("kept"), "doc_id")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        filtered_df = drop_low_quality_documents(df)
        plan = get_physical_plan(filtered_df)
        assert row_counts(filtered_df, "doc_id") == expected and expected[907,] == 2
    assert plan.count("ArrowEvalPython") == 1 and "LeftAnti" not in plan
    assert ("Exchange hashpartitioning" in plan) == (broadcast_limit == "-1")
    assert_preserves_columns(filtered_df, df)


def test_sample_results_match_brute_force_and_labels(spark, sample_dir):
    by_id = {
        row[0]: row
        for row in collect_sorted_rows(queries.quality_verdicts(spark, sample_dir))
    }
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        assert by_id[doc_id][1:7] == compute_quality_counts(text)
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    label_matches = [
        by_id[doc_id][7] == label for doc_id, label in labels if by_id[doc_id][1] >= 20
    ]
    assert sum(label_matches) > 0.95 * len(label_matches)
