import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from martwork.llm import queries
from martwork.llm.bloom import build_filter, count_to_level, probe_levels
from martwork.llm.language_model import score_documents, train_language_model
from tests.llm.corpus import (
    documents,
    ascii_lower,
    edge_case_rows,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows

SENTENCES = [prose(seed, 12) for seed in range(30)]
TRAINING_ROWS = [
    (seed, " ".join(random.Random(seed).sample(SENTENCES, 9))) for seed in range(40)
]
TRAINING_ROWS += edge_case_rows()


def extract_ngrams(text, order):
    """Yield the n-grams ending at each token, using the empty string as the start and end marker."""
    tokens = ["", *split_words(ascii_lower(text)), ""]
    for end in range(2, len(tokens) + 1):
        yield [
            tuple(tokens[end - length : end])
            for length in range(1, min(order, end) + 1)
        ]


def brute_force_scores(training_texts, rows, order):
    """Yield reference scores computed from quantised n-gram counts using a plain dictionary."""
    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in extract_ngrams(text, order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def quantised_count(ngram):
        return counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2

    for doc_id, text in rows:
        exact_counts, score = [], 0
        for unigram, *longer_ngrams in extract_ngrams(text, order):
            exact_counts.append(counts[unigram])
            probability = (quantised_count(unigram) + 0.1) / total
            for ngram in (ngram for ngram in longer_ngrams if counts[ngram[:-1]]):
                probability = 0.7 * probability + 0.3 * quantised_count(
                    ngram
                ) / quantised_count(ngram[:-1])
            score += math.log10(probability)
        unigram_score = math.fsum(
            math.log10((count + 0.1) / total) for count in exact_counts
        )
        yield doc_id, len(exact_counts), sum(
            map(bool, exact_counts)
        ), unigram_score, score


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = np.append(rng.zipf(2.0, len(keys) - 1), 10**15)
    bloom_filter = build_filter(keys, counts)
    errors = probe_levels(bloom_filter, keys) - count_to_level(counts)
    assert errors.min() == 0 and (errors > 0).mean() < 0.02
    assert (probe_levels(bloom_filter, absent_keys) > 0).mean() < 0.02


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_brute_force_with_and_without_broadcast(spark, order):
    fluent_text = " ".join(SENTENCES[:5])
    rows = [
        *TRAINING_ROWS,
        (100, fluent_text.upper()),
        (101, " ".join(fluent_text.split()[::-1])),
        (102, "new"),
    ]
    model = train_language_model(
        documents(spark, TRAINING_ROWS), order=order, shard_bytes=20_000
    )
    actual = collect_sorted_rows(score_documents(documents(spark, rows), model))
    assert model.n_shards > 5
    assert actual == collect_sorted_rows(
        score_documents(documents(spark, rows), model, max_broadcast_bytes=0)
    )
    expected = sort_rows(
        brute_force_scores([text for _, text in TRAINING_ROWS], rows, order)
    )
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
    expected_scores = [row[4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        expected_scores, rel=0.03, abs=0.4
    )
    by_id = {row[0]: row for row in actual}
    assert by_id[100][4] > by_id[100][3] > by_id[101][4]


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 1000])
def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, max_broadcast_bytes):
    model = train_language_model(documents(spark, []))
    options = {"max_broadcast_bytes": max_broadcast_bytes}
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "a b")]), model, **options)
    ) == [(1, 3, 0, 0, 0)]
    assert score_documents(documents(spark, []), model, **options).isEmpty()


def test_sample_scoring_excludes_held_out_documents_from_training(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    training_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    n_training_tokens = sum(len(split_words(text)) + 1 for text in training_texts)
    expected = [
        (
            doc_id,
            doc_id in held_out_ids,
            n_tokens,
            n_known,
            n_training_tokens,
            unigram_score,
        )
        for doc_id, n_tokens, n_known, unigram_score, _ in sort_rows(
            brute_force_scores(training_texts, rows, 1)
        )
    ]
    actual = collect_sorted_rows(queries.language_model_scores(spark, sample_dir))
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(-math.inf < row[6] < 0 for row in actual)
