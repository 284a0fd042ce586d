"""Tests for encoding, token files and packing against the reference tokenizer and brute force."""

import json
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwork.llm import packing, queries, tokenizing
from martwork.llm.packing import PackingConfig, find_optimal_splits, pack_documents
from martwork.llm.tables import get_tokenizer_path
from martwork.llm.token_files import TokenFile, read_token_files, write_token_files
from martwork.llm.tokenizing import CachingEncoder
from tests.llm.corpus import documents, edge_case_rows, prose, read_sample_rows
from tests.support import collect_sorted_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　̸́'.,!<|>=1aAsΣéİ漢😀",
    *[" ", "  ", "\n", "\n\n", "'ll", "the", "<|endoftext|>", "<|startoftext|>"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=12
)
ROWS = [(i * 7, prose(i, 20 + 9 * i)) for i in range(40)][::-1] + edge_case_rows()


@cache
def encoder(name):
    return CachingEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_text(name, text, *end_ids):
    return (*tokenizer(name).encode(text or "", add_special_tokens=False).ids, *end_ids)


def unpack_token_ids(buffer):
    return tuple(np.frombuffer(buffer, "<u4").tolist())


def compute_crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_piecewise_encoding_matches_whole_text_encoding(name, texts):
    ids, end_offsets = encoder(name).encode(pa.array(["skipped ", *texts])[1:])
    expected = [encode_text(name, text) for text in texts]
    assert ids.tolist() == [token for tokens in expected for token in tokens]
    assert end_offsets.tolist() == list(accumulate(map(len, expected)))


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2000)
    for text in (prose(seed, 300) for seed in range(5)):
        assert tuple(encoder(BYTE_BPE).encode(pa.array([text]))[0]) == encode_text(
            BYTE_BPE, text
        )


def test_unknown_tokenizer_config_falls_back_to_whole_text_encoding():
    config = json.loads(tokenizer(BYTE_BPE).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    custom_encoder = CachingEncoder(json.dumps(config))
    text = "One.\nTwo, three"
    assert (
        custom_encoder.encode(pa.array([text]))[0].tolist()
        == custom_encoder.tokenizer.encode(text).ids
    )


def test_token_files_store_every_document_in_order(spark, tmp_path):
    options = {"end_id": 2, "sequence_length": 8, "block_bytes": 8000}
    manifest = write_token_files(
        documents(spark, ROWS), str(tmp_path), get_tokenizer_path(WORD_BPE), **options
    )
    (tmp_path / "block-000000-lost-attempt.arrow").write_bytes(
        b"made-up remains of a failed task"
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    stored_docs = [(row.doc_id, unpack_token_ids(row.token_ids)) for row in actual]
    assert Counter(stored_docs) == Counter(
        (doc_id, encode_text(WORD_BPE, text, 2)) for doc_id, text in ROWS
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(ids) for _, ids in stored_docs),
    ][:-1]
    non_null_doc_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [doc_id for doc_id, _ in stored_docs] == [None, None, *non_null_doc_ids]

    all_tokens = [token for _, ids in stored_docs for token in ids]
    entries = manifest.collect()
    assert len(entries) > 1
    for entry in entries:
        file_tokens = all_tokens[entry.first_token :][: entry.n_tokens]
        with TokenFile(str(tmp_path / entry.file)) as file:
            assert len(file) == entry.n_sequences
            for index in (len(file) - 1, 0, len(file) // 2):
                allocated_before = pa.total_allocated_bytes()
                ids, mask = file[index]
                assert (
                    pa.total_allocated_bytes() <= allocated_before
                    and not ids.flags.owndata
                )
                assert len(ids) == len(mask) == 8
                assert ids[mask.to_pylist()].tolist() == file_tokens[8 * index :][:8]
        stream_reader = pa.ipc.open_stream((tmp_path / entry.file).read_bytes()[8:])
        assert len(stream_reader.read_all()) == entry.n_sequences


def test_empty_input_produces_no_tokens(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer_path = get_tokenizer_path(BYTE_BPE)
    assert write_token_files(
        empty_df, str(tmp_path), tokenizer_path, end_id=2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert pack_documents(empty_df, tokenizer_path, end_id=1).isEmpty()


def test_sample_token_index_matches_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = encode_text(WORD_BPE, text, 2)
        expected.append((doc_id, start, len(ids), compute_crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.token_file_index(spark, sample_dir)) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 25])),
        min_size=1,
        max_size=9,
    )
)
def test_optimal_splits_have_minimum_cost(steps):
    penalties = dict(
        zip(accumulate(gap for gap, _ in steps), (penalty for _, penalty in steps))
    )
    *candidates, end = penalties

    def compute_cost(splits):
        paddings = [10 - (stop - start) for start, stop in pairwise(splits)]
        return (
            sum(paddings) + sum(map(penalties.get, splits[1:]))
            if min(paddings) >= 0
            else 10**6
        )

    all_splits = [
        [0, *subset, end]
        for size in range(len(steps))
        for subset in combinations(candidates, size)
    ]
    actual = find_optimal_splits(list(penalties), list(penalties.values()), 10)
    assert compute_cost(actual) == min(map(compute_cost, all_splits))


def test_packing_preserves_tokens_and_order_regardless_of_partitioning(spark):
    def pack(df):
        options = {
            "packing": PackingConfig(100, pad_id=7, mid_sentence_step=16),
            "block_bytes": 8000,
        }
        return sorted(
            pack_documents(
                df, get_tokenizer_path(BYTE_BPE), end_id=1, **options
            ).collect()
        )

    sequences, rebuilt_docs = pack(documents(spark, ROWS)), []
    assert sequences == pack(documents(spark, ROWS[::-1]).repartition(3))
    for sequence in sequences:
        ids, n_tokens = unpack_token_ids(sequence.token_ids), sequence.n_tokens
        assert ids[n_tokens:] == (
            () if n_tokens.bit_count() == 1 else (7,) * (100 - n_tokens)
        )
        offsets = [0, *accumulate(piece.length for piece in sequence.pieces)]
        assert [*(piece.offset for piece in sequence.pieces), n_tokens] == offsets
        for piece in sequence.pieces:
            rebuilt_docs += [(piece.doc_id, piece.doc_tokens, [])] * (piece.start == 0)
            assert (piece.doc_id, piece.start) == (
                rebuilt_docs[-1][0],
                len(rebuilt_docs[-1][2]),
            )
            rebuilt_docs[-1][2].extend(ids[piece.offset :][: piece.length])
    encoded_docs = [(doc_id, encode_text(BYTE_BPE, text, 1)) for doc_id, text in ROWS]
    expected = Counter((doc_id, len(ids), ids) for doc_id, ids in encoded_docs)
    assert (
        Counter(
            (doc_id, n_tokens, tuple(ids)) for doc_id, n_tokens, ids in rebuilt_docs
        )
        == expected
    )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_long_document_is_split_at_sentence_boundaries(spark, name):
    df = documents(spark, [(1, " ".join(["The cat sat on the red mat."] * 40))])
    config = PackingConfig(window=30, mid_sentence_step=4)
    sequences = pack_documents(
        df, get_tokenizer_path(name), end_id=70_000, packing=config
    ).collect()
    last_ids = {unpack_token_ids(row.token_ids)[row.n_tokens - 1] for row in sequences}
    assert last_ids == {encode_text(name, "mat.")[-1], 70_000}


def test_batches_end_at_document_boundaries(monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_TOKENS", 5)
    batches = packing._batch_documents(enumerate(map(np.zeros, [2, 2, 9, 5, 1])))
    assert [[doc_id for doc_id, _ in batch] for batch in batches] == [
        [0, 1, 2],
        [3],
        [4],
    ]


def test_sample_documents_are_packed_with_little_padding(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    tokens_by_doc = {doc_id: encode_text(BYTE_BPE, text, 1) for doc_id, text in rows}
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.ids_crc32 == compute_crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        sequence_lengths.total()
        == sum(map(len, tokens_by_doc.values()))
        > 0.97 * 2048 * len(sequence_lengths)
    )
