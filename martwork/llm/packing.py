"""Pack documents into training sequences, preserving order and minimising split cost.

Documents are concatenated into a token stream. Splitting is free at a document boundary, incurs a
penalty at a sentence boundary, and a larger one inside a long sentence. Dynamic programming selects
the splits that minimise padding plus penalties. A monotonic queue makes this linear in the number
of candidate splits.

The stream is processed in batches of whole documents, each solved optimally. A batch ends at the
block boundary or on reaching ``STRETCH_TOKENS``, which bounds per-task memory and costs at most one
partially filled sequence per batch.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, substring

from martwork.llm.blocks import BLOCK_BYTES, partition_into_sorted_blocks
from martwork.llm.tasks import Batches, map_batches
from martwork.llm.tokenizing import (
    Document,
    CachingEncoder,
    encoder_for,
    broadcast_tokenizer,
)

STRETCH_TOKENS = 1 << 21

_SEQUENCES_PER_BLOCK = 1 << 32
_SENTENCE_END = re.compile(r"[.!?…][\"'”’»)\]]*$")
_SENTENCE_TERMINATORS = tuple("\n。！？")
_SCHEMA = """
    sequence_id bigint, n_tokens bigint, token_ids binary, pieces array<struct<
        doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, padding and split penalties. Penalties are measured in padding tokens.

    Attributes:
        window: Maximum sequence length in tokens. Shorter sequences are padded to this length with
            ``pad_id``, unless their length is a power of two.
        sentence_penalty: Cost of splitting a document at a sentence or line boundary.
        mid_sentence_penalty: Cost of splitting inside a sentence.
        mid_sentence_step: Number of tokens between candidate splits within a sentence.
    """

    window: int = 2048
    pad_id: int = 0
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 128
    mid_sentence_step: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.mid_sentence_step <= self.window:
            raise ValueError("mid_sentence_step must lie between 1 and the window")
        if min(self.sentence_penalty, self.mid_sentence_penalty) < 0:
            raise ValueError("Penalties cannot be negative")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces`` for each packed sequence.

    ``token_ids`` holds the padded sequence as little-endian uint32 bytes. ``pieces`` maps document
    spans to offsets in the sequence. Sequence ids increase with ``doc_id`` but are not consecutive.

    ``end_id`` is appended to every text, so a null or empty text is a single token. A long text
    spans several sequences. Null ids sort first, rows with the same id are ordered by text hash,
    and duplicate rows are preserved. Other columns are ignored. Empty input produces no sequences.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def pack_block(batches: Batches) -> Batches:
        first_batch = next(filter(len, batches), None)
        if first_batch is None:
            return
        encoder = encoder_for(tokenizer_broadcast.value)
        next_id = first_batch["block"][0].as_py() * _SEQUENCES_PER_BLOCK
        for doc_batch in _batch_documents(
            encoder.documents(chain([first_batch], batches), end_id)
        ):
            sequences = _pack_batch(doc_batch, encoder, packing, next_id)
            next_id += len(sequences)
            yield sequences

    return map_batches(
        partition_into_sorted_blocks(documents, block_bytes), pack_block, _SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its position, ``token_ids`` and their CRC."""
    piece_token_ids = substring("token_ids", col("offset") * 4 + 1, col("length") * 4)
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    return pieces.withColumn("token_ids", piece_token_ids).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost splits from 0 to the last of the ascending ``positions``.

    The cost is padding plus penalties. Padding up to a position is the total window size minus the
    preceding tokens. That token count is the same for every path, so each split costs one window
    plus its penalty. The cheapest predecessor within the window is the front of a monotonic queue.
    """
    candidates = deque([(0, 0)])
    predecessors = {}
    for position, penalty in zip(positions, penalties, strict=True):
        while candidates[0][1] < position - window:
            candidates.popleft()
        cost, predecessors[position] = candidates[0]
        cost += window + penalty
        while candidates[-1][0] >= cost:
            candidates.pop()
        candidates.append((cost, position))
    splits = [positions[-1]]
    while splits[-1]:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


def _batch_documents(documents: Iterable[Document]) -> Iterator[list[Document]]:
    doc_batch, n_tokens = [], 0
    for document in documents:
        doc_batch.append(document)
        n_tokens += len(document[1])
        if n_tokens >= STRETCH_TOKENS:
            yield doc_batch
            doc_batch, n_tokens = [], 0
    if doc_batch:
        yield doc_batch


def _pack_batch(
    doc_batch: list[Document],
    encoder: CachingEncoder,
    packing: PackingConfig,
    first_id: int,
) -> pa.RecordBatch:
    doc_ids, doc_token_ids = zip(*doc_batch, strict=True)
    ids = np.concatenate(doc_token_ids).astype("<u4", copy=False)
    doc_bounds = np.cumsum([0, *map(len, doc_token_ids)])
    positions, penalties = _find_candidate_splits(
        doc_bounds, _find_sentence_ends(ids, encoder), packing
    )
    splits = np.array(
        find_optimal_splits(positions.tolist(), penalties.tolist(), packing.window)
    )
    sequences = [
        _pad_sequence(ids[start:end], packing) for start, end in pairwise(splits)
    ]
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "n_tokens": np.diff(splits),
            "token_ids": pa.array(sequences, pa.binary()),
            "pieces": _build_pieces(pa.array(doc_ids, pa.int64()), doc_bounds, splits),
        }
    )


def _find_candidate_splits(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, packing: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions, excluding 0, and their penalties."""
    bounds = np.union1d(doc_bounds, sentence_ends)
    n_steps = (np.diff(bounds) - 1) // packing.mid_sentence_step
    step_numbers = (
        np.arange(n_steps.sum()) - np.repeat(np.cumsum(n_steps) - n_steps, n_steps) + 1
    )
    mid_sentence_splits = (
        np.repeat(bounds[:-1], n_steps) + step_numbers * packing.mid_sentence_step
    )
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[mid_sentence_splits] = packing.mid_sentence_penalty
    penalties[sentence_ends] = packing.sentence_penalty
    penalties[doc_bounds[1:]] = 0
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def _find_sentence_ends(ids: np.ndarray, encoder: CachingEncoder) -> np.ndarray:
    """Return positions after a line break or between sentence-ending punctuation and whitespace."""
    is_end, is_end_before_space, has_leading_space = _classify_boundary_tokens(encoder)
    # The last entry of each lookup table represents an out-of-vocabulary end id.
    clipped_ids = np.minimum(ids, len(is_end) - 1)
    left, right = clipped_ids[:-1], clipped_ids[1:]
    return (
        np.flatnonzero(
            is_end[left] | is_end_before_space[left] & has_leading_space[right]
        )
        + 1
    )


@lru_cache(maxsize=1)
def _classify_boundary_tokens(
    encoder: CachingEncoder,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokenizer = encoder.tokenizer
    texts = tokenizer.decode_batch(
        [[token] for token in range(tokenizer.get_vocab_size() + 1)]
    )
    if word_suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        texts = [text.replace(word_suffix, " ") for text in texts]
    has_end_punct = np.array(
        [bool(_SENTENCE_END.search(text.rstrip())) for text in texts]
    )
    has_trailing_space = np.array([text[-1:].isspace() for text in texts])
    is_terminator = np.array([text.endswith(_SENTENCE_TERMINATORS) for text in texts])
    return (
        is_terminator | has_end_punct & has_trailing_space,
        has_end_punct,
        np.array([text[:1].isspace() for text in texts]),
    )


def _pad_sequence(ids: np.ndarray, packing: PackingConfig) -> bytes:
    padding = 0 if len(ids).bit_count() == 1 else packing.window - len(ids)
    return ids.tobytes() + packing.pad_id.to_bytes(4, "little") * padding


def _build_pieces(
    doc_ids: pa.Array, doc_bounds: np.ndarray, splits: np.ndarray
) -> pa.ListArray:
    """Return the document spans contained in each sequence."""
    bounds = np.union1d(doc_bounds, splits)
    starts = bounds[:-1]
    doc_idx = np.searchsorted(doc_bounds, starts, side="right") - 1
    sequence_idx = np.searchsorted(splits, starts, side="right") - 1
    fields = {
        "doc_id": doc_ids.take(doc_idx),
        "start": starts - doc_bounds[doc_idx],
        "length": np.diff(bounds),
        "doc_tokens": np.diff(doc_bounds)[doc_idx],
        "offset": starts - splits[sequence_idx],
    }
    list_offsets = pa.array(np.searchsorted(bounds, splits), pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(fields).to_struct_array()
    )
