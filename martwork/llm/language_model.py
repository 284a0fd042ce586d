"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

All training n-grams are counted, without pruning. The key space is partitioned into shards. The
shard count grows with the corpus and each filter is sized for its contents, so per-task memory and
the false positive rate are independent of corpus size. Each shard also stores exact word counts
for a unigram baseline.

A model within the size limit is broadcast, so scoring needs no shuffle. For a larger model, each
chunk of texts shuffles its distinct keys to the shards. Both strategies produce the same scores.

Within a shard, multi-word n-gram keys are truncated to 32 bits, which halves their shuffle size.
At a million keys per shard, about 1 in 4,000 collides, far below the filter's false positive rate.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64, zeroifnull

from martwork.llm.bloom import build_filter, expected_count, probe_levels
from martwork.llm.ngrams import Ngrams, split_by_shard
from martwork.llm.rows import DOCUMENT_KEY, select_keyed_texts
from martwork.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    split_batches,
    map_batches,
    ship_library,
)
from martwork.sources.files import materialize

SHARD_BYTES = 8 << 20
MAX_BROADCAST_BYTES = 256 << 20

_BROADCAST_PART_BYTES = 16 << 20
# Sorting and probing use roughly 40 times as much memory as the text being processed.
_WORKING_BYTES = 1 << 20
_TOKENS_PER_AGGREGATION = 750_000
_COUNTS_SCHEMA = "shard bigint, length bigint, keys binary, counts binary"
_SHARDS_SCHEMA = (
    "shard bigint, filter binary, words binary, word_counts binary, n_tokens bigint"
)
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_UNIGRAM_RESULT_DTYPE = np.dtype([("level", np.uint8), ("count", np.int64)])
_NGRAM_RESULT_DTYPE = np.dtype([("level", np.uint8)])

LookupFn = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting n-gram counts to probabilities.

    The unigram probability is ``(count + added) / (n_tokens + added * (n_words + 1))``. Each longer
    context seen in training is interpolated with weight ``context_weight`` (Jelinek-Mercer).
    """

    order: int
    n_tokens: int
    n_words: int
    added: float
    context_weight: float

    def score(self, chunk: pa.RecordBatch, lookup_fn: LookupFn) -> pa.RecordBatch:
        """Score a chunk of texts, looking up its sorted distinct keys once per n-gram length."""
        ngrams = Ngrams.of(chunk["text"], self.order)
        results = []
        for length, all_keys in enumerate(ngrams.keys, start=1):
            keys, inverse = np.unique(all_keys, return_inverse=True)
            results.append(lookup_fn(length, keys)[inverse])
        exact_counts = results[0]["count"]
        probabilities = self._interpolated(
            [result["level"] for result in results], ngrams.exists
        )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": ngrams.per_text(np.ones_like(exact_counts)),
                "n_known": ngrams.per_text(np.sign(exact_counts)),
                "base_score": ngrams.per_text(
                    np.log10(self._word_probability(exact_counts))
                ),
                "score": ngrams.per_text(np.log10(probabilities)),
            }
        )

    def _word_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + self.added) / (self.n_tokens + self.added * (self.n_words + 1))

    def _interpolated(
        self, levels: list[np.ndarray], valid_mask: np.ndarray
    ) -> np.ndarray:
        capped = levels[0]
        probabilities = self._word_probability(
            np.minimum(expected_count(capped), self.n_tokens)
        )
        for probed, is_valid in zip(levels[1:], valid_mask[1:], strict=True):
            context = np.roll(capped, 1) * is_valid
            # An n-gram cannot outnumber its prefix or suffix; capping removes many false positives.
            capped = np.minimum(probed, np.minimum(capped, context))
            ngram_prob = expected_count(capped) / np.maximum(expected_count(context), 1)
            probabilities += (
                self.context_weight * (context > 0) * (ngram_prob - probabilities)
            )
        return probabilities


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: one materialized row per shard, plus its size and smoothing parameters."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    smoothing: Smoothing


def train_language_model(
    documents: DataFrame,
    *,
    order: int = 2,
    added: float = 0.1,
    context_weight: float = 0.3,
    shard_bytes: int = SHARD_BYTES,
) -> LanguageModel:
    """Count the n-grams of up to ``order`` tokens, with one shard per ``shard_bytes`` of text.

    A null or empty text is treated as a single end token. All rows are counted regardless of id,
    including duplicates. Other columns are ignored. Empty input produces a model with an empty
    vocabulary. Words are identified by 64-bit hashes.
    """
    texts = select_keyed_texts(documents).select("text")
    n_shards = _estimate_partition_count(texts, shard_bytes)

    def count_ngrams(batches: Batches) -> Batches:
        for keys_by_length in _buffer_ngram_keys(batches, order):
            for length, key_arrays in enumerate(keys_by_length, start=1):
                keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
                rows = [
                    (
                        shard,
                        length,
                        shard_keys.tobytes(),
                        counts[span].astype(np.uint32).tobytes(),
                    )
                    for shard, span, shard_keys in _route_keys_to_shards(
                        keys, length, n_shards
                    )
                ]
                yield from _to_arrow_table(rows, _COUNTS_SCHEMA).to_batches()

    counts_df = map_batches(texts, count_ngrams, _COUNTS_SCHEMA)
    shards = materialize(
        counts_df.groupBy("shard").applyInArrow(_build_shard, _SHARDS_SCHEMA)
    )
    sizes = [col("n_tokens"), octet_length("words"), octet_length("filter")]
    n_tokens, word_bytes, filter_bytes = shards.agg(
        *map(zeroifnull, map(F.sum, sizes))
    ).first()
    smoothing = Smoothing(order, n_tokens, word_bytes // 8, added, context_weight)
    return LanguageModel(shards, n_shards, filter_bytes + 2 * word_bytes, smoothing)


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the unigram
    baseline from exact word counts, and ``n_known`` is the number of tokens seen in training.

    A null or empty text is treated as a single end token. Rows are scored independently, regardless
    of id. Other columns are ignored. Empty input produces empty output.
    """
    texts = select_keyed_texts(documents)
    if model.n_bytes <= max_broadcast_bytes:
        return _score_with_broadcast(texts.select("doc_id", "text"), model)
    return _score_with_shard_lookups(texts, model)


def _score_with_broadcast(texts: DataFrame, model: LanguageModel) -> DataFrame:
    smoothing = model.smoothing
    n_shards = model.n_shards
    broadcasts = _broadcast_in_parts(model.shards)

    def lookup_keys(length: int, keys: np.ndarray) -> np.ndarray:
        results = []
        for shard, _, shard_keys in _route_keys_to_shards(keys, length, n_shards):
            shard_data = broadcasts[shard].value[shard] if shard in broadcasts else None
            results.append(_lookup_in_shard(shard_data, length, shard_keys))
        return np.concatenate(results)

    def score_chunks(batches: Batches) -> Batches:
        for chunk in split_batches(batches, max_bytes=_WORKING_BYTES):
            yield smoothing.score(chunk, lookup_keys)

    return map_batches(texts, score_chunks, _SCORES_SCHEMA)


def _broadcast_in_parts(shards: DataFrame) -> dict[int, Broadcast]:
    """Return each shard's broadcast, holding only one part in this process's memory at a time."""
    rows, broadcasts = shards.toLocalIterator(), {}
    for first_row in rows:
        part, n_bytes = {}, 0
        for row in chain([first_row], rows):
            part[row.shard] = row.asDict()
            n_bytes += len(row.filter) + len(row.words) + len(row.word_counts)
            if n_bytes >= _BROADCAST_PART_BYTES:
                break
        broadcasts |= dict.fromkeys(
            part, shards.sparkSession.sparkContext.broadcast(part)
        )
    return broadcasts


def _score_with_shard_lookups(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score via shard lookups, deduplicating keys per chunk to limit skew from frequent words."""
    smoothing = model.smoothing
    n_shards = model.n_shards
    msg_schema = "asker bigint, shard bigint, length bigint, content binary"

    def build_requests(chunk: pa.Table) -> pa.Table:
        chunk_id, rows = chunk["chunk"][0].as_py(), []
        ngrams = Ngrams.of(chunk["text"].combine_chunks(), smoothing.order)
        for length, all_keys in enumerate(ngrams.keys, start=1):
            keys, _ = np.unique(all_keys, return_counts=True)
            routes = _route_keys_to_shards(keys, length, n_shards)
            rows += [
                (chunk_id, shard, length, shard_keys.tobytes())
                for shard, _, shard_keys in routes
            ]
        return _to_arrow_table(rows, msg_schema)

    def serve_requests(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        shard_data = next(iter(shard_table.to_pylist()), None)
        responses = []
        for length in requests["length"].unique().to_pylist():
            group = _filter_by_ngram_length(requests, length)
            key_arrays = [
                np.frombuffer(keys, _key_dtype(length))
                for keys in group["content"].to_pylist()
            ]
            results = _lookup_in_shard(shard_data, length, np.concatenate(key_arrays))
            parts = np.split(
                results, np.cumsum([len(keys) for keys in key_arrays])[:-1]
            )
            responses.append(
                group.set_column(
                    3, "content", pa.array([part.tobytes() for part in parts])
                )
            )
        return pa.concat_tables(responses or [_to_arrow_table([], msg_schema)])

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup_keys(length: int, keys: np.ndarray) -> np.ndarray:
            sorted_responses = _filter_by_ngram_length(responses, length).sort_by(
                "shard"
            )
            return _concat_buffers(sorted_responses["content"], _result_dtype(length))

        [batch] = chunk.combine_chunks().to_batches()
        return pa.table(smoothing.score(batch, lookup_keys))

    ship_library(texts.sparkSession)
    chunk_col = pmod(
        xxhash64(*DOCUMENT_KEY), _estimate_partition_count(texts, CHUNK_BYTES)
    ).alias("chunk")
    chunks = texts.select(chunk_col, "doc_id", "text").groupBy("chunk")
    requests = chunks.applyInArrow(build_requests, msg_schema).groupBy("shard")
    responses = requests.cogroup(model.shards.groupBy("shard")).applyInArrow(
        serve_requests, msg_schema
    )
    return chunks.cogroup(responses.groupBy("asker")).applyInArrow(
        score_chunk, _SCORES_SCHEMA
    )


def _estimate_partition_count(texts: DataFrame, partition_bytes: int) -> int:
    [total_bytes] = texts.agg(F.sum(octet_length("text") + 1)).first()
    return math.ceil((total_bytes or 1) / partition_bytes)


def _buffer_ngram_keys(
    batches: Batches, order: int
) -> Iterator[list[list[np.ndarray]]]:
    """Buffer keys across chunks, grouped by n-gram length, for map-side aggregation."""
    buffers = [[] for _ in range(order)]
    for chunk in split_batches(batches, max_bytes=_WORKING_BYTES):
        ngrams = Ngrams.of(chunk["text"], order)
        for buffer, keys, is_valid in zip(
            buffers, ngrams.keys, ngrams.exists, strict=True
        ):
            buffer.append(keys[is_valid])
        if sum(map(len, buffers[0])) >= _TOKENS_PER_AGGREGATION:
            yield buffers
            buffers = [[] for _ in range(order)]
    if buffers[0]:
        yield buffers


def _key_dtype(length: int) -> type:
    return np.uint64 if length == 1 else np.uint32


def _result_dtype(length: int) -> np.dtype:
    return _UNIGRAM_RESULT_DTYPE if length == 1 else _NGRAM_RESULT_DTYPE


def _route_keys_to_shards(
    keys: np.ndarray, length: int, n_shards: int
) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Yield each shard id, its slice of the sorted keys, and those keys in their storage dtype."""
    storage_keys = keys.astype(_key_dtype(length), copy=False)
    return (
        (shard, span, storage_keys[span])
        for shard, span in split_by_shard(keys, n_shards)
    )


def _build_shard(counted: pa.Table) -> pa.Table:
    lengths = range(1, counted["length"].to_numpy().max() + 1)
    keys, counts = zip(*(_summed(counted, length) for length in lengths), strict=True)
    arrays = (
        build_filter(np.concatenate(keys), np.concatenate(counts)),
        keys[0],
        counts[0],
    )
    row = (
        counted["shard"][0].as_py(),
        *(array.tobytes() for array in arrays),
        counts[0].sum(),
    )
    return _to_arrow_table([row], _SHARDS_SCHEMA)


def _summed(counted: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge per-task counts for one n-gram length into sorted distinct keys and their totals."""
    group = _filter_by_ngram_length(counted, length)
    keys, inverse = np.unique(
        _concat_buffers(group["keys"], _key_dtype(length)), return_inverse=True
    )
    return keys, np.bincount(
        inverse, _concat_buffers(group["counts"], np.uint32)
    ).astype(np.int64)


def _lookup_in_shard(shard: dict | None, length: int, keys: np.ndarray) -> np.ndarray:
    """Return each key's level in the shard's Bloom filter, plus exact counts for unigrams."""
    results = np.zeros(len(keys), _result_dtype(length))
    if shard:
        bits = np.frombuffer(shard["filter"], np.uint64)
        results["level"] = probe_levels(bits, keys.astype(np.uint64, copy=False))
    if shard and shard["words"] and length == 1:
        words = np.frombuffer(shard["words"], np.uint64)
        idx = np.minimum(np.searchsorted(words, keys), len(words) - 1)
        results["count"] = np.frombuffer(shard["word_counts"], np.int64)[idx] * (
            words[idx] == keys
        )
    return results


def _filter_by_ngram_length(table: pa.Table, length: int) -> pa.Table:
    return table.filter(table["length"].to_numpy() == length)


def _concat_buffers(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Convert rows to an Arrow table. Only ``bigint`` and ``binary`` columns are supported."""
    arrow_types = {"bigint": pa.int64(), "binary": pa.binary()}
    fields = {
        name: arrow_types[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))
