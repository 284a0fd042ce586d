"""Encode text with the ``tokenizers`` library, caching the token ids of each distinct word.

Common BPE tokenizers pre-tokenize text into words and never merge across them. Text can therefore
be split at guaranteed word boundaries, and each distinct piece encoded once and cached. The token
ids are identical to those from encoding the full text. Other tokenizers receive unsplit text.
"""

import json
import os
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martwork.llm.tasks import split_batches

MEMORY_BYTES = 64 << 20

# Pre-tokenizers for which this module's split points are guaranteed word boundaries.
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# Steps that give the same result for a piece on its own as within the full text.
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_OPENS_WORD = 1
_VISIBLE = 2
_ALPHANUMERIC = 4
_PUNCTUATION = 8
_PIECES_PER_CALL = 1024

Document = tuple[int | None, np.ndarray]


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a tokenizer file (a few MB) so that it only needs to exist on the driver."""
    return spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )


class CachingEncoder:
    """Tokenizer wrapper that caches encoded pieces, up to about ``MEMORY_BYTES``."""

    def __init__(self, definition: str) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._byte_classes = _byte_classes(json.loads(definition))
        self._known_pieces = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[Document]:
        """Yield each row's ``doc_id`` and the token ids of its ``text``, followed by ``end_id``."""
        for chunk in split_batches(batches):
            token_ids, end_offsets = self.encode(chunk["text"])
            terminated_ids = np.insert(token_ids, end_offsets, end_id)
            per_document = np.split(
                terminated_ids, (end_offsets + np.arange(1, len(end_offsets) + 1))[:-1]
            )
            yield from zip(chunk["doc_id"].to_pylist(), per_document, strict=True)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's end offset. Adds no special tokens."""
        pieces, piece_ends = self._cut(texts.cast(pa.large_string()))
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        token_ids = self._known_ids.take(cache_indices).take(dict_encoded.indices)
        return token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[piece_ends]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into zero-copy pieces and return them with cumulative counts per text."""
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8
        )
        if self._byte_classes is None or text_offsets[0] == text_offsets[-1]:
            return texts, np.arange(1, len(texts) + 1)
        data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]
        piece_offsets = np.flatnonzero(
            _find_word_boundaries(data, self._byte_classes[data], text_offsets)
        )
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(piece_offsets) - 1, buffers
        )
        return pieces, np.searchsorted(piece_offsets, text_offsets[1:])

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache index, encoding any cache misses. Pieces must be distinct."""
        while self._known_pieces.nbytes + self._known_ids.nbytes > MEMORY_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._known_pieces) // 2
            self._known_pieces, self._known_ids = (
                self._known_pieces[:half],
                self._known_ids[:half],
            )
        piece_indices = pc.index_in(self._known_pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_pieces) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *self._ask_tokenizer(new_pieces)]
        )
        self._known_pieces = pa.concat_arrays([self._known_pieces, new_pieces])
        return cache_indices

    def _ask_tokenizer(self, pieces: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            texts = (
                pieces.slice(start, _PIECES_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            yield pa.array(
                [encoding.ids for encoding in encodings], self._known_ids.type
            )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return the per-process encoder for a tokenizer definition; its cache is reused across tasks."""
    return CachingEncoder(definition)


def _find_word_boundaries(
    data: np.ndarray, classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of guaranteed word boundaries over all byte offsets, including the end."""
    can_start_word = classes & _OPENS_WORD != 0
    is_boundary = np.zeros(len(data) + 1, bool)
    # A space belongs to the following word, unless that word is in the next text.
    is_boundary[:-2] = (data[:-1] == ord(" ")) & can_start_word[1:]
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= (classes[:-1] & _ALPHANUMERIC != 0) & (
        classes[1:] & _PUNCTUATION != 0
    )
    # A newline ends the preceding word, and is its own piece if a word follows immediately.
    is_line_end = (classes[:-1] & _VISIBLE != 0) & (data[1:] == ord("\n"))
    is_boundary[1:-1] |= is_line_end
    is_boundary[2:-1] |= is_line_end[:-1] & can_start_word[2:]
    is_boundary[text_offsets] = True
    return is_boundary


def _byte_classes(config: dict) -> np.ndarray | None:
    """Return word boundary flags per byte value, or None if this tokenizer needs unsplit text."""
    if not _splits_into_words(config):
        return None
    added_tokens = [token["content"].encode() for token in config["added_tokens"]]
    ambiguous_lead_bytes = {
        *_UNICODE_SPACE_LEAD_BYTES,
        *(token[0] for token in added_tokens),
    }
    classes = np.zeros(256, np.uint8)
    classes[
        [byte for byte in range(0x21, 0x100) if byte not in ambiguous_lead_bytes]
    ] |= _OPENS_WORD
    classes[0x21:0x7F] |= _VISIBLE
    classes[list((string.ascii_letters + string.digits).encode())] |= _ALPHANUMERIC
    classes[
        list(string.punctuation.encode().translate(None, b"".join(added_tokens)))
    ] |= _PUNCTUATION
    return classes


def _splits_into_words(config: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    def is_plain_token(token: dict) -> bool:
        options = ("lstrip", "rstrip", "single_word", "normalized")
        return not any(map(token.get, options)) and not any(
            map(str.isspace, token["content"])
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        matches_any(splitter, _WORD_PRE_TOKENIZERS)
        and all(
            matches_any(step, _WORD_LOCAL_STEPS)
            for step in get_steps("normalizer", "normalizers") + remaining_steps
        )
        and all(map(is_plain_token, config["added_tokens"]))
        and not config["model"].get("dropout")
    )
