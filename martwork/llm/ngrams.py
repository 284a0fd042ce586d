"""Hash the n-grams in a chunk of texts to 64-bit keys and range-partition the keys into shards."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from martwork.llm.bloom import mixed

# Words are never empty, so the hash of the empty string is a safe end-of-text sentinel.
END_TOKEN_HASH = np.uint64(xxh3_64_intdigest(b""))


@dataclass(frozen=True)
class Ngrams:
    """Hashed n-grams ending at each token in a batch of texts.

    Texts are split on ASCII whitespace, with A-Z lowercased, and terminated by ``END_TOKEN_HASH``.
    The end token also serves as the context for a text's first word.

    Attributes:
        keys: N-gram hashes, with one row per n-gram length (from 1) and one column per token.
        exists: Mask that is false where an n-gram would extend before the start of its text.
        starts: Index of the first token of each text.
    """

    keys: np.ndarray
    exists: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Ngrams":
        """Extract n-grams of up to ``order`` tokens. Requires at least one text and no nulls."""
        tokens, lengths = _hash_tokens(texts)
        keys = [tokens]
        for _ in range(1, order):
            keys.append(mixed(mixed(np.roll(keys[-1], 1)) + tokens))
        starts = np.cumsum(lengths) - lengths
        positions = np.arange(len(tokens)) - np.repeat(starts, lengths)
        return cls(np.stack(keys), positions + 1 >= np.arange(order)[:, None], starts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each text."""
        return np.add.reduceat(values, self.starts)


def split_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> Iterator[tuple[int, slice]]:
    """Yield the id and key slice of each non-empty shard. Shards cover equal-width key ranges."""
    shard_ids = (sorted_keys >> 32) * np.uint64(n_shards) >> 32
    bounds = (
        [0, *np.flatnonzero(np.diff(shard_ids)) + 1, len(shard_ids)]
        if len(shard_ids)
        else []
    )
    for start, end in pairwise(bounds):
        yield int(shard_ids[start]), slice(start, end)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the token count of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    is_word = hashes != END_TOKEN_HASH
    n_words = np.bincount(
        split.value_parent_indices().to_numpy()[is_word], minlength=len(texts)
    )
    return np.insert(hashes[is_word], np.cumsum(n_words), END_TOKEN_HASH), n_words + 1
