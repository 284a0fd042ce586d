"""A log-frequency Bloom filter (Talbot and Osborne, 2007) over 64-bit keys.

A count is quantised to a level, ``floor(log2(count)) + 1``, and the key is inserted once for each
level up to that. A lookup probes successive levels until one misses. Levels are never
underestimated, and each additional level of overestimation is about a hundred times less likely.

All bits of an entry lie in one 64-bit word, so a probe costs one memory access.
"""

import numpy as np

BITS_PER_ENTRY = 12
MAX_LEVEL = 63

_NUM_HASHES = 5
_LEVEL_SALTS = np.arange(1, MAX_LEVEL + 1, dtype=np.uint64) * np.uint64(
    0x9E3779B97F4A7C15
)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys and counts, as an array of 64-bit words."""
    levels = count_to_level(counts)
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level, salt in enumerate(_LEVEL_SALTS[: levels.max(initial=0)], start=1):
        np.bitwise_or.at(words, *_entries(keys, salt, len(words)))
        has_next_level = levels > level
        keys = keys[has_next_level]
        levels = levels[has_next_level]
    return words


def probe_levels(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's level in the filter, or 0 if the key is not found."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level, salt in enumerate(_LEVEL_SALTS, start=1):
        word_indices, masks = _entries(keys[active_indices], salt, len(words))
        active_indices = active_indices[words[word_indices] & masks == masks]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def count_to_level(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to levels: 0 for 0, 1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts)[1]


def expected_count(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    midpoints = np.concatenate([[0.0], 1.5 * 2.0 ** np.arange(MAX_LEVEL) - 0.5])
    return midpoints[levels]


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every input bit affects every bit of the hash."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _entries(
    keys: np.ndarray, salt: np.uint64, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each key at one level."""
    hashes = mixed(keys + salt)
    masks = np.zeros(len(keys), np.uint64)
    for hash_index in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> 6 * hash_index & 63)
    return ((hashes >> 32) * np.uint64(n_words) >> 32).view(np.int64), masks
