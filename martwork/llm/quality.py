"""Filter out documents whose quality signals are outliers for their language and source.

Typical values vary by group: German words are long, and code contains many symbols. Each signal
therefore has a quantile sketch per language and source, and documents outside their group's
interquartile range (IQR) fences are rejected. Unlike trimming a fixed percentage, this removes
nothing from a clean group. Small groups fall back to the merged sketches of their language, or of
the whole corpus.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from martwork.llm.rows import DOCUMENT_KEY, wrap_keyed_rows, select_keyed_texts
from martwork.llm.sketches import estimate_quantiles, build_sketch
from martwork.llm.tasks import with_fields
from martwork.operators.joins import join_on, lookup_join
from martwork.sources.files import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
GROUP_COLUMNS = ("lang", "source")
IQR_MULTIPLIER = 3.0
MIN_DOCUMENTS = 100

_UPPERCASE = bytes(range(ord("A"), ord("Z") + 1))
_NON_LETTERS = bytes(byte for byte in range(0x21, 0x7F) if not chr(byte).isalpha())
_SPACES_AND_CONTINUATIONS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
    "n_capitals",
    "n_non_letters",
    "n_echoes",
)


@dataclass(frozen=True)
class Signal:
    """A quality signal for outlier detection, defined as the ratio of two per-document counts.

    Attributes:
        min_spread: Lower bound on the IQR. Without it, a group in which the signal is mostly zero
            would reject a document for a single symbol.
        two_sided: Whether unusually low values are also rejected.
    """

    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        """Return the signal's value, or null if the denominator is zero."""
        return try_divide(self.count, self.per)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.8, two_sided=True),
    "symbols": Signal("n_symbols", "n_words", 0.04),
    "capitals": Signal("n_capitals", "word_chars", 0.06),
    "non_letters": Signal("n_non_letters", "word_chars", 0.1),
    "repeated_lines": Signal("dup_line_chars", "word_chars", 0.08),
    "stutter": Signal("n_echoes", "n_words", 0.1),
}


def evaluate_quality(
    documents: DataFrame,
    *,
    by: Sequence[str] = GROUP_COLUMNS,
    signals: Mapping[str, Signal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return each row's key, group, feature counts, ``base_failed``, ``outliers`` and ``kept``.

    A document fails the base checks, and is excluded from the sketches, if it has fewer than
    ``MIN_WORDS`` words or more than ``MAX_REPEATED_PERCENT`` of them in repeated windows. It is
    also rejected if a signal is more than ``iqr_multiplier`` times the IQR beyond the quartiles of
    the most specific group with at least ``min_documents`` documents. Groups are rolled up by
    dropping the ``by`` columns from right to left.

    A null or empty text has no words and fails. A null language or source forms its own group.
    Rows are counted and evaluated individually, regardless of id, and bounds are inclusive. Other
    columns are ignored. Empty input produces empty output.
    """
    features = materialize(count_features(documents, by))
    bounds = compute_outlier_bounds(
        sketch_signals(features, by, signals),
        by,
        signals,
        iqr_multiplier,
        min_documents,
    )
    return _with_quality_flags(features, bounds, by, signals)


def drop_low_quality_documents(
    documents: DataFrame,
    *,
    by: Sequence[str] = GROUP_COLUMNS,
    signals: Mapping[str, Signal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged.

    Features are computed twice: once to fit the outlier bounds, and again map-side to apply them.
    The join then moves only one row of bounds per group, rather than one result per document.
    """
    sketches = sketch_signals(count_features(documents, by), by, signals)
    bounds = compute_outlier_bounds(
        sketches, by, signals, iqr_multiplier, min_documents
    )
    rows = wrap_keyed_rows(documents).withColumns(
        {name: col("row")[name] for name in by}
    )
    flagged = _with_quality_flags(
        _with_counts(rows, col("row.text")), bounds, by, signals
    )
    return flagged.filter("kept").select("row.*")


def count_features(
    documents: DataFrame, by: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Return each row's key, group, the counts used to compute signals, and ``base_failed``."""
    return _with_counts(select_keyed_texts(documents, *by), col("text")).drop("text")


def sketch_signals(
    features: DataFrame, by: Sequence[str], signals: Mapping[str, Signal]
) -> DataFrame:
    """Materialize a quantile sketch per group and ``signal``, excluding ``base_failed`` rows."""
    ratios = [signal.ratio().alias(name) for name, signal in signals.items()]
    values = features.filter("NOT base_failed").unpivot(
        list(by), ratios, "signal", "value"
    )
    return materialize(build_sketch(values, [*by, "signal"], "value"))


def compute_outlier_bounds(
    sketches: DataFrame,
    by: Sequence[str],
    signals: Mapping[str, Signal],
    iqr_multiplier: float,
    min_documents: int,
) -> DataFrame:
    """Return ``fences`` per sketched group, mapping signals to ``low`` and ``high`` bounds."""

    def join_rollup_level(groups: DataFrame, depth: int) -> DataFrame:
        join_keys = [*by[:depth], "signal"]
        estimates = estimate_quantiles(
            sketches, join_keys, {"lower": 0.25, "upper": 0.75}
        )
        eligible = estimates.filter(col("n_values") >= (min_documents if depth else 0))
        level = eligible.select(
            *join_keys, struct("lower", "upper").alias(f"level_{depth}")
        )
        return join_on(groups, level, join_keys, "left", null_safe=True)

    depths = range(len(by), -1, -1)
    levels = reduce(
        join_rollup_level, depths, sketches.select(*by, "signal").distinct()
    )
    quartiles = coalesce(*(f"level_{depth}" for depth in depths))
    signal_bounds = []
    for name, signal in signals.items():
        margin = iqr_multiplier * greatest(
            quartiles.upper - quartiles.lower, lit(signal.min_spread)
        )
        low = quartiles.lower - margin if signal.two_sided else lit(0.0)
        bounds = struct(low.alias("low"), (quartiles.upper + margin).alias("high"))
        signal_bounds.append(when(col("signal") == name, bounds))
    entries = collect_list(struct("signal", coalesce(*signal_bounds)))
    return levels.groupBy(*by).agg(map_from_entries(entries).alias("fences"))


def _with_quality_flags(
    features: DataFrame,
    bounds: DataFrame,
    by: Sequence[str],
    signals: Mapping[str, Signal],
) -> DataFrame:
    bounds_df = materialize(bounds)
    bounds_col = col("fences")
    joined = lookup_join(
        features,
        bounds_df,
        by,
        "left",
        spread_by=xxhash64(*DOCUMENT_KEY),
        null_safe=True,
    )
    outliers = [
        when(~signal.ratio().between(bounds_col[name].low, bounds_col[name].high), name)
        for name, signal in signals.items()
    ]
    return (
        joined.withColumn("outliers", array_compact(array(*outliers)))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop("fences")
    )


def _with_counts(df: DataFrame, text: Column) -> DataFrame:
    features = with_fields(
        df,
        _compute_batch_counts,
        text,
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return features.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def _compute_batch_counts(texts: pa.Array) -> pa.Array:
    counts = [
        _compute_text_counts(text.as_py() or b"")
        for text in texts.cast(pa.large_binary())
    ]
    columns = np.array(counts, np.int64).reshape(-1, len(_COUNT_COLUMNS)).T
    return pa.StructArray.from_arrays(list(columns), _COUNT_COLUMNS)


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the ``_COUNT_COLUMNS`` values of a UTF-8 text, splitting words on ASCII whitespace.

    ``n_echoes`` counts words equal to the preceding word. Runs shorter than ``REPEAT_WINDOW``
    produce no repeated window, so these consecutive duplicates are counted separately.
    """
    words = text.split()
    line_counts = Counter(line for line in text.split(b"\n") if line.strip())
    duplicate_counts = {
        line: count - 1 for line, count in line_counts.items() if count > 1
    }
    return (
        len(words),
        _count_word_chars(text),
        _count_occurrences(text, SYMBOLS),
        sum(duplicate_counts.values()),
        _count_words_in_repeats(words),
        sum(
            _count_word_chars(line) * count for line, count in duplicate_counts.items()
        ),
        _count_occurrences(text, _UPPERCASE),
        _count_occurrences(text, _NON_LETTERS),
        sum(map(eq, words, words[1:])),
    )


def _count_word_chars(text: bytes) -> int:
    return len(text.translate(None, _SPACES_AND_CONTINUATIONS))


def _count_occurrences(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _count_words_in_repeats(words: list[bytes]) -> int:
    """Count the words covered by any ``REPEAT_WINDOW``-word window that occurs more than once."""
    windows = list(
        zip(*(words[shift:] for shift in range(REPEAT_WINDOW)), strict=False)
    )
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    starts = [start for start, window in enumerate(windows) if counts[window] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())
