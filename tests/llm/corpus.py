"""Synthetic documents and helpers for the text operator tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import make_df

# Names that collide with the operators' internal columns, plus two that need quoting.
CLASHING_NAMES = (
    "digest",
    "row",
    "block",
    "at",
    "line",
    "lost",
    "position",
    "count",
    "fingerprint",
    "is_first",
    "kept",
    "n_words",
    "item",
    "hash",
    "gaps",
    "mentions",
    "pattern",
    "chunk",
    "a.b",
    "a b",
)
PYTHON_OPERATORS = ("Python", "Pandas", "Arrow")


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vo an er is ou".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, duplicate and extreme IDs with null, empty, duplicate, Unicode and long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "İstanbul ΣΟΦΟΣ é 漢字。😀 a b c \x00 é\x1cf <|endoftext|>"),
        (905, prose(905, 30_000)),
        (906, "x" * 20_000),
        (907, prose(907, 60)),
        (907, prose(907, 60)),
        (908, prose(908, 50)),
        (908, prose(909, 50)),
        (None, prose(910, 40)),
        (None, None),
        (-(2**63), prose(911, 30)),
        (2**63 - 1, prose(912, 30)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ``(id, text[, lang[, source]])`` rows, adding ``CLASHING_NAMES``."""
    padded = [(*row, None, None)[:4] for row in rows]
    df = make_df(
        spark, "doc_id bigint, text string, lang string, source string", padded
    )
    extra_cols = [lit(f"own {name}").alias(name) for name in CLASHING_NAMES]
    return df.coalesce(2).select(
        "*", length("text").cast("bigint").alias("n_chars"), *extra_cols
    )


def assert_preserves_columns(result: DataFrame, source: DataFrame) -> None:
    """Assert that source columns come first and ``CLASHING_NAMES`` columns keep their values."""
    assert result.dtypes[: len(source.columns)] == source.dtypes
    row = result.first()
    assert all(row[name] == f"own {name}" for name in CLASHING_NAMES)


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table without using Spark."""
    column_values = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return list(zip(*(column_values[name] for name in columns), strict=True))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
