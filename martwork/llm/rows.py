"""Helpers for joining per-document decisions back to the source rows.

Operators compute decisions on narrow tables and reread the text only to apply them. Rows are
identified by ``DOCUMENT_KEY``: the id plus a content hash. Rows with a null or duplicate id
therefore get the decision for their own content, and rows that match on both get the same one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)

from martwork.operators.joins import join_on

DOCUMENT_KEY = ("doc_id", "digest")
# Each key is two bigints, so this many keys make a hash table of about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def select_keyed_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``DOCUMENT_KEY``, the text (null as empty) and ``extra_cols``, which are hashed too."""
    text = coalesce("text", lit("")).alias("text")
    return documents.select(*_key_columns(extra_cols), text, *extra_cols)


def wrap_keyed_rows(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*_key_columns(extra_cols), struct("*").alias("row"))


def join_by_key(rows: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join two DataFrames on ``DOCUMENT_KEY`` using null-safe equality."""
    return join_on(rows, decisions, DOCUMENT_KEY, how, null_safe=True)


def anti_join_by_key(
    documents: DataFrame, rejected: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the rows of ``documents``, unchanged, whose ``DOCUMENT_KEY`` is not in ``rejected``.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling the text. Above that, both
    sides are shuffled. The keys are counted first, so ``rejected`` should be materialized.
    """
    keys = rejected.select(*DOCUMENT_KEY)
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    return join_by_key(
        wrap_keyed_rows(documents, *extra_cols), keys, "left_anti"
    ).select("row.*")


def unwrap_rows(rows: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing the columns given in ``updates``."""
    row = col("row")
    for name in updates:
        row = row.withField(name, col(name))
    return rows.withColumns(updates).select(row.alias("row")).select("row.*")


def _key_columns(extra_cols: tuple[str, ...]) -> list[Column]:
    null_flags = [isnull(name) for name in extra_cols]
    return [
        col("doc_id").cast("bigint"),
        xxhash64("text", *extra_cols, *null_flags).alias("digest"),
    ]
