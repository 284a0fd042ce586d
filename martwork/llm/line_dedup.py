"""Deduplicate boilerplate lines across documents, such as menus, disclaimers and licence notices.

Duplicate detection shuffles only hashes and positions. The texts are then joined once to the line
positions to remove. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from martwork.llm.expressions import ascii_lower, let
from martwork.llm.rows import (
    DOCUMENT_KEY,
    join_by_key,
    wrap_keyed_rows,
    select_keyed_texts,
    unwrap_rows,
)
from martwork.operators.joins import lookup_join
from martwork.sources.files import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_shared_lines(
    documents: DataFrame, *, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove shared lines from ``text`` and add the ``n_lines`` and ``n_dropped`` columns.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has
    at least ``min_chars`` code points and occurs in at least ``min_documents`` documents, its lines
    are kept only in the document with the largest id. Keys are compared by 128-bit hash.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id count
    as one document, as do all rows with a null id, which sorts lowest. Rows are retained even if
    all their lines are removed. Other columns pass through unless an added column has their name.
    """
    lines = materialize(_hash_lines(select_keyed_texts(documents), min_chars))
    shared_lines = (
        lines.select("line", "doc_id")
        .distinct()
        .groupBy("line")
        .agg(count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
        .filter(col("n_documents") >= min_documents)
        .select("line", "keeper")
    )
    lines_to_drop = (
        lookup_join(
            lines,
            materialize(shared_lines),
            ["line"],
            spread_by=xxhash64(*DOCUMENT_KEY),
        )
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("position").alias("lost"))
    )
    text = col("row.text")
    drop_positions = col("lost")
    n_line_breaks = octet_length(text) - octet_length(replace(text, lit("\n")))
    return unwrap_rows(
        join_by_key(wrap_keyed_rows(documents), materialize(lines_to_drop), "left"),
        text=when(drop_positions.isNull(), text).otherwise(
            _remove_lines(text, drop_positions)
        ),
        n_lines=(zeroifnull(n_line_breaks) + 1).cast("bigint"),
        n_dropped=zeroifnull(array_size(drop_positions)).cast("bigint"),
    )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    lines = texts.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(_WHITE_SPACE))
    key_hash = unhex(md5(ascii_lower(stripped)))
    return lines.filter(length(stripped) >= min_chars).withColumn("line", key_hash)


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
