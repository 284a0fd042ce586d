"""Detect benchmark contamination in training documents using only native Spark expressions.

A short item in a long document has a Jaccard similarity near zero, so comparing two MinHash
signatures would miss it. Containment MinHash instead probes the item's bottom-k signature against
the hashes of all the document's shingles.

Items are bucketed by size at powers of two, and each bucket has its own signature length: the
number of shingles of its largest item that can be missing while still meeting the containment
threshold, plus ``GUARANTEED_HITS``. A document that contains an item therefore matches at least
that many signature hashes, so there are no false negatives. Candidates are then verified against
the exact shingle text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from martwork.llm.expressions import let
from martwork.llm.rows import (
    DOCUMENT_KEY,
    join_by_key,
    select_keyed_texts,
    anti_join_by_key,
)
from martwork.operators.joins import join_on, lookup_join, with_group_aggregates
from martwork.sources.files import materialize

GUARANTEED_HITS = 3
MAX_BROADCAST_HASHES = 4_000_000

_ROUNDING_TOLERANCE = 1e-9


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Find (document, benchmark item) pairs with shingle containment of at least ``min_containment``.

    Returns ``doc_id``, the text's ``digest``, ``item_id``, ``n_shared``, ``n_shingles`` and
    ``containment``, the fraction of the item's distinct shingles found in the document. Words are
    lowercased runs of letters and digits. Up to ``max_broadcast_hashes``, the signatures are
    broadcast and the corpus is only scanned; above that, the corpus shingle hashes are shuffled.

    A text shorter than ``shingle_words`` becomes a single shingle, so a very short item matches
    only a document with exactly the same words. Null and empty texts never match. Duplicate rows
    produce one pair, and null ids are preserved. Other columns are ignored. An empty input
    produces no rows.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    texts = select_keyed_texts(documents)
    items = benchmark.select(
        xxhash64("text").alias("item"), "item_id", "text"
    ).distinct()
    shingles = materialize(_build_item_shingles(items, shingle_words))
    signatures = materialize(_build_signatures(shingles, min_containment))
    candidates = materialize(
        _find_candidates(texts, signatures, shingle_words, max_broadcast_hashes)
    )
    overlaps = _compute_exact_overlaps(texts, candidates, shingles, shingle_words)
    matches = overlaps.filter(
        col("n_shared") >= _min_shared_shingles(col("n_shingles"), min_containment)
    )
    item_ids = materialize(items.select("item", "item_id"))
    return lookup_join(
        materialize(matches), item_ids, ["item"], spread_by=xxhash64(*DOCUMENT_KEY)
    ).select(
        *DOCUMENT_KEY,
        "item_id",
        "n_shared",
        "n_shingles",
        (col("n_shared") / col("n_shingles")).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving all columns unchanged."""
    matches = find_contamination(documents, benchmark, **search_options)
    return anti_join_by_key(
        documents, materialize(matches.select(*DOCUMENT_KEY).distinct())
    )


def _build_item_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate items by text and return ``item``, ``n_shingles`` and each distinct ``shingle``."""

    def with_shingle_count(shingles: Column) -> Column:
        n_shingles = size(shingles).cast("bigint").alias("n_shingles")
        return transform(
            shingles, lambda shingle: struct(n_shingles, shingle.alias("shingle"))
        )

    distinct_texts = items.select("item", "text").dropna().distinct()
    return distinct_texts.select(
        "item",
        inline(let(_distinct_shingles(col("text"), shingle_words), with_shingle_count)),
    )


def _build_signatures(shingles: DataFrame, min_containment: float) -> DataFrame:
    """Build each item's bottom-k signature and ``min_hits``, the matches a candidate needs.

    Hashes are ranked rarest first. A phrase shared by many items, such as a question template, is
    selected last so that it cannot pair all those items with every document that uses it.
    """
    hashes = shingles.select("item", "n_shingles", xxhash64("shingle").alias("hash"))
    hashes_with_counts = with_group_aggregates(
        hashes, ["hash"], count("*").alias("uses"), spread_by="item"
    )
    n_shingles = col("n_shingles")
    bucket_limit = F.pow(2, ceil(log2(n_shingles))).cast("bigint")
    signature_length = least(
        n_shingles,
        bucket_limit
        - _min_shared_shingles(bucket_limit, min_containment)
        + GUARANTEED_HITS,
    )
    max_missing = n_shingles - _min_shared_shingles(n_shingles, min_containment)
    rank = row_number().over(Window.partitionBy("item").orderBy("uses", "hash"))
    return (
        hashes_with_counts.withColumn("rank", rank)
        .filter(col("rank") <= signature_length)
        .select("hash", "item", (signature_length - max_missing).alias("min_hits"))
    )


def _find_candidates(
    texts: DataFrame,
    signatures: DataFrame,
    shingle_words: int,
    max_broadcast_hashes: int,
) -> DataFrame:
    hashes = texts.select(
        *DOCUMENT_KEY,
        explode(_shingle_hashes(col("text"), shingle_words)).alias("hash"),
    )
    if signatures.count() <= max_broadcast_hashes:
        hits = hashes.join(broadcast(signatures), "hash")
    else:
        hits = lookup_join(
            hashes, signatures, ["hash"], spread_by=xxhash64(*DOCUMENT_KEY)
        )
    hit_counts = hits.groupBy(*DOCUMENT_KEY, "item", "min_hits").agg(
        count_distinct("hash").alias("n_hits")
    )
    return hit_counts.filter("n_hits >= min_hits").select(*DOCUMENT_KEY, "item")


def _compute_exact_overlaps(
    texts: DataFrame,
    candidates: DataFrame,
    item_shingles: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Count each candidate pair's shared shingles (``n_shared``) out of the item's ``n_shingles``."""
    shingles_by_item = item_shingles.groupBy("item", "n_shingles").agg(
        collect_list("shingle").alias("all")
    )
    pairs = lookup_join(
        candidates,
        materialize(shingles_by_item),
        ["item"],
        spread_by=xxhash64(*DOCUMENT_KEY),
    )
    pair_shingles = pairs.select(
        *DOCUMENT_KEY, "item", "n_shingles", explode("all").alias("shingle")
    )
    candidate_docs = join_by_key(texts, candidates.select(*DOCUMENT_KEY), "left_semi")
    doc_shingles = candidate_docs.select(
        *DOCUMENT_KEY,
        explode(_distinct_shingles(col("text"), shingle_words)).alias("shingle"),
    )
    # Force a sort-merge join: Spark estimates size before the explode and could wrongly broadcast.
    shared_shingles = join_on(
        pair_shingles,
        doc_shingles.hint("merge"),
        [*DOCUMENT_KEY, "shingle"],
        "left_semi",
        null_safe=True,
    )
    return shared_shingles.groupBy(*DOCUMENT_KEY, "item", "n_shingles").agg(
        count("*").alias("n_shared")
    )


def _min_shared_shingles(n_shingles: Column, min_containment: float) -> Column:
    return ceil(n_shingles * min_containment - _ROUNDING_TOLERANCE)


def _distinct_shingles(text: Column, shingle_words: int) -> Column:
    return array_distinct(_word_ngrams(text, shingle_words))


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    return transform(
        _word_ngrams(text, shingle_words), lambda shingle: xxhash64(shingle)
    )


def _word_ngrams(text: Column, n: int) -> Column:
    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - n, lit(0)))
        ngrams = transform(
            starts,
            lambda start: concat_ws(
                " ", *(get(words, start + offset) for offset in range(n))
            ),
        )
        return when(size(words) > 0, ngrams)

    return let(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0), build_ngrams
    )
