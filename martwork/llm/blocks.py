"""Partition a corpus into contiguous id ranges of similar size for order-preserving processing.

Spark's range partitioner draws a new random sample on every run. These ranges depend only on the
data, so token files and packed sequences are deterministic across clusters and retries.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from martwork.llm.rows import DOCUMENT_KEY, select_keyed_texts
from martwork.session import cached

BLOCK_BYTES = 8 << 20
MAX_BLOCKS = 65_536

_SAMPLES_PER_BLOCK = 16


def partition_into_sorted_blocks(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``block``, ``doc_id`` and ``text``, with one sorted partition per block.

    A block holds about ``block_bytes`` of text, or more if the count would exceed ``MAX_BLOCKS``.
    Null ids sort first, and rows with the same id are ordered by a digest of their text.
    """
    texts = select_keyed_texts(documents)
    boundaries = _sample_block_boundaries(texts, block_bytes)
    if boundaries:
        range_key = coalesce(col("doc_id").cast("double"), lit(-math.inf))
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf], inputCol="at", outputCol="block"
        )
        bucketed = bucketizer.transform(texts.withColumn("at", range_key))
    else:
        bucketed = texts.withColumn("block", lit(0))
    return (
        bucketed.select(col("block").cast("int"), *DOCUMENT_KEY, "text")
        .repartitionById(len(boundaries) + 1, "block")
        .sortWithinPartitions(*DOCUMENT_KEY)
        .select("block", "doc_id", "text")
    )


def _sample_block_boundaries(texts: DataFrame, block_bytes: int) -> list[float]:
    """Estimate boundary ids for evenly sized blocks from a bounded, size-weighted hash sample."""
    bytes_per_sample = max(1, block_bytes // _SAMPLES_PER_BLOCK)
    is_sampled = pmod(xxhash64("doc_id"), bytes_per_sample) <= octet_length("text")
    with cached(texts.filter(is_sampled).select("doc_id").dropna()) as candidates:
        downsample_factor = max(
            1, math.ceil(candidates.count() / (_SAMPLES_PER_BLOCK * MAX_BLOCKS))
        )
        sample = candidates.filter(
            pmod(xxhash64(lit("thin"), "doc_id"), downsample_factor) == 0
        )
        ids = sample.select(col("doc_id").cast("double")).distinct().toArrow()["doc_id"]
    return sorted(ids.to_pylist())[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
