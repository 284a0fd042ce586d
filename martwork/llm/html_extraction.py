"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

Spark tasks extract features from labelled pages, and a model with a few hundred weights is fitted
on a bounded sample of them. Inference then runs within each partition, without a shuffle.
"""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, pmod, xxhash64

from martwork.llm.crf import Chain, Crf, fit_crf
from martwork.llm.html_blocks import Page
from martwork.llm.html_features import (
    LABEL_ATTRIBUTE,
    NUM_TRANSITION_TYPES,
    extract_features,
    infer_weak_labels,
)
from martwork.llm.html_layouts import example_page
from martwork.llm.tasks import Batches, split_batches, map_batches

MAX_TRAINING_PAGE_BYTES = 500_000
MAX_TRAINING_BLOCKS = 500

_CHAINS_SCHEMA = (
    "features array<array<string>>, steps array<bigint>, labels array<boolean>"
)


def extract_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Extract the main text from each ``page_id, url, html`` row.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. The text consists of the blocks
    classified as main content, joined by spaces in document order, with character references
    decoded and whitespace normalised.

    A null or empty page, or one without an article, produces an empty string. Malformed markup is
    parsed on a best-effort basis. Each input row produces one output row, regardless of its id or
    URL. Other columns are ignored.
    """

    def extract_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "html"):
            texts = [
                extract_page_text(html or "", model)
                for html in chunk["html"].to_pylist()
            ]
            yield chunk.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    source = pages.select(col("page_id").cast("bigint"), "url", "html")
    texts = map_batches(
        source, extract_batches, "page_id bigint, url string, text string"
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_text(html: str, model: Crf) -> str:
    """Extract the main text from a single page."""
    page = Page(html)
    labels = model.decode(extract_features(page))
    return " ".join(
        block.text for block, label in zip(page.blocks, labels, strict=True) if label
    )


def train_extractor(
    pages: DataFrame, *, max_pages: int = 300, n_examples: int = 1500
) -> Crf:
    """Fit a CRF on up to ``max_pages`` rows of ``pages`` plus ``n_examples`` synthetic pages.

    To label a page, set ``data-main-text="1"`` on its main content elements and ``"0"`` on any
    descendants to exclude. An unlabelled page is used only if its markup is unambiguous. Pages are
    sampled by hash, and those exceeding ``MAX_TRAINING_PAGE_BYTES`` or ``MAX_TRAINING_BLOCKS`` are
    skipped.
    """
    eligible_pages = pages.select("html").filter(
        octet_length("html") <= MAX_TRAINING_PAGE_BYTES
    )
    # Downsample first so that the top-k merge does not receive pages from every task.
    sample_modulus = max(1, pages.count() // max(1, 2 * max_pages))
    candidates = eligible_pages.filter(
        pmod(xxhash64("html"), sample_modulus) == 0
    ).distinct()
    sample = candidates.orderBy(xxhash64("html")).limit(max_pages)
    training_pages = sample.union(
        generate_example_pages(pages.sparkSession, n_examples)
    )
    chains_table = map_batches(
        training_pages, _build_labelled_chains, _CHAINS_SCHEMA
    ).toArrow()
    return fit_crf(
        [Chain(**row) for row in chains_table.to_pylist()], NUM_TRANSITION_TYPES
    )


def generate_example_pages(spark: SparkSession, n_pages: int) -> DataFrame:
    """Generate ``n_pages`` labelled synthetic pages in an ``html`` column."""

    def generate_batches(batches: Batches) -> Batches:
        for batch in batches:
            pages = map(example_page, batch["id"].to_pylist())
            yield pa.record_batch({"html": pa.array(pages, pa.string())})

    return map_batches(spark.range(n_pages), generate_batches, "html string")


def _build_labelled_chains(batches: Batches) -> Batches:
    for chunk in split_batches(batches, "html"):
        chains = []
        for html in chunk["html"].to_pylist():
            page = Page(html)
            chain = extract_features(page)
            if LABEL_ATTRIBUTE not in html:
                chain = replace(chain, labels=infer_weak_labels(page))
            if chain.labels and len(chain.labels) <= MAX_TRAINING_BLOCKS:
                chains.append(vars(chain))
        if chains:
            yield pa.RecordBatch.from_pylist(chains)
