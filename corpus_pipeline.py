"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns. See each operator's docstring for how it handles
nulls, duplicate rows and empty tables.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from martwork.llm.decontamination import drop_contaminated
from martwork.llm.line_dedup import drop_shared_lines
from martwork.llm.packing import pack_documents, explode_pieces
from martwork.llm.quality import drop_low_quality_documents
from martwork.llm.rows import unwrap_rows
from martwork.llm.simhash import drop_near_duplicates
from martwork.llm.tables import read_text_table, get_tokenizer_path
from martwork.session import build_session
from martwork.sources.files import (
    join_path,
    exists,
    scratch_folder,
    write_and_read_back,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality_documents(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents; update ``n_chars`` for changed text."""
    deduped_df = drop_shared_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        is_unchanged = col("n_dropped") == 0
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            new_length
        )
    return unwrap_rows(deduped_df, **updates)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences; return one row per chunk, with its token IDs."""
    return explode_pieces(
        pack_documents(docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=1)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to its own subdirectory of ``output_dir`` (a scratch directory by default).
    An interrupted run resumes after the last completed stage, so use a new directory for new input.
    """
    output_root = output_dir or scratch_folder(spark, "corpus")
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = join_path(output_root, name)
        is_complete = exists(spark, join_path(path, "_SUCCESS"))
        docs = (
            spark.read.parquet(path)
            if is_complete
            else write_and_read_back(stage(spark, docs, sf_dir), path)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="the folder for each stage's result")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir, options.output_dir)
