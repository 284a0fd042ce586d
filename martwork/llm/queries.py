"""Queries that run each operator on a full table in a data directory, with default settings.

Most return counts and checksums instead of the raw text or tokens, which makes runs easy to
compare. Where an equivalent SQL query exists, it is in ``sql/<name>.sql``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from martwork.llm.decontamination import find_contamination
from martwork.llm.html_extraction import extract_main_text, train_extractor
from martwork.llm.language_model import score_documents, train_language_model
from martwork.llm.line_dedup import drop_shared_lines
from martwork.llm.packing import pack_documents, explode_pieces
from martwork.llm.pseudonyms import pseudonymize
from martwork.llm.quality import evaluate_quality
from martwork.llm.simhash import to_hex, group_near_duplicates
from martwork.llm.tables import read_text_table, get_tokenizer_path
from martwork.llm.token_files import read_token_files, write_token_files
from martwork.sources.files import scratch_folder

KEY_SETTING = "spark.martwork.pseudonyms.secret"
DEMO_KEY = "public key for trial runs"


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_text_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        (octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped shared lines and a hash of the remaining text."""
    cleaned = drop_shared_lines(read_text_table(spark, data_dir, "documents"))
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its PII replaced by surrogates.

    The key is read from the ``KEY_SETTING`` session config. If it is unset, a publicly known demo
    key is used, which lets anyone verify a guessed original value; do not publish that output.
    """
    key = spark.conf.get(KEY_SETTING, DEMO_KEY)
    pseudonymized = pseudonymize(read_text_table(spark, data_dir, "documents"), key)
    n_replaced = size("replacements").cast("bigint").alias("n_replaced")
    return pseudonymized.select("doc_id", "text", n_replaced, "replacements")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing boilerplate."""
    pages = read_text_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(pages))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, filter decision and outlier signals."""
    results = evaluate_quality(read_text_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "outliers")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on 90% of them; the other 10% is held out."""
    documents = read_text_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = train_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    sequences = pack_documents(
        read_text_table(spark, data_dir, "documents"), tokenizer_path, end_id=1
    )
    return explode_pieces(sequences).drop("token_ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated document with the matching benchmark item and their overlap."""
    tables = (
        read_text_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables).drop("digest")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(read_text_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", to_hex("fingerprint").alias("fingerprint"), "component_id"
    )
