"""Ingest raw files from the landing zone for the downstream JSON, XML and CSV jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from martwork.functions.dates import utc_to_ntz


def read_received_files(
    spark: SparkSession, folder: str, source_system: str, status_code: int | None = None
) -> DataFrame:
    """Recursively read a folder's UTF-8 files into the ``landed_files`` schema, one row per file.

    ``fetched_at`` is the file's modification time and ``file_id`` is a hash of its path. For saved
    API responses, pass the original HTTP ``status_code``.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.select(
        xxhash64("path").alias("file_id"),
        lit(source_system).alias("source_system"),
        utc_to_ntz("modificationTime").alias("fetched_at"),
        lit(status_code).cast("int").alias("status_code"),
        col("content").cast("string").alias("payload"),
    )
