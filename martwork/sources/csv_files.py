"""Lossless CSV reads and writes, and helpers for landing and parsing raw CSV dumps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    inline,
    isnotnull,
    length,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    row_number,
    spark_partition_id,
    struct,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_HEADER_OPTIONS = {**_DIALECT_OPTIONS, "header": "true", "dateFormat": "yyyy-MM-dd"}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` as CSV with a header and ISO dates. Empty strings are written as ``""``."""
    df.write.mode("overwrite").options(**_HEADER_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType, *, multiline: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed record.

    ``multiline`` allows line breaks in fields but makes the files non-splittable.
    """
    # With Spark's default null marker, the empty string, a quoted "" would also be read as null.
    reader = spark.read.schema(schema).options(**_HEADER_OPTIONS, nullValue="\0")
    return reader.csv(path, multiLine=multiline, enforceSchema=False, mode="FAILFAST")


def write_csv_dumps(dumps: DataFrame, path: str, content: str, dump_id: str) -> None:
    """Write the CSV payloads in the ``content`` column to files, overwriting previous output.

    Dumps with the same input partition and header are compacted into one file with a single
    header line, avoiding the small files problem that one file per dump would cause.
    """
    text = col(content)
    header = substring_index(text, "\n", 1)
    partition_cols = {"layout": md5(header), "pack": spark_partition_id()}
    non_empty_dumps = dumps.filter(text != "").withColumns(partition_cols)
    is_first_dump = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy(dump_id)) == 1
    )
    body = substr(text, length(header) + 2)
    (
        non_empty_dumps.withColumn("text", when(is_first_dump, text).otherwise(body))
        .sortWithinPartitions(*partition_cols, dump_id)
        .select(*partition_cols, "text")
        .write.mode("overwrite")
        .options(maxRecordsPerFile=0, partitionOverwriteMode="static")
        .partitionBy(*partition_cols)
        .text(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read files under ``path`` as one row per line, accepting LF or CRLF endings.

    Large files are split across tasks; sort by ``block`` and then ``place`` to restore line order
    within a ``file``. Each row also includes the line size and file size in bytes.
    """
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return text.select(
        col("_metadata.file_path").alias("file"),
        regexp_replace("value", r"\r\z", "").alias("line"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        (octet_length("value") + 1).alias("line_size"),
        "_metadata.file_size",
    )


def first_line() -> Column:
    """Aggregate a file's ``read_lines`` rows to its first line, restoring any byte-order mark.

    Spark's reader strips the BOM, so it is inferred from the file size minus the sum of the line
    sizes: three bytes, or two if the file has no trailing newline.
    """
    has_bom = (F.max("file_size") - F.sum("line_size")).between(2, 3)
    line = min_by("line", struct("block", "place"))
    return concat(when(has_bom, "\N{BYTE ORDER MARK}").otherwise(""), line)


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each line into ``columns`` as strings and add an ``is_malformed`` flag.

    A line is malformed if it has too few or too many fields. Empty fields are null.
    """
    schema = ", ".join(f"`{name}` string" for name in (*columns, "_unparsed"))
    record = from_csv(
        "line", schema, {**_DIALECT_OPTIONS, "columnNameOfCorruptRecord": "_unparsed"}
    )
    # Use a generator so predicate pushdown does not duplicate from_csv in every downstream filter.
    parsed = lines.select("*", inline(array(record)))
    return parsed.withColumn("is_malformed", isnotnull("_unparsed")).drop("_unparsed")
