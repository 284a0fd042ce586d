"""Small-file compaction for Parquet datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod

from martwork.operators.joins import join_on, lookup_join
from martwork.sources.files import materialize, verify_row_count
from martwork.sources.layout import source_position_hash


def get_partition_stats(df: DataFrame, partition_column: str) -> DataFrame:
    """Return the ``row_count`` and ``file_count`` for each partition value of a Parquet dataset."""
    counts_per_file = df.groupBy(partition_column, "_metadata.file_path").count()
    return counts_per_file.groupBy(partition_column).agg(
        F.sum("count").alias("row_count"), count("*").alias("file_count")
    )


def compact(
    source: DataFrame, target_path: str, partition_column: str, max_rows: int
) -> DataFrame:
    """Write a compacted copy of a Parquet dataset to ``target_path`` and verify its row count.

    The output is partitioned by ``partition_column`` with at most ``max_rows`` rows per file, and
    each partition has at most twice the minimum number of files. The source is not modified, and
    the write fails if the target already exists.
    Returns each partition's ``row_count``, ``files_before`` and ``files_after``.
    """
    source_stats = materialize(get_partition_stats(source, partition_column))
    file_counts = source_stats.select(
        partition_column, ceil(col("row_count") / max_rows).alias("_files")
    )
    hashed_df = source.withColumn("_place", source_position_hash())
    joined_df = lookup_join(
        hashed_df, file_counts, [partition_column], spread_by="_place", null_safe=True
    )
    output_df = joined_df.repartition(
        partition_column, pmod("_place", "_files")
    ).select(*source.columns)
    output_df.write.partitionBy(partition_column).option(
        "maxRecordsPerFile", max_rows
    ).parquet(target_path)

    compacted_df = source.sparkSession.read.schema(source.schema).parquet(target_path)
    expected_count = source_stats.agg(F.sum("row_count")).first()[0] or 0
    verify_row_count(target_path, expected=expected_count, found=compacted_df.count())
    target_stats = get_partition_stats(compacted_df, partition_column)
    return join_on(
        source_stats.withColumnRenamed("file_count", "files_before"),
        target_stats.select(partition_column, col("file_count").alias("files_after")),
        [partition_column],
        "inner",
        null_safe=True,
    )
