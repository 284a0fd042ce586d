"""Parquet partitioning and clustering for data skipping, a data lake's alternative to indexes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from martwork.functions.dates import year_month
from martwork.session import parallelism
from martwork.sources.files import join_path, find, read_if_exists, write_and_read_back

_MONTH = "year_month"

# Spark pads part numbers to five digits, so beyond this limit file names no longer sort in order.
_MAX_ORDERED_FILES = 100_000


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by the month of a date column, with each file sorted by date.

    Attributes:
        schema: The table schema as a DDL string.
        day_folders: Whether to also partition by day, so individual days can be overwritten.
    """

    spark: SparkSession
    path: str
    schema: str
    date_column: str
    day_folders: bool = False

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. Rows with a null date go to the default partition."""
        self._writer(df).option("partitionOverwriteMode", "static").parquet(self.path)

    def replace_days(self, df: DataFrame, start_date: date, end_date: date) -> None:
        """Overwrite only the partitions in an inclusive date range with their rows from ``df``."""
        if not self.day_folders:
            raise ValueError(
                "Only a table with day folders can have single days replaced"
            )
        days = map(
            date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1)
        )
        folders = [
            join_path(self.path, f"{_MONTH}={d:%Y-%m}", f"{self.date_column}={d}")
            for d in days
        ]
        old_files = {
            folder: find(self.spark, folder, "*.parquet") for folder in folders
        }
        df = df.filter(col(self.date_column).between(start_date, end_date))
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(self.path)

        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        for folder, files in old_files.items():
            if files and files == find(self.spark, folder, "*.parquet"):
                write_and_read_back(df.drop(self.date_column).limit(0), folder)

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._read().select(*StructType.fromDDL(self.schema).names)

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range, pruning the month partitions outside it."""
        month_filter = col(_MONTH).between(
            year_month(lit(start_date)), year_month(lit(end_date))
        )
        date_filter = col(self.date_column).between(start_date, end_date)
        df = self._read().filter(month_filter & date_filter)
        return df.select(*StructType.fromDDL(self.schema).names)

    def _read(self) -> DataFrame:
        return read_if_exists(self.spark, self.path, f"{self.schema}, {_MONTH} string")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Unlike a repartition, a rebalance splits a skewed date across multiple tasks.
        rebalanced_df = df.hint("rebalance", self.date_column)
        output_df = rebalanced_df.withColumn(_MONTH, year_month(self.date_column))
        output_df = output_df.sortWithinPartitions(_MONTH, self.date_column)
        partition_columns = [_MONTH, self.date_column] if self.day_folders else [_MONTH]
        return output_df.write.mode("overwrite").partitionBy(*partition_columns)


def source_position_hash() -> Column:
    """Hash the source file path and row index to deterministically salt even identical rows."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")


def write_clustered(df: DataFrame, path: str, key: str, spread_by: Column) -> DataFrame:
    """Write ``df`` clustered by ``key``, so each file and row group covers a narrow key range.

    Filters on the key can then skip most data using Parquet min/max statistics.
    ``spread_by`` is a salt that varies within a key, letting a hot key span several files.
    """
    partitioned_df = df.withColumn("_spread", spread_by).repartitionByRange(
        key, "_spread"
    )
    return write_and_read_back(
        partitioned_df.sortWithinPartitions(key).drop("_spread"), path
    )


def write_sorted(df: DataFrame, path: str, sort_key: str) -> DataFrame:
    """Write ``df`` globally sorted by a unique ``sort_key``, with file names in the same order."""
    num_partitions_arg = (
        [_MAX_ORDERED_FILES]
        if parallelism(df.sparkSession) > _MAX_ORDERED_FILES
        else []
    )
    return write_and_read_back(
        df.repartitionByRange(*num_partitions_arg, sort_key).sortWithinPartitions(
            sort_key
        ),
        path,
    )
