"""Ingest the order feed into daily partitions and compact it into monthly partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from martwork.functions.dates import to_calendar_date, year_month
from martwork.operators.compaction import compact
from martwork.sources.files import join_path, scratch_folder
from martwork.sources.layout import DatePartitionedTable
from martwork.sources.tables import SCHEMAS, read_table

DAILY_FOLDER = "order_feed_by_day"
MAX_ROWS_PER_FILE = 1_000_000


def land_order_feed(order_feed: DataFrame, root: str) -> DataFrame:
    """Overwrite and return the lake's order feed table, partitioned by fetch date."""
    schema = f"{SCHEMAS['order_feed']}, fetch_date date"
    path = join_path(root, DAILY_FOLDER)
    table = DatePartitionedTable(
        order_feed.sparkSession, path, schema, "fetch_date", day_folders=True
    )
    table.replace(order_feed.withColumn("fetch_date", to_calendar_date("fetched_at")))
    return table.read()


def compact_order_feed(
    spark: SparkSession, source: str, target: str, max_rows: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Compact the feed's small files by fetch month and return per-partition statistics."""
    source_df = spark.read.schema(SCHEMAS["order_feed"]).parquet(
        source, recursiveFileLookup=True
    )
    source_df = source_df.withColumn("fetch_month", year_month("fetched_at"))
    compaction_stats = compact(source_df, target, "fetch_month", max_rows)
    compacted_df = spark.read.schema(source_df.schema).parquet(target)
    monthly_totals = compacted_df.groupBy("fetch_month").agg(
        count_distinct("change_id").alias("change_count"),
        F.sum("quantity").alias("total_quantity"),
    )
    return compaction_stats.join(monthly_totals, "fetch_month").select(
        "fetch_month",
        "row_count",
        "change_count",
        "total_quantity",
        "files_before",
        "files_after",
    )


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the order feed and return monthly totals with file counts before and after."""
    root = scratch_folder(spark, "feed-files")
    land_order_feed(read_table(spark, data_dir, "order_feed"), root)
    return compact_order_feed(
        spark, join_path(root, DAILY_FOLDER), join_path(root, "order_feed_by_month")
    )
