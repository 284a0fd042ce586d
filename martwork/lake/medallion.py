"""Medallion pipeline that loads shop orders into bronze, silver and a gold product summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from martwork.functions.numbers import sum_money
from martwork.model.shop import completed
from martwork.operators.shaping import add_processed_at
from martwork.sources.files import scratch_folder
from martwork.sources.lake import Lake
from martwork.sources.tables import read_table


def load_medallion(shop_orders: DataFrame, root: str) -> DataFrame:
    """Overwrite the bronze, silver and gold layers and return the gold table.

    Each layer is built from the previous layer's stored output. Revenue is the order's ``amount``,
    regardless of quantity. The resulting file listing is written to ``audit/files``.
    """
    lake = Lake(shop_orders.sparkSession, root)
    bronze_df = lake.write(shop_orders, "bronze", "orders")
    sales = completed(bronze_df).withColumn("revenue", col("amount"))
    silver_df = lake.write(add_processed_at(sales), "silver", "orders")
    product_summary = silver_df.groupBy("product_name").agg(
        sum_money("revenue").alias("total_revenue"),
        count("order_id").alias("total_orders"),
    )
    gold_df = lake.write(product_summary, "gold", "reports")
    lake.write(lake.files(), "audit", "files")
    return gold_df


def inspect_lake(spark: SparkSession, root: str) -> DataFrame:
    """Return the row count, file count and size of each bronze, silver and gold dataset."""
    return Lake(spark, root).inventory()


def lake_medallion_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the medallion load and return the gold summary of completed orders by product."""
    return load_medallion(
        read_table(spark, data_dir, "shop_orders"), scratch_folder(spark, "lake")
    )


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new lake, then scan its root for each dataset's row count, file count and size."""
    root = scratch_folder(spark, "lake")
    load_medallion(read_table(spark, data_dir, "shop_orders"), root)
    return inspect_lake(spark, root)
