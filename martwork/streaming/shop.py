"""Stream shop orders through bronze and silver layers into daily revenue by region."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from martwork.functions.numbers import cents, cents_to_dollars
from martwork.model.shop import completed, with_valid_order_date, revenue
from martwork.operators.shaping import add_processed_at
from martwork.sources.files import join_path, scratch_folder
from martwork.sources.tables import SCHEMAS
from martwork.sources.versioned import AppendOnlyTable, VersionedTable, shard_by_month
from martwork.streaming.runner import (
    build_foreach_batch_writer,
    run_streams,
    stream_table,
)
from martwork.streaming.sinks import add_to_totals

_KEYS = ("order_date", "sales_region")
_SILVER_SCHEMA = """
    row_no bigint, order_id bigint, customer_name string, product_name string, category string,
    sales_region string, amount double, quantity bigint, order_date date, order_status string,
    revenue double, processed_at timestamp_ntz"""
_GOLD_SCHEMA = (
    "order_date date, sales_region string, order_count bigint, revenue_cents bigint"
)


class ShopLayers(NamedTuple):
    """Medallion tables: raw orders, completed sales with valid dates, and daily aggregates."""

    bronze: AppendOnlyTable
    silver: AppendOnlyTable
    gold: VersionedTable


def get_shop_layers(spark: SparkSession, root: str) -> ShopLayers:
    """Return the bronze, silver and gold tables for the shop order stream."""
    gold_path = join_path(root, "gold", "daily_region_revenue")
    return ShopLayers(
        AppendOnlyTable(
            spark, join_path(root, "bronze", "arrived_orders"), SCHEMAS["shop_orders"]
        ),
        AppendOnlyTable(
            spark, join_path(root, "silver", "arrived_sales"), _SILVER_SCHEMA
        ),
        VersionedTable(spark, gold_path, _GOLD_SCHEMA, shard_by_month("order_date")),
    )


def refine_shop_orders(shop_orders: DataFrame, root: str) -> list[DataStreamWriter]:
    """Build the medallion stream writer. Each layer reads the previous layer's stored batch."""
    layers = get_shop_layers(shop_orders.sparkSession, root)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        raw = layers.bronze.append(batch, load_id)
        cleaned = with_valid_order_date(completed(raw)).withColumn("revenue", revenue())
        sales = layers.silver.append(add_processed_at(cleaned), load_id)
        increments = sales.select(
            *_KEYS, lit(1).alias("order_count"), cents("revenue").alias("revenue_cents")
        )
        add_to_totals(layers.gold, increments, _KEYS, load_id)

    return [
        build_foreach_batch_writer(
            shop_orders, root, "refine_shop_orders", process_batch
        )
    ]


def stream_medallion_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the stream and return completed order counts and revenue by day and region."""
    root = scratch_folder(spark, "shop-stream")
    run_streams(refine_shop_orders(stream_table(spark, data_dir, "shop_orders"), root))
    gold = get_shop_layers(spark, root).gold.read()
    return gold.select(
        *_KEYS, "order_count", cents_to_dollars("revenue_cents").alias("total_revenue")
    )
