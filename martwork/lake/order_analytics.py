"""Load shop orders into a SQL table and into lake layers with per-customer order features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from martwork.functions.nested import or_default
from martwork.functions.numbers import (
    cents,
    cents_to_dollars,
    rounded_percent,
    rounded_ratio,
    sign_label,
    round_to_cents,
)
from martwork.model.shop import completed, with_valid_order_date, revenue
from martwork.operators.ordering import asc, desc
from martwork.operators.windows import SplitWindow
from martwork.session import run_concurrently
from martwork.sources.catalog import ExternalTable
from martwork.sources.files import join_path, materialize, scratch_folder
from martwork.sources.lake import Lake
from martwork.sources.tables import read_table

ORDERS_TABLE = "martwork_shop_orders"
ANALYTICS_TABLE = "martwork_analytics_orders"

# Trend label used when there is no previous order or the revenue is unchanged.
NO_TREND = "FIRST ORDER"

# Revenue is summed in whole cents, and the mean is rounded using exact integer division.
REGION_REVENUE_QUERY = """
    WITH regions AS (
        SELECT sales_region,
               COUNT(order_id) AS total_orders,
               SUM(RINT(revenue * 100)::DECIMAL(20, 0)) AS cents,
               NULLIF(COUNT(revenue), 0) AS priced
        FROM IDENTIFIER(:orders)
        WHERE order_status = 'completed'
        GROUP BY sales_region)
    SELECT sales_region,
           total_orders,
           DOUBLE(cents / 100) AS total_revenue,
           ((2 * cents + IF(cents < 0, -priced, priced)) DIV (2 * priced)) / 100 AS avg_revenue
    FROM regions"""

_DATASETS = ("bronze/shop_orders", "silver/order_features", "gold/region_revenue")


def load_orders_table(
    shop_orders: DataFrame, root: str, name: str = ORDERS_TABLE
) -> ExternalTable:
    """Overwrite the named table with all orders and their revenue, and verify its row count."""
    table = ExternalTable(
        shop_orders.sparkSession, name, join_path(root, "tables", "shop_orders")
    )
    table.load(shop_orders.withColumn("revenue", round_to_cents(revenue())))
    return table


def query_orders(table: ExternalTable, query: str) -> DataFrame:
    """Run SQL that refers to the orders table by its name or as ``IDENTIFIER(:orders)``."""
    return table.spark.sql(query, args={"orders": table.name})


def build_customer_order_features(orders: DataFrame) -> DataFrame:
    """Compute per-customer window features for completed orders with a valid date and revenue."""
    valid_orders = (
        with_valid_order_date(completed(orders))
        .withColumn("cents", cents("revenue"))
        .dropna(subset="cents")
    )
    sales = materialize(
        valid_orders.select("row_no", "customer_name", "order_date", "cents")
    )

    def mean_in_dollars(total: Column, count: Column) -> Column:
        return rounded_ratio(total, count * 100, half_even=True)

    time_features = (
        SplitWindow(
            sales, by=["customer_name"], order=[asc("order_date"), asc("row_no")]
        )
        .running_sum("running", "cents")
        .total("total", "cents")
        .previous("previous", "cents")
        .moving_average("moving_avg_3", "cents", 3, mean_in_dollars)
        .result()
    )
    revenue_window = SplitWindow(
        sales, by=["customer_name"], order=[desc("cents"), asc("row_no")]
    )
    features = revenue_window.dense_rank("revenue_rank", ties="cents").result(
        onto=time_features
    )

    change = col("cents") - col("previous")
    trend = sign_label(
        or_default(change, 0), positive="UP", negative="DOWN", zero=NO_TREND
    )
    return features.select(
        "row_no",
        "customer_name",
        "order_date",
        cents_to_dollars("cents").alias("revenue"),
        "revenue_rank",
        cents_to_dollars("running").alias("running_total"),
        cents_to_dollars("previous").alias("prev_order_revenue"),
        cents_to_dollars(change).alias("revenue_change"),
        trend.alias("trend"),
        "moving_avg_3",
        cents_to_dollars("total").alias("customer_total"),
        rounded_percent("cents", "total", half_even=True).alias(
            "pct_of_customer_total"
        ),
    )


def load_order_analytics(
    shop_orders: DataFrame, root: str, table_name: str = ANALYTICS_TABLE
) -> DataFrame:
    """Load the orders table, publish three lake layers from it and return the silver features.

    All layers are then read back, and their row counts are written to ``audit/order_analytics``.
    """
    lake = Lake(shop_orders.sparkSession, root)
    table = load_orders_table(shop_orders, root, table_name)
    _, features, _ = run_concurrently(
        lake.spark,
        lambda: lake.write(table.read(), "bronze", "shop_orders"),
        lambda: lake.write(
            build_customer_order_features(table.read()), "silver", "order_features"
        ),
        lambda: lake.write(
            query_orders(table, REGION_REVENUE_QUERY), "gold", "region_revenue"
        ),
    )
    lake.write(lake.inventory(_DATASETS), "audit", "order_analytics")
    return features


def order_analytics_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layers and return silver: per-customer order rank, running total, trend and share."""
    shop_orders = read_table(spark, data_dir, "shop_orders")
    return load_order_analytics(shop_orders, scratch_folder(spark, "order-analytics"))


def region_revenue_sql(
    spark: SparkSession, data_dir: str, query: str = REGION_REVENUE_QUERY
) -> DataFrame:
    """Load the orders table and run a SQL query on it; by default, revenue per region."""
    shop_orders = read_table(spark, data_dir, "shop_orders")
    return query_orders(
        load_orders_table(shop_orders, scratch_folder(spark, "orders-table")), query
    )
