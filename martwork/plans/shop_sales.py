"""Revenue reports built from the shop orders export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from martwork.functions.dates import year_month
from martwork.functions.numbers import sum_money, round_to_cents
from martwork.model.shop import cleaned, completed, with_valid_order_date, revenue
from martwork.operators.ordering import asc, desc
from martwork.operators.ranking import top_per_group_with_ties, top_n
from martwork.operators.shaping import pivot
from martwork.sources.tables import read_table

MAIN_REGIONS = ("Coastal", "Highland", "Lakeside", "Plains")


def sales_clean_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by product and by day and count orders by customer and by status in one scan."""
    sales = cleaned(read_table(spark, data_dir, "shop_orders")).select(
        col("product_name").alias("product"),
        col("order_date").cast("string").alias("day"),
        col("customer_name").alias("customer"),
        col("order_status").alias("status"),
        "order_id",
        "revenue",
    )
    unpivoted = sales.unpivot(["order_id", "revenue"], None, "summary", "group_value")
    summary = col("summary")
    return (
        unpivoted.filter((summary != "status") | isnotnull("group_value"))
        .groupBy("summary", "group_value")
        .agg(
            when(summary.isin("product", "day"), sum_money("revenue")).alias("revenue"),
            when(summary == "customer", F.count("order_id"))
            .when(summary == "status", F.count("*"))
            .alias("order_count"),
        )
    )


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly order count and revenue for completed orders."""
    sales = with_valid_order_date(completed(read_table(spark, data_dir, "shop_orders")))
    return sales.groupBy(year_month("order_date").alias("order_month")).agg(
        F.count("order_id").alias("order_count"), sum_money(revenue()).alias("revenue")
    )


def top_orders_by_revenue(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` completed orders by revenue, breaking ties by export order."""
    rounded_revenue = round_to_cents(revenue()).alias("revenue")
    sales = completed(read_table(spark, data_dir, "shop_orders"))
    sales = sales.select(
        "row_no", "order_id", "customer_name", "product_name", rounded_revenue
    )
    return top_n(
        sales.filter(isnotnull("revenue")), [desc("revenue"), asc("row_no")], count
    )


def top_customer_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top non-null customer per region by completed order revenue, including ties."""
    totals = (
        completed(read_table(spark, data_dir, "shop_orders"))
        .filter(isnotnull("customer_name") & revenue().isNotNull())
        .groupBy("sales_region", "customer_name")
        .agg(sum_money(revenue()).alias("total_revenue"))
    )
    return top_per_group_with_ties(totals, ["sales_region"], desc("total_revenue"))


def product_region_pivot(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = MAIN_REGIONS
) -> DataFrame:
    """Pivot completed order revenue per product by region, with one column for unlisted regions."""
    return pivot(
        completed(read_table(spark, data_dir, "shop_orders")),
        ["product_name"],
        "sales_region",
        {region: region.lower() for region in regions},
        sum_money(revenue()),
        rest="other_regions",
    )
