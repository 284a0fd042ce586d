"""A star schema for current orders, and a monthly data mart of completed sales."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, month, year

from martwork.functions.dates import to_calendar_date
from martwork.functions.numbers import cents, cents_to_dollars, sum_money
from martwork.model.feeds import (
    CUSTOMER_KEY,
    VERSION_COLUMNS,
    get_completed_orders,
    get_current_orders,
    get_latest_customers,
    order_value,
)
from martwork.operators.dedup import latest_per_key
from martwork.operators.dimensions import build_date_dimension
from martwork.operators.joins import lookup_join, roll_up
from martwork.session import run_concurrently
from martwork.sources.files import join_path, scratch_folder, write_and_read_back
from martwork.sources.layout import DatePartitionedTable
from martwork.sources.tables import read_table

_FACT_SCHEMA = """
    order_id bigint, customer_id bigint, product_id bigint, date_id date, quantity bigint,
    total_amount double"""


def star_fact_table(spark: SparkSession, warehouse: str) -> DatePartitionedTable:
    """Return the fact table, with one row per current order and partitioned by order date."""
    return DatePartitionedTable(
        spark, join_path(warehouse, "fact_star_sales"), _FACT_SCHEMA, "date_id"
    )


def to_star_fact_rows(order_feed: DataFrame) -> DataFrame:
    """Project the current orders, regardless of status, to the fact table's schema."""
    date_id = to_calendar_date("created_at").alias("date_id")
    columns = ("customer_id", "product_id", date_id, "quantity", order_value())
    return get_current_orders(order_feed, *columns).drop(*VERSION_COLUMNS)


def load_date_dimension(order_feed: DataFrame, warehouse: str) -> DataFrame:
    """Overwrite ``dim_date`` with every date from the first order to the last, and return it."""
    return write_and_read_back(
        build_date_dimension(order_feed, "created_at"), join_path(warehouse, "dim_date")
    )


def load_star_schema(
    order_feed: DataFrame, customer_feed: DataFrame, products: DataFrame, warehouse: str
) -> DataFrame:
    """Overwrite the fact table of dated orders and its dimensions; return sales by product."""
    spark = order_feed.sparkSession
    fact = star_fact_table(spark, warehouse)
    # Keep customers whose changes all have null timestamps, so their orders can still be joined.
    changes = customer_feed.select(
        *CUSTOMER_KEY, *VERSION_COLUMNS, "customer_name", "city"
    )
    customers = latest_per_key(changes, CUSTOMER_KEY, VERSION_COLUMNS).drop(
        *VERSION_COLUMNS
    )
    dim_product, *_ = run_concurrently(
        spark,
        lambda: write_and_read_back(products, join_path(warehouse, "dim_product")),
        lambda: write_and_read_back(customers, join_path(warehouse, "dim_customer")),
        lambda: load_date_dimension(order_feed, warehouse),
        lambda: fact.replace(
            to_star_fact_rows(order_feed).filter(isnotnull("date_id"))
        ),
    )
    return _aggregate_by_dimension(
        fact.read(), dim_product, "product_id", by=["product_name"]
    )


def load_sales_mart(
    order_feed: DataFrame, customer_feed: DataFrame, products: DataFrame, warehouse: str
) -> DataFrame:
    """Overwrite the mart of completed sales by month, product category and customer city."""
    year_month = (year("created_at").alias("year"), month("created_at").alias("month"))
    columns = ("customer_id", "product_id", *year_month, "quantity", order_value())
    orders = get_completed_orders(order_feed, *columns).filter(isnotnull("year"))
    enriched_orders = lookup_join(
        orders, products, ["product_id"], spread_by="order_id"
    )
    customers = get_latest_customers(customer_feed, "city")
    mart = _aggregate_by_dimension(
        enriched_orders,
        customers,
        "customer_id",
        by=["year", "month", "category", "city"],
    )
    return write_and_read_back(mart, join_path(warehouse, "mart_monthly_sales"))


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new star schema and return order count, quantity and amount per product name."""
    sources = [
        read_table(spark, data_dir, n)
        for n in ("order_feed", "customer_feed", "products")
    ]
    return load_star_schema(*sources, scratch_folder(spark, "star"))


def star_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the mart of completed sales by month, product category and customer city."""
    sources = [
        read_table(spark, data_dir, n)
        for n in ("order_feed", "customer_feed", "products")
    ]
    return load_sales_mart(*sources, scratch_folder(spark, "mart"))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension covering the full range of order dates."""
    feed = read_table(spark, data_dir, "order_feed")
    return load_date_dimension(feed, scratch_folder(spark, "dates"))


def partitioned_range_total(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 1),
    last_day: date = date(2025, 3, 31),
) -> DataFrame:
    """Return the order count and total amount for a date range, using partition pruning."""
    fact = star_fact_table(spark, scratch_folder(spark, "dated-fact"))
    fact.replace(to_star_fact_rows(read_table(spark, data_dir, "order_feed")))
    return fact.read_days(first_day, last_day).agg(
        count("*").alias("order_count"), sum_money("total_amount").alias("total_amount")
    )


def _aggregate_by_dimension(
    orders: DataFrame, dimension: DataFrame, join_key: str, by: Sequence[str]
) -> DataFrame:
    """Aggregate order count, quantity and amount by columns of the orders and one dimension."""
    measures = {
        "order_count": lit(1),
        "total_quantity": col("quantity"),
        "total_cents": cents("total_amount"),
    }
    totals = roll_up(orders, [(join_key, dimension, join_key)], by, measures)
    return totals.withColumn("total_amount", cents_to_dollars("total_cents")).drop(
        "total_cents"
    )
