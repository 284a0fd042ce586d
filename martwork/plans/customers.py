"""Customer and sales reports built from the order and customer feeds."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from martwork.functions.dates import to_calendar_date, within_last_days
from martwork.functions.numbers import cents, cents_to_dollars, sum_money
from martwork.model import BUSINESS_DATE
from martwork.model.feeds import (
    CUSTOMER_KEY,
    VERSION_COLUMNS,
    get_completed_orders,
    get_current_orders,
    get_customer_changes,
    get_latest_customers,
    order_value,
)
from martwork.operators.as_of import as_of_join
from martwork.operators.ordering import asc, desc
from martwork.operators.ranking import top_position
from martwork.sources.tables import read_table


def customer_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed orders and spend per known customer.

    Flags repeat buyers and ranks the top three customers by spend.
    """
    feed = read_table(spark, data_dir, "order_feed")
    orders = get_completed_orders(feed, "customer_id", order_value())
    customers = get_latest_customers(
        read_table(spark, data_dir, "customer_feed"), "customer_name"
    )
    spend = orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        sum_money("total_amount").alias("total_spent"),
        try_divide(sum_money("total_amount"), count("total_amount")).alias(
            "avg_order_value"
        ),
        (count("*") > 1).alias("is_repeat"),
    )
    report = customers.drop(*VERSION_COLUMNS).join(spend, "customer_id")
    sort_order = [desc("total_spent"), asc("customer_id")]
    return report.withColumn("top_position", top_position(report, sort_order, 3))


def daily_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total value of completed orders per order date."""
    order_date = to_calendar_date("created_at").alias("order_date")
    orders = get_completed_orders(
        read_table(spark, data_dir, "order_feed"), order_date, order_value()
    )
    return orders.groupBy("order_date").agg(
        count("*").alias("order_count"), sum_money("total_amount").alias("total_sales")
    )


def inactive_customers(
    spark: SparkSession, data_dir: str, today: date = BUSINESS_DATE, days: int = 30
) -> DataFrame:
    """Return customers who have ordered, but not within the last ``days`` days."""
    orders = get_current_orders(
        read_table(spark, data_dir, "order_feed"), "customer_id", "created_at"
    )
    return (
        orders.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(to_calendar_date(F.max("created_at")).alias("last_order_date"))
        .filter(~within_last_days("last_order_date", days, today))
        .withColumn("days_inactive", datediff(lit(today), "last_order_date"))
    )


def customers_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered customers with no orders, not even cancelled or deleted ones."""
    detail_cols = ("customer_name", "city", "signup_date")
    customers = get_latest_customers(
        read_table(spark, data_dir, "customer_feed"), *detail_cols
    )
    buyer_ids = (
        read_table(spark, data_dir, "order_feed").select("customer_id").distinct()
    )
    return customers.join(buyer_ids, "customer_id", "left_anti").select(
        "customer_id", *detail_cols
    )


def purchases_in_both_years(
    spark: SparkSession, data_dir: str, year: int = 2025, other_year: int = 2026
) -> DataFrame:
    """Return the customer and product pairs with a completed order in both years.

    This is the intersection of the two years' pairs, computed in one pass instead of two.
    """
    feed = read_table(spark, data_dir, "order_feed")
    orders = get_completed_orders(
        feed, "customer_id", "product_id", F.year("created_at").alias("year")
    )
    in_both_years = bool_or(col("year") == year) & bool_or(col("year") == other_year)
    pairs = orders.filter(col("year").isin(year, other_year)).groupBy(
        "customer_id", "product_id"
    )
    return pairs.agg(in_both_years.alias("in_both")).filter("in_both").drop("in_both")


def orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's city as of the order's creation time."""
    feed = read_table(spark, data_dir, "order_feed")
    orders = get_current_orders(feed, "customer_id", "created_at", order_value()).drop(
        *VERSION_COLUMNS
    )
    versions = get_customer_changes(
        read_table(spark, data_dir, "customer_feed"), "city"
    )
    joined = as_of_join(
        orders,
        versions,
        CUSTOMER_KEY,
        fact_order=("created_at", "order_id"),
        version_order=VERSION_COLUMNS,
    )
    return joined.select(
        *orders.columns, "version.city", col("version.updated_at").alias("valid_from")
    )


def orders_after_signup(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Return each customer's order count and value from signup through ``days`` days later.

    Customers with no orders in that period are included.
    """
    feed = read_table(spark, data_dir, "order_feed")
    orders = get_current_orders(
        feed, "customer_id", to_calendar_date("created_at").alias("day"), order_value()
    )
    # Pre-aggregate to one row per customer and day to limit join skew from high-volume customers.
    daily_totals = orders.groupBy("customer_id", "day").agg(
        count("*").alias("orders"), F.sum(cents("total_amount")).alias("cents")
    )
    customers = get_latest_customers(
        read_table(spark, data_dir, "customer_feed"), "signup_date"
    )

    def sum_in_window(column: str) -> Column:
        is_in_window = col("day").between(col("signup_date"), col("window_end"))
        return F.sum(when(is_in_window, col(column)))

    return (
        customers.withColumn("window_end", date_add("signup_date", days))
        .join(daily_totals, "customer_id", "left")
        .groupBy("customer_id", "signup_date", "window_end")
        .agg(
            zeroifnull(sum_in_window("orders")).alias("order_count"),
            cents_to_dollars(sum_in_window("cents")).alias("total_amount"),
        )
    )
