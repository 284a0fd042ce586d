"""Daily order totals and the corresponding payments in USD."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    zeroifnull,
)

from martwork.functions.dates import to_calendar_date
from martwork.functions.numbers import cents, cents_to_dollars, sum_money
from martwork.model.feeds import get_current_orders, order_value
from martwork.model.payments import captured
from martwork.session import run_concurrently
from martwork.sources.files import join_path, scratch_folder, write_and_read_back
from martwork.sources.tables import read_table

# USD per unit of each currency.
USD_EXCHANGE_RATES = {"USD": 1, "EUR": 1.1, "GBP": 1.25, "INR": 0.012}


def load_daily_payments(
    order_feed: DataFrame,
    payments: DataFrame,
    warehouse: str,
    rates: Mapping[str, float] = USD_EXCHANGE_RATES,
) -> DataFrame:
    """Overwrite and return the order and payment totals by order date.

    Captured payments are deduplicated and aggregated per order before the join, so split payments
    never double-count an order. Payments in a currency with no exchange rate are quarantined.
    """
    decimal_rates = [
        lit(Decimal(str(rate))).cast("decimal(18,10)") for rate in rates.values()
    ]
    rate = map_from_arrays(lit(list(rates)), array(*decimal_rates))[col("currency")]
    captured_payments = captured(payments).withColumn("rate", rate)
    payments_without_rate = (
        captured_payments.filter(isnull("rate")).drop("rate").distinct()
    )
    paid_per_order = (
        captured_payments.filter(isnotnull("rate"))
        .select(
            "payment_id", "order_id", zeroifnull(cents("amount")).alias("cents"), "rate"
        )
        .distinct()
        .groupBy("order_id")
        .agg(
            F.sum(col("cents").cast("decimal(19,0)") * col("rate")).alias("paid_cents")
        )
    )
    orders = get_current_orders(
        order_feed, to_calendar_date("created_at").alias("order_date"), order_value()
    )
    totals = (
        orders.join(paid_per_order, "order_id", "left")
        .groupBy("order_date")
        .agg(
            count("*").alias("order_count"),
            count("paid_cents").alias("paid_orders"),
            zeroifnull(sum_money("total_amount")).alias("order_total"),
            zeroifnull(cents_to_dollars(F.sum("paid_cents")).cast("double")).alias(
                "paid_usd"
            ),
        )
    )
    stored_totals, _ = run_concurrently(
        order_feed.sparkSession,
        lambda: write_and_read_back(
            totals, join_path(warehouse, "daily_order_payments")
        ),
        lambda: write_and_read_back(
            payments_without_rate,
            join_path(warehouse, "quarantine", "payments_without_rate"),
        ),
    )
    return stored_totals


def orders_payments_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the daily order count, paid order count, order value and USD paid."""
    sources = [read_table(spark, data_dir, name) for name in ("order_feed", "payments")]
    return load_daily_payments(*sources, scratch_folder(spark, "daily-payments"))
