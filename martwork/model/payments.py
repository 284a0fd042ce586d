"""Filters for payment gateway messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, trim

from martwork.functions.text import ascii_upper


def captured(payments: DataFrame) -> DataFrame:
    """Return captured payments with normalized currency codes. Resent messages are not deduplicated."""
    captured_df = payments.filter(col("payment_status") == "captured")
    return captured_df.withColumn("currency", ascii_upper(trim("currency")))


def refunded(payments: DataFrame) -> DataFrame:
    """Return refund messages with a non-null ``paid_at``."""
    return payments.filter((col("payment_status") == "refunded") & isnotnull("paid_at"))
