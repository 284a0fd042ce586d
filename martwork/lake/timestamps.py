"""Load the shop export, parsing date strings as timestamps in strict or lenient mode."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from martwork.functions.dates import (
    format_timestamp,
    timestamp_literal,
    parse_timestamp,
)
from martwork.sources.files import join_path, scratch_folder, write_and_read_back
from martwork.sources.tables import read_table


class DateParseError(ValueError):
    """Raised when a strict load encounters an unparseable date."""


def load_timed_orders(
    shop_orders: DataFrame, output: str, run_time: datetime, lenient: bool = False
) -> DataFrame:
    """Overwrite ``<output>/timed_orders`` with all rows and their parsed timestamps, and return it.

    A strict load raises ``DateParseError`` before writing anything if any date is unparseable. A
    ``lenient`` load keeps such rows with a null timestamp. Both modes allow missing dates.
    """
    ordered_at = parse_timestamp("order_date")
    date_state = (
        when(isnull("order_date"), "missing")
        .when(ordered_at.isNull(), "bad")
        .otherwise("ok")
    )
    if not lenient and (invalid_row := shop_orders.filter(date_state == "bad").first()):
        raise DateParseError(
            f"Row {invalid_row.row_no} has the order date {invalid_row.order_date!r}"
        )
    parsed = shop_orders.select(
        "row_no",
        "order_id",
        date_state.alias("date_state"),
        ordered_at.alias("ordered_at"),
        format_timestamp(ordered_at).alias("ordered_at_text"),
        lit("lenient" if lenient else "strict").alias("load_mode"),
        format_timestamp(timestamp_literal(run_time)).alias("processed_at"),
    )
    return write_and_read_back(parsed, join_path(output, "timed_orders"))


def strict_timestamp_load(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2026, 3, 10, 21)
) -> DataFrame:
    """Load the export in strict mode, falling back to lenient mode if a date fails to parse."""
    orders = read_table(spark, data_dir, "shop_orders")
    output = scratch_folder(spark, "timed")
    try:
        return load_timed_orders(orders, output, run_time)
    except DateParseError:
        return load_timed_orders(orders, output, run_time, lenient=True)
