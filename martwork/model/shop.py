"""Sales from the flat shop export. Orders exported more than once are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from martwork.functions.dates import parse_iso_date
from martwork.functions.nested import or_default
from martwork.model import UNKNOWN


def revenue() -> Column:
    """Compute a row's revenue, which is null if amount or quantity is null."""
    return col("amount") * col("quantity")


def completed(shop_orders: DataFrame) -> DataFrame:
    """Return completed orders."""
    return shop_orders.filter(col("order_status") == "completed")


def with_valid_order_date(shop_orders: DataFrame) -> DataFrame:
    """Parse ``order_date`` as a date and drop rows where it is missing or invalid."""
    parsed_df = shop_orders.withColumn("order_date", parse_iso_date("order_date"))
    return parsed_df.filter(isnotnull("order_date"))


def undated(shop_orders: DataFrame) -> DataFrame:
    """Return the rows that ``with_valid_order_date`` drops, unchanged."""
    return shop_orders.filter(parse_iso_date("order_date").isNull())


def cleaned(shop_orders: DataFrame) -> DataFrame:
    """Drop rows without a valid date, fill in missing customer names and add ``revenue``.

    A date cannot be imputed, but a sale without a customer name is still valid.
    """
    return with_valid_order_date(shop_orders).withColumns(
        {"customer_name": or_default("customer_name", UNKNOWN), "revenue": revenue()}
    )
