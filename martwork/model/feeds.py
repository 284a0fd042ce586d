"""Order and customer state derived from change data capture (CDC) feeds.

Each feed row is the full record after a change. Rows may be duplicated or arrive late, so a key's
current state is determined by the highest ``VERSION_COLUMNS`` values rather than by arrival order.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, zeroifnull

from martwork.functions.dates import timestamp_literal, in_date_range
from martwork.operators.dedup import latest_per_key
from martwork.operators.quality import Rules, is_out_of_range

VERSION_COLUMNS = ("updated_at", "change_id")
ORDER_KEY = ("order_id",)
CUSTOMER_KEY = ("customer_id",)

# Spark does not push timestamp_ntz predicates down to Parquet. Partition large feeds by the date
# of updated_at, using this column name, so that incremental reads benefit from partition pruning.
UPDATE_DATE_COLUMN = "updated_date"


def fetched_before(feed: DataFrame, day: date) -> DataFrame:
    """Return rows fetched before the start of ``day``."""
    return feed.filter(col("fetched_at") < timestamp_literal(day))


def fetched_since(feed: DataFrame, day: date) -> DataFrame:
    """Return rows fetched on or after ``day``."""
    return feed.filter(col("fetched_at") >= timestamp_literal(day))


def filter_updated_after(feed: DataFrame, watermark: datetime) -> DataFrame:
    """Return changes made strictly after ``watermark``."""
    if UPDATE_DATE_COLUMN in feed.columns:
        feed = feed.filter(col(UPDATE_DATE_COLUMN) >= watermark.date())
    return feed.filter(col("updated_at") > timestamp_literal(watermark))


def filter_updated_between(
    feed: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return changes made from ``start_date`` through ``end_date``, inclusive."""
    if UPDATE_DATE_COLUMN in feed.columns:
        feed = feed.filter(col(UPDATE_DATE_COLUMN).between(start_date, end_date))
    return feed.filter(in_date_range("updated_at", start_date, end_date))


def order_value() -> Column:
    """Compute an order's ``total_amount``, which is null if quantity or price is null."""
    return (col("quantity") * col("price")).alias("total_amount")


def is_deleted() -> Column:
    """Check whether a row is soft-deleted. Rows that predate the flag count as not deleted."""
    return col("is_deleted").eqNullSafe(1)


def is_completed() -> Column:
    """Check whether an order is completed and not deleted."""
    return (col("order_status") == "Completed") & ~is_deleted()


def delete_flag() -> Column:
    """Return ``is_deleted`` with nulls replaced by 0, as stored in fact tables."""
    return zeroifnull("is_deleted").alias("is_deleted")


def order_change_rules() -> Rules:
    """Return the data quality rules that flag invalid order changes."""
    return {
        "null_order_id": isnull("order_id"),
        "negative_price": is_out_of_range("price", low=0),
    }


def order_changes(order_feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the key, version and given columns from rows with an order id and an update time."""
    valid_df = order_feed.filter(isnotnull("order_id") & isnotnull("updated_at"))
    return valid_df.select(*ORDER_KEY, *VERSION_COLUMNS, *columns)


def get_latest_orders(order_feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record for each order, including soft-deleted orders."""
    return latest_per_key(
        order_changes(order_feed, *columns), ORDER_KEY, VERSION_COLUMNS
    )


def get_current_orders(order_feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record for each order, unless that record is a soft delete."""
    return _filter_latest_orders(order_feed, ~is_deleted(), columns)


def get_completed_orders(order_feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return current orders whose latest status is completed, which excludes those later refunded."""
    return _filter_latest_orders(order_feed, is_completed(), columns)


def get_customer_changes(customer_feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the key, version and given columns from rows with an update time."""
    return customer_feed.filter(isnotnull("updated_at")).select(
        *CUSTOMER_KEY, *VERSION_COLUMNS, *columns
    )


def get_latest_customers(customer_feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record for each customer."""
    return latest_per_key(
        get_customer_changes(customer_feed, *columns), CUSTOMER_KEY, VERSION_COLUMNS
    )


def _filter_latest_orders(
    order_feed: DataFrame, condition: Column, columns: tuple[Column | str, ...]
) -> DataFrame:
    """Filter the latest orders, shuffling ``condition`` as one flag instead of its input columns."""
    orders = get_latest_orders(order_feed, *columns, condition.alias("_wanted"))
    return orders.filter("_wanted").drop("_wanted")
