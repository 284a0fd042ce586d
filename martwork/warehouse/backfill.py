"""Daily loads and backfills of order changes, partitioned by change date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit

from martwork.functions.dates import to_calendar_date
from martwork.functions.numbers import sum_money
from martwork.model.feeds import order_value, filter_updated_between
from martwork.sources.files import join_path
from martwork.sources.layout import DatePartitionedTable

_SCHEMA = """
    change_id bigint, order_id bigint, order_status string, total_amount double,
    change_date date, loaded_by string"""


def daily_changes_table(spark: SparkSession, warehouse: str) -> DatePartitionedTable:
    """Return the order changes table, partitioned by day."""
    path = join_path(warehouse, "daily_order_changes")
    return DatePartitionedTable(spark, path, _SCHEMA, "change_date", day_folders=True)


def to_daily_changes(order_feed: DataFrame, loaded_by: str) -> DataFrame:
    """Return deduplicated, timestamped changes in the table schema, tagged with ``loaded_by``."""
    changes = order_feed.filter(isnotnull("updated_at")).select(
        "change_id",
        "order_id",
        "order_status",
        order_value(),
        to_calendar_date("updated_at").alias("change_date"),
    )
    return changes.distinct().withColumn("loaded_by", lit(loaded_by))


def load_day(order_feed: DataFrame, warehouse: str, day: date) -> DataFrame:
    """Overwrite one day's partition with the changes received so far, and return its rows."""
    target = daily_changes_table(order_feed.sparkSession, warehouse)
    target.replace_days(
        to_daily_changes(filter_updated_between(order_feed, day, day), "daily"),
        day,
        day,
    )
    return target.read_days(day, day)


def backfill_days(
    order_feed: DataFrame, warehouse: str, first_day: date, last_day: date
) -> DataFrame:
    """Overwrite only the partitions in the date range, picking up late-arriving changes.

    The backfill is idempotent. Returns daily totals for the entire table.
    """
    target = daily_changes_table(order_feed.sparkSession, warehouse)
    changes = to_daily_changes(
        filter_updated_between(order_feed, first_day, last_day), "backfill"
    )
    target.replace_days(changes, first_day, last_day)
    return (
        target.read()
        .groupBy("change_date", "loaded_by")
        .agg(
            count("*").alias("change_count"),
            sum_money("total_amount").alias("total_amount"),
        )
        .select("change_date", "change_count", "total_amount", "loaded_by")
    )
