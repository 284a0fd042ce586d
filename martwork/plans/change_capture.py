"""Change data capture (CDC) reports: daily changes, late-arriving data, snapshot diffs and SCD2."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, isnull, when

from martwork.functions.dates import to_calendar_date, timestamp_literal
from martwork.model import BUSINESS_DATE
from martwork.model.feeds import (
    CUSTOMER_KEY,
    ORDER_KEY,
    VERSION_COLUMNS,
    get_customer_changes,
    is_deleted,
    order_changes,
    order_value,
    filter_updated_between,
)
from martwork.operators.changes import (
    any_column_changed,
    classify_changes,
    pair_previous_and_latest,
)
from martwork.sources.tables import read_table


def daily_change_slice(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DATE
) -> DataFrame:
    """Return the deduplicated order changes made on ``day``, regardless of fetch time."""
    changes = filter_updated_between(
        read_table(spark, data_dir, "order_feed"), day, day
    )
    detail_cols = (
        "customer_id",
        "quantity",
        "price",
        "order_status",
        "updated_at",
        "is_deleted",
    )
    return changes.select("change_id", "order_id", *detail_cols).distinct()


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per fetch date, the late changes a daily load with a strict watermark would miss."""
    changes = read_table(spark, data_dir, "order_feed").select(
        "change_id", "updated_at", to_calendar_date("fetched_at").alias("fetch_date")
    )
    # With one row per day, this table is small enough for an unpartitioned window and a broadcast.
    prior_days_window = Window.orderBy("fetch_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = changes.groupBy("fetch_date").agg(
        F.max(F.max("updated_at")).over(prior_days_window).alias("mark")
    )
    is_late = col("updated_at") <= col("mark")
    return (
        changes.distinct()
        .join(broadcast(watermarks), "fetch_date")
        .groupBy("fetch_date", "mark")
        .agg(
            count("*").alias("change_count"),
            count_if(is_late).alias("late_changes"),
            count_if(isnull("updated_at")).alias("undated_changes"),
            F.min(when(is_late, col("updated_at"))).alias("oldest_late"),
        )
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, since: date = date(2026, 1, 1)
) -> DataFrame:
    """Return the orders inserted, updated or deleted between the start of ``since`` and now."""
    feed = read_table(spark, data_dir, "order_feed")
    tracked_cols = ("customer_id", "product_id", "quantity", "price", "order_status")
    changes = order_changes(
        feed, *tracked_cols, order_value(), is_deleted().alias("is_gone")
    )
    pairs = pair_previous_and_latest(
        changes,
        ORDER_KEY,
        VERSION_COLUMNS,
        col("updated_at") < timestamp_literal(since),
    )
    active_versions = {
        side: when(~col(side)["is_gone"], col(side)) for side in ("old", "new")
    }
    return classify_changes(pairs.withColumns(active_versions), tracked_cols).select(
        "order_id",
        "change_type",
        col("old.order_status").alias("old_status"),
        col("new.order_status").alias("new_status"),
        col("old.total_amount").alias("old_amount"),
        col("new.total_amount").alias("new_amount"),
    )


def scd2_detect_changes(
    spark: SparkSession, data_dir: str, last_load: date = date(2025, 9, 1)
) -> DataFrame:
    """Return customers needing an SCD2 version: new, or with a changed city since ``last_load``."""
    feed = read_table(spark, data_dir, "customer_feed")
    changes = get_customer_changes(feed, "customer_name", "city", "fetched_at")
    pairs = pair_previous_and_latest(
        changes,
        CUSTOMER_KEY,
        VERSION_COLUMNS,
        col("fetched_at") < timestamp_literal(last_load),
    )
    return pairs.filter(isnull("old") | any_column_changed(["city"])).select(
        "customer_id",
        when(isnull("old"), "new").otherwise("moved").alias("change_type"),
        "new.customer_name",
        col("old.city").alias("old_city"),
        col("new.city").alias("new_city"),
    )
