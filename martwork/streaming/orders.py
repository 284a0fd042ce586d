"""Streaming jobs for order changes: validation, deduplication, fact upserts and hourly totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from martwork.functions.numbers import cents, cents_to_dollars
from martwork.model.feeds import delete_flag, order_change_rules, order_value
from martwork.operators.quality import split_by_rules
from martwork.sources.files import join_path, scratch_folder
from martwork.sources.lake import Lake
from martwork.sources.tables import SCHEMAS
from martwork.sources.versioned import AppendOnlyTable
from martwork.streaming.hourly import HourlyTotals
from martwork.streaming.runner import (
    build_foreach_batch_writer,
    run_streams,
    stream_table,
    build_parquet_writer,
)
from martwork.streaming.sinks import append_new_keys
from martwork.warehouse.incremental import (
    to_sales_fact_rows,
    sales_fact_table,
    upsert_sales,
)

_CHANGES_SCHEMA = SCHEMAS["order_feed"]


def distinct_changes_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    """Return the table of deduplicated order changes."""
    return AppendOnlyTable(
        spark, join_path(root, "distinct_order_changes"), _CHANGES_SCHEMA
    )


def ingest_order_changes(order_feed: DataFrame, root: str) -> list[DataStreamWriter]:
    """Append valid changes to ``silver/order_changes`` and quarantine invalid ones."""
    valid_df, invalid_df = split_by_rules(order_feed, order_change_rules())
    cleaned_df = valid_df.select(
        "change_id",
        "order_id",
        "customer_id",
        order_value(),
        "order_status",
        "updated_at",
        delete_flag(),
        "fetched_at",
    )
    return [
        build_parquet_writer(cleaned_df, root, "silver", "order_changes"),
        build_parquet_writer(invalid_df, root, "quarantine", "order_changes"),
    ]


def drop_redeliveries(order_feed: DataFrame, root: str) -> list[DataStreamWriter]:
    """Deduplicate changes into ``distinct_changes_table``, however late the duplicates arrive."""
    table = distinct_changes_table(order_feed.sparkSession, root)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        append_new_keys(table, batch_df, "change_id", load_id)

    return [
        build_foreach_batch_writer(order_feed, root, "drop_redeliveries", process_batch)
    ]


def maintain_sales_fact(order_feed: DataFrame, root: str) -> list[DataStreamWriter]:
    """Upsert each micro-batch of changes into the sales fact table."""
    fact_table = sales_fact_table(order_feed.sparkSession, root)

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        upsert_sales(fact_table, batch_df)

    return [
        build_foreach_batch_writer(
            to_sales_fact_rows(order_feed), root, "maintain_sales_fact", process_batch
        )
    ]


def count_hourly_changes(
    order_feed: DataFrame, root: str, delay_hours: int = 72
) -> DataFrame:
    """Drain the feed and publish row counts by closed hour and status to ``gold/hourly_changes``.

    A window closes once changes made ``delay_hours`` after its end have been processed. Its count
    is then final, and late rows go to ``quarantine/late_hourly_changes``. Redelivered changes are
    not deduplicated. Returns all published windows.
    """
    measures = {"row_count": lit(1)}
    hourly_totals = HourlyTotals(
        order_feed, root, "hourly_changes", "updated_at", measures, ["order_status"]
    )
    run_streams(
        [
            build_foreach_batch_writer(
                order_feed, root, "count_hourly_changes", hourly_totals.add
            )
        ]
    )
    hourly_totals.close(timedelta(hours=delay_hours))
    return hourly_totals.published.read()


def publish_hourly_orders(
    order_feed: DataFrame, root: str, delay_hours: int = 72
) -> DataFrame:
    """Drain the feed and publish change count and value per closed hour to ``gold/hourly_orders``.

    Changes are deduplicated by ``change_id``. Those arriving after their window has closed go to
    ``quarantine/late_hourly_orders``. Returns the on-time and late totals of every window.
    """
    measures = {"change_count": lit(1), "total_cents": cents(order_value())}
    hourly_totals = HourlyTotals(
        order_feed, root, "hourly_orders", "updated_at", measures
    )
    dedup_table = AppendOnlyTable(
        order_feed.sparkSession, join_path(root, "counted_changes"), _CHANGES_SCHEMA
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        hourly_totals.add(
            append_new_keys(dedup_table, batch_df, "change_id", load_id), load_id
        )

    run_streams(
        [
            build_foreach_batch_writer(
                order_feed, root, "publish_hourly_orders", process_batch
            )
        ]
    )
    hourly_totals.close(timedelta(hours=delay_hours))
    return hourly_totals.account().select(
        "hour_start",
        zeroifnull("timely.change_count").alias("change_count"),
        cents_to_dollars("timely.total_cents").alias("total_amount"),
        zeroifnull("late.change_count").alias("late_count"),
        cents_to_dollars("late.total_cents").alias("late_amount"),
        "is_closed",
    )


def stream_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the order feed and return the silver table of valid changes."""
    root = scratch_folder(spark, "order-stream")
    run_streams(ingest_order_changes(stream_table(spark, data_dir, "order_feed"), root))
    return Lake(spark, root).read("silver", "order_changes")


def stream_orders_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the order feed and return the deduplicated changes."""
    root = scratch_folder(spark, "order-stream")
    run_streams(drop_redeliveries(stream_table(spark, data_dir, "order_feed"), root))
    changes_df = distinct_changes_table(spark, root).read()
    return changes_df.drop("product_id", "created_at", "is_deleted", "fetched_at")


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the order feed and return the resulting sales fact table."""
    root = scratch_folder(spark, "order-stream")
    run_streams(maintain_sales_fact(stream_table(spark, data_dir, "order_feed"), root))
    return sales_fact_table(spark, root).read().drop("change_id")


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order feed row counts by hour and status for the windows closed by the watermark."""
    root = scratch_folder(spark, "order-stream")
    return count_hourly_changes(stream_table(spark, data_dir, "order_feed"), root)
