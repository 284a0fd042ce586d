"""Hourly totals of captured payments, updated incrementally from payment gateway events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from martwork.functions.dates import truncate_to_hour
from martwork.functions.numbers import cents, cents_to_dollars
from martwork.model.payments import captured
from martwork.sources.files import join_path, scratch_folder
from martwork.sources.versioned import AppendOnlyTable, VersionedTable, shard_by_month
from martwork.streaming.runner import (
    build_foreach_batch_writer,
    run_streams,
    stream_table,
)
from martwork.streaming.sinks import add_to_totals, append_new_keys

_KEYS = ("hour_start", "currency")
_COUNTED_SCHEMA = (
    "payment_id bigint, hour_start timestamp_ntz, currency string, total_cents bigint"
)
_TOTALS_SCHEMA = """
    hour_start timestamp_ntz, currency string, payment_count bigint, total_cents bigint"""


def hourly_totals_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of payment counts and unconverted totals in cents, by hour and currency."""
    path = join_path(root, "hourly_payment_totals")
    return VersionedTable(spark, path, _TOTALS_SCHEMA, shard_by_month("hour_start"))


def maintain_hourly_totals(payments: DataFrame, root: str) -> list[DataStreamWriter]:
    """Add each captured payment to its event-time hour exactly once, however late it arrives.

    Each micro-batch first records its new payments, then adds only those to the totals. Both
    writes are idempotent, so replaying the batch recovers from a failure between them.
    """
    spark = payments.sparkSession
    dedup_table = AppendOnlyTable(
        spark, join_path(root, "counted_payments"), _COUNTED_SCHEMA
    )
    totals_table = hourly_totals_table(spark, root)
    captured_df = captured(payments).filter(isnotnull("paid_at"))
    payment_events_df = captured_df.select(
        "payment_id",
        truncate_to_hour("paid_at").alias("hour_start"),
        "currency",
        cents("amount").alias("total_cents"),
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        new_payments_df = append_new_keys(dedup_table, batch_df, "payment_id", load_id)
        increments_df = new_payments_df.drop("payment_id").withColumn(
            "payment_count", lit(1)
        )
        add_to_totals(totals_table, increments_df, _KEYS, load_id)

    return [
        build_foreach_batch_writer(
            payment_events_df, root, "maintain_hourly_totals", process_batch
        )
    ]


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the payment stream and return captured payment totals by hour and currency."""
    root = scratch_folder(spark, "payment-stream")
    run_streams(maintain_hourly_totals(stream_table(spark, data_dir, "payments"), root))
    totals_df = hourly_totals_table(spark, root).read()
    return totals_df.select(
        *_KEYS, "payment_count", cents_to_dollars("total_cents").alias("total_amount")
    )
