"""Match streaming orders to their payments, regardless of arrival order or delay.

A stream-stream join would need unbounded state on both sides, or would drop late matches.
Instead, both streams are merged into a table with one row per order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, struct, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from martwork.model.feeds import VERSION_COLUMNS
from martwork.sources.files import join_path, scratch_folder
from martwork.sources.versioned import (
    AppendOnlyTable,
    VersionedTable,
    shard_by_id_range,
)
from martwork.streaming.runner import (
    build_foreach_batch_writer,
    run_streams,
    stream_table,
)
from martwork.streaming.sinks import append_new_keys
from martwork.warehouse.incremental import to_sales_fact_rows

# Structs compare field by field, so the ordering columns come first for max() to pick the latest.
_ORDER_COLUMNS = (*VERSION_COLUMNS, "order_status", "total_amount", "is_deleted")
_PAYMENT_COLUMNS = ("paid_at", "payment_id", "payment_status")
_PAYMENT_FIELDS = "paid_at timestamp_ntz, payment_id bigint, payment_status string"
_MATCH_SCHEMA = f"""
    order_id bigint, payment_count bigint, latest_payment struct<{_PAYMENT_FIELDS}>,
    latest_order struct<updated_at timestamp_ntz, change_id bigint, order_status string,
        total_amount double, is_deleted int>"""


def order_payments(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of each order's latest state, latest payment and payment count."""
    path = join_path(root, "order_payments")
    return VersionedTable(spark, path, _MATCH_SCHEMA, shard_by_id_range("order_id"))


def match_payments(
    order_feed: DataFrame, payments: DataFrame, root: str
) -> list[DataStreamWriter]:
    """Upsert both streams into ``order_payments`` in one query, so the table has a single writer."""
    spark = order_feed.sparkSession
    table = order_payments(spark, root)
    dedup_schema = f"order_id bigint, {_PAYMENT_FIELDS}"
    dedup_table = AppendOnlyTable(
        spark, join_path(root, "matched_payments"), dedup_schema
    )
    payment_struct = struct(*_PAYMENT_COLUMNS).alias("latest_payment")
    order_events_df = to_sales_fact_rows(order_feed).select(
        "order_id", struct(*_ORDER_COLUMNS).alias("latest_order")
    )
    payment_events_df = payments.filter(isnotnull("order_id")).select(
        "order_id", payment_struct
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        is_payment = isnotnull("latest_payment")
        batch_payments_df = batch_df.filter(is_payment).select(
            "order_id", "latest_payment.*"
        )
        new_payments_df = append_new_keys(
            dedup_table, batch_payments_df, "payment_id", load_id
        )
        payment_updates_df = new_payments_df.select(
            "order_id", payment_struct, lit(1).alias("payment_count")
        )
        updates_df = batch_df.filter(~is_payment).unionByName(
            payment_updates_df, allowMissingColumns=True
        )
        table.merge(updates_df, _merge_match_state, load_id)

    events_df = order_events_df.unionByName(payment_events_df, allowMissingColumns=True)
    return [
        build_foreach_batch_writer(events_df, root, "match_payments", process_batch)
    ]


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain both streams and return the order and payment status for each order id."""
    root = scratch_folder(spark, "payment-match")
    streams = (
        stream_table(spark, data_dir, name) for name in ("order_feed", "payments")
    )
    run_streams(match_payments(*streams, root))
    found_in = (
        when(isnull("latest_payment"), "orders_only")
        .when(isnull("latest_order"), "payments_only")
        .otherwise("both")
    )
    order_payments_df = order_payments(spark, root).read()
    return order_payments_df.select(
        "order_id",
        found_in.alias("found_in"),
        "latest_order.order_status",
        "latest_order.total_amount",
        "latest_order.is_deleted",
        "payment_count",
        "latest_payment.payment_status",
        "latest_payment.paid_at",
    )


def _merge_match_state(stored: DataFrame, news: DataFrame) -> DataFrame:
    latest_exprs = [
        F.max(name).alias(name) for name in ("latest_order", "latest_payment")
    ]
    payment_count = zeroifnull(F.sum("payment_count")).alias("payment_count")
    return (
        stored.unionByName(news).groupBy("order_id").agg(payment_count, *latest_exprs)
    )
