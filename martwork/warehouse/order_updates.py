"""Order table updates: upserts, soft deletes, refunds and change data capture (CDC) replication."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit

from martwork.model.feeds import (
    ORDER_KEY,
    VERSION_COLUMNS,
    get_current_orders,
    fetched_before,
    fetched_since,
    is_deleted,
    order_changes,
    order_value,
)
from martwork.model.payments import refunded
from martwork.operators.changes import (
    AUDIT_SCHEMA,
    get_load_action,
    audited_upsert,
    soft_delete,
    update_from,
    upsert,
)
from martwork.sources.files import join_path, scratch_folder
from martwork.sources.tables import read_table
from martwork.sources.versioned import VersionedTable, shard_by_id_range

_ORDER_STATE_COLUMNS = ("order_id", "customer_id", "order_status", "updated_at")
_ORDERS_SCHEMA = """
    order_id bigint, customer_id bigint, order_status string, updated_at timestamp_ntz,
    change_id bigint"""
_AUDITED_FACT_SCHEMA = f"{_ORDERS_SCHEMA}, total_amount double, {AUDIT_SCHEMA}"
_REPLICA_SCHEMA = """
    order_id bigint, change_id bigint, customer_id bigint, product_id bigint, quantity bigint,
    price double, order_status string, updated_at timestamp_ntz, is_deleted int"""


def original_orders_table(spark: SparkSession, warehouse: str) -> VersionedTable:
    """Return the orders table with its initial schema: customer and status, without flags."""
    return _order_sharded_table(spark, join_path(warehouse, "orders"), _ORDERS_SCHEMA)


def flagged_orders_table(spark: SparkSession, warehouse: str) -> VersionedTable:
    """Return the orders table with delete and refund flags added. Use this for all updates."""
    orders = original_orders_table(spark, warehouse).add_column(
        "is_deleted", "int", default=0
    )
    return orders.add_column("refund_applied", "boolean", default=False)


def load_original_orders(order_feed: DataFrame, warehouse: str) -> DataFrame:
    """Load the feed's current orders into the orders table. This load is applied only once."""
    orders = original_orders_table(order_feed.sparkSession, warehouse)

    def build_snapshot(_target: DataFrame, changes: DataFrame) -> DataFrame:
        return get_current_orders(changes, "customer_id", "order_status")

    orders.merge(order_feed, build_snapshot, load_id="original")
    return orders.read()


def merge_order_batch(order_feed: DataFrame, warehouse: str, load_id: str) -> DataFrame:
    """Upsert a batch into the audited fact table; return the table with this load's ``action``."""
    path = join_path(warehouse, "fact_orders")
    fact = _order_sharded_table(order_feed.sparkSession, path, _AUDITED_FACT_SCHEMA)
    changes = order_changes(order_feed, "customer_id", order_value(), "order_status")
    merge_fn = partial(
        audited_upsert, keys=ORDER_KEY, version=VERSION_COLUMNS, load_id=load_id
    )
    fact.merge(changes, merge_fn, load_id)
    return fact.read().withColumn(
        "action", get_load_action(load_id, otherwise="untouched")
    )


def apply_delete_requests(order_feed: DataFrame, warehouse: str) -> DataFrame:
    """Soft-delete stored orders that have a newer delete in the feed, and return the table."""
    orders = flagged_orders_table(order_feed.sparkSession, warehouse)
    deletes = order_changes(order_feed.filter(is_deleted()))
    orders.merge(deletes, partial(soft_delete, keys=ORDER_KEY, version=VERSION_COLUMNS))
    return orders.read()


def apply_refunds(payments: DataFrame, warehouse: str) -> DataFrame:
    """Set the status of completed orders with a refund to ``Refund``, and return the table."""
    orders = flagged_orders_table(payments.sparkSession, warehouse)
    updates = {
        "order_status": lit("Refund"),
        "updated_at": greatest("updated_at", "source.refunded_at"),
        "refund_applied": lit(True),
    }

    def merge_refunds(target: DataFrame, refunds: DataFrame) -> DataFrame:
        latest = refunds.groupBy(*ORDER_KEY).agg(F.max("paid_at").alias("refunded_at"))
        return update_from(
            target, latest, ORDER_KEY, col("order_status") == "Completed", updates
        )

    orders.merge(refunded(payments), merge_refunds)
    return orders.read()


def replicate_orders(order_feed: DataFrame, warehouse: str) -> DataFrame:
    """Apply a CDC batch to the replica table and return its non-deleted orders.

    Changes are ordered by log position (``change_id``) only. Deletes are retained as tombstones,
    so an older change arriving in a later batch cannot restore a deleted order.
    """
    path = join_path(warehouse, "orders_replica")
    replica = _order_sharded_table(order_feed.sparkSession, path, _REPLICA_SCHEMA)
    changes = order_feed.filter(isnotnull("order_id"))
    replica.merge(changes, partial(upsert, keys=ORDER_KEY, version=["change_id"]))
    return replica.read().filter(~is_deleted()).drop("is_deleted")


def fact_upsert(
    spark: SparkSession, data_dir: str, batch_from: date = date(2026, 1, 1)
) -> DataFrame:
    """Upsert changes fetched since ``batch_from``; return the fact table with each row's action."""
    feed = read_table(spark, data_dir, "order_feed")
    warehouse = scratch_folder(spark, "fact-upsert")
    merge_order_batch(fetched_before(feed, batch_from), warehouse, "initial")
    fact = merge_order_batch(
        fetched_since(feed, batch_from), warehouse, batch_from.isoformat()
    )
    return fact.select(
        "order_id",
        "customer_id",
        "total_amount",
        "order_status",
        "updated_at",
        "action",
    )


def soft_delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table after adding ``is_deleted`` and applying the feed's deletes."""
    feed = read_table(spark, data_dir, "order_feed")
    warehouse = scratch_folder(spark, "soft-delete")
    load_original_orders(feed.filter(~is_deleted()), warehouse)
    return apply_delete_requests(feed, warehouse).select(
        *_ORDER_STATE_COLUMNS, "is_deleted"
    )


def refund_status_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current orders after applying refunds recorded only by the payment gateway."""
    warehouse = scratch_folder(spark, "refunds")
    load_original_orders(read_table(spark, data_dir, "order_feed"), warehouse)
    orders = apply_refunds(read_table(spark, data_dir, "payments"), warehouse)
    return orders.select(
        *_ORDER_STATE_COLUMNS, col("refund_applied").alias("was_updated")
    )


def change_log_apply(
    spark: SparkSession, data_dir: str, batch_from: date = date(2026, 1, 1)
) -> DataFrame:
    """Return a replica of the orders table after applying its change log in two batches."""
    feed = read_table(spark, data_dir, "order_feed")
    warehouse = scratch_folder(spark, "replica")
    replicate_orders(fetched_before(feed, batch_from), warehouse)
    return replicate_orders(fetched_since(feed, batch_from), warehouse)


def _order_sharded_table(spark: SparkSession, path: str, schema: str) -> VersionedTable:
    return VersionedTable(spark, path, schema, shard_by_id_range("order_id"))
