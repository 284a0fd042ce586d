"""A mutable orders table and a sales fact table synced from it incrementally.

Deletes are soft: they flag the order and advance its update timestamp. This lets the next
incremental run detect them, whereas it would miss a hard delete.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from martwork.functions.dates import timestamp_literal
from martwork.model.feeds import ORDER_KEY, VERSION_COLUMNS, filter_updated_after
from martwork.operators.changes import is_newer, join_old_and_new
from martwork.operators.dedup import latest_per_key
from martwork.sources.files import join_path, scratch_folder, write_with_metrics
from martwork.sources.tables import read_table
from martwork.sources.versioned import VersionedTable, shard_by_id_range
from martwork.warehouse.bookkeeping import HighWaterMark
from martwork.warehouse.incremental import (
    INITIAL_HIGH_WATER_MARK,
    to_sales_fact_rows,
    upsert_sales,
)

SYNC_JOB = "order_sales_sync"

_ORDERS_SCHEMA = """
    order_id bigint, customer_id bigint, total_amount double, order_status string,
    updated_at timestamp_ntz, is_deleted int, change_id bigint"""


def order_book(spark: SparkSession, warehouse: str) -> VersionedTable:
    """Return the orders table maintained by ``change_orders``."""
    path = join_path(warehouse, "order_book")
    return VersionedTable(spark, path, _ORDERS_SCHEMA, shard_by_id_range("order_id"))


def change_orders(order_feed: DataFrame, warehouse: str) -> DataFrame:
    """Upsert each order's latest change into the orders table, and return all its rows.

    New orders are inserted as is. For existing orders, a delete updates only the delete flag and
    version columns, and any other change replaces the row. Changes no newer than it are ignored.
    """

    def merge_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
        old, new = col("old"), col("new")
        soft_deleted = old
        for name in ("is_deleted", *VERSION_COLUMNS):
            soft_deleted = soft_deleted.withField(name, new[name])
        updated = when(new["is_deleted"] == 1, soft_deleted).otherwise(new)
        row = (
            when(old.isNull(), new)
            .when(is_newer(VERSION_COLUMNS), updated)
            .otherwise(old)
        )
        latest = latest_per_key(
            changes.select(*existing.columns), ORDER_KEY, VERSION_COLUMNS
        )
        joined = join_old_and_new(existing, latest, ORDER_KEY)
        return joined.withColumn("row", row).select(*ORDER_KEY, "row.*")

    orders_table = order_book(order_feed.sparkSession, warehouse)
    orders_table.merge(to_sales_fact_rows(order_feed), merge_changes)
    return orders_table.read()


def sync_order_sales(
    spark: SparkSession,
    warehouse: str,
    run_no: int,
    initial_mark: datetime = INITIAL_HIGH_WATER_MARK,
) -> DataFrame:
    """Upsert orders updated after the high-water mark into the fact table, and return the table.

    The high-water mark is committed last and the upsert is idempotent, so retries are safe.
    """
    schema = f"{_ORDERS_SCHEMA}, run_no int"
    path = join_path(warehouse, "fact_order_sales")
    fact = VersionedTable(spark, path, schema, shard_by_id_range("order_id"))
    high_water_mark = HighWaterMark(spark, warehouse, SYNC_JOB)
    staged, metrics = write_with_metrics(
        filter_updated_after(
            order_book(spark, warehouse).read(), high_water_mark.read(initial_mark)
        ),
        join_path(warehouse, "staging", SYNC_JOB),
        newest=F.max("updated_at"),
        shards=collect_set(fact.shard),
    )
    upsert_sales(fact, staged.withColumn("run_no", lit(run_no)), metrics["shards"])
    high_water_mark.advance(metrics["newest"])
    return fact.read()


def order_change_cycle(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2026, 1, 1)
) -> DataFrame:
    """Return the fact table after an initial sync, an incremental sync and a no-op sync."""
    feed = read_table(spark, data_dir, "order_feed")
    warehouse = scratch_folder(spark, "change-cycle")
    is_incremental = col("updated_at") >= timestamp_literal(cutoff_date)
    for run_no, changes in enumerate(
        [feed.filter(~is_incremental), feed.filter(is_incremental)], start=1
    ):
        change_orders(changes, warehouse)
        sync_order_sales(spark, warehouse, run_no)
    return sync_order_sales(spark, warehouse, run_no=3).drop("change_id")
