"""Incrementally refresh the bronze, silver and gold layers from newly fetched order changes.

Each run computes deltas to the daily totals, so its cost scales with the batch size. Totals for
unaffected days are not recomputed, and unaffected months are not read.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from martwork.functions.dates import to_calendar_date, timestamp_literal
from martwork.functions.numbers import cents, cents_to_dollars
from martwork.model import BUSINESS_DATE
from martwork.model.feeds import (
    ORDER_KEY,
    VERSION_COLUMNS,
    fetched_before,
    is_completed,
    order_changes,
    order_value,
)
from martwork.operators.changes import is_newer, join_old_and_new, upsert
from martwork.operators.dedup import latest_per_key
from martwork.sources.files import join_path, scratch_folder
from martwork.sources.tables import SCHEMAS, read_table
from martwork.sources.versioned import (
    AppendOnlyTable,
    VersionedTable,
    shard_by_id_range,
    shard_by_month,
)
from martwork.warehouse.bookkeeping import HighWaterMark, load_id_from_mark

REFRESH_JOB = "gold_refresh"

_KEYS = ("order_date", "product_id")
_SILVER_SCHEMA = """
    order_id bigint, updated_at timestamp_ntz, change_id bigint, order_date date,
    product_id bigint, total_amount double, order_status string, is_deleted int"""
_GOLD_SCHEMA = """
    order_date date, product_id bigint, order_count bigint, priced_count bigint,
    total_cents bigint"""


class SalesLayers(NamedTuple):
    """Tables for raw changes, latest order states, daily product sales and per-run adjustments."""

    bronze: AppendOnlyTable
    silver: VersionedTable
    gold: VersionedTable
    adjustments: AppendOnlyTable


def get_sales_layers(spark: SparkSession, root: str) -> SalesLayers:
    """Return the tables maintained by the refresh job."""
    silver_path = join_path(root, "silver", "order_states")
    gold_path = join_path(root, "gold", "daily_product_sales")
    return SalesLayers(
        AppendOnlyTable(
            spark, join_path(root, "bronze", "order_feed"), SCHEMAS["order_feed"]
        ),
        VersionedTable(
            spark, silver_path, _SILVER_SCHEMA, shard_by_id_range("order_id")
        ),
        VersionedTable(spark, gold_path, _GOLD_SCHEMA, shard_by_month("order_date")),
        AppendOnlyTable(
            spark, join_path(root, "audit", "sales_adjustments"), _GOLD_SCHEMA
        ),
    )


def refresh_gold(order_feed: DataFrame, root: str) -> DataFrame:
    """Load rows fetched after the high-water mark into all layers and return the gold table.

    Writes are idempotent, keyed by a load ID derived from the high-water mark, and adjustments are
    written before silver is updated. An interrupted run can therefore be safely retried.
    """
    spark = order_feed.sparkSession
    layers = get_sales_layers(spark, root)
    high_water_mark = HighWaterMark(spark, root, REFRESH_JOB)
    start_time = high_water_mark.read(datetime.min)
    batch_df = order_feed.filter(col("fetched_at") > timestamp_literal(start_time))
    load_id = load_id_from_mark(start_time)
    if not batch_df.isEmpty():
        bronze_df = layers.bronze.append(batch_df, load_id)
        latest_states = _get_latest_states(bronze_df)
        shards_expr = collect_set(when(isnotnull("order_id"), layers.silver.shard))
        max_fetched_at, affected_shards = bronze_df.agg(
            F.max("fetched_at"), shards_expr
        ).first()
        adjustments = _compute_adjustments(
            layers.silver.read(affected_shards), latest_states
        )
        stored_adjustments = layers.adjustments.append(adjustments, load_id)
        upsert_by_version = partial(upsert, keys=ORDER_KEY, version=VERSION_COLUMNS)
        layers.silver.merge(latest_states, upsert_by_version, load_id, affected_shards)
        layers.gold.merge(stored_adjustments, _apply_adjustments, load_id)
        high_water_mark.advance(max_fetched_at)
    return _convert_to_dollars(layers.gold.read())


def rebuild_gold(spark: SparkSession, root: str) -> DataFrame:
    """Fully rebuild silver and gold from bronze and return the gold table."""
    layers = get_sales_layers(spark, root)
    bronze_df = layers.bronze.read()
    layers.silver.replace(_get_latest_states(bronze_df))
    layers.gold.replace(
        _aggregate_sales(layers.silver.read().withColumn("sign", lit(1)))
    )
    HighWaterMark(spark, root, REFRESH_JOB).advance(
        bronze_df.agg(F.max("fetched_at")).first()[0]
    )
    return _convert_to_dollars(layers.gold.read())


def incremental_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[date] = (date(2026, 1, 1), BUSINESS_DATE),
) -> DataFrame:
    """Return daily product sales snapshots after each earlier run and a final run on all rows."""
    feed = read_table(spark, data_dir, "order_feed")
    root = scratch_folder(spark, "gold-refresh")
    feed_snapshots = [
        *(fetched_before(feed, run_date) for run_date in earlier_runs),
        feed,
    ]
    gold_snapshots = [
        refresh_gold(snapshot, root).select(lit(run_no).alias("run_no"), "*")
        for run_no, snapshot in enumerate(feed_snapshots, start=1)
    ]
    return reduce(DataFrame.union, gold_snapshots)


def _get_latest_states(bronze_df: DataFrame) -> DataFrame:
    order_date = to_calendar_date("created_at").alias("order_date")
    state_columns = (
        order_date,
        "product_id",
        order_value(),
        "order_status",
        "is_deleted",
    )
    return latest_per_key(
        order_changes(bronze_df, *state_columns), ORDER_KEY, VERSION_COLUMNS
    )


def _compute_adjustments(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Compute sales deltas by subtracting each changed order's old state and adding its new one."""
    changed_df = join_old_and_new(existing_df, updates_df, ORDER_KEY, "right").filter(
        isnull("old") | is_newer(VERSION_COLUMNS)
    )
    old_state, new_state = col("old"), col("new")
    signed_states = array(
        old_state.withField("sign", lit(-1)), new_state.withField("sign", lit(1))
    )
    return _aggregate_sales(changed_df.select(inline(signed_states)))


def _aggregate_sales(orders: DataFrame) -> DataFrame:
    sign = col("sign")
    sales = orders.filter(is_completed())
    return sales.groupBy(*_KEYS).agg(
        F.sum(sign).alias("order_count"),
        F.sum(sign * isnotnull("total_amount").cast("int")).alias("priced_count"),
        F.sum(sign * cents("total_amount")).alias("total_cents"),
    )


def _apply_adjustments(gold: DataFrame, adjustments: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in gold.columns if name not in _KEYS]
    return (
        gold.unionByName(adjustments)
        .groupBy(*_KEYS)
        .agg(*sum_exprs)
        .filter("order_count > 0")
    )


def _convert_to_dollars(gold: DataFrame) -> DataFrame:
    total_sales = when(col("priced_count") > 0, cents_to_dollars("total_cents"))
    return gold.select(*_KEYS, "order_count", total_sales.alias("total_sales"))
