"""Incremental loads of the order feed, driven by a stored high-water mark."""

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnotnull, when

from martwork.functions.dates import timestamp_literal
from martwork.model.feeds import (
    ORDER_KEY,
    VERSION_COLUMNS,
    delete_flag,
    fetched_before,
    order_change_rules,
    order_changes,
    order_value,
    filter_updated_after,
)
from martwork.operators.changes import upsert
from martwork.operators.quality import split_by_rules
from martwork.sources.files import join_path, scratch_folder, write_with_metrics
from martwork.sources.tables import read_table
from martwork.sources.versioned import VersionedTable, shard_by_id_range
from martwork.warehouse.bookkeeping import HighWaterMark, StepLog, load_id_from_mark

# Changes up to this time predate the warehouse and are never loaded.
INITIAL_HIGH_WATER_MARK = datetime(2025, 3, 1)
SALES_JOB = "incremental_sales"
EXTRACT_JOB = "order_extract"

_FACT_SCHEMA = """
    order_id bigint, customer_id bigint, total_amount double, order_status string,
    updated_at timestamp_ntz, is_deleted int, change_id bigint"""


def sales_fact_table(spark: SparkSession, warehouse: str) -> VersionedTable:
    """Return the fact table of each order's latest state, in any status, including soft deletes."""
    path = join_path(warehouse, "fact_sales")
    return VersionedTable(spark, path, _FACT_SCHEMA, shard_by_id_range("order_id"))


def to_sales_fact_rows(order_feed: DataFrame) -> DataFrame:
    """Project order changes onto the sales fact schema."""
    return order_changes(
        order_feed, "customer_id", order_value(), "order_status", delete_flag()
    )


def upsert_sales(
    fact: VersionedTable,
    sales: DataFrame,
    affected_shards: Collection[int] | None = None,
) -> None:
    """Upsert changes into the fact table. Safe for replayed and out-of-order changes."""
    fact.merge(
        sales,
        partial(upsert, keys=ORDER_KEY, version=VERSION_COLUMNS),
        touched=affected_shards,
    )


def load_sales_increment(
    order_feed: DataFrame,
    warehouse: str,
    initial_mark: datetime = INITIAL_HIGH_WATER_MARK,
) -> DataFrame:
    """Run the incremental sales load once, and return the fact table.

    The high-water mark is committed last, so a run that fails earlier can be retried from the
    same point: it overwrites its own staging and quarantine output, and the upsert is idempotent.
    """
    spark = order_feed.sparkSession
    high_water_mark = HighWaterMark(spark, warehouse, SALES_JOB)
    fact = sales_fact_table(spark, warehouse)
    start_mark = high_water_mark.read(initial_mark)
    run_id = load_id_from_mark(start_mark)
    log = StepLog(spark, warehouse, SALES_JOB, run_id)

    with log.step("stage_changes") as staging_step:
        staged, metrics = write_with_metrics(
            filter_updated_after(order_feed, start_mark),
            join_path(warehouse, "staging", SALES_JOB),
            n_rows=count("*"),
            newest=F.max("updated_at"),
            shards=collect_set(when(isnotnull("order_id"), fact.shard)),
        )
        staging_step.rows = metrics["n_rows"]
    if staging_step.rows:
        valid_rows, invalid_rows = split_by_rules(staged, order_change_rules())
        with log.step("quarantine_bad_rows") as quarantine_step:
            quarantine_path = join_path(
                warehouse, "quarantine", SALES_JOB, f"run_id={run_id}"
            )
            quarantine_step.rows = write_with_metrics(
                invalid_rows, quarantine_path, n_rows=count("*")
            )[1]["n_rows"]
        with log.step("upsert_fact") as upsert_step:
            upsert_sales(fact, to_sales_fact_rows(valid_rows), metrics["shards"])
            upsert_step.rows = staging_step.rows - quarantine_step.rows
        with log.step("advance_mark") as advance_mark_step:
            high_water_mark.advance(metrics["newest"])
            advance_mark_step.rows = 1
    return fact.read()


def extract_changes(
    order_feed: DataFrame,
    warehouse: str,
    look_back_hours: int = 72,
    job_name: str = EXTRACT_JOB,
    initial_mark: datetime = INITIAL_HIGH_WATER_MARK,
) -> DataFrame:
    """Stage deduplicated changes using a lookback window, then advance the high-water mark.

    The lookback catches late-arriving changes but also restages some rows; ``past_mark`` flags
    those newer than the previous high-water mark. Returns the staged rows with ``new_mark``.
    """
    high_water_mark = HighWaterMark(order_feed.sparkSession, warehouse, job_name)
    start_mark = high_water_mark.read(initial_mark)
    changes = filter_updated_after(
        order_feed, start_mark - timedelta(hours=look_back_hours)
    ).distinct()
    changes = changes.withColumn(
        "past_mark", col("updated_at") > timestamp_literal(start_mark)
    )
    staging_path = join_path(warehouse, "staging", job_name)
    staged, metrics = write_with_metrics(
        changes, staging_path, newest=F.max("updated_at")
    )
    new_mark = max(start_mark, metrics["newest"] or start_mark)
    high_water_mark.advance(new_mark)
    return staged.withColumn("new_mark", timestamp_literal(new_mark))


def incremental_sales_load(
    spark: SparkSession,
    data_dir: str,
    previous_run_dates: Sequence[date] = (date(2025, 7, 1), date(2026, 1, 1)),
) -> DataFrame:
    """Return the sales fact table after historical runs, a current run and a rerun of it."""
    feed = read_table(spark, data_dir, "order_feed")
    warehouse = scratch_folder(spark, "incremental-sales")
    for run_date in previous_run_dates:
        load_sales_increment(fetched_before(feed, run_date), warehouse)
    load_sales_increment(feed, warehouse)
    return load_sales_increment(feed, warehouse).drop("change_id")


def incremental_extract_lookback(
    spark: SparkSession, data_dir: str, last_run_date: date = date(2026, 1, 1)
) -> DataFrame:
    """Return the rows a lookback extract stages from the high-water mark at ``last_run_date``."""
    feed = read_table(spark, data_dir, "order_feed")
    warehouse = scratch_folder(spark, "order-extract")
    start_mark = fetched_before(feed, last_run_date).agg(F.max("updated_at")).first()[0]
    HighWaterMark(spark, warehouse, EXTRACT_JOB).advance(start_mark)
    return extract_changes(feed, warehouse).select(
        "change_id", "order_id", "order_status", "updated_at", "past_mark", "new_mark"
    )
