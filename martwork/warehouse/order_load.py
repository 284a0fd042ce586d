"""Load completed orders in logged steps, resuming after the last successful step."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwork.model.feeds import (
    is_completed,
    get_latest_orders,
    order_value,
    filter_updated_after,
)
from martwork.sources.files import join_path, validate_folder_name, write_and_read_back
from martwork.sources.versioned import AppendOnlyTable
from martwork.warehouse.bookkeeping import HighWaterMark, StepLog, load_id_from_mark
from martwork.warehouse.incremental import INITIAL_HIGH_WATER_MARK

ORDER_JOB = "order_load"

_FACT_SCHEMA = """
    order_id bigint, customer_id bigint, product_id bigint, quantity bigint, total_amount double,
    updated_at timestamp_ntz"""


def completed_orders_fact_table(spark: SparkSession, warehouse: str) -> AppendOnlyTable:
    """Return the fact table to which each run appends new or updated completed orders."""
    return AppendOnlyTable(
        spark, join_path(warehouse, "fact_completed_orders"), _FACT_SCHEMA
    )


def completed_sales(orders: DataFrame) -> DataFrame:
    """Return completed, non-deleted orders as fact rows."""
    return orders.filter(is_completed()).select(
        "order_id", "customer_id", "product_id", "quantity", order_value(), "updated_at"
    )


def load_orders(
    order_feed: DataFrame,
    warehouse: str,
    run_id: str,
    initial_mark: datetime = INITIAL_HIGH_WATER_MARK,
    transform: Callable[[DataFrame], DataFrame] = completed_sales,
) -> DataFrame:
    """Start or resume ``run_id`` for changes past the high-water mark, and return the fact table.

    Each step reads only the previous step's staged output, so steps logged as successful are
    skipped. An error aborts the attempt. The load ID derives from the high-water mark, which then
    advances to cover the loaded rows, so no change is appended twice, even if other runs intervene.
    """
    spark = order_feed.sparkSession
    high_water_mark = HighWaterMark(spark, warehouse, ORDER_JOB)
    start_mark = high_water_mark.read(initial_mark)
    log = StepLog(spark, warehouse, ORDER_JOB, run_id)
    fact = completed_orders_fact_table(spark, warehouse)
    staging_path = join_path(
        warehouse, "staging", ORDER_JOB, validate_folder_name(run_id)
    )

    def write_staging(df: DataFrame, name: str) -> DataFrame:
        return write_and_read_back(df, join_path(staging_path, name))

    def read_staging(name: str) -> DataFrame:
        return spark.read.parquet(join_path(staging_path, name))

    def append_to_fact(sales: DataFrame) -> DataFrame:
        if sales.isEmpty():
            return sales
        loaded = fact.append(sales, load_id_from_mark(start_mark))
        high_water_mark.advance(loaded.agg(F.max("updated_at")).first()[0])
        return loaded

    order_columns = (
        "customer_id",
        "product_id",
        "quantity",
        "price",
        "order_status",
        "is_deleted",
    )
    steps = {
        "extract_orders": lambda: write_staging(
            filter_updated_after(order_feed, start_mark), "changes"
        ),
        "remove_duplicates": lambda: write_staging(
            get_latest_orders(read_staging("changes"), *order_columns), "orders"
        ),
        "transform_data": lambda: write_staging(
            transform(read_staging("orders")), "sales"
        ),
        "load_fact_table": lambda: append_to_fact(
            filter_updated_after(read_staging("sales"), start_mark)
        ),
    }
    for name, run_step in steps.items():
        if name not in log.finished_before:
            with log.step(name) as metrics:
                metrics.rows = run_step().count()
    return fact.read()
