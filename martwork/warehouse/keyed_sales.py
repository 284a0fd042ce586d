"""A sales fact table linked by surrogate key to the customer version current at load time."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from martwork.functions.numbers import cents, cents_to_dollars
from martwork.model import BUSINESS_DATE
from martwork.model.feeds import (
    ORDER_KEY,
    VERSION_COLUMNS,
    fetched_before,
    is_deleted,
    filter_updated_after,
)
from martwork.operators.dedup import latest_per_key
from martwork.operators.dimensions import (
    get_max_surrogate_key,
    upsert_preserving_surrogate_keys,
)
from martwork.operators.joins import lookup_join, roll_up
from martwork.session import run_concurrently
from martwork.sources.files import (
    join_path,
    scratch_folder,
    write_and_read_back,
    write_with_metrics,
)
from martwork.sources.tables import read_table
from martwork.sources.versioned import MAX_SHARDS, VersionedTable, shard_by_id_range
from martwork.warehouse.bookkeeping import HighWaterMark
from martwork.warehouse.customer_dimension import FIRST_LOAD, version_customers
from martwork.warehouse.incremental import to_sales_fact_rows

# Orders updated up to this time predate the warehouse and are never loaded.
INITIAL_HIGH_WATER_MARK = datetime(2025, 2, 28)
KEYED_SALES_JOB = "keyed_sales"

_FACT_SCHEMA = """
    sale_key bigint, order_id bigint, customer_key bigint, total_amount double,
    order_status string, is_deleted int, load_date date"""


def keyed_fact_table(spark: SparkSession, warehouse: str) -> VersionedTable:
    """Return the fact table with one row per order, whose ``sale_key`` is stable across updates."""
    path = join_path(warehouse, "fact_keyed_sales")
    return VersionedTable(spark, path, _FACT_SCHEMA, shard_by_id_range("order_id"))


def load_keyed_sales(
    order_feed: DataFrame, customer_feed: DataFrame, warehouse: str, run_date: date
) -> DataFrame:
    """Update the SCD Type 2 customer dimension, then load orders past the high-water mark.

    Orders for unknown customers are skipped. The high-water mark is committed last and all prior
    steps are idempotent, so retries are safe. Returns sales by city.
    """
    spark = order_feed.sparkSession
    high_water_mark = HighWaterMark(spark, warehouse, KEYED_SALES_JOB)
    fact = keyed_fact_table(spark, warehouse)
    staging_path = join_path(warehouse, "staging", KEYED_SALES_JOB)
    changes = to_sales_fact_rows(
        filter_updated_after(order_feed, high_water_mark.read(INITIAL_HIGH_WATER_MARK))
    )
    metric_exprs = {"newest": F.max("updated_at"), "shards": collect_set(fact.shard)}
    customers, (staged, metrics) = run_concurrently(
        spark,
        lambda: version_customers(customer_feed, warehouse, run_date),
        lambda: write_with_metrics(
            latest_per_key(changes, ORDER_KEY, VERSION_COLUMNS),
            staging_path,
            **metric_exprs
        ),
    )
    current_customers = customers.filter(col("is_current") == 1).select(
        "customer_id", "customer_key"
    )

    def upsert_orders(existing: DataFrame, orders: DataFrame) -> DataFrame:
        sales = lookup_join(
            orders, current_customers, ["customer_id"], spread_by="order_id"
        )
        return _merge_sales(
            existing, sales.withColumn("load_date", lit(run_date)), fact.shard
        )

    fact.merge(staged, upsert_orders, touched=metrics["shards"])
    write_and_read_back(changes.limit(0), staging_path)
    high_water_mark.advance(metrics["newest"])
    return aggregate_sales_by_city(fact.read(), customers)


def aggregate_sales_by_city(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate non-deleted orders by the city of the customer version they reference."""
    measures = {"order_count": lit(1), "total_cents": cents("total_amount")}
    sales = fact.filter(~is_deleted())
    totals = roll_up(
        sales, [("customer_key", customers, "customer_key")], ["city"], measures
    )
    return totals.select(
        "city", "order_count", cents_to_dollars("total_cents").alias("total_amount")
    )


def scd2_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    first_load_date: date = FIRST_LOAD,
    run_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Return sales by city after an initial warehouse load and a load on ``run_date``."""
    feeds = [
        read_table(spark, data_dir, name) for name in ("order_feed", "customer_feed")
    ]
    warehouse = scratch_folder(spark, "keyed-sales")
    load_keyed_sales(
        *(fetched_before(feed, first_load_date) for feed in feeds),
        warehouse,
        first_load_date
    )
    return load_keyed_sales(*feeds, warehouse, run_date)


def _merge_sales(existing: DataFrame, sales: DataFrame, shard: Column) -> DataFrame:
    """Upsert sales into ``existing``, which holds only the rows of the affected shards.

    New surrogate keys combine a sequence number with the shard number to be unique across shards.
    """
    max_sequence = get_max_surrogate_key(existing, "sale_key") // MAX_SHARDS

    def build_sale_key(offset: Column) -> Column:
        return (max_sequence + offset) * MAX_SHARDS + shard

    return upsert_preserving_surrogate_keys(
        existing, sales, ORDER_KEY, "sale_key", build_sale_key
    )
