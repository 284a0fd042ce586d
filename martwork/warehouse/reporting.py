"""Warehouse reporting: run SQL over loaded tables and list their superseded storage."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwork.model.feeds import (
    CUSTOMER_KEY,
    ORDER_KEY,
    VERSION_COLUMNS,
    get_customer_changes,
    fetched_before,
    fetched_since,
)
from martwork.operators.changes import upsert
from martwork.session import run_concurrently
from martwork.sources.files import join_path, find, scratch_folder
from martwork.sources.tables import run_sql_query, read_table
from martwork.sources.versioned import (
    VersionedTable,
    shard_by_id_range,
    is_dataset,
    read_dataset,
    superseded_folders,
)
from martwork.warehouse.incremental import to_sales_fact_rows

SALES_BY_CUSTOMER_NAME_SQL = """
    WITH per_customer AS (
        SELECT customer_id, COUNT(*) AS orders, SUM(RINT(amount * 100)::DECIMAL(20, 0)) AS cents
        FROM fact_orders
        WHERE is_deleted <> 1
        GROUP BY customer_id)
    SELECT customer_name, SUM(orders) AS order_count, DOUBLE(SUM(cents) / 100) AS total_sales
    FROM per_customer JOIN dim_customer USING (customer_id)
    GROUP BY customer_name"""

_FACT_SCHEMA = """
    order_id bigint, customer_id bigint, amount double, order_status string, is_deleted int,
    updated_at timestamp_ntz, change_id bigint"""
_DIMENSION_SCHEMA = """
    customer_id bigint, customer_name string, city string, updated_at timestamp_ntz,
    change_id bigint"""


def query_warehouse(spark: SparkSession, warehouse: str, query: str) -> DataFrame:
    """Run a SQL query that can reference any table in the warehouse directory by name.

    The query sees a read-only snapshot of each table as of this call.
    """
    paths = {
        name: join_path(warehouse, name) for name in find(spark, warehouse, "[!._]*")
    }
    referenced_paths = {
        name: path for name, path in paths.items() if name.lower() in query.lower()
    }
    tables = {
        name: read_dataset(spark, path)
        for name, path in referenced_paths.items()
        if is_dataset(spark, path)
    }
    return run_sql_query(spark, query, tables)


def list_superseded(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the superseded directories of each warehouse table, for a retention tool to delete."""
    rows = [
        (table, folder)
        for table in find(spark, warehouse, "[!._]*")
        for folder in superseded_folders(spark, join_path(warehouse, table))
    ]
    return spark.createDataFrame(rows, "table_name string, folder string")


def load_reporting_tables(
    order_feed: DataFrame, customer_feed: DataFrame, warehouse: str
) -> DataFrame:
    """Upsert changes into ``fact_orders`` and ``dim_customer``, and return sales by customer name.

    Other jobs use these table names with different schemas, so use a dedicated warehouse directory.
    """
    spark = order_feed.sparkSession

    def upsert_table(
        name: str, schema: str, keys: tuple[str], changes: DataFrame
    ) -> None:
        table = VersionedTable(
            spark, join_path(warehouse, name), schema, shard_by_id_range(*keys)
        )
        table.merge(changes, partial(upsert, keys=keys, version=VERSION_COLUMNS))

    orders = to_sales_fact_rows(order_feed).withColumnRenamed("total_amount", "amount")
    customers = get_customer_changes(customer_feed, "customer_name", "city")
    run_concurrently(
        spark,
        lambda: upsert_table("fact_orders", _FACT_SCHEMA, ORDER_KEY, orders),
        lambda: upsert_table(
            "dim_customer", _DIMENSION_SCHEMA, CUSTOMER_KEY, customers
        ),
    )
    return query_warehouse(spark, warehouse, SALES_BY_CUSTOMER_NAME_SQL)


def warehouse_sql_report(
    spark: SparkSession, data_dir: str, second_load: date = date(2026, 1, 1)
) -> DataFrame:
    """Return sales by customer name, queried with SQL after each of two incremental loads."""
    feeds = [
        read_table(spark, data_dir, name) for name in ("order_feed", "customer_feed")
    ]
    warehouse = scratch_folder(spark, "reporting")
    first_df, second_df = (
        load_reporting_tables(
            *(batch_filter(feed, second_load) for feed in feeds), warehouse
        )
        for batch_filter in (fetched_before, fetched_since)
    )
    return first_df.select(lit(1).alias("load_no"), "*").union(
        second_df.select(lit(2), "*")
    )
