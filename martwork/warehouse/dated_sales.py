"""A sales fact table that references the customer version effective on each order date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from martwork.functions.dates import to_calendar_date
from martwork.model.feeds import (
    CUSTOMER_KEY,
    VERSION_COLUMNS,
    get_current_orders,
    get_customer_changes,
    order_value,
)
from martwork.operators.dimensions import (
    VALIDITY_SCHEMA,
    assign_unique_keys,
    get_max_surrogate_key,
    lookup_version_as_of,
    build_scd2_history,
)
from martwork.operators.joins import lookup_join
from martwork.sources.files import join_path, scratch_folder, write_and_read_back
from martwork.sources.tables import read_table
from martwork.sources.versioned import VersionedTable, shard_by_id_range

_VERSION_KEY = [*CUSTOMER_KEY, "start_date"]
_VERSIONS_SCHEMA = (
    f"customer_key bigint, customer_id bigint, city string, {VALIDITY_SCHEMA}"
)


def city_versions_table(spark: SparkSession, warehouse: str) -> VersionedTable:
    """Return the SCD Type 2 customer city dimension, effective-dated by change timestamp."""
    path = join_path(warehouse, "dim_customer_city")
    return VersionedTable(
        spark, path, _VERSIONS_SCHEMA, shard_by_id_range("customer_id")
    )


def load_city_versions(customer_feed: DataFrame, warehouse: str) -> DataFrame:
    """Rebuild the dimension from the full feed, preserving existing versions' surrogate keys."""
    dimension = city_versions_table(customer_feed.sparkSession, warehouse)
    existing_keys = dimension.read().select(*_VERSION_KEY, "customer_key")
    changes = get_customer_changes(customer_feed, "city")
    versions = build_scd2_history(changes, CUSTOMER_KEY, ["city"], VERSION_COLUMNS)
    max_key = get_max_surrogate_key(existing_keys, "customer_key")
    keyed_versions = assign_unique_keys(
        versions, _VERSION_KEY, "unused_key", after=max_key
    )
    joined = keyed_versions.join(existing_keys, _VERSION_KEY, "left")
    dimension.replace(
        joined.withColumn("customer_key", coalesce("customer_key", "unused_key"))
    )
    return dimension.read()


def load_dated_sales(order_feed: DataFrame, warehouse: str) -> DataFrame:
    """Overwrite ``fact_dated_sales`` with current orders, using a point-in-time dimension lookup.

    Unmatched orders are kept with a null key. Returns the fact table joined to the dimension.
    """
    versions = city_versions_table(order_feed.sparkSession, warehouse).read()
    order_date = to_calendar_date("created_at").alias("order_date")
    orders = get_current_orders(
        order_feed, "customer_id", order_date, order_value()
    ).drop(*VERSION_COLUMNS)
    orders_with_version = lookup_version_as_of(
        orders, versions, CUSTOMER_KEY, day="order_date", row_id="order_id"
    )
    sales = orders_with_version.select(*orders.columns, "version.customer_key")
    fact = write_and_read_back(sales, join_path(warehouse, "fact_dated_sales"))
    version_attributes = versions.select(
        "customer_key", "city", "start_date", "end_date"
    )
    return lookup_join(
        fact, version_attributes, ["customer_key"], "left", spread_by="order_id"
    )


def scd2_dated_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return each order with the city and effective dates of its customer version."""
    warehouse = scratch_folder(spark, "dated-sales")
    load_city_versions(read_table(spark, data_dir, "customer_feed"), warehouse)
    sales = load_dated_sales(read_table(spark, data_dir, "order_feed"), warehouse)
    return sales.drop("customer_key")
