"""Customer dimension loads: SCD Type 1, SCD Type 2 and surrogate key assignment."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwork.model import BUSINESS_DATE
from martwork.model.feeds import (
    CUSTOMER_KEY,
    VERSION_COLUMNS,
    get_customer_changes,
    fetched_before,
    fetched_since,
    get_latest_customers,
)
from martwork.operators.changes import AUDIT_SCHEMA, get_load_action, upsert_scd1
from martwork.operators.dimensions import (
    VALIDITY_SCHEMA,
    apply_changes,
    assign_consecutive_keys,
    get_max_surrogate_key,
    plan_scd2_changes,
    build_scd2_history,
)
from martwork.sources.files import (
    join_path,
    materialize,
    scratch_folder,
    write_and_read_back,
)
from martwork.sources.tables import read_table
from martwork.sources.versioned import (
    AppendOnlyTable,
    VersionedTable,
    shard_by_id_range,
)

# Date of the initial dimension load in the queries below.
FIRST_LOAD = date(2025, 9, 1)

ATTRIBUTE_COLUMNS = ("customer_name", "city")
TRACKED_COLUMNS = ("city",)

_CURRENT_SCHEMA = f"""
    customer_id bigint, customer_name string, city string, signup_date date,
    updated_at timestamp_ntz, change_id bigint, {AUDIT_SCHEMA}"""
_HISTORY_SCHEMA = f"""
    customer_key bigint, customer_id bigint, customer_name string, city string, {VALIDITY_SCHEMA},
    updated_at timestamp_ntz, change_id bigint"""
_KEYS_SCHEMA = "customer_id bigint, customer_key bigint, load_no int"


def overwrite_customers(
    customer_feed: DataFrame, warehouse: str, load_id: str
) -> DataFrame:
    """Upsert changes into the SCD Type 1 dimension, and return it with this load's ``action``.

    Name and city are overwritten; the signup date keeps its initially loaded value.
    """
    path = join_path(warehouse, "dim_customer_current")
    dimension = _customer_sharded_table(
        customer_feed.sparkSession, path, _CURRENT_SCHEMA
    )

    def merge_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return upsert_scd1(
            existing, changes, CUSTOMER_KEY, VERSION_COLUMNS, ATTRIBUTE_COLUMNS, load_id
        )

    dimension.merge(
        get_customer_changes(customer_feed, *ATTRIBUTE_COLUMNS, "signup_date"),
        merge_changes,
        load_id,
    )
    return dimension.read().withColumn(
        "action", get_load_action(load_id, otherwise="unchanged")
    )


def version_customers(
    customer_feed: DataFrame, warehouse: str, run_date: date
) -> DataFrame:
    """Open an SCD Type 2 version for each new customer or city change, and return the dimension.

    The old version is closed and the new one opened atomically, so a failure never leaves a
    customer with zero or two current versions. Reruns are no-ops, as are changes older than one
    already processed. A second city change on the same run date updates that day's version in
    place.
    """
    path = join_path(warehouse, "dim_customer_history")
    dimension = _customer_sharded_table(
        customer_feed.sparkSession, path, _HISTORY_SCHEMA
    )
    versions = dimension.read()
    source = get_latest_customers(customer_feed, *ATTRIBUTE_COLUMNS)
    scd2_kwargs = {"keys": CUSTOMER_KEY, "version": VERSION_COLUMNS, "as_of": run_date}
    max_key = get_max_surrogate_key(versions, "customer_key")
    merge_changes = partial(
        apply_changes, surrogate="customer_key", after=max_key, **scd2_kwargs
    )
    dimension.merge(
        plan_scd2_changes(versions, source, tracked=TRACKED_COLUMNS, **scd2_kwargs),
        merge_changes,
    )
    return dimension.read().drop(*VERSION_COLUMNS)


def rebuild_city_history(customer_feed: DataFrame, warehouse: str) -> DataFrame:
    """Rebuild each customer's city history, taking effective dates from the change timestamps."""
    changes = get_customer_changes(customer_feed, *ATTRIBUTE_COLUMNS)
    versions = build_scd2_history(
        changes, CUSTOMER_KEY, TRACKED_COLUMNS, VERSION_COLUMNS
    )
    return write_and_read_back(
        versions, join_path(warehouse, "dim_customer_city_history")
    )


def register_customers(
    customer_feed: DataFrame, warehouse: str, load_no: int
) -> DataFrame:
    """Assign consecutive surrogate keys to new customers, and return the full key mapping."""
    path = join_path(warehouse, "customer_keys")
    registry = AppendOnlyTable(customer_feed.sparkSession, path, _KEYS_SCHEMA)
    existing_keys = registry.read()
    new_customers = (
        customer_feed.select(*CUSTOMER_KEY)
        .distinct()
        .join(existing_keys, "customer_id", "anti")
    )
    new_keys = assign_consecutive_keys(
        materialize(new_customers),
        CUSTOMER_KEY,
        "customer_key",
        get_max_surrogate_key(existing_keys, "customer_key"),
    )
    registry.append(new_keys.withColumn("load_no", lit(load_no)), str(load_no))
    return registry.read()


def scd1_customers(
    spark: SparkSession, data_dir: str, first_load_date: date = FIRST_LOAD
) -> DataFrame:
    """Return the SCD Type 1 dimension and per-row actions after an initial load and one batch."""
    feed = read_table(spark, data_dir, "customer_feed")
    warehouse = scratch_folder(spark, "customers")
    overwrite_customers(fetched_before(feed, first_load_date), warehouse, "initial")
    dimension = overwrite_customers(
        fetched_since(feed, first_load_date), warehouse, "batch"
    )
    return dimension.select(*CUSTOMER_KEY, *ATTRIBUTE_COLUMNS, "signup_date", "action")


def scd2_apply_batch(
    spark: SparkSession,
    data_dir: str,
    first_load_date: date = FIRST_LOAD,
    run_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Return the SCD Type 2 dimension after an initial load and a load on ``run_date``."""
    feed = read_table(spark, data_dir, "customer_feed")
    warehouse = scratch_folder(spark, "customer-versions")
    version_customers(fetched_before(feed, first_load_date), warehouse, first_load_date)
    return version_customers(feed, warehouse, run_date)


def scd2_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return every customer's full city history as SCD Type 2 versions."""
    feed = read_table(spark, data_dir, "customer_feed")
    return rebuild_city_history(feed, scratch_folder(spark, "city-history"))


def surrogate_key_assignment(
    spark: SparkSession, data_dir: str, first_load_date: date = FIRST_LOAD
) -> DataFrame:
    """Return customer surrogate keys assigned consecutively across two loads."""
    feed = read_table(spark, data_dir, "customer_feed")
    warehouse = scratch_folder(spark, "customer-keys")
    register_customers(fetched_before(feed, first_load_date), warehouse, load_no=1)
    return register_customers(feed, warehouse, load_no=2)


def _customer_sharded_table(
    spark: SparkSession, path: str, schema: str
) -> VersionedTable:
    return VersionedTable(spark, path, schema, shard_by_id_range("customer_id"))
