"""Merge orders from four source systems into a silver table keyed by source system and order id.

Each source is normalised to a common schema, with a ``precedence`` sort key for deduplication.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    trim,
    unix_micros,
    when,
)

from martwork.functions.dates import ntz_to_utc
from martwork.functions.documents import parse_xml_records
from martwork.functions.nested import or_default
from martwork.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    ascii_lower,
    empty_as_null,
    cast_if_matches,
)
from martwork.lake.reseller_orders import ORDER_FIELDS
from martwork.lake.store_dumps import parse_records_by_header
from martwork.model import UNKNOWN
from martwork.model.feeds import is_deleted, order_value
from martwork.model.landing import RESELLER_XML, STORE_CSV, filter_by_source
from martwork.model.shop import revenue
from martwork.operators.dedup import first_per_key
from martwork.operators.joins import lookup_join
from martwork.operators.shaping import union_with_label, add_processed_at
from martwork.session import run_concurrently
from martwork.sources.files import materialize, scratch_folder
from martwork.sources.lake import Lake
from martwork.sources.tables import read_table

_KEY = ("source_system", "order_id")


def load_all_orders(
    order_feed: DataFrame,
    products: DataFrame,
    shop_orders: DataFrame,
    landed_files: DataFrame,
    root: str,
) -> DataFrame:
    """Overwrite each source's bronze table and ``silver/all_orders``, and return the latter.

    Rejected files and records go to ``quarantine/all_orders``, with the reason and their location
    in bronze. ``audit/all_orders`` has each source's row counts before and after deduplication.
    """
    lake = Lake(order_feed.sparkSession, root)
    sources = {
        "order_db": (
            order_feed,
            partial(_normalise_database_orders, products=products),
        ),
        "shop_export": (shop_orders, _normalise_shop_export),
        STORE_CSV: (filter_by_source(landed_files, STORE_CSV), _normalise_store_dumps),
        RESELLER_XML: (
            filter_by_source(landed_files, RESELLER_XML),
            _normalise_reseller_batches,
        ),
    }

    def ingest_source(system: str) -> tuple[str, DataFrame]:
        raw, normalise = sources[system]
        return system, normalise(lake.write(raw, "bronze", system))

    normalised = dict(
        run_concurrently(
            lake.spark, *(partial(ingest_source, system) for system in sources)
        )
    )
    reason = coalesce("reason", when(isnull("order_id"), "null_order_id"))
    records = materialize(
        union_with_label("source_system", normalised).withColumn("reason", reason)
    )
    rejected = records.dropna(subset="reason").select(
        "source_system", "origin", "place", "reason"
    )
    valid = records.filter(isnull("reason")).drop("reason", "origin")
    deduplicated = first_per_key(
        valid, _KEY, ["precedence", "place"], count("*").alias("copies")
    )
    deduplicated = materialize(deduplicated)
    is_active = ~is_deleted()
    counts = deduplicated.groupBy("source_system").agg(
        F.sum("copies").alias("rows_before"), count_if(is_active).alias("rows_after")
    )
    orders = deduplicated.filter(is_active).select(
        *_KEY,
        _trim_or_unknown(col("product_name")).alias("product_name"),
        _trim_or_unknown(ascii_lower("order_status")).alias("order_status"),
        "revenue",
    )
    results = {
        "silver": add_processed_at(orders),
        "quarantine": rejected,
        "audit": counts,
    }
    writes = (
        partial(lake.write, df, layer, "all_orders") for layer, df in results.items()
    )
    return run_concurrently(lake.spark, *writes)[0]


def multi_source_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the database, shop, store and reseller orders, and return the combined table."""
    table_names = ("order_feed", "products", "shop_orders", "landed_files")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return load_all_orders(*tables, scratch_folder(spark, "all-orders")).drop(
        "processed_at"
    )


def _normalise_database_orders(order_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Normalise the feed, inverting update time and change id so the latest change sorts first."""
    enriched = lookup_join(
        order_feed, products, ["product_id"], "left", spread_by="change_id"
    )
    return enriched.select(
        "order_id",
        "product_name",
        "order_status",
        "is_deleted",
        order_value().alias("revenue"),
        col("change_id").alias("origin"),
        array(*map(bitwise_not, (_to_epoch_micros("updated_at"), "change_id"))).alias(
            "precedence"
        ),
        when(isnull("updated_at"), "no_update_time").alias("reason"),
    )


def _normalise_shop_export(shop_orders: DataFrame) -> DataFrame:
    return shop_orders.select(
        "order_id",
        "product_name",
        "order_status",
        revenue().alias("revenue"),
        col("row_no").alias("origin"),
        array("row_no").alias("precedence"),
    )


def _normalise_store_dumps(dumps: DataFrame) -> DataFrame:
    records = parse_records_by_header(
        dumps, ["order_id", "product", "status", "amount", "quantity"]
    )
    quantity = cast_if_matches("quantity", INTEGER_PATTERN, "bigint")
    reason = when(~col("fits_header"), "field_count")
    return _normalise_file_records(
        records.dropna(subset="fits_header"), quantity, reason
    )


def _normalise_reseller_batches(batches: DataFrame) -> DataFrame:
    """Normalise XML batches. A malformed file yields one null record so it can be quarantined."""
    orders = coalesce(
        parse_xml_records("payload", "batch", "order", ORDER_FIELDS), lit([None])
    )
    records = batches.select(
        "file_id", "fetched_at", posexplode(orders).alias("place", "record")
    )
    flattened = records.select("*", "record.*").withColumnRenamed("_id", "order_id")
    return _normalise_file_records(
        flattened, lit(1), when(isnull("record"), "malformed_file")
    )


def _normalise_file_records(
    records: DataFrame, quantity: Column, reason: Column
) -> DataFrame:
    return records.select(
        cast_if_matches("order_id", INTEGER_PATTERN, "bigint").alias("order_id"),
        col("product").alias("product_name"),
        col("status").alias("order_status"),
        (cast_if_matches("amount", DECIMAL_PATTERN, "double") * quantity).alias(
            "revenue"
        ),
        col("file_id").alias("origin"),
        "place",
        array(_to_epoch_micros("fetched_at"), "file_id").alias("precedence"),
        reason.alias("reason"),
    )


def _to_epoch_micros(timestamp_col: str) -> Column:
    return unix_micros(ntz_to_utc(timestamp_col))


def _trim_or_unknown(text: Column) -> Column:
    return or_default(empty_as_null(trim(text)), UNKNOWN)
