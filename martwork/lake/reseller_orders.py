"""Ingest reseller orders from XML batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnull, when

from martwork.functions.documents import parse_xml_records
from martwork.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    empty_as_null,
    cast_if_matches,
)
from martwork.model.landing import RESELLER_XML, filter_by_source
from martwork.session import cached
from martwork.sources.files import scratch_folder
from martwork.sources.lake import Lake
from martwork.sources.tables import read_table

# Numeric fields are read as strings so an invalid value becomes null instead of failing the file.
ORDER_FIELDS = (
    "_id string, customer string, product string, amount string, status string"
)


def load_reseller_orders(landed_files: DataFrame, root: str) -> DataFrame:
    """Write the orders from all well-formed batches to the silver layer and return them.

    A malformed file is quarantined in full, since a truncated batch will be resent.
    """
    lake = Lake(landed_files.sparkSession, root)
    batches = filter_by_source(landed_files, RESELLER_XML).withColumn(
        "orders", parse_xml_records("payload", "batch", "order", ORDER_FIELDS)
    )
    is_malformed = isnull("orders")
    with cached(
        batches.withColumn("payload", when(is_malformed, col("payload")))
    ) as parsed:
        lake.write(
            parsed.filter(is_malformed).drop("orders"), "quarantine", "reseller_batches"
        )
        orders = parsed.select("file_id", inline("orders")).select(
            "file_id",
            cast_if_matches("_id", INTEGER_PATTERN, "bigint").alias("order_id"),
            empty_as_null("customer").alias("customer_name"),
            empty_as_null("product").alias("product_name"),
            cast_if_matches("amount", DECIMAL_PATTERN, "double").alias("amount"),
            empty_as_null("status").alias("order_status"),
        )
        return lake.write(orders, "silver", "reseller_orders")


def xml_orders_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per order in the well-formed reseller XML files."""
    landed_files = read_table(spark, data_dir, "landed_files")
    return load_reseller_orders(landed_files, scratch_folder(spark, "reseller-orders"))
