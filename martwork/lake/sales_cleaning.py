"""Clean, publish and deduplicate the shop export, and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from martwork.model.shop import cleaned, undated
from martwork.operators.dedup import first_per_key
from martwork.operators.profiling import profile_columns
from martwork.operators.quality import (
    count_failures_per_rule,
    flag_duplicates,
    is_out_of_range,
    split_by_rules,
)
from martwork.operators.shaping import union_with_label
from martwork.session import run_concurrently
from martwork.sources.csv_files import write_csv
from martwork.sources.files import join_path, scratch_folder, write_and_read_back
from martwork.sources.tables import read_table


def publish_clean_sales(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Clean the export in ``data_dir``, publish it under ``output`` and return the Parquet copy.

    Writes ``parquet`` and ``csv`` with the same rows, ``unreadable_dates`` with the rejected
    rows, and ``null_counts`` with the null count per column before and after cleaning.
    """
    raw = read_table(spark, data_dir, "shop_orders")
    sales = write_and_read_back(
        cleaned(raw).drop("sales_region"), join_path(output, "parquet")
    )
    null_counts = union_with_label(
        "stage", {"raw": profile_columns(raw), "cleaned": profile_columns(sales)}
    )
    run_concurrently(
        spark,
        lambda: write_csv(sales, join_path(output, "csv")),
        lambda: write_and_read_back(
            undated(raw), join_path(output, "unreadable_dates")
        ),
        lambda: write_and_read_back(null_counts, join_path(output, "null_counts")),
    )
    return sales


def screen_orders(shop_orders: DataFrame, output: str) -> DataFrame:
    """Split raw orders into ``good`` and ``quarantine``, and return the quarantined rows.

    Quarantined rows keep all columns and list every rule they failed. ``rule_counts`` holds the
    number of failures per rule.
    """
    rules = {
        "null_order_id": isnull("order_id"),
        "duplicate_order_id": col("is_repeat"),
        "negative_amount": is_out_of_range("amount", low=0),
    }
    flagged = flag_duplicates(shop_orders, ["order_id"], "row_no", "is_repeat")
    valid, invalid = (df.drop("is_repeat") for df in split_by_rules(flagged, rules))
    _, quarantine = run_concurrently(
        shop_orders.sparkSession,
        lambda: write_and_read_back(valid, join_path(output, "good")),
        lambda: write_and_read_back(invalid, join_path(output, "quarantine")),
    )
    write_and_read_back(
        count_failures_per_rule(quarantine, list(rules)),
        join_path(output, "rule_counts"),
    )
    return quarantine


def sales_clean_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned sales with their revenue, and return the published rows."""
    return publish_clean_sales(spark, data_dir, scratch_folder(spark, "clean-sales"))


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return exported orders with a null or duplicate id or a negative amount."""
    shop_orders = read_table(spark, data_dir, "shop_orders")
    quarantine = screen_orders(shop_orders, scratch_folder(spark, "screened-orders"))
    return quarantine.select("row_no", "order_id", "amount", "failed_rules")


def dedup_first_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first exported row per order id, with the number of duplicates dropped."""
    orders = read_table(spark, data_dir, "shop_orders").drop("category", "sales_region")
    dropped_rows = (count("*") - 1).alias("dropped_rows")
    deduplicated = first_per_key(orders, ["order_id"], ["row_no"], dropped_rows)
    return deduplicated.select("order_id", *deduplicated.drop("order_id").columns)
