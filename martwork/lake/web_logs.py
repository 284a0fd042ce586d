"""Aggregate web log events into daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, isnull

from martwork.functions.dates import to_calendar_date
from martwork.functions.nested import or_default
from martwork.model import UNKNOWN
from martwork.operators.dedup import first_per_key
from martwork.sources.files import scratch_folder
from martwork.sources.lake import Lake
from martwork.sources.tables import read_table


def load_web_log_totals(events: DataFrame, root: str) -> DataFrame:
    """Clean the log, keep the earliest record per event id, and overwrite the gold daily totals."""
    records = events.filter(isnotnull("ts")).select(
        "event_id",
        "ts",
        or_default("event_type", UNKNOWN).alias("event_type"),
        isnull("user_id").alias("is_anonymous"),
        "user_id",
        or_default("value", 0).alias("value"),
    )
    dedup_order = ["ts", "event_type", "is_anonymous", "user_id", "value"]
    totals = (
        first_per_key(records, ["event_id"], dedup_order)
        .groupBy(to_calendar_date("ts").alias("log_date"), "event_type")
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum("value").alias("total_value"),
        )
    )
    return Lake(events.sparkSession, root).write(totals, "gold", "web_log_daily")


def web_log_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the event count, distinct users and total value per day and event type."""
    events = read_table(spark, data_dir, "events")
    return load_web_log_totals(events, scratch_folder(spark, "web-log"))
