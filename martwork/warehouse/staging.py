"""A named, job-scoped staging table with an audit log of its state after each step."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from martwork.model.feeds import fetched_before, fetched_since
from martwork.sources.catalog import ExternalTable
from martwork.sources.files import join_path, scratch_folder
from martwork.sources.tables import read_table
from martwork.sources.versioned import AppendOnlyTable

STAGING_TABLE = "martwork_staging_orders"

_AUDIT_SCHEMA = "step_no int, row_count bigint, max_updated_at timestamp_ntz"


@contextmanager
def staging_table(
    source: DataFrame, name: str = STAGING_TABLE
) -> Iterator[ExternalTable]:
    """Yield an empty table with the schema of ``source``, and drop it on exit.

    Replaces any table of the same name left over from an earlier run.
    """
    spark = source.sparkSession
    table = ExternalTable(
        spark, name, join_path(scratch_folder(spark, "staging"), "rows")
    )
    table.create_like(source)
    try:
        yield table
    finally:
        table.drop()


def staging_table_cycle(
    spark: SparkSession,
    data_dir: str,
    second_batch: date = date(2025, 7, 1),
    third_batch: date = date(2026, 1, 1),
) -> DataFrame:
    """Return a staging table's audit log for five steps: create, append twice, truncate, append."""
    feed = read_table(spark, data_dir, "order_feed")
    audit = AppendOnlyTable(
        spark, scratch_folder(spark, "staging-audit"), _AUDIT_SCHEMA
    )
    with staging_table(feed) as staging:

        def write_audit_row(step_no: int) -> None:
            metrics = staging.read().agg(
                lit(step_no).alias("step_no"),
                count("*").alias("row_count"),
                F.max("updated_at").alias("max_updated_at"),
            )
            audit.append(metrics, str(step_no))

        write_audit_row(1)
        staging.append(fetched_before(feed, second_batch))
        write_audit_row(2)
        staging.append(fetched_before(fetched_since(feed, second_batch), third_batch))
        write_audit_row(3)
        staging.empty()
        write_audit_row(4)
        staging.append(fetched_since(feed, third_batch))
        write_audit_row(5)
    return audit.read()
