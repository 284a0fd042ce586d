"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwork.sources.tables import SCHEMAS

ALL_SCHEMAS = {
    **SCHEMAS,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
    "lineitem": "l_orderkey bigint, l_quantity double, l_extendedprice double",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from rows. `schema` is a DDL string or the name of a source table."""
    ddl = ALL_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple | dict]]) -> str:
    """Write source tables to `data_dir` as Parquet files and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_order_change(
    change_id: int, order_id: int | None, day: int, **overrides
) -> dict:
    """Build an order feed row for a day in March 2025, by default a completed order of 2 * 5.00."""
    timestamp = datetime(2025, 3, day, 12)
    return {
        "change_id": change_id,
        "order_id": order_id,
        "customer_id": 1,
        "product_id": 1,
        "quantity": 2,
        "price": 5.0,
        "order_status": "Completed",
        "created_at": timestamp,
        "updated_at": timestamp,
        "fetched_at": timestamp,
        **overrides,
    }


def make_customer_change(
    change_id: int, customer_id: int, day: int, city: str | None, **overrides
) -> dict:
    """Build a customer feed row for a day in March 2025."""
    timestamp = datetime(2025, 3, day, 12)
    ids = {"change_id": change_id, "customer_id": customer_id}
    return {
        **ids,
        "city": city,
        "updated_at": timestamp,
        "fetched_at": timestamp,
        **overrides,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows, optionally selecting `columns`, and sort them with nulls last."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def query_duckdb(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet files in `data_dir` with DuckDB and return column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(statement)
        return list(result.columns), sort_rows(result.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted row lists are equal, comparing floats with a tolerance of 1e-12."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def smallest_connected(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while active_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in active_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_parquet_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet files under a directory."""
    return {path for path in directory.rglob("*.parquet") if path.is_file()}


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


class Stop(Exception):
    """Raised to simulate a failure partway through a job."""


@contextmanager
def stopping_at(target: object, name: str) -> Iterator[None]:
    """Patch a function or method to raise `Stop` and assert the block fails with that error."""
    with patch.object(target, name, side_effect=Stop("stopped on purpose")):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-12)
    return type(ours) is type(theirs) and ours == theirs
