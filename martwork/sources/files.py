"""Path and Parquet I/O utilities for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing
from pathlib import Path
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from martwork.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class RowCountMismatch(RuntimeError):
    """Raised when the row count of a copy differs from that of its source."""


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def validate_folder_name(name: str) -> str:
    """Validate that a job, run or load name is safe to use as a folder name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} may hold only letters and digits, and after them also _ . -"
        )
    return name


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths that match a glob pattern under ``folder``."""
    fs, path = _get_fs_and_path(spark, join_path(folder, pattern))
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in fs.globStatus(path) or [])
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark,
        join_path(target_path.getParent().toString(), f".draft-{uuid.uuid4().hex}"),
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder shared by all executors and deleted on application exit."""
    folder = join_path(
        _get_shared_folder(spark), f"martwork-{purpose}-{uuid.uuid4().hex}"
    )
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return to_absolute_uri(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame backed by the written files.

    This truncates the lineage in a way that survives executor loss. Later scans benefit from
    column pruning, and Spark has accurate size statistics for join planning.
    """
    return write_and_read_back(
        rows, join_path(scratch_folder(rows.sparkSession, "step"), "rows")
    )


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` with ``rows`` and read it back.

    ``rows`` must not be derived from ``path``; use ``VersionedTable`` in that case.
    """
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, path: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``write_and_read_back``, but also return small aggregates observed during the write."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        write_and_read_back(rows.observe(observation, *metric_exprs), path),
        observation.get,
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def read_folders(
    spark: SparkSession, folders: list[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet folders into one DataFrame, which is empty if no folders are given."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else empty_dataframe(spark, schema)
    )


def read_if_exists(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if it does not exist."""
    return read_folders(spark, [path] if exists(spark, path) else [], schema)


def verify_row_count(label: str, *, expected: int, found: int) -> int:
    """Return the row count ``found``, or raise ``RowCountMismatch`` if it is not ``expected``."""
    if found != expected:
        raise RowCountMismatch(
            f"{label} holds {found} rows, but {expected} were expected"
        )
    return found


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    # In local mode, fall back to the application's own folder, which Spark deletes on exit.
    return Path(SparkFiles.getRootDirectory()).as_uri()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
