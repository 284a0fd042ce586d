"""Helpers for running Python in Spark tasks on Arrow batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline

from martwork.sources.files import join_path, scratch_folder, write_file

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_applications: set[str] = set()
_ship_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` after making this library available on the executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_fields(
    df: DataFrame, func: Callable[[pa.Array], pa.Array], input_col: Column, schema: str
) -> DataFrame:
    """Append the struct fields returned by an Arrow UDF. Only ``input_col`` is sent to Python."""
    _prepare_session(df.sparkSession)
    # Use a generator (inline), or Spark would re-evaluate the UDF for each filter on a field.
    return df.select("*", inline(array(arrow_udf(func, schema)(input_col))))


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Batches:
    """Split batches into slices of at most ``max_bytes`` of text, plus at most one more row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, end - start)


def ship_library(spark: SparkSession) -> None:
    """Ship this library's source to the executors once per application, so they need no install.

    Skipped if the library was loaded from an archive, as ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id in _shipped_applications or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = join_path(
            scratch_folder(spark, "code"), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_applications.add(app_id)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library, and cap the Arrow batch size in bytes unless a limit is already set.

    By default Spark sends 10,000 documents per batch, in buffers outside its managed memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)
    ship_library(spark)
