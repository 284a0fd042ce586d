"""Helpers for reading source tables as streams and running streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwork.sources.files import join_path
from martwork.sources.tables import SCHEMAS

MAX_BYTES_PER_BATCH = 256 * 2**30

_POLL_INTERVAL_SECONDS = 1


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream with its declared schema, in size-limited micro-batches."""
    # The file source accepts only folders and globs. Braces turn even a single file into a glob.
    pattern = join_path(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(pattern)


def build_parquet_writer(
    stream_df: DataFrame, root: str, *path_parts: str
) -> DataStreamWriter:
    """Build a writer that appends to a table under ``root``, exactly once via the file sink log."""
    checkpoint_dir = join_path(root, "checkpoints", "-".join(path_parts))
    writer = stream_df.writeStream.format("parquet").option(
        "path", join_path(root, *path_parts)
    )
    return writer.option("checkpointLocation", checkpoint_dir)


def build_foreach_batch_writer(
    stream_df: DataFrame,
    root: str,
    job_name: str,
    batch_fn: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn(batch_df, load_id)`` for each micro-batch.

    A replayed batch gets the same load id. The id includes the checkpoint's query id, so batches
    from a fresh checkpoint are not mistaken for those of an earlier query and skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_fn(batch_df, f"batch{batch_id}-{query_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", join_path(root, "checkpoints", job_name))


def run_streams(writers: Sequence[DataStreamWriter], every: str | None = None) -> None:
    """Process all available data and return, or keep running if ``every`` is set.

    ``every`` is a trigger interval such as "1 minute". If one query fails, the others are stopped
    and its error is raised.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    active_queries: list[StreamingQuery] = []
    try:
        for writer in writers:
            active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                q
                for q in active_queries
                if not q.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
