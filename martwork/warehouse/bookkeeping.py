"""Job state persisted between runs: high-water marks and step logs.

Both are append-only journals of small JSON files, written without a Spark job. Each job has its
own directories to isolate it from other jobs, and a run reads only the latest relevant entry.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from martwork.operators.shaping import utc_now
from martwork.sources.files import (
    join_path,
    exists,
    empty_dataframe,
    validate_folder_name,
)
from martwork.sources.journal import Journal

_LOG_SCHEMA = """
    run_id string, attempt int, step_name string, status string, rows_processed bigint,
    start_time timestamp_ntz, end_time timestamp_ntz, error string, job_name string"""


@dataclass(frozen=True)
class HighWaterMark:
    """A job's high-water mark: the latest update timestamp it has loaded."""

    spark: SparkSession
    warehouse: str
    job_name: str

    def read(self, default: datetime) -> datetime:
        """Return the stored high-water mark, or ``default`` before the job's first load."""
        _, entry = self._journal.latest()
        return datetime.fromisoformat(entry["mark"]) if entry else default

    def advance(self, mark: datetime | None) -> None:
        """Advance the high-water mark. No-op if ``mark`` is not newer or is None (an empty run)."""
        entry_count, entry = self._journal.latest()
        if mark is not None and (
            not entry or mark > datetime.fromisoformat(entry["mark"])
        ):
            self._journal.add(entry_count, {"mark": mark.isoformat()})

    @property
    def _journal(self) -> Journal:
        return Journal(
            self.spark,
            join_path(
                self.warehouse, "load_marks", validate_folder_name(self.job_name)
            ),
        )


def load_id_from_mark(mark: datetime) -> str:
    """Derive a deterministic load ID from the starting high-water mark, so retries reuse it."""
    return f"after-{mark:%Y%m%dT%H%M%S.%f}"


@dataclass
class StepMetrics:
    """The output row count reported by a step."""

    rows: int | None = None


class StepLog:
    """The step log for one attempt of a run. Each retry increments the attempt number."""

    def __init__(
        self, spark: SparkSession, warehouse: str, job_name: str, run_id: str
    ) -> None:
        log_dir = join_path(
            warehouse,
            "load_log",
            validate_folder_name(job_name),
            validate_folder_name(run_id),
        )
        self._journal = Journal(spark, log_dir)
        self._entries, last_entry = self._journal.latest()
        attempt = last_entry.get("attempt", 0) + 1
        self._identity = {"job_name": job_name, "run_id": run_id, "attempt": attempt}
        self.finished_before = frozenset(last_entry.get("finished", ()))
        self._finished = set(self.finished_before)

    @contextmanager
    def step(self, name: str) -> Iterator[StepMetrics]:
        """Log the enclosed block as a step. Exceptions are logged and re-raised."""
        metrics, start_time = StepMetrics(), utc_now()
        try:
            yield metrics
        except Exception as error:
            self._write(
                name,
                start_time,
                status="failed",
                error=f"{type(error).__name__}: {error}",
            )
            raise
        self._finished.add(name)
        self._write(name, start_time, status="success", rows_processed=metrics.rows)

    def _write(self, name: str, start_time: datetime, **result: Any) -> None:
        timestamps = {
            "start_time": start_time.isoformat(),
            "end_time": max(start_time, utc_now()).isoformat(),
        }
        progress = {"step_name": name, "finished": sorted(self._finished)}
        self._journal.add(
            self._entries, self._identity | progress | timestamps | result
        )
        self._entries += 1


def read_step_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the logged steps of all jobs, with status, row count and UTC timestamps."""
    log_dir = join_path(warehouse, "load_log")
    if not exists(spark, log_dir):
        return empty_dataframe(spark, _LOG_SCHEMA)
    return spark.read.json(
        log_dir, _LOG_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )
