"""Hourly aggregates that are published once, when the watermark closes their window.

Spark's built-in watermark advances after every micro-batch and drops late rows, so results depend
on how a backlog is split into batches. This watermark advances only after the caller has drained
the stream, and every row is either aggregated or quarantined.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, isnull, struct, when

from martwork.functions.dates import truncate_to_hour, timestamp_literal
from martwork.operators.joins import join_on
from martwork.sources.files import join_path, materialize, empty_dataframe
from martwork.sources.versioned import AppendOnlyTable, VersionedTable, shard_by_month
from martwork.streaming.sinks import add_to_totals
from martwork.warehouse.bookkeeping import HighWaterMark, load_id_from_mark


class HourlyTotals:
    """Sums a stream's ``measures``, grouped by the hour of ``time_column`` and any ``by`` columns.

    Attributes:
        published: ``gold/<name>``, to which each closed window is appended once.
        late: ``quarantine/late_<name>``, for rows that arrived after their window closed.
        undated: ``quarantine/undated_<name>``, for rows with a null event time.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        root: str,
        name: str,
        time_column: str,
        measures: Mapping[str, Column],
        by: Sequence[str] = (),
    ) -> None:
        spark = stream_df.sparkSession
        self._time = time_column
        self._measures = measures
        self._keys = ["hour_start", *by]
        input_schema = stream_df.schema.toDDL()
        totals_schema = self._summed(
            empty_dataframe(spark, stream_df.schema)
        ).schema.toDDL()
        self.published = AppendOnlyTable(
            spark, join_path(root, "gold", name), totals_schema
        )
        self.late = AppendOnlyTable(
            spark, join_path(root, "quarantine", f"late_{name}"), input_schema
        )
        self.undated = AppendOnlyTable(
            spark, join_path(root, "quarantine", f"undated_{name}"), input_schema
        )
        state_dir = join_path(root, "state", name)
        self._timely = VersionedTable(
            spark,
            join_path(state_dir, "totals"),
            totals_schema,
            shard_by_month("hour_start"),
        )
        self._newest, self._watermark, self._published_through = (
            HighWaterMark(spark, state_dir, mark_name)
            for mark_name in ("newest", "watermark", "published")
        )

    def add(self, batch_df: DataFrame, load_id: str) -> None:
        """Aggregate or quarantine each row of a batch. Idempotent for a given ``load_id``.

        The batch is scanned twice. The first pass selects the rows to quarantine while observing
        the maximum event time and the month shards to update. The second aggregates on-time rows.
        """
        is_late = _is_window_closed(self._time, self._watermark.read(datetime.min))
        is_undated = isnull(self._time)
        shard = replace(self._timely, shard_by=shard_by_month(self._time)).shard
        observation = Observation()
        observed_df = batch_df.observe(
            observation,
            F.max(self._time).alias("newest"),
            count_if(is_late).alias("n_late"),
            count_if(is_undated).alias("n_undated"),
            collect_set(when(~is_late, shard)).alias("shards"),
        )
        quarantine_df = materialize(observed_df.filter(is_late | is_undated))
        metrics = observation.get
        if metrics["n_late"]:
            self.late.append(quarantine_df.filter(is_late), load_id)
        if metrics["n_undated"]:
            self.undated.append(quarantine_df.filter(is_undated), load_id)
        increments_df = self._summed(batch_df.filter(~is_late))
        add_to_totals(
            self._timely, increments_df, self._keys, load_id, metrics["shards"]
        )
        self._newest.advance(metrics["newest"])

    def close(self, delay: timedelta) -> None:
        """Advance the watermark to the max event time minus ``delay`` and publish closed windows."""
        # Finish any interrupted publish first, using its original watermark.
        self._publish()
        max_event_time = self._newest.read(datetime.min)
        self._watermark.advance(
            max_event_time - min(delay, max_event_time - datetime.min)
        )
        self._publish()

    def account(self) -> DataFrame:
        """Return each window's ``timely`` and ``late`` totals as structs, plus ``is_closed``."""
        totals_struct = struct(*self._measures)
        on_time_df = self._timely.read().select(
            *self._keys, totals_struct.alias("timely")
        )
        late_df = self._summed(self.late.read()).select(
            *self._keys, totals_struct.alias("late")
        )
        is_closed = _is_window_closed("hour_start", self._watermark.read(datetime.min))
        joined_df = join_on(on_time_df, late_df, self._keys, "full", null_safe=True)
        return joined_df.withColumn("is_closed", is_closed)

    def _publish(self) -> None:
        published_through, watermark = (
            mark.read(datetime.min)
            for mark in (self._published_through, self._watermark)
        )
        if watermark > published_through:
            is_newly_closed = _is_window_closed(
                "hour_start", watermark
            ) & ~_is_window_closed("hour_start", published_through)
            self.published.append(
                self._timely.read().filter(is_newly_closed),
                load_id_from_mark(published_through),
            )
            self._published_through.advance(watermark)

    def _summed(self, df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(measure).alias(name) for name, measure in self._measures.items()
        ]
        return (
            df.withColumn("hour_start", truncate_to_hour(self._time))
            .groupBy(*self._keys)
            .agg(*sum_exprs)
        )


def _is_window_closed(time_column: str, watermark: datetime) -> Column:
    """Return whether the hourly window of ``time_column`` ends at or before the watermark."""
    return col(time_column) < timestamp_literal(
        watermark.replace(minute=0, second=0, microsecond=0)
    )
