"""Exact window functions over groups that are too large for one task.

Spark evaluates a window by sending each group to a single task, so one dominant customer, or an
order over the whole table, serialises the job. Here large groups are cut into segments along
their sort order. Each function is evaluated inside the segments, in parallel and with a single
shuffle of the rows, and then corrected by a *carry*: what the group's other segments contribute.

A carry table has a row only for a segment of a group that a cut passes through. That makes at
most two rows per cut, fewer than ``2 * MAX_SEGMENTS`` whatever the input, so it is broadcast.
"""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    broadcast,
    coalesce,
    col,
    count_distinct,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from martwork.functions.numbers import add_known, integer_divide
from martwork.operators.joins import join_on
from martwork.operators.ordering import Order, reverse_order, sort_columns
from martwork.operators.skew import sample_range_boundaries
from martwork.sources.files import materialize

_SEGMENT = "_segment"
_ONE = "_one"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_FOLLOWING_FRAME = (1, Window.unboundedFollowing)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_RollUp = Callable[[DataFrame], DataFrame]


class SplitWindow:
    """Adds window columns to ``rows``, grouped ``by`` some columns (or none) and in ``order``.

    The order must tell all rows of a group apart, so it ends in a unique column. Functions that
    treat ties alike take ``ties``, the last sort column that counts towards a tie.

    Besides the shuffle, the rows are scanned to place the cuts, once for all counts and sums, and
    once for each kind of neighbouring value. So ``materialize`` an input that is costly. Example::

        SplitWindow(sales, by=["emp_id"], order=[asc("sale_date"), asc("sale_id")])
            .previous("previous_amount", "sale_amount")
            .running_sum("total_to_date", "sale_amount", ties="sale_date")
            .result()
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        order: Order,
        segments: int | None = None,
    ) -> None:
        self._by = list(by)
        self._order = list(order)
        self._rows = rows
        self._cuts = sample_range_boundaries(rows, by, order, segments)
        self._segmented = self._with_segments(rows)
        self._segment_columns: dict[str, Column] = {}
        self._carries: dict[str, tuple[list[str], DataFrame | _RollUp, Column]] = {}
        self._measures: dict[str, Column] = {}
        self._prefixes: dict[str, Column] = {}
        self._outputs: dict[str, Column] = {}

    def row_number(self, name: str) -> Self:
        """The position in the group, from 1."""
        return self._output(name, self._position())

    def rank(self, name: str, ties: str) -> Self:
        """One more than the number of rows ahead; ties share a rank and leave a gap."""
        local = self._in_segment(F.rank().over(self._window(ties)))
        return self._output(
            name, local + self._rows_before() - self._rows_before(sharing=ties)
        )

    def dense_rank(self, name: str, ties: str) -> Self:
        """One more than the number of distinct values ahead."""
        keys = self._keys(ties)
        group = self._prefix(self._by)
        cut_value = self._prefix(keys)
        n_values = self._measure(f"values_{ties}", count_distinct(struct(*keys)))

        def ended(summary: DataFrame) -> DataFrame:
            """Per segment, the values that end in it. Only one that is cut can go on."""
            uncut = when(isnull(cut_value), col(n_values)).otherwise(0).alias("_part")
            whole = _filter_split_groups(summary, group).select(
                *self._by, _SEGMENT, uncut
            )
            ends = (
                _filter_split_groups(summary, cut_value)
                .groupBy(*keys)
                .agg(F.max(_SEGMENT).alias(_SEGMENT))
            )
            both = whole.union(ends.select(*self._by, _SEGMENT, lit(1)))
            return both.groupBy(*self._by, _SEGMENT).agg(F.sum("_part").alias("_part"))

        before = F.sum("_part").over(
            _segment_window(self._by).rowsBetween(*_PRECEDING_FRAME)
        )
        values_before = self._carry(f"distinct_{ties}", ended, self._by, before)
        local = self._in_segment(F.dense_rank().over(self._window(ties)))
        return self._output(name, local + zeroifnull(values_before))

    def ntile(self, name: str, tiers: int) -> Self:
        """Which of the near-equal ``tiers`` of the group a row is in; larger tiers come first."""
        ahead = self._position() - 1
        size = self._total(_ONE)
        small_size = integer_divide(size, tiers)
        large_tiers = size % tiers
        if_large = integer_divide(ahead, small_size + 1)
        if_small = integer_divide(ahead - large_tiers, small_size)
        tier = when(if_large < large_tiers, if_large).otherwise(if_small)
        return self._output(name, (tier + 1).cast("int"))

    def total(self, name: str, value: str) -> Self:
        """The sum over the whole group."""
        return self._output(name, self._total(value))

    def running_sum(
        self,
        name: str,
        value: str,
        *,
        ties: str | None = None,
        restart: str | None = None,
    ) -> Self:
        """The sum through this row, or with ``ties`` through the last row that ties with it.

        With ``restart``, the sum begins anew whenever that sort column changes.
        """
        window = self._window(ties, restart)
        frame = (
            window.rangeBetween(*_CUMULATIVE_FRAME)
            if ties
            else window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        local = self._in_segment(F.sum(value).over(frame))
        total = add_known(
            local, self._elsewhere(F.sum, value, sharing=restart)["before"]
        )
        if ties:
            total = add_known(
                total, self._elsewhere(F.sum, value, sharing=ties)["after"]
            )
        return self._output(name, total)

    def running_max(self, name: str, value: str) -> Self:
        """The greatest value through this row."""
        local = self._in_segment(
            F.max(value).over(self._window().rowsBetween(*_CUMULATIVE_FRAME))
        )
        return self._output(
            name, greatest(local, self._elsewhere(F.max, value)["before"])
        )

    def previous(self, name: str, value: str) -> Self:
        """The value on the row before, even if it is null."""
        local = self._in_segment(lag(array(value)).over(self._window()))
        carried = self._values_nearby(value, 1, following=False)
        return self._output(name, get(coalesce(local, carried), 0))

    def next(self, name: str, value: str) -> Self:
        """The value on the row after, even if it is null."""
        local = self._in_segment(lead(array(value)).over(self._window()))
        carried = self._values_nearby(value, 1, following=True)
        return self._output(name, get(coalesce(local, carried), 0))

    def first(self, name: str, value: str) -> Self:
        """The value on the group's first row, even if it is null."""
        return self._output(name, self._end_value(F.first, value, self._order))

    def last(self, name: str, value: str) -> Self:
        """The value on the group's last row, even if it is null."""
        return self._output(
            name, self._end_value(F.last, value, reverse_order(self._order))
        )

    def moving_average(
        self,
        name: str,
        value: str,
        size: int,
        divide: Callable[[Column, Column], Column] = try_divide,
    ) -> Self:
        """The mean of the non-null values on this row and up to ``size - 1`` rows before it.

        ``divide`` makes the mean from their sum and count, for callers that round it exactly.
        """
        frame = self._window().rowsBetween(1 - size, Window.currentRow)
        total = self._in_segment(F.sum(value).over(frame))
        count = self._in_segment(F.count(value).over(frame))
        if size > 1:
            rows_short = size - self._in_segment(F.row_number().over(self._window()))
            carried = self._values_nearby(value, size - 1, following=False)
            borrowed = when(
                rows_short > 0, array_compact(F.slice(carried, 1, rows_short))
            )
            zero = lit(0).cast(self._rows.agg(F.sum(value)).schema[0].dataType)
            total = add_known(total, F.aggregate(borrowed, zero, add_known))
            count = add_known(count, array_size(borrowed))
        return self._output(name, divide(total, count))

    def result(self, onto: DataFrame | None = None) -> DataFrame:
        """The input rows with the requested columns.

        To combine several orders, pass another window's result for the same input as ``onto``.
        """
        base = self._rows if onto is None else onto
        rows = self._segmented if onto is None else self._with_segments(onto)
        rows = rows.withColumns(self._segment_columns)
        summary = self._summary()
        for name, (keys, source, value) in self._carries.items():
            segments = source(summary) if callable(source) else source
            carry = segments.select(*keys, _SEGMENT, value.alias(name))
            rows = join_on(
                rows, broadcast(carry), [*keys, _SEGMENT], "left", null_safe=True
            )
        outputs = [column.alias(name) for name, column in self._outputs.items()]
        return rows.select(*base.columns, *outputs)

    def _position(self) -> Column:
        return (
            self._in_segment(F.row_number().over(self._window())) + self._rows_before()
        )

    def _rows_before(self, sharing: str | None = None) -> Column:
        return zeroifnull(self._elsewhere(F.sum, _ONE, sharing)["before"])

    def _total(self, value: str) -> Column:
        local = self._in_segment(
            F.sum(value).over(self._window().rowsBetween(*_UNBOUNDED_FRAME))
        )
        carried = self._elsewhere(F.sum, value)
        return add_known(local, add_known(carried["before"], carried["after"]))

    def _elsewhere(
        self, aggregate: Callable[[str], Column], value: str, sharing: str | None = None
    ) -> Column:
        """The aggregate over the group's segments ``before`` and ``after`` a row's own.

        With ``sharing``, only rows count that equal the row up to that sort column.
        """
        keys = self._keys(sharing)
        prefix = self._prefix(keys)
        part = aggregate(
            self._measure(f"{aggregate.__name__}_{value}", aggregate(value))
        )

        def parts(summary: DataFrame) -> DataFrame:
            return (
                _filter_split_groups(summary, prefix)
                .groupBy(*keys, _SEGMENT)
                .agg(part.alias("_part"))
            )

        segments = _segment_window(keys)
        around = struct(
            aggregate("_part")
            .over(segments.rowsBetween(*_PRECEDING_FRAME))
            .alias("before"),
            aggregate("_part")
            .over(segments.rowsBetween(*_FOLLOWING_FRAME))
            .alias("after"),
        )
        return self._carry(
            f"{aggregate.__name__}_{len(keys)}_{value}", parts, keys, around
        )

    def _values_nearby(self, value: str, count: int, *, following: bool) -> Column:
        """The values of the ``count`` rows just outside a row's segment, nearest first."""
        towards_row = reverse_order(self._order) if following else self._order
        edges = self._leading_rows(reverse_order(towards_row), count)
        along = Window.partitionBy(*self._by).orderBy(*sort_columns(towards_row))
        nearby = array(
            *(lag(value, distance).over(along) for distance in range(1, count + 1))
        )
        enters_segment = lag(_SEGMENT).over(along) != col(_SEGMENT)
        entries = edges.withColumns(
            {"_part": nearby, "_enters": enters_segment}
        ).filter("_enters")
        side = "following" if following else "preceding"
        return self._carry(f"{side}_{count}_{value}", entries, self._by, col("_part"))

    def _end_value(
        self, end: Callable[..., Column], value: str, from_end: Order
    ) -> Column:
        overall = end(array(value)).over(
            _segment_window(self._by).rowsBetween(*_UNBOUNDED_FRAME)
        )
        edges = self._leading_rows(from_end, 1)
        carried = self._carry(f"{end.__name__}_{value}", edges, self._by, overall)
        local = self._in_segment(
            end(value).over(self._window().rowsBetween(*_UNBOUNDED_FRAME))
        )
        return when(carried.isNull(), local).otherwise(get(carried, 0))

    def _leading_rows(self, order: Order, count: int) -> DataFrame:
        """The first rows of each segment; Spark applies such a limit before it shuffles."""
        window = Window.partitionBy(*self._by, _SEGMENT).orderBy(*sort_columns(order))
        numbered = self._cut_rows(self._by).withColumn(
            "_number", F.row_number().over(window)
        )
        return numbered.filter(col("_number") <= count)

    def _cut_rows(self, keys: Sequence[str]) -> DataFrame:
        return self._segmented.filter(self._cuts.passes_through(keys))

    def _with_segments(self, rows: DataFrame) -> DataFrame:
        return self._cuts.number_segments(rows, _SEGMENT).withColumn(_ONE, lit(1))

    def _keys(self, through: str | None) -> list[str]:
        """The grouping columns, and the sort columns up to and including ``through``."""
        names = [key.name for key in self._order]
        return self._by + (names[: names.index(through) + 1] if through else [])

    def _window(
        self, ties: str | None = None, restart: str | None = None
    ) -> WindowSpec:
        order = [key for key in self._order if not ties or key.name in self._keys(ties)]
        partition = [*self._by, _SEGMENT, *self._keys(restart)[len(self._by) :]]
        order = [key for key in order if key.name not in partition] or order
        return Window.partitionBy(*partition).orderBy(*sort_columns(order))

    def _in_segment(self, column: Column) -> Column:
        name = f"_local_{len(self._segment_columns)}"
        self._segment_columns[name] = column
        return col(name)

    def _summary(self) -> DataFrame | None:
        """All measures in one pass, per segment and per run of equal keys that a cut divides.

        That is a few rows per segment. Several carries read them from storage, since Spark would
        prune each one's copy of the plan differently and so repeat the scan.
        """
        readers = sum(callable(source) for _, source, _ in self._carries.values())
        if not readers:
            return None
        groups = self._cut_rows(self._by).groupBy(_SEGMENT, *self._prefixes.values())
        summary = groups.agg(*self._measures.values())
        return materialize(summary) if readers > 1 and self._cuts.points else summary

    def _prefix(self, keys: Sequence[str]) -> str:
        """Have the summary tell these keys apart where a cut passes through them."""
        name = f"_prefix_{len(keys)}"
        values = struct(_ONE, *keys)
        self._prefixes[name] = when(self._cuts.passes_through(keys), values).alias(name)
        return name

    def _measure(self, label: str, aggregate: Column) -> str:
        name = f"_measure_{label}"
        self._measures[name] = aggregate.alias(name)
        return name

    def _carry(
        self, label: str, source: DataFrame | _RollUp, keys: list[str], value: Column
    ) -> Column:
        """A value per segment, from a table of segments or from a roll-up of the summary."""
        name = f"_carry_{label}"
        self._carries[name] = (keys, source, value)
        return col(name)

    def _output(self, name: str, column: Column) -> Self:
        self._outputs[name] = column
        return self


def _filter_split_groups(summary: DataFrame, prefix: str) -> DataFrame:
    """The rows of the summary whose keys up to a prefix are cut, with those keys as columns."""
    return summary.filter(isnotnull(prefix)).select(f"{prefix}.*", "*")


def _segment_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_SEGMENT)
