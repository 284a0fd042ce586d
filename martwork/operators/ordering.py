"""Sort specifications with explicit null ordering, plus helpers to reverse them and compare rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


@dataclass(frozen=True)
class SortKey:
    """A sort column with its direction and null ordering."""

    name: str
    descending: bool
    nulls_first: bool

    def column(self) -> Column:
        """Return the sort expression to pass to ``orderBy``."""
        column = col(self.name)
        if self.descending:
            return (
                column.desc_nulls_first()
                if self.nulls_first
                else column.desc_nulls_last()
            )
        return column.asc_nulls_first() if self.nulls_first else column.asc_nulls_last()


Order = Sequence[SortKey]


def asc(name: str, *, nulls_first: bool = True) -> SortKey:
    """Create an ascending sort key. Strings sort by Unicode code point."""
    return SortKey(name, descending=False, nulls_first=nulls_first)


def desc(name: str, *, nulls_first: bool = False) -> SortKey:
    """Create a descending sort key."""
    return SortKey(name, descending=True, nulls_first=nulls_first)


def sort_columns(order: Order) -> list[Column]:
    """Convert a sort order to expressions for ``orderBy``."""
    return [key.column() for key in order]


def reverse_order(order: Order) -> list[SortKey]:
    """Reverse the direction and null ordering of every sort key."""
    return [SortKey(key.name, not key.descending, not key.nulls_first) for key in order]


def precedes(left: Column, right: Column, order: Order) -> Column:
    """Check whether struct ``left`` sorts strictly before struct ``right``. Never evaluates to null."""
    result = lit(False)
    for key in reversed(order):
        left_value = left[key.name]
        right_value = right[key.name]
        by_value = (
            left_value > right_value if key.descending else left_value < right_value
        )
        by_null = (left_value if key.nulls_first else right_value).isNull()
        result = when(left_value.eqNullSafe(right_value), result).otherwise(
            coalesce(by_value, by_null)
        )
    return result
