"""Helpers for filling nulls and extracting values from arrays and maps."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    lit,
    map_keys,
    when,
)

from martwork.functions import ColumnOrName


def or_default(value: ColumnOrName, default: Any) -> Column:
    """Replace nulls in a column or nested field with ``default``."""
    return coalesce(value, lit(default))


def first_item(array_col: ColumnOrName, default: Any) -> Column:
    """Return an array's first element, or ``default`` if the array or element is missing."""
    return or_default(get(array_col, 0), default)


def first_key(map_col: ColumnOrName, default: Any) -> Column:
    """Return a map's first key in insertion order, or ``default`` if the map is null or empty."""
    return first_item(map_keys(map_col), default)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the name of each true condition, in input order."""
    labels = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return array_remove(array(*labels), "")
