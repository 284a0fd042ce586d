"""Text column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    translate,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it in a loop."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def split_characters(text: Column) -> Column:
    """Split text into an array of strings, one per code point."""
    return regexp_extract_all(text, lit("(?s)."), 0)
