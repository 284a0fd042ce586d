"""String normalisation and casting helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, translate, when

from martwork.functions import ColumnOrName, as_column

# Patterns for ``cast_if_matches``: optionally signed numbers, excluding scientific notation.
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only; ``lower`` also converts non-ASCII letters."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def ascii_ilike(text: ColumnOrName, pattern: str) -> Column:
    """Match a SQL ``LIKE`` pattern, ignoring the case of ASCII letters."""
    lowercase_pattern = pattern.translate(
        str.maketrans(ascii_uppercase, ascii_lowercase)
    )
    return ascii_lower(text).like(lowercase_pattern)


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast a string to ``data_type`` if it fully matches ``pattern``; otherwise return null.

    A plain cast is too permissive for validation: it accepts ``" 1"``, ``"1e3"`` and ``"NaN"``.
    """
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))
