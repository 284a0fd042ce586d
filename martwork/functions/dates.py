"""Date and ``timestamp_ntz`` helpers that are independent of the session and system time zones."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
    year,
)

from martwork.functions import ColumnOrName, as_column

_EPOCH = date(1970, 1, 1)
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_DATE = rf"\A{_DATE}\z"
_DATE_TIME = rf"\A{_DATE}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def timestamp_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date maps to midnight at the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    parts = (year(timestamp), month(timestamp), dayofmonth(timestamp), hour(timestamp))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def ntz_to_utc(timestamp: ColumnOrName) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC ``timestamp``, the only type watermarks accept."""
    return concat(as_column(timestamp).cast("string"), lit("Z")).cast("timestamp")


def utc_to_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC. Inverse of ``ntz_to_utc``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_literal(_EPOCH)
    )


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring_index(to_calendar_date(date_col).cast("string"), "-", 2)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) format.

    Returns null for any other input.
    """
    text = as_column(text)
    return when(text.rlike(_DATE_TIME), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Unlike ``date_format``, ignores the session time zone."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def in_date_range(timestamp: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp's date is between ``start_date`` and ``end_date``, inclusive."""
    timestamp = as_column(timestamp)
    return (timestamp >= timestamp_literal(start_date)) & (
        timestamp < timestamp_literal(end_date + timedelta(days=1))
    )


def within_last_days(date_col: ColumnOrName, days: int, today: date) -> Column:
    """Check whether a date is at most ``days`` days before ``today``. Future dates also match."""
    return as_column(date_col) >= lit(today - timedelta(days=days))
