"""Strict, timezone-independent date and timestamp parsing, and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    date_format,
    date_sub,
    expr,
    hour,
    lit,
    make_dt_interval,
    weekday,
    when,
    zeroifnull,
)

from intake_analytics.functions.columns import ColumnOrName, as_column

# Unlike Spark's casts, these patterns reject partial dates, time zones, padding and year zero.
_DATE_REGEX = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERN = rf"\A{_DATE_REGEX}\z"
_TIMESTAMP_PATTERN = rf"\A{_DATE_REGEX}[ T]\d\d:\d\d:\d\d\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse strict ``yyyy-MM-dd HH:mm:ss``, also allowing a ``T`` separator; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_timestamp_date(text: ColumnOrName) -> Column:
    """Extract the date from a timestamp string; null if it cannot be parsed."""
    return parse_timestamp(text).cast("date")


def calendar_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract the ``date``, ``hour`` and English ``weekday`` name from a timestamp."""
    date = as_column(timestamp).cast("date")
    return {"date": date, "hour": hour(timestamp), "weekday": date_format(date, "EEEE")}


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday of the calendar week containing the date."""
    return date_sub(date, weekday(date))


def count_distinct_days(date: ColumnOrName) -> Column:
    """Count the distinct dates in a group. All dates must fall in the same calendar week.

    A weekday bitmask avoids the extra shuffle that ``count_distinct`` would require.
    """
    weekday_mask = bit_or(call_function("shiftleft", lit(1), weekday(date)))
    return zeroifnull(bit_count(weekday_mask)).cast("long")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate to the hour without ``date_trunc``, which depends on the session time zone."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to whole epoch seconds, regardless of the session time zone."""
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    return (as_column(timestamp) - epoch).cast("long")
