"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerwatch.functions import ColumnOrName, as_column

# Durations are in microseconds, the resolution of a Spark timestamp.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp format: date, space or T, time of day, optional fractional seconds and an optional UTC offset.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp string, assuming UTC if it has no offset; null if it is invalid.

    The regex rejects the lenient formats that a cast accepts, and the cast rejects
    invalid dates, times and offsets.
    """
    text = as_column(text)
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    text_with_offset = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), text_with_offset.try_cast("timestamp"))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = as_column(value)
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def bucket_number(timestamp: ColumnOrName, width: int) -> Column:
    """Return the index of the epoch-aligned bucket of `width` microseconds that contains the timestamp."""
    return floor_div(F.unix_micros(timestamp), width)


def floor_time(timestamp: ColumnOrName, width: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned bucket of `width` microseconds."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def shift_time(timestamp: ColumnOrName, duration: int) -> Column:
    """Shift a timestamp by `duration` microseconds."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, after flooring each to a whole second."""
    return F.unix_seconds(end) - F.unix_seconds(start)
