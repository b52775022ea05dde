"""Display formatting for the dashboard.

Each formatter takes a fraction as numerator and denominator and rounds half away from zero using exact
arithmetic, which avoids floating-point error. The unit is chosen before rounding.
A label is 'N/A' if a value is null or NaN; a fraction is 0 unless its denominator is positive.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerwatch.functions import ColumnOrName, as_column
from tellerwatch.functions.times import HOUR, MINUTE, SECOND, bucket_number, utc_date

MISSING = "N/A"

# Display units as (size, suffix), in ascending order of size.
COUNT_UNITS = ((1_000, "K"), (1_000_000, "M"))
DURATION_UNITS = ((1, "s"), (60, "m"), (3_600, "h"))

_EXACT_DECIMAL_TYPE = "decimal(28,9)"


def _normalize_fraction(
    numerator: ColumnOrName, denominator: ColumnOrName | None
) -> tuple[Column, Column]:
    """Return an exact numerator and a positive denominator; the numerator is null if either input is null or NaN."""
    exact_numerator = as_column(numerator).try_cast(_EXACT_DECIMAL_TYPE)
    if denominator is None:
        return exact_numerator, F.lit(1)
    exact_denominator = as_column(denominator).try_cast("decimal(19,0)")
    return exact_numerator * (exact_denominator > 0).cast("decimal(1,0)"), F.greatest(
        exact_denominator, F.lit(1)
    )


def _format_fixed_point(
    numerator: Column, denominator: Column, decimals: int, factor: int = 1
) -> Column:
    """Format `factor * numerator / denominator` with a fixed number of decimal places."""
    magnitude = F.call_function(
        "div",
        F.abs(numerator) * (2 * factor * 10**decimals) + denominator,
        denominator * 2,
    )
    unscaled_value = (
        F.when(numerator < 0, -magnitude).otherwise(magnitude).cast("decimal(19,0)")
    )
    return (unscaled_value * F.lit(Decimal(10) ** -decimals)).cast("string")


def _format_with_units(
    numerator: Column, denominator: Column, units: Sequence[tuple[int, str]]
) -> Column:
    size, suffix = (F.lit(value) for value in units[0])
    for next_size, next_suffix in units[1:]:
        use_next = numerator >= denominator * next_size
        size = F.when(use_next, next_size).otherwise(size)
        suffix = F.when(use_next, next_suffix).otherwise(suffix)
    return F.concat(_format_fixed_point(numerator, denominator * size, 1), suffix)


def _fill_missing(label: Column) -> Column:
    return F.coalesce(label, F.lit(MISSING))


def format_count(count: ColumnOrName) -> Column:
    """Format a count in compact notation: '999', '1.0K', '1.0M'."""
    numerator, denominator = _normalize_fraction(count, None)
    is_small = numerator < COUNT_UNITS[0][0]
    return _fill_missing(
        F.when(is_small, F.round(numerator).cast("string")).otherwise(
            _format_with_units(numerator, denominator, COUNT_UNITS)
        )
    )


def format_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Format `part` as a percentage of the count `whole`: '12.5%'."""
    return _fill_missing(
        F.concat(
            _format_fixed_point(
                *_normalize_fraction(part, whole), decimals=1, factor=100
            ),
            F.lit("%"),
        )
    )


def format_currency(amount: ColumnOrName, per: ColumnOrName | None = None) -> Column:
    """Format an amount, or its average over the count `per`: '$12.50', '$-12.50'."""
    return _fill_missing(
        F.concat(
            F.lit("$"),
            _format_fixed_point(*_normalize_fraction(amount, per), decimals=2),
        )
    )


def format_duration(seconds: ColumnOrName, per: ColumnOrName | None = None) -> Column:
    """Format a duration in seconds, or its average over the count `per`: '59.0s', '1.5m', '2.0h'."""
    return _fill_missing(
        _format_with_units(*_normalize_fraction(seconds, per), DURATION_UNITS)
    )


def _format_time_part(timestamp: ColumnOrName, unit: int, modulus: int) -> Column:
    value = F.pmod(bucket_number(timestamp, unit), F.lit(modulus))
    return F.lpad(value.cast("string"), len(str(modulus - 1)), "0")


def format_hour(timestamp: ColumnOrName) -> Column:
    """Format the UTC hour of the day as '00' to '23'; null for null input."""
    return _format_time_part(timestamp, HOUR, 24)


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format the UTC time of day as 'HH:mm:ss'; null for null input."""
    colon = F.lit(":")
    return F.concat(
        format_hour(timestamp),
        colon,
        _format_time_part(timestamp, MINUTE, 60),
        colon,
        _format_time_part(timestamp, SECOND, 60),
    )


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC with microsecond precision; null for null input."""
    date = utc_date(timestamp).cast("string")
    return F.concat(
        date,
        F.lit("T"),
        format_time_of_day(timestamp),
        F.lit("."),
        _format_time_part(timestamp, 1, SECOND),
        F.lit("Z"),
    )
