"""Ratios and sums that default to 0 for empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerwatch.functions import ColumnOrName, as_column


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double if the denominator is positive, otherwise 0."""
    denominator = as_column(denominator)
    return F.when(
        denominator > 0, as_column(numerator).cast("double") / denominator
    ).otherwise(0.0)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part` as a percentage of `whole` if `whole` is positive, otherwise 0."""
    return ratio(as_column(part) * 100.0, whole)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a group's values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
