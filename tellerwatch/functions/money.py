"""Aggregation and conversion of monetary amounts.

Floating-point sums are order-dependent, so a task retry or a different micro-batch boundary could
move a window across the decision boundary. Decimal sums are exact but several times slower and
overflow on corrupt amounts. Amounts are therefore split into fixed-point ticks of 1/10,000, which
doubles add exactly up to totals of 900 billion, and a remainder that is zero for typical amounts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerwatch.functions import ColumnOrName, as_column
from tellerwatch.schemas import CENTS

_FIXED_POINT_SCALE = 10_000.0
_MAX_FIXED_POINT_AMOUNT = 1e11


def is_finite(amount: ColumnOrName) -> Column:
    """Check that an amount is not infinite or NaN (Spark orders NaN above infinity); null for null input."""
    return F.abs(amount) < float("inf")


def split_amount(amount: ColumnOrName) -> tuple[Column, Column]:
    """Split an amount into fixed-point ticks and a remainder to sum separately; both are 0 unless it is finite."""
    amount = as_column(amount).cast("double")
    ticks = F.when(
        F.abs(amount) < _MAX_FIXED_POINT_AMOUNT, F.rint(amount * _FIXED_POINT_SCALE)
    ).otherwise(0.0)
    return ticks, F.when(
        is_finite(amount), amount - ticks / _FIXED_POINT_SCALE
    ).otherwise(0.0)


def combine_amount_parts(ticks: ColumnOrName, remainder: ColumnOrName) -> Column:
    """Reconstruct an amount from summed fixed-point ticks and remainders."""
    return as_column(ticks) / _FIXED_POINT_SCALE + as_column(remainder)


def sum_finite(amount: ColumnOrName) -> Column:
    """Sum a group's finite amounts as a double, returning 0 if there are none."""
    ticks, remainder = split_amount(amount)
    return F.coalesce(combine_amount_parts(F.sum(ticks), F.sum(remainder)), F.lit(0.0))


def sum_subtotals(subtotal: ColumnOrName) -> Column:
    """Sum a group's `sum_finite` subtotals, propagating infinity from any that overflowed."""
    ticks, _ = split_amount(subtotal)
    return F.coalesce(
        combine_amount_parts(
            F.sum(ticks), F.sum(as_column(subtotal) - ticks / _FIXED_POINT_SCALE)
        ),
        F.lit(0.0),
    )


def sum_exact(amount: ColumnOrName) -> Column:
    """Sum a group's decimal amounts exactly, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")


def to_cents(amount: ColumnOrName) -> Column:
    """Round a double's decimal representation to cents, half away from zero; null if it does not fit the type."""
    return as_column(amount).try_cast(CENTS)
