"""Weighted feature points for model training and evaluation.

Every transaction with an ID is a point with its window's features, so windows with more transactions carry
more weight. A window's points are identical and are stored as one row with a `weight`, so a window with
millions of transactions costs no more than any other.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tellerwatch.functions import alias_columns, vectors
from tellerwatch.functions.ratios import sum_or_zero
from tellerwatch.functions.times import utc_date
from tellerwatch.model import Vector, scale_features
from tellerwatch.operators.features import (
    AMOUNT,
    BY_SENDER,
    TUMBLING,
    TimeWindowSpec,
    member_features,
    window_features,
)
from tellerwatch.schemas import AXES, FEATURES

SCALED_COLUMNS = tuple(f"scaled_{axis}" for axis in AXES)

_MAX_DOUBLE = sys.float_info.max


def window_points(
    transactions: DataFrame,
    windows: TimeWindowSpec = TUMBLING,
    by: Sequence[str] = BY_SENDER,
) -> DataFrame:
    """Return the features of each window that has points, with the point count as `weight`."""
    weighted = window_features(
        transactions, windows, by, extra={"weight": F.count("transaction_id")}
    )
    return weighted.filter("weight > 0")


def _clamp_overflow(points: DataFrame) -> DataFrame:
    """Clamp overflowed totals to the finite double range so that their points can still be scaled."""
    return points.withColumn(
        AMOUNT, F.greatest(F.least(AMOUNT, F.lit(_MAX_DOUBLE)), F.lit(-_MAX_DOUBLE))
    )


def distinct_points(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate points, summing their weights.

    Most windows contain one payment, so the result grows far more slowly than the input.
    """
    return (
        _clamp_overflow(points)
        .groupBy(*by, *FEATURES)
        .agg(F.sum("weight").alias("weight"))
    )


def daily_points(transactions: DataFrame) -> DataFrame:
    """Return the distinct points for each UTC `event_date`."""
    dated_points = window_points(transactions).withColumn(
        "event_date", utc_date("window_start")
    )
    return distinct_points(dated_points, by=["event_date"])


def _pooled_deviation(
    summary: Column, size: Column, rescale: Column, overall_mean: Column
) -> Column:
    """Aggregate per-bucket summaries and sizes into the sample standard deviation of all their points."""
    sum_of_squares = F.sum(
        size
        * (
            summary["variance"] * rescale * rescale
            + (summary["mean"] * rescale - overall_mean) ** 2
        )
    )
    is_constant = F.min(summary["low"]) == F.max(summary["high"])
    return (
        F.when(F.sum(size) < 2, None)
        .when(is_constant, 0.0)
        .otherwise(F.sqrt(sum_of_squares / (F.sum(size) - 1)))
    )


def feature_moments(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-group `rows` and `points` counts, and each feature's `mean_*` and sample standard deviation `std_*`.

    The standard deviation is null for fewer than two points and exactly 0 for a constant feature. Spark's
    numerically stable variance does not support weights, so it is computed per weight bucket and then combined;
    n points have at most sqrt(2n) distinct weights. Very large amounts are bucketed separately and scaled down.
    """
    amount_unit = F.when(F.abs(AMOUNT) > vectors.HUGE, vectors.HUGE_UNIT).otherwise(1.0)
    units = {name: F.col("unit") if name == AMOUNT else F.lit(1.0) for name in FEATURES}
    summaries = {}
    for axis, (name, unit) in zip(AXES, units.items(), strict=True):
        moments = alias_columns(
            mean=F.avg(F.col(name) / unit), variance=F.var_pop(F.col(name) / unit)
        )
        summaries[axis] = F.struct(
            *moments, *alias_columns(low=F.min(name), high=F.max(name))
        )
    grouped = (
        _clamp_overflow(points)
        .withColumn("unit", amount_unit)
        .groupBy(*by, "weight", "unit")
    )
    bucket_stats = grouped.agg(
        *alias_columns(rows=F.count("*"), size=F.sum("weight"), **summaries)
    )

    size = F.col("size")
    group_window = Window.partitionBy(*by)
    bucket_stats = bucket_stats.withColumn(
        "rescale", F.col("unit") / F.max("unit").over(group_window)
    )
    means = {}
    agg_exprs = {"rows": sum_or_zero("rows"), "points": sum_or_zero(size)}
    for axis, (name, unit) in zip(AXES, units.items(), strict=True):
        rescale = F.col("rescale") if name == AMOUNT else F.lit(1.0)
        means[f"overall_{axis}"] = F.sum(size * F.col(axis)["mean"] * rescale).over(
            group_window
        ) / F.sum(size).over(group_window)
        agg_exprs[f"mean_{axis}"] = F.max(f"overall_{axis}") * F.max(unit)
        agg_exprs[f"std_{axis}"] = _pooled_deviation(
            F.col(axis), size, rescale, F.col(f"overall_{axis}")
        ) * F.max(unit)
    return bucket_stats.withColumns(means).groupBy(*by).agg(*alias_columns(**agg_exprs))


def scales_from_moments(moments: Row) -> Vector:
    """Return the scales that give each feature unit variance, from one row of `feature_moments`."""
    return tuple(moments[f"std_{axis}"] or 0.0 for axis in AXES)


def with_scaled_features(df: DataFrame, scales: Vector) -> DataFrame:
    """Add `SCALED_COLUMNS`, containing the features divided by `scales`."""
    return df.select(
        "*",
        *alias_columns(
            **dict(zip(SCALED_COLUMNS, scale_features(scales), strict=True))
        ),
    )


def standardised_points(
    transactions: DataFrame, windows: TimeWindowSpec = TUMBLING
) -> DataFrame:
    """Return one row per point, with its features scaled to unit variance."""
    scales = scales_from_moments(
        feature_moments(window_points(transactions, windows)).first()
    )
    return with_scaled_features(member_features(transactions, windows), scales)
