"""Euclidean geometry for points stored as one column per coordinate."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Centre = Sequence[float] | Sequence[Column]

# Sums of squares may overflow for values above HUGE. After dividing by HUGE_UNIT, no double's square
# overflows, and dividing by a power of two loses no precision.
HUGE, HUGE_UNIT = 2.0**400, 2.0**600


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of several columns."""
    return reduce(operator.add, terms)


def squared_distance(point: Sequence[Column], centre: Centre) -> Column:
    """Return the squared Euclidean distance from a point to a cluster centre."""
    diffs = (
        coord - centre_coord for coord, centre_coord in zip(point, centre, strict=True)
    )
    return total(diff * diff for diff in diffs)


def in_huge_units(point: Centre) -> Centre:
    """Scale a point down by `HUGE_UNIT` so that squaring its coordinates cannot overflow."""
    return [coord / HUGE_UNIT for coord in point]


def distance(point: Sequence[Column], centre: Centre) -> Column:
    """Return the Euclidean distance to a cluster centre, using the slower `hypot` if its square overflows."""
    squared_dist = squared_distance(point, centre)
    fallback_dist = reduce(
        F.hypot,
        (
            coord - centre_coord
            for coord, centre_coord in zip(point, centre, strict=True)
        ),
    )
    return F.when(squared_dist < math.inf, F.sqrt(squared_dist)).otherwise(
        fallback_dist
    )


def squared_distance_deltas(
    point: Sequence[Column], centre_a: Centre, centre_b: Centre
) -> list[Column]:
    """Return the per-coordinate squared distance to `centre_a` minus that to `centre_b`, factored to avoid squaring."""
    return [
        (x - (a + b) / 2) * (2 * (b - a))
        for x, a, b in zip(point, centre_a, centre_b, strict=True)
    ]


def nearest_centre(point: Sequence[Column], centres: Sequence[Centre]) -> Column:
    """Return the index of the nearest cluster centre, breaking ties by lowest index.

    With two centres, check which side of their bisecting hyperplane the point is on. This is cheaper than
    computing two distances, and stays correct for amounts so large that both would round to the same double.
    """
    if len(centres) < 2:
        return F.lit(0)
    if len(centres) == 2:
        return (total(squared_distance_deltas(point, *centres)) > 0).cast("int")
    distances = F.array(*(squared_distance(point, centre) for centre in centres))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
