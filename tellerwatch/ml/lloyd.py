"""Lloyd's k-means algorithm as Spark aggregations, for cases Spark ML's estimator does not support:
warm-starting from given centres, and fitting many groups in the same pass.

Each pass assigns all points on the executors and collects a few sums per group and cluster.
"""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions import vectors
from tellerwatch.ml.points import SCALED_COLUMNS
from tellerwatch.model import Centres, Vector, sort_centres_by_norm

MAX_ITERATIONS = 20
TOLERANCE = 1e-4
MAX_STARTS = 10

# A fit has converged once another iteration would reduce its cost by at most this fraction.
_CONVERGENCE_GAIN_THRESHOLD = 0.01

_log = logging.getLogger(__name__)


class ConvergenceError(RuntimeError):
    """Raised when no initialisation converges within `MAX_ITERATIONS` iterations."""


@dataclass(frozen=True)
class Cluster:
    """A cluster centre with its assigned points' count, mean, and root mean square (RMS) distance to it."""

    centre: Vector
    points: int
    mean: Vector
    radius: float

    @property
    def cost(self) -> float:
        """The sum of squared distances from the points to the centre."""
        return self.points * self.radius * self.radius

    @property
    def gain(self) -> float:
        """The cost reduction from moving the centre to the mean."""
        shift = math.dist(self.centre, self.mean)
        return self.points * shift * shift

    @property
    def spread(self) -> float:
        """The RMS distance from the points to their mean."""
        shift = math.dist(self.centre, self.mean)
        return math.sqrt(max(self.radius - shift, 0.0)) * math.sqrt(self.radius + shift)


def has_converged(clusters: Sequence[Cluster], k: int) -> bool:
    """Return whether there are `k` non-empty clusters and another iteration would barely reduce the cost."""
    gain = sum(cluster.gain for cluster in clusters)
    cost = sum(cluster.cost for cluster in clusters)
    return sum(cluster.points > 0 for cluster in clusters) == k and gain <= max(
        _CONVERGENCE_GAIN_THRESHOLD * cost, TOLERANCE**2
    )


class PointGroups:
    """Weighted points with features in `SCALED_COLUMNS`, grouped by a zero-based `group` column."""

    def __init__(self, rows: DataFrame):
        self.rows = rows.select("group", "weight", *SCALED_COLUMNS)
        self._point = [F.col(name) for name in SCALED_COLUMNS]
        self._assignments: dict[int, tuple[Column, list[Column]]] = {}

    def _with_centres(self, centres: Sequence[Centres]) -> DataFrame:
        # A single array literal, unlike many scalar literals, keeps the generated code identical across passes.
        centres_by_group = F.from_json(
            F.lit(json.dumps(centres)), "array<array<array<double>>>"
        )
        return self.rows.withColumn("centres", F.get(centres_by_group, "group"))

    def _centre(self, cluster: int | str) -> list[Column]:
        return [
            F.expr(f"centres[{cluster}][{axis}]") for axis in range(len(SCALED_COLUMNS))
        ]

    def _assignment(self, k: int) -> tuple[Column, list[Column]]:
        if k not in self._assignments:
            nearest = vectors.nearest_centre(
                self._point, [self._centre(cluster) for cluster in range(k)]
            )
            endpoints = self._point, self._centre("cluster")
            squared_distances = vectors.squared_distance(
                *endpoints
            ), vectors.squared_distance(*map(vectors.in_huge_units, endpoints))
            terms = [*self._point, *squared_distances]
            self._assignments[k] = nearest, [
                F.sum("weight"),
                *(F.sum(F.col("weight") * term) for term in terms),
            ]
        return self._assignments[k]

    def assign(self, centres: Sequence[Centres]) -> list[tuple[Cluster, ...]]:
        """Assign each point to the nearest centre in its group. An empty cluster's mean is its centre."""
        nearest, agg_exprs = self._assignment(len(centres[0]))
        grouped = (
            self._with_centres(centres)
            .withColumn("cluster", nearest)
            .groupBy("group", "cluster")
        )
        clusters = [
            [Cluster(centre, 0, centre, 0.0) for centre in group_centres]
            for group_centres in centres
        ]
        for (
            group,
            cluster,
            point_count,
            *feature_sums,
            cost,
            rescaled_cost,
        ) in grouped.agg(*agg_exprs).collect():
            mean = tuple(total / point_count for total in feature_sums)
            radius = (
                math.sqrt(cost / point_count)
                if cost < math.inf
                else math.sqrt(rescaled_cost / point_count) * vectors.HUGE_UNIT
            )
            clusters[group][cluster] = Cluster(
                centres[group][cluster], point_count, mean, radius
            )
        return [tuple(group_clusters) for group_clusters in clusters]

    def iterate(
        self,
        centres: Sequence[Centres],
        max_iterations: int = MAX_ITERATIONS,
        tolerance: float = TOLERANCE,
    ) -> tuple[list[Centres], int]:
        """Run Lloyd iterations on each group until none of its centres moves by more than `tolerance`.

        Returns the centres and the number of iterations run, at most `max_iterations`.
        """
        centres, active_groups, iterations = list(centres), set(range(len(centres))), 0
        while active_groups and iterations < max_iterations:
            clusters, iterations = self.assign(centres), iterations + 1
            for group in sorted(active_groups):
                centres[group] = tuple(cluster.mean for cluster in clusters[group])
                if all(
                    math.dist(cluster.centre, cluster.mean) <= tolerance
                    for cluster in clusters[group]
                ):
                    active_groups.remove(group)
        return centres, iterations

    def fit(self, n_groups: int, k: int, seed: int) -> list[tuple[Cluster, ...]]:
        """Fit `k` clusters per group, ordered by centre norm, or fewer if the group has fewer distinct points.

        A fit that has not converged after `MAX_ITERATIONS` iterations is discarded and restarted with
        the next seed. Raises `ConvergenceError` after `MAX_STARTS` attempts.
        """
        converged = {}
        for init_seed in range(seed, seed + MAX_STARTS):
            centres: list[Centres] = [()] * n_groups
            for _ in range(k):
                centres = self.draw_centre(centres, init_seed)
            fits = self.assign(
                [
                    sort_centres_by_norm(group_centres)
                    for group_centres in self.iterate(centres)[0]
                ]
            )
            converged = {
                group: clusters
                for group, clusters in enumerate(fits)
                if has_converged(clusters, len(clusters))
            } | converged
            if len(converged) == n_groups:
                return [converged[group] for group in range(n_groups)]
            _log.warning(
                "%d fits from seed %d did not settle",
                n_groups - len(converged),
                init_seed,
            )
        raise ConvergenceError(
            f"k-means did not settle in {MAX_ITERATIONS} steps from any of {MAX_STARTS} starts"
        )

    def draw_centre(self, centres: Sequence[Centres], seed: int) -> list[Centres]:
        """Add one centre per group by k-means++ sampling, in proportion to weight times squared distance.

        Each point gets an exponentially distributed key derived from a hash of its features. The point with
        the smallest key is selected, so the result is independent of row order and partitioning.
        """
        k = len(centres[0])
        squared_distances = [
            vectors.squared_distance(self._point, self._centre(cluster))
            for cluster in range(k)
        ]
        rate = F.col("weight") * (
            F.array_min(F.array(*squared_distances)) if k else 1.0
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(*SCALED_COLUMNS, F.lit(seed), F.lit(k)), 12)
            + 0.5
        ) / 2**52
        sampled_point = F.min_by(
            F.array(*SCALED_COLUMNS), F.try_divide(-F.log(uniform), rate)
        )
        new_centres = dict(
            self._with_centres(centres).groupBy("group").agg(sampled_point).collect()
        )
        return [
            (
                (*existing, tuple(new_centres[group]))
                if new_centres.get(group)
                else existing
            )
            for group, existing in enumerate(centres)
        ]
