"""Fit and evaluate models on a set of training points."""

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.ml.lloyd import (
    MAX_ITERATIONS,
    TOLERANCE,
    Cluster,
    PointGroups,
    has_converged,
)
from tellerwatch.ml.points import (
    SCALED_COLUMNS,
    distinct_points,
    feature_moments,
    scales_from_moments,
    with_scaled_features,
)
from tellerwatch.ml.silhouette import mean_silhouette, with_silhouette
from tellerwatch.model import ClusterModel, Vector, sort_centres_by_norm
from tellerwatch.storage.workspace import staged

SEED = 1


def k_means(k: int, seed: int) -> KMeans:
    """Build a `KMeans` with the row solver; the block solver fails if initialisation finds fewer than `k` centres."""
    return KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row")


@dataclass(frozen=True)
class FitResult:
    """A model and its per-cluster statistics for the points it was evaluated on."""

    model: ClusterModel
    clusters: tuple[Cluster, ...]

    @property
    def points(self) -> int:
        """The total number of points."""
        return sum(cluster.points for cluster in self.clusters)

    @property
    def cost(self) -> float:
        """The sum of squared distances from the points to their nearest centres."""
        return sum(cluster.cost for cluster in self.clusters)


class TrainingSet:
    """Deduplicated weighted points, staged for cheap repeated reads during fitting; see `training_set`.

    `distinct` is the number of distinct points, and thus the maximum number of non-empty clusters.
    `scales` holds the sample standard deviation of each feature.
    """

    def __init__(self, points: DataFrame):
        moments = feature_moments(points).first()
        self.points = points
        self.distinct: int = moments.rows
        self.scales = scales_from_moments(moments)

    def _scaled(self, scales: Vector) -> PointGroups:
        return PointGroups(
            with_scaled_features(self.points, scales).withColumn("group", F.lit(0))
        )

    def measure(self, model: ClusterModel) -> FitResult:
        """Compute a model's cluster statistics on these points without refitting it."""
        return FitResult(model, self._scaled(model.scales).assign([model.centres])[0])

    def silhouette(self, fit: FitResult) -> float | None:
        """Return the mean silhouette score over all points."""
        if len(fit.clusters) < 2:
            return None
        return mean_silhouette(with_silhouette(self.points, fit.model, fit.clusters))

    def fit(self, k: int = 2, seed: int = SEED) -> FitResult:
        """Scale to unit variance and fit Spark ML's k-means. Clusters are non-empty and ordered by centre norm.

        Returns fewer than `k` clusters only if there are fewer distinct points after scaling. Falls back to
        refitting with `PointGroups.fit` if Spark ML leaves a cluster empty or does not converge.
        """
        k = min(k, self.distinct)
        scaled = self._scaled(self.scales)
        if k == 0:
            return FitResult(ClusterModel(self.scales, ()), ())
        clusters: tuple[Cluster, ...] = ()
        if k > 1:
            assembled = VectorAssembler(
                inputCols=list(SCALED_COLUMNS), outputCol="features"
            ).transform(scaled.rows)
            centres = (
                k_means(k, seed).setWeightCol("weight").fit(assembled).clusterCenters()
            )
            (clusters,) = scaled.assign(
                [sort_centres_by_norm([tuple(centre.tolist()) for centre in centres])]
            )
        if not has_converged(clusters, k):
            (clusters,) = scaled.fit(1, k, seed)
        return FitResult(
            ClusterModel(self.scales, tuple(cluster.centre for cluster in clusters)),
            clusters,
        )

    def fit_each(self, param_grid: Iterable[tuple[int, int]]) -> list[FitResult]:
        """Fit one model per (k, seed) concurrently, since a single fit's short jobs underutilise the Spark cluster."""
        fit_model = inheritable_thread_target(self.points.sparkSession)(
            lambda params: self.fit(*params)
        )
        with ThreadPoolExecutor() as pool:
            return list(pool.map(fit_model, param_grid))

    def refine(self, model: ClusterModel) -> tuple[FitResult, int]:
        """Warm-start from a model's centres, keeping its scales and cluster IDs. Return the fit and iteration count."""
        scaled = self._scaled(model.scales)
        centres, iterations = scaled.iterate([model.centres])
        return (
            FitResult(replace(model, centres=centres[0]), scaled.assign(centres)[0]),
            iterations,
        )


@contextmanager
def training_set(points: DataFrame) -> Iterator[TrainingSet]:
    """Deduplicate weighted points and stage them on shared storage for the duration of a `with` block."""
    with staged(distinct_points(points)) as deduplicated:
        yield TrainingSet(deduplicated)
