"""Exact silhouette scores using squared Euclidean distance, computed in linear time.

The mean squared distance to a cluster's points equals the squared distance to their mean plus their
total variance, so every point is included without computing pairwise distances. Distances are kept as
root mean square (RMS) values and only their ratio is squared, to avoid overflow on very large amounts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions import vectors
from tellerwatch.ml.lloyd import Cluster, PointGroups
from tellerwatch.ml.points import SCALED_COLUMNS, with_scaled_features
from tellerwatch.model import ClusterModel, Vector


def _with_silhouette(df: DataFrame, clusters: Sequence[Cluster]) -> DataFrame:
    point = [F.col(name) for name in SCALED_COLUMNS]
    intra_distances, inter_distances = [], []
    for cluster_id, cluster in enumerate(clusters):
        if cluster.points:
            rms_distance = F.hypot(
                vectors.distance(point, cluster.mean), F.lit(cluster.spread)
            )
            # Exclude the point itself from its intra-cluster distance.
            rms_excluding_self = F.try_divide(
                rms_distance, F.lit(math.sqrt(1 - 1 / cluster.points))
            )
            intra_distances.append(
                F.when(F.col("cluster") == cluster_id, rms_excluding_self)
            )
            inter_distances.append(F.when(F.col("cluster") != cluster_id, rms_distance))
    if len(intra_distances) < 2:
        return df.withColumn("silhouette", F.lit(None).cast("double"))
    distances = df.withColumns(
        {"inside": F.coalesce(*intra_distances), "outside": F.least(*inter_distances)}
    )
    ratio = F.try_divide(F.least("inside", "outside"), F.greatest("inside", "outside"))
    silhouette = F.signum(F.col("outside") - F.col("inside")) * (1 - ratio**2)
    return distances.select(*df.columns, F.zeroifnull(silhouette).alias("silhouette"))


def with_silhouette(
    points: DataFrame, model: ClusterModel, clusters: Sequence[Cluster]
) -> DataFrame:
    """Add `cluster` and `silhouette` columns, given the model's `clusters` as computed on the same points.

    The score is 0 for a point in a singleton cluster, and null if only one cluster is non-empty.
    """
    nearest = vectors.nearest_centre(
        [F.col(name) for name in SCALED_COLUMNS], model.centres
    )
    return _with_silhouette(
        with_scaled_features(points, model.scales).withColumn("cluster", nearest),
        clusters,
    )


def mean_silhouette(scored: DataFrame) -> float | None:
    """Return the weighted mean of the `silhouette` column."""
    return scored.selectExpr("sum(weight * silhouette) / sum(weight)").first()[0]


def evaluate_separation(
    points: DataFrame, model: ClusterModel, scales: Vector
) -> tuple[list[int], float | None]:
    """Return the point count per predicted cluster, and the mean silhouette score on features scaled by `scales`.

    Models with different scales are only comparable on a common scale.
    """
    predictions = with_scaled_features(points, scales).withColumn(
        "cluster", model.predict()
    )
    groups = PointGroups(predictions.withColumnRenamed("cluster", "group"))
    # Compute spreads around the means in a second pass to avoid loss of precision.
    origin_stats = groups.assign([((0.0,) * len(scales),)] * len(model.centres))
    clusters = [
        cluster
        for (cluster,) in groups.assign(
            [(cluster.mean,) for (cluster,) in origin_stats]
        )
    ]
    return [cluster.points for cluster in clusters], mean_silhouette(
        _with_silhouette(predictions, clusters)
    )
