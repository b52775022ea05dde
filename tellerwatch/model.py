"""Fitted k-means model parameters and the column expressions used for scoring."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerwatch.functions import ColumnOrName, as_column, vectors
from tellerwatch.schemas import FEATURES

NORMAL, FRAUD = 0, 1

Vector = tuple[float, ...]
Centres = tuple[Vector, ...]

_MODELS_SCHEMA = """array<struct<
    version: long, deployed_at: timestamp, scales: array<double>, centres: array<array<double>>, fraud_cluster: int
>>"""


def scale_features(
    scales: Vector, features: Sequence[ColumnOrName] = FEATURES
) -> list[Column]:
    """Divide each feature by its scale, without centring; a scale of 0 gives 0."""
    return [
        as_column(feature) / scale if scale else F.lit(0.0)
        for feature, scale in zip(features, scales, strict=True)
    ]


def sort_centres_by_norm(centres: Sequence[Vector]) -> Centres:
    """Sort centres by ascending norm. K-means cluster order is arbitrary; sorting puts the fraud cluster last."""
    return tuple(sorted(centres, key=lambda centre: (math.hypot(*centre), centre)))


@dataclass(frozen=True)
class ClusterModel:
    """A k-means model with one scale per feature and one centre per cluster, in scaled units.

    Scoring is plain arithmetic on literals: it needs no join, broadcast or vector column, and works
    on both batch and streaming DataFrames.
    """

    scales: Vector
    centres: Centres
    version: int | None = None
    deployed_at: datetime | None = None

    @property
    def clusters(self) -> range:
        """The cluster IDs."""
        return range(len(self.centres))

    def norm(self, cluster: int) -> float:
        """Return the Euclidean norm of a cluster's centre."""
        return math.hypot(*self.centres[cluster])

    @property
    def fraud_cluster(self) -> int:
        """The ID of the cluster farthest from the origin; ties go to the higher ID."""
        return max(self.clusters, key=lambda cluster: (self.norm(cluster), cluster))

    def scaled(self, features: Sequence[ColumnOrName] = FEATURES) -> list[Column]:
        """Return the features divided by this model's scales."""
        return scale_features(self.scales, features)

    def distance(
        self, cluster: int, features: Sequence[ColumnOrName] = FEATURES
    ) -> Column:
        """Return the distance from the scaled features to a cluster's centre."""
        return vectors.distance(self.scaled(features), self.centres[cluster])

    def predict(self, features: Sequence[ColumnOrName] = FEATURES) -> Column:
        """Return the ID of the cluster with the nearest centre; ties go to the lowest ID."""
        return vectors.nearest_centre(self.scaled(features), self.centres)

    def flags(self, features: Sequence[ColumnOrName] = FEATURES) -> Column:
        """Return whether the prediction is `fraud_cluster`, regardless of cluster order."""
        return self.predict(features) == self.fraud_cluster


def models_to_literal(models: Sequence[ClusterModel]) -> Column:
    """Encode two-cluster models as one literal array of structs, keeping the query plan small for any model count."""
    fields = ("version", "deployed_at", "scales", "centres", "fraud_cluster")
    records = [{name: getattr(model, name) for name in fields} for model in models]
    return F.from_json(
        F.lit(json.dumps(records, default=datetime.isoformat)), _MODELS_SCHEMA
    )


def predict_from_struct(
    model: Column, features: Sequence[ColumnOrName] = FEATURES
) -> Column:
    """Return the equivalent of `ClusterModel.predict` for one model struct from `models_to_literal`."""
    point = [
        F.zeroifnull(F.try_divide(feature, model["scales"][axis]))
        for axis, feature in enumerate(features)
    ]
    centres = [
        [model["centres"][cluster][axis] for axis in range(len(point))]
        for cluster in (NORMAL, FRAUD)
    ]
    return vectors.nearest_centre(point, centres)


def is_fraud_from_struct(
    model: Column, features: Sequence[ColumnOrName] = FEATURES
) -> Column:
    """Return the equivalent of `ClusterModel.flags` for one model struct from `models_to_literal`."""
    return predict_from_struct(model, features) == model["fraud_cluster"]
