"""Interoperability with jobs that store models as a Spark ML `PipelineModel` (assembler, scaler and k-means)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    StandardScaler,
    StandardScalerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.vectors import HUGE, HUGE_UNIT
from tellerwatch.ml.training import SEED, k_means
from tellerwatch.model import ClusterModel, sort_centres_by_norm
from tellerwatch.schemas import FEATURES


def fit_spark_ml(points: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit a pipeline whose `transform` adds a `prediction` column to any DataFrame with the three features.

    Spark ML's scaler does not support weights, so `points` must have one row per point. It also squares its
    input, so an extra stage first scales down very large amounts to avoid overflow. K-means assigns the two
    cluster IDs arbitrarily; use `stored_cluster_ids` to identify the normal and fraud clusters.
    """
    max_abs_values = points.agg(*(F.max(F.abs(name)) for name in FEATURES)).first()
    factors = [1 / HUGE_UNIT if max_abs > HUGE else 1.0 for max_abs in max_abs_values]
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="point")]
    if min(factors) < 1:
        stages.append(
            ElementwiseProduct(
                scalingVec=factors, inputCol="point", outputCol="shrunk_point"
            )
        )
    scaler = StandardScaler(
        inputCol=stages[-1].getOutputCol(),
        outputCol="scaled_point",
        withMean=False,
        withStd=True,
    )
    return Pipeline(
        stages=[*stages, scaler, k_means(2, seed).setFeaturesCol("scaled_point")]
    ).fit(points)


def _centres(pipeline_model: PipelineModel) -> list[tuple[float, ...]]:
    return [
        tuple(centre.tolist()) for centre in pipeline_model.stages[-1].clusterCenters()
    ]


def from_spark_ml(pipeline_model: PipelineModel) -> ClusterModel:
    """Convert a fitted pipeline to a `ClusterModel`, ordering centres by norm so that the fraud cluster is 1."""
    stage_types = tuple(type(stage) for stage in pipeline_model.stages)
    valid_prefixes = (VectorAssembler,), (VectorAssembler, ElementwiseProduct)
    if stage_types[:-2] not in valid_prefixes or stage_types[-2:] != (
        StandardScalerModel,
        KMeansModel,
    ):
        raise ValueError(
            f"expected an assembler, a scaler and k-means, got {[stage_type.__name__ for stage_type in stage_types]}"
        )
    assembler, *prescalers, scaler, kmeans = pipeline_model.stages
    if tuple(assembler.getInputCols()) != FEATURES:
        raise ValueError(
            f"expected the features {FEATURES}, got {assembler.getInputCols()}"
        )
    if (
        scaler.getWithMean()
        or not scaler.getWithStd()
        or kmeans.getDistanceMeasure() != "euclidean"
    ):
        raise ValueError("expected scaling without centring, and Euclidean distance")
    factors = prescalers[0].getScalingVec().toArray() if prescalers else 1.0
    return ClusterModel(
        tuple((scaler.std.toArray() / factors).tolist()),
        sort_centres_by_norm(_centres(pipeline_model)),
    )


def stored_cluster_ids(pipeline_model: PipelineModel) -> list[int]:
    """Return the pipeline's original cluster IDs in `from_spark_ml` order: normal, then fraud."""
    centres = _centres(pipeline_model)
    return [centres.index(centre) for centre in sort_centres_by_norm(centres)]
