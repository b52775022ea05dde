"""Jobs that train and save a clustering model and report on its clusters. The report is empty if there are no points."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.frames import join_null_safe, create_local_df, drop_null_rows
from tellerwatch.functions.ratios import percent
from tellerwatch.ml import spark_ml
from tellerwatch.ml.monitoring import labelled_points
from tellerwatch.ml.points import window_points
from tellerwatch.ml.registry import NoModelError, save_model
from tellerwatch.ml.training import FitResult, training_set
from tellerwatch.model import ClusterModel
from tellerwatch.operators.features import (
    BY_SENDER,
    TUMBLING,
    TimeWindowSpec,
    assign_windows,
    member_features,
)
from tellerwatch.schemas import (
    CENTRE,
    DOUBLE,
    FEATURES,
    INT,
    LONG,
    SCALES,
    SCORED_FIELDS,
    record,
)
from tellerwatch.storage.tables import store
from tellerwatch.storage.workspace import materialize, staged

_REPORT_SCHEMA = record(
    record(cluster=INT, points=LONG, total_points=LONG, cost=DOUBLE),
    CENTRE,
    SCALES,
    silhouette=DOUBLE,
)


def _build_report(
    spark: SparkSession, fit_result: FitResult, silhouette: float | None
) -> DataFrame:
    rows = [
        (
            cluster_id,
            cluster.points,
            fit_result.points,
            cluster.cost,
            *cluster.centre,
            *fit_result.model.scales,
            silhouette,
        )
        for cluster_id, cluster in enumerate(fit_result.clusters)
    ]
    return create_local_df(spark, rows, _REPORT_SCHEMA).withColumn(
        "percentage", F.round(percent("points", "total_points"), 2)
    )


def _fit_and_save(
    points_df: DataFrame, models_path: str
) -> tuple[FitResult, float | None]:
    with training_set(points_df) as training:
        fit_result = training.fit()
        if fit_result.clusters:
            save_model(points_df.sparkSession, models_path, fit_result.model)
        return fit_result, training.silhouette(fit_result)


def train(
    transactions_df: DataFrame,
    models_path: str,
    window_spec: TimeWindowSpec = TUMBLING,
    plot_path: str | None = None,
) -> DataFrame:
    """Train and save a new model version, and return each cluster's size and centre with the `silhouette` score.

    If `plot_path` is set, also write every point there with its features and predicted cluster.
    """
    if plot_path is None:
        return _build_report(
            transactions_df.sparkSession,
            *_fit_and_save(window_points(transactions_df, window_spec), models_path)
        )
    # Stage the rows and their windows because the plot data reuses them, and Parquet is far cheaper to read than CSV.
    with staged(transactions_df.select(*SCORED_FIELDS)) as typed_df, staged(
        window_points(typed_df, window_spec)
    ) as points_df:
        fit_result, silhouette = _fit_and_save(points_df, models_path)
        windowed_df = assign_windows(
            drop_null_rows(typed_df, "transaction_id"), window_spec
        )
        plot_df = join_null_safe(windowed_df, points_df, ["window_start", *BY_SENDER])
        store(
            plot_df.select(
                "transaction_id",
                *FEATURES,
                fit_result.model.predict().alias("prediction")
            ),
            plot_path,
        )
    return _build_report(transactions_df.sparkSession, fit_result, silhouette)


def require_model(report_df: DataFrame) -> DataFrame:
    """Return the `train` report, or raise if no model was saved, so an older model is not mistaken for the new one."""
    if report_df.isEmpty():
        raise NoModelError(
            "no training record has an id and a readable time, so no model was saved"
        )
    return report_df


def fit_and_label(transactions_df: DataFrame, row_id: str) -> DataFrame:
    """Fit a model without saving it, and return every point with its `row_id`, features and `prediction`."""
    typed_df = materialize(transactions_df.select(row_id, *SCORED_FIELDS))
    with training_set(window_points(typed_df)) as training:
        model = training.fit().model
    return labelled_points(typed_df, model).select(
        row_id, "transaction_id", *FEATURES, "prediction"
    )


def refine(
    transactions_df: DataFrame, model: ClusterModel, models_path: str
) -> DataFrame:
    """Warm-start training from a model's centres, save the result as a new version, and return one row per cluster."""
    with training_set(window_points(transactions_df)) as training:
        fit_result, n_iterations = training.refine(model)
    save_model(transactions_df.sparkSession, models_path, fit_result.model)
    return (
        _build_report(transactions_df.sparkSession, fit_result, None)
        .drop("silhouette")
        .withColumn("rounds", F.lit(n_iterations))
    )


def train_for_spark_ml(transactions_df: DataFrame, path: str) -> DataFrame:
    """Fit a model and save it to the new directory `path`, for jobs that use `PipelineModel.load`.

    The report describes the reloaded model. `stored_cluster` is the id that this model assigns to each cluster.
    """
    with staged(
        member_features(transactions_df, TUMBLING).select(
            *FEATURES, F.lit(1).alias("weight")
        )
    ) as points_df:
        with training_set(points_df) as training:
            fit_result, cluster_ids = (
                FitResult(ClusterModel(training.scales, ()), ()),
                [],
            )
            if training.distinct:
                spark_ml.fit_spark_ml(points_df).save(path)
                loaded_model = PipelineModel.load(path)
                fit_result, cluster_ids = training.measure(
                    spark_ml.from_spark_ml(loaded_model)
                ), spark_ml.stored_cluster_ids(loaded_model)
            report_df = _build_report(
                points_df.sparkSession, fit_result, training.silhouette(fit_result)
            )
    return report_df.withColumn(
        "stored_cluster", F.get(F.lit(cluster_ids).cast("array<int>"), "cluster")
    )
