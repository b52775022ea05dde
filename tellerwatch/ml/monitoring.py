"""Monitoring metrics for saved models on current transactions, and datasets for the cluster plot."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.frames import (
    materialize_locally,
    create_local_df,
    top_per_key,
    explode_rows,
)
from tellerwatch.functions import alias_columns
from tellerwatch.functions.ratios import percent
from tellerwatch.functions.times import utc_date
from tellerwatch.ml.points import distinct_points, feature_moments, window_points
from tellerwatch.ml.silhouette import with_silhouette
from tellerwatch.ml.training import SEED, training_set
from tellerwatch.model import ClusterModel, models_to_literal, predict_from_struct
from tellerwatch.operators.features import (
    AMOUNT,
    COUNT,
    FAILURES,
    TUMBLING,
    TimeWindowSpec,
    member_features,
)
from tellerwatch.schemas import AXES, BOOLEAN, DOUBLE, FEATURES, INT, LONG, record

# Totals whose absolute value exceeds this limit all fall into the plot's null bin.
_MAX_BINNED_AMOUNT = 1e12

_STORED_CLUSTER_SCHEMA = record(
    model_version=LONG, cluster=INT, centre_norm=DOUBLE, is_fraud_cluster=BOOLEAN
)


def _weighted_mean(name: str, weight: Column | None = None) -> Column:
    weight = F.col("weight") if weight is None else weight
    return F.sum(F.col(name).cast("double") * weight) / F.sum(weight)


def _over_clusters(agg_expr: Column) -> Column:
    """Apply an aggregate over an unpartitioned window, for DataFrames with one row per cluster."""
    return agg_expr.over(Window.partitionBy())


def cluster_profiles(transactions: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the point count, percentage, feature means and distinct sender count of each non-empty cluster."""
    means = {
        f"mean_{axis}": _weighted_mean(name)
        for name, axis in zip(FEATURES, AXES, strict=True)
    }
    clusters = (
        window_points(transactions)
        .groupBy(model.predict().alias("cluster"))
        .agg(
            *alias_columns(
                transactions=F.sum("weight"),
                **means,
                senders=F.count_distinct("sender_account"),
            )
        )
    )
    percentage = F.round(
        percent("transactions", _over_clusters(F.sum("transactions"))), 2
    )
    return clusters.select(
        "cluster", "transactions", percentage.alias("percentage"), *means, "senders"
    )


def cluster_silhouettes(transactions: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the mean silhouette score per non-empty cluster and overall, without sampling."""
    with training_set(window_points(transactions)) as dataset:
        scored = with_silhouette(dataset.points, model, dataset.measure(model).clusters)
        agg_exprs = alias_columns(
            points=F.sum("weight"), mean_silhouette=_weighted_mean("silhouette")
        )
        overall = _over_clusters(
            F.expr("sum(points * mean_silhouette)")
        ) / _over_clusters(F.sum("points"))
        return materialize_locally(
            scored.groupBy("cluster")
            .agg(*agg_exprs)
            .withColumn("overall_silhouette", overall)
        )


def check_fraud_clusters(
    transactions: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Return the centre norm, fraud flag, point count and mean amount per model and cluster, in one pass."""
    model_struct = F.col("model")
    cluster_rows = [
        (
            saved_model.version,
            cluster,
            saved_model.norm(cluster),
            cluster == saved_model.fraud_cluster,
        )
        for saved_model in models
        for cluster in saved_model.clusters
    ]
    cluster_stats = (
        distinct_points(window_points(transactions))
        .withColumn("model", F.explode(models_to_literal(models)))
        .groupBy(
            *alias_columns(
                model_version=model_struct["version"],
                cluster=predict_from_struct(model_struct),
            )
        )
        .agg(*alias_columns(points=F.sum("weight"), mean_amount=_weighted_mean(AMOUNT)))
    )
    clusters = create_local_df(
        transactions.sparkSession, cluster_rows, _STORED_CLUSTER_SCHEMA
    )
    return clusters.join(cluster_stats, ["model_version", "cluster"], "left").fillna(
        0, "points"
    )


def feature_drift(transactions: DataFrame, training: DataFrame) -> DataFrame:
    """Compare each event date's feature means and standard deviations with those of the training data."""
    train_moments = feature_moments(window_points(training)).first()
    dated_points = window_points(transactions).withColumn(
        "event_date", utc_date("window_start")
    )
    feature_rows = (
        {
            "feature": F.lit(axis),
            "points": F.col("points"),
            "live_mean": F.col(f"mean_{axis}"),
            "live_std": F.col(f"std_{axis}"),
            "train_mean": F.lit(train_moments[f"mean_{axis}"]).cast("double"),
            "train_std": F.lit(train_moments[f"std_{axis}"]).cast("double"),
        }
        for axis in AXES
    )
    daily_stats = feature_moments(dated_points, by=["event_date"]).select(
        "event_date", explode_rows(feature_rows)
    )
    return daily_stats.withColumn(
        "mean_shift", F.expr("try_divide(live_mean - train_mean, train_std)")
    )


def labelled_points(
    transactions: DataFrame, model: ClusterModel, windows: TimeWindowSpec = TUMBLING
) -> DataFrame:
    """Return one row per point, with the transaction, its window's features and its `prediction`."""
    return member_features(transactions, windows).withColumn(
        "prediction", model.predict()
    )


def plot_grid(
    transactions: DataFrame, model: ClusterModel, bin_width: float = 500.0
) -> DataFrame:
    """Aggregate all points into weighted grid cells by prediction, count, failures and amount bin."""
    amount_bin = F.when(
        F.abs(AMOUNT) <= _MAX_BINNED_AMOUNT, F.floor(F.round(AMOUNT, 4) / bin_width)
    )
    group_keys = [
        model.predict().alias("prediction"),
        COUNT,
        FAILURES,
        amount_bin.alias("amount_bin"),
    ]
    agg_exprs = alias_columns(
        points=F.sum("weight"), mean_amount=_weighted_mean(AMOUNT)
    )
    return window_points(transactions).groupBy(*group_keys).agg(*agg_exprs)


def plot_sample(
    transactions: DataFrame,
    model: ClusterModel,
    row_id: str,
    per_cluster: int = 1_000,
    seed: int = SEED,
) -> DataFrame:
    """Return a deterministic uniform sample per cluster; `sample_weight` is the number of points a row represents.

    Selects the points with the lowest hash of `row_id`. Rows are prefiltered by a hash threshold derived from
    cluster size, with a margin of over ten standard deviations, so only a few thousand points are ranked.
    """
    cluster_sizes = dict(
        window_points(transactions).groupBy(model.predict()).sum("weight").collect()
    )
    cluster_size = F.get(
        F.lit([cluster_sizes.get(cluster, 0) for cluster in model.clusters]),
        "prediction",
    )
    sample_key = F.shiftrightunsigned(F.xxhash64(row_id, F.lit(seed)), 11) / 2**53
    oversample_size = per_cluster + 12 * math.sqrt(per_cluster) + 150
    candidates = labelled_points(transactions, model).filter(
        sample_key * cluster_size <= oversample_size
    )
    sample = top_per_key(candidates, ["prediction"], [sample_key, row_id], per_cluster)
    weight = F.greatest(cluster_size / per_cluster, F.lit(1.0))
    return sample.select(row_id, *FEATURES, "prediction", weight.alias("sample_weight"))
