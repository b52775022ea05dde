"""Model selection and validation: choice of k, seed stability, holdout evaluation and per-day fits."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tellerwatch.frames import materialize_locally, create_local_df
from tellerwatch.functions.ratios import percent
from tellerwatch.ml.lloyd import PointGroups
from tellerwatch.ml.points import (
    SCALED_COLUMNS,
    daily_points,
    feature_moments,
    scales_from_moments,
    window_points,
)
from tellerwatch.ml.training import SEED, training_set
from tellerwatch.model import FRAUD, NORMAL, ClusterModel
from tellerwatch.schemas import (
    BOOLEAN,
    CENTRE,
    DATE,
    DOUBLE,
    FEATURES,
    INT,
    LONG,
    SCALES,
    STRING,
    record,
)
from tellerwatch.storage.workspace import staged

CLUSTER_COUNTS = (2, 3, 4, 5, 6)
SEEDS = (1, 2, 3, 4, 5)

# Limits how many days' centres are sent with each task; remaining days are fitted in later batches.
DAYS_PER_BATCH = 10_000

_CENTRE_PAIR_SCHEMA = record(
    normal_centre=ArrayType(DOUBLE), fraud_centre=ArrayType(DOUBLE)
)
_BY_COUNT_SCHEMA = record(
    record(k=INT, cluster=INT),
    CENTRE,
    points=LONG,
    total_points=LONG,
    cost=DOUBLE,
    silhouette=DOUBLE,
    is_best=BOOLEAN,
)
_BY_SEED_SCHEMA = record(
    record(seed=INT, points=LONG),
    _CENTRE_PAIR_SCHEMA,
    fraud_points=LONG,
    cost=DOUBLE,
    agreement_pct=DOUBLE,
)
_BY_SPLIT_SCHEMA = record(
    record(data_split=STRING, points=LONG),
    _CENTRE_PAIR_SCHEMA,
    fraud_pct=DOUBLE,
    mean_cost=DOUBLE,
)
_BY_DAY_SCHEMA = record(
    record(event_date=DATE, cluster=INT, points=LONG, day_points=LONG), CENTRE, SCALES
)


def compare_cluster_counts(
    transactions: DataFrame, k_values: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Return one row per k and cluster, with `is_best` marking the k with the highest silhouette score."""
    with training_set(window_points(transactions)) as training:
        k_values = [k for k in sorted(k_values) if k <= training.distinct]
        candidates = zip(
            k_values, training.fit_each((k, SEED) for k in k_values), strict=True
        )
        fits = [fit for k, fit in candidates if len(fit.clusters) == k]
        silhouettes = {fit: training.silhouette(fit) for fit in fits}
    best = max(fits, key=silhouettes.get, default=None)
    rows = [
        (
            len(fit.clusters),
            cluster_id,
            *cluster.centre,
            cluster.points,
            fit.points,
            fit.cost,
            silhouette,
            fit is best,
        )
        for fit, silhouette in silhouettes.items()
        for cluster_id, cluster in enumerate(fit.clusters)
    ]
    return create_local_df(transactions.sparkSession, rows, _BY_COUNT_SCHEMA)


def compare_seeds(transactions: DataFrame, seeds: Sequence[int] = SEEDS) -> DataFrame:
    """Fit one model per seed and report the percentage of predictions that match the first seed's."""
    with training_set(window_points(transactions)) as training:
        if training.distinct < 2:
            return create_local_df(transactions.sparkSession, [], _BY_SEED_SCHEMA)
        fits = training.fit_each((2, seed) for seed in seeds)
        predictions = [fit.model.predict() for fit in fits]
        match_counts = (
            F.sum(F.col("weight") * (prediction == predictions[0]).cast("int"))
            for prediction in predictions
        )
        agreements = training.points.agg(
            *(percent(match_count, F.sum("weight")) for match_count in match_counts)
        ).first()
    rows = [
        (
            seed,
            fit.points,
            *fit.model.centres,
            fit.clusters[FRAUD].points,
            fit.cost,
            agreement,
        )
        for seed, fit, agreement in zip(seeds, fits, agreements, strict=True)
    ]
    return create_local_df(transactions.sparkSession, rows, _BY_SEED_SCHEMA)


def _fit_by_split(points: DataFrame, model: ClusterModel) -> DataFrame:
    weight = F.col("weight")
    cost = F.least(model.distance(NORMAL), model.distance(FRAUD)) ** 2
    return points.groupBy("data_split").agg(
        F.sum(weight).alias("points"),
        F.lit(list(model.centres[NORMAL])).alias("normal_centre"),
        F.lit(list(model.centres[FRAUD])).alias("fraud_centre"),
        percent(F.sum(weight * model.predict()), F.sum(weight)).alias("fraud_pct"),
        (F.sum(weight * cost) / F.sum(weight)).alias("mean_cost"),
    )


def evaluate_holdout(transactions: DataFrame) -> DataFrame:
    """Fit on all days but the last, then return the fraud percentage and mean cost for 'train' and 'holdout'."""
    with staged(daily_points(transactions)) as points:
        is_holdout = F.col("event_date") == F.lit(
            points.agg(F.max("event_date")).first()[0]
        )
        with training_set(points.filter(~is_holdout)) as training:
            if training.distinct < 2:
                return create_local_df(transactions.sparkSession, [], _BY_SPLIT_SCHEMA)
            model = training.fit().model
        split_points = points.withColumn(
            "data_split", F.when(is_holdout, "holdout").otherwise("train")
        )
        return materialize_locally(_fit_by_split(split_points, model))


def _fit_daily_clusters(
    points: DataFrame, daily_moments: Sequence[Row], seed: int
) -> list[tuple]:
    """Fit two clusters per day in shared passes, given one `feature_moments` row for each day."""
    scale_rows = [
        (day.event_date, group, *scales_from_moments(day))
        for group, day in enumerate(daily_moments)
    ]
    scales = create_local_df(
        points.sparkSession,
        scale_rows,
        record(record(event_date=DATE, group=INT), SCALES),
    )
    scaled_columns = (
        F.zeroifnull(F.try_divide(feature, scale)).alias(name)
        for feature, scale, name in zip(
            FEATURES, SCALES.names, SCALED_COLUMNS, strict=True
        )
    )
    with staged(
        points.join(F.broadcast(scales), "event_date").select(
            "group", "weight", *scaled_columns
        )
    ) as scaled_points:
        daily_clusters = PointGroups(scaled_points).fit(len(daily_moments), 2, seed)
    return [
        (
            day.event_date,
            cluster_id,
            cluster.points,
            day.points,
            *cluster.centre,
            *scales_from_moments(day),
        )
        for day, clusters in zip(daily_moments, daily_clusters, strict=True)
        for cluster_id, cluster in enumerate(clusters)
    ]


def fit_daily_models(transactions: DataFrame, seed: int = SEED) -> DataFrame:
    """Fit one model per event date and return its scales, centres and cluster sizes.

    Dates with only one distinct point are skipped. All days share each distributed pass, so no day is
    collected into a single task, regardless of data skew.
    """
    with staged(daily_points(transactions)) as points:
        daily_moments = (
            feature_moments(points, by=["event_date"]).filter("rows > 1").collect()
        )
        rows = [
            row
            for batch in itertools.batched(daily_moments, DAYS_PER_BATCH)
            for row in _fit_daily_clusters(points, batch, seed)
        ]
    return create_local_df(transactions.sparkSession, rows, _BY_DAY_SCHEMA)
