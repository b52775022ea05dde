"""Retrain, and promote the new model only if it beats the current model's silhouette score on the latest day."""

import math
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tellerwatch.frames import create_local_df
from tellerwatch.functions.times import utc_date
from tellerwatch.ml.points import daily_points
from tellerwatch.ml.registry import load_model, load_models, save_model
from tellerwatch.ml.silhouette import evaluate_separation
from tellerwatch.ml.training import training_set
from tellerwatch.model import FRAUD, ClusterModel, Vector
from tellerwatch.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    SCORED_FIELDS,
    STRING,
    record,
)
from tellerwatch.storage.tables import Table
from tellerwatch.storage.workspace import staged

EVALUATION_SCHEMA = record(
    model_role=STRING,
    model_version=LONG,
    **dict.fromkeys(("scales", "centre_0", "centre_1"), ArrayType(DOUBLE)),
    holdout_points=LONG,
    fraud_points=LONG,
    silhouette=DOUBLE,
    in_service=BOOLEAN,
)
DECISION_SCHEMA = record(
    EVALUATION_SCHEMA, archive_digest=STRING, current_version=LONG, holdout_date=DATE
)

# Silhouette scores within this tolerance differ only due to floating-point summation order.
_ROUNDING_TOLERANCE = 1e-12


class _ModelEvaluation(NamedTuple):
    model_role: str
    model_version: int
    scales: Vector
    centre_0: Vector
    centre_1: Vector
    holdout_points: int
    fraud_points: int
    silhouette: float | None
    in_service: bool = False

    @property
    def model(self) -> ClusterModel:
        return ClusterModel(
            tuple(self.scales),
            (tuple(self.centre_0), tuple(self.centre_1)),
            self.model_version,
        )

    @property
    def merit(self) -> float:
        return -math.inf if self.silhouette is None else self.silhouette

    @property
    def is_promoted(self) -> bool:
        return self.in_service and self.model_role == "candidate"


def _evaluate_model(
    role: str, model: ClusterModel, holdout_df: DataFrame, scales: Vector
) -> _ModelEvaluation:
    cluster_sizes, silhouette = evaluate_separation(holdout_df, model, scales)
    return _ModelEvaluation(
        role,
        model.version,
        model.scales,
        *model.centres,
        sum(cluster_sizes),
        cluster_sizes[FRAUD],
        silhouette,
    )


def _decide_promotion(
    archive: DataFrame, current_model: ClusterModel, holdout_date: date | None
) -> list[_ModelEvaluation]:
    is_holdout = F.col("event_date") == F.lit(holdout_date)
    with staged(daily_points(archive)) as points_df, training_set(
        points_df.filter(~is_holdout)
    ) as training_data:
        candidate_model = training_data.fit().model
        holdout_df = points_df.filter(is_holdout)
        current_eval = _evaluate_model(
            "current", current_model, holdout_df, current_model.scales
        )
        if len(candidate_model.centres) < 2:
            return [current_eval._replace(in_service=True)]
        candidate_eval = _evaluate_model(
            "candidate",
            replace(candidate_model, version=current_model.version + 1),
            holdout_df,
            current_model.scales,
        )
    if math.isclose(
        candidate_eval.merit, current_eval.merit, rel_tol=0, abs_tol=_ROUNDING_TOLERANCE
    ):
        candidate_eval = candidate_eval._replace(silhouette=current_eval.silhouette)
    should_promote = candidate_eval.merit > current_eval.merit
    return [
        current_eval._replace(in_service=not should_promote),
        candidate_eval._replace(in_service=should_promote),
    ]


def _digest_and_last_date(archive: DataFrame) -> tuple[str, date | None]:
    """Return the archive's content digest and latest UTC date. The digest ignores row order and file layout."""
    hash_sum = F.sum(F.xxhash64(*SCORED_FIELDS).cast("decimal(38,0)"))
    digest = F.md5(F.concat_ws(" ", F.count("*"), hash_sum))
    return tuple(archive.agg(digest, F.max(utc_date("transaction_timestamp"))).first())


def _find_previous_decision(
    decisions: DataFrame, models: list[ClusterModel]
) -> list[_ModelEvaluation]:
    """Return the evaluations of the decision whose promoted candidate is in `models`.

    Fall back to the decision made against the latest model, or an empty list if there is none.
    """
    evals_by_version: dict[int, list[_ModelEvaluation]] = {}
    for version, *values in (
        decisions.select("current_version", *EVALUATION_SCHEMA.names)
        .orderBy("model_version")
        .collect()
    ):
        evals_by_version.setdefault(version, []).append(_ModelEvaluation(*values))
    saved_models = {replace(model, deployed_at=None) for model in models}
    applied_decisions = (
        evals
        for evals in evals_by_version.values()
        if evals[-1].is_promoted and evals[-1].model in saved_models
    )
    return next(applied_decisions, evals_by_version.get(models[0].version, []))


def release(archive: DataFrame, models_path: str, decisions_path: str) -> DataFrame:
    """Fit a candidate with the last day held out, evaluate both models on that day, and save the candidate if better.

    Returns an `EVALUATION_SCHEMA` row for the 'current' model, and one for the 'candidate' if the training data
    has at least two distinct points. Both silhouette scores use the current model's feature scales; null ranks
    lowest, and a tie keeps the current model.

    The job is idempotent: the decision is written, keyed by a digest of the archive, before the model is saved.
    A rerun on the same rows only completes any unfinished steps and never adds a second version.
    """
    spark = archive.sparkSession
    current_model = load_model(spark, models_path)
    decisions_table = Table(spark, decisions_path, DECISION_SCHEMA)
    digest, holdout_date = _digest_and_last_date(archive)
    matching_decisions_df = decisions_table.read().filter(
        F.col("archive_digest") == digest
    )
    evaluations = _find_previous_decision(
        matching_decisions_df, load_models(spark, models_path)
    )
    if not evaluations:
        evaluations = _decide_promotion(archive, current_model, holdout_date)
        rows = [
            (*evaluation, digest, current_model.version, holdout_date)
            for evaluation in evaluations
        ]
        decisions_table.append(
            create_local_df(spark, rows, DECISION_SCHEMA),
            f"{digest}-{current_model.version}",
        )
    for evaluation in evaluations:
        if evaluation.is_promoted and evaluation.model_version > current_model.version:
            save_model(spark, models_path, evaluation.model, evaluation.model_version)
    return create_local_df(spark, evaluations, EVALUATION_SCHEMA)
