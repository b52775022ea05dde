"""Registry of two-cluster models, stored as an append-only Parquet table. Each version resolves to its latest row."""

import itertools
import logging
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tellerwatch.frames import create_local_df
from tellerwatch.model import ClusterModel
from tellerwatch.schemas import AXES, SAVED_MODEL
from tellerwatch.storage import files

_log = logging.getLogger(__name__)


class NoModelError(LookupError):
    """Raised when no saved model is available for scoring."""


def _read_saved_models(spark: SparkSession, path: str) -> DataFrame:
    """Read all registry rows, ordered by version and then deployment time, both descending."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], SAVED_MODEL)
    return (
        spark.read.schema(SAVED_MODEL)
        .parquet(path)
        .orderBy(F.desc("model_version"), F.desc("deployed_at"))
    )


def _model_from_row(row: Row) -> ClusterModel:
    scales, *centres = (
        tuple(row[f"{prefix}_{axis}"] for axis in AXES)
        for prefix in ("scale", "c0", "c1")
    )
    return ClusterModel(
        scales, tuple(centres), row.model_version, row.deployed_at.astimezone(UTC)
    )


def load_model(spark: SparkSession, path: str) -> ClusterModel:
    """Load the model with the highest version."""
    latest_row = _read_saved_models(spark, path).first()
    if latest_row is None:
        raise NoModelError(f"no saved model at {path}; train one first")
    _log.info("loaded model version %d from %s", latest_row.model_version, path)
    return _model_from_row(latest_row)


def load_models(spark: SparkSession, path: str) -> list[ClusterModel]:
    """Load all model versions in descending order, or return an empty list if none are saved."""
    rows_by_version = itertools.groupby(
        _read_saved_models(spark, path).collect(), lambda row: row.model_version
    )
    return [_model_from_row(next(rows)) for _, rows in rows_by_version]


def seed_models(path: str, source_models: DataFrame) -> None:
    """Initialise the registry from `source_models`, unless it already contains a model."""
    if _read_saved_models(source_models.sparkSession, path).isEmpty():
        source_models.select(*SAVED_MODEL.names).coalesce(1).write.mode(
            "append"
        ).parquet(path)


def save_model(
    spark: SparkSession, path: str, model: ClusterModel, version: int | None = None
) -> ClusterModel:
    """Append a model with `deployed_at` set to now, superseding any model with the same `version`.

    The default version is one above the highest of the saved versions and the model's own. A single-cluster
    model is stored with its centre duplicated, so it never predicts fraud.
    """
    if len(model.centres) not in (1, 2):
        raise ValueError(f"a saved model has two clusters, got {len(model.centres)}")
    if version is None:
        version = 1 + max(
            [
                model.version or 0,
                *(row.model_version for row in _read_saved_models(spark, path).take(1)),
            ]
        )
    centres = (model.centres[0], model.centres[-1])
    saved = replace(
        model, centres=centres, version=version, deployed_at=datetime.now(UTC)
    )
    row = (
        saved.version,
        saved.deployed_at,
        *saved.scales,
        *saved.centres[0],
        *saved.centres[1],
    )
    create_local_df(spark, [row], SAVED_MODEL).write.mode("append").parquet(path)
    _log.info("saved model version %d to %s", version, path)
    return saved
