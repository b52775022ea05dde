"""Orchestrate the service's training, archiving and scoring jobs."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.jobs.training import require_model, train
from tellerwatch.ml.registry import load_model
from tellerwatch.model import FRAUD, NORMAL, ClusterModel
from tellerwatch.operators import kpi
from tellerwatch.operators.metrics import Grain
from tellerwatch.storage.layout import ServiceTables
from tellerwatch.streaming.archiver import start_archiving
from tellerwatch.streaming.runner import Run, supervise
from tellerwatch.streaming.scorer import start_daily_scoring, start_scoring


def archive_run_config(checkpoints: str, interval: str | None = None) -> Run:
    """Return the archive consumer's run config. It uses its own checkpoint, whether or not scoring also runs."""
    return Run(f"{checkpoints}/archive", interval)


def scoring_run_config(checkpoints: str, interval: str | None = None) -> Run:
    """Return the scoring consumer's run config, used whether or not archiving also runs."""
    return Run(f"{checkpoints}/scoring", interval)


def run_consumers(
    messages: DataFrame,
    model: ClusterModel,
    tables: ServiceTables,
    checkpoints: str,
    interval: str | None = None,
    grain: Grain = Grain.TRANSACTIONS,
    until: Callable[[], bool] = lambda: False,
) -> None:
    """Archive and score one topic concurrently. If either consumer fails, stop both and raise the error.

    With an `interval`, the consumers run continuously, with live scoring, until `until()` returns True.
    """
    with ExitStack() as stack:
        archive_query = start_archiving(
            messages, tables, archive_run_config(checkpoints, interval)
        )
        stack.callback(archive_query.stop)
        scoring_job = start_scoring(
            messages, model, tables, scoring_run_config(checkpoints, interval), grain
        )
        supervise(archive_query, scoring_job, until=until)


def train_and_score(
    training_df: DataFrame,
    messages: DataFrame,
    models_path: str,
    tables: ServiceTables,
    run: Run,
) -> DataFrame:
    """Train, save and reload a model, score the backlog, and return the model parameters with the dashboard KPIs."""
    require_model(train(training_df, models_path))
    model = load_model(training_df.sparkSession, models_path)
    supervise(start_daily_scoring(messages, model, tables, run))
    return kpi.summary(tables.metrics.read()).select(
        F.lit(list(model.scales)).alias("scales"),
        F.lit(list(model.centres[NORMAL])).alias("normal_centre"),
        F.lit(list(model.centres[FRAUD])).alias("fraud_centre"),
        "*",
        tables.alerts.read().groupBy().count().scalar().alias("alerts"),
    )
