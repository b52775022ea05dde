"""Refresh the dashboard summary as metrics rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tellerwatch.frames import create_local_df
from tellerwatch.jobs.dashboard import write_summary_json
from tellerwatch.operators import kpi
from tellerwatch.schemas import METRICS
from tellerwatch.storage.layout import ServiceTables
from tellerwatch.storage.tables import Table, store
from tellerwatch.streaming.runner import Run


def start_summary_refresh(metrics: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Replace the single-row summary at `path` after each micro-batch of an append-only metrics log.

    The running sums are the query's only state, so no metrics row is read twice.
    """

    def write_summary(summary_df: DataFrame, label: str) -> None:
        store(summary_df, path)

    return run.for_each_batch(
        kpi.summary(metrics), write_summary, output_mode="complete"
    )


def summary_path(dashboard_dir: str) -> str:
    """Return the path of the summary table that `with_summary` writes under `dashboard_dir`."""
    return f"{dashboard_dir}/table"


def with_summary(tables: ServiceTables, dashboard_dir: str) -> ServiceTables:
    """Refresh the summary in `dashboard_dir` and return a copy of `tables` that refreshes it on each metrics write.

    The scorer may rewrite a batch's row, which running sums would double-count. Each refresh therefore
    re-aggregates the current rows, one per batch, stores the result and exports it as JSON.
    """

    def refresh_summary() -> None:
        write_summary_json(
            store(kpi.summary(tables.metrics.read()), summary_path(dashboard_dir)),
            dashboard_dir,
        )

    refresh_summary()
    return tables.notifying("metrics", lambda _: refresh_summary())


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored summary, or return all zeros if no metrics have arrived yet."""
    default_df = kpi.summary(create_local_df(spark, [], METRICS))
    table = Table(spark, path, default_df.schema)
    return table.read() if table.writes() else default_df
