"""Test the scoring consumer's crash recovery on real storage by simulating an outage."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.times import DAY, bucket_number
from tellerwatch.model import ClusterModel
from tellerwatch.sources.replay import replay
from tellerwatch.storage.layout import ServiceTables
from tellerwatch.storage.workspace import scratch_folder
from tellerwatch.streaming.runner import Run, supervise
from tellerwatch.streaming.scorer import start_daily_scoring


class _SimulatedOutageError(OSError):
    """The failure injected by the recovery drill."""


class _UnreachableTable:
    """A table stub whose upserts always fail."""

    def upsert(self, rows: DataFrame, label: str) -> None:
        raise _SimulatedOutageError


def simulate_crash_recovery(
    messages: DataFrame, model: ClusterModel, tables: ServiceTables
) -> None:
    """Score stored messages into `tables`, crashing once between a batch's alerts write and its metrics write.

    The first half of the days succeeds, the second half crashes and restarts from the checkpoint,
    and a final run should be a no-op. Raises RuntimeError if a restart loses or reprocesses a batch.
    """
    failing_tables = replace(tables, metrics=_UnreachableTable())
    with scratch_folder(messages.sparkSession, "restart-drill") as temp_dir:
        run = Run(f"{temp_dir}/checkpoint")
        deliveries = replay(
            messages,
            bucket_number("received_at", DAY),
            f"{temp_dir}/topic",
            deliveries=2,
        )
        supervise(start_daily_scoring(next(deliveries), model, tables, run))
        stream, crashed = next(deliveries), False
        try:
            supervise(start_daily_scoring(stream, model, failing_tables, run))
        except _SimulatedOutageError:
            crashed = True
        for should_write in (crashed, False):
            writes_before = tables.metrics.writes()
            supervise(start_daily_scoring(stream, model, tables, run))
            if (tables.metrics.writes() > writes_before) != should_write:
                raise RuntimeError(
                    "the restart lost a batch"
                    if should_write
                    else "the restart redid a finished batch"
                )


def stored_counts(tables: ServiceTables) -> DataFrame:
    """Return each batch's stored counts and the number of alerts with the same batch timestamp."""
    alert_counts = (
        tables.alerts.read()
        .groupBy(F.col("alert_timestamp").alias("updated_at"))
        .count()
    )
    batches = tables.metrics.read().join(alert_counts, "updated_at", "left")
    alerts_stored = F.zeroifnull("count").alias("alerts_stored")
    return batches.select(
        "updated_at", "messages", "scored_ids", "fraud_ids", alerts_stored
    )
