"""The delivery consumer: send daily transactions, alerts and metrics to an external keyed store."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.frames import materialize_locally, first_per_key
from tellerwatch.functions.times import utc_date
from tellerwatch.model import ClusterModel
from tellerwatch.operators.archive import validate_for_archive
from tellerwatch.operators.metrics import (
    Grain,
    batch_alerts,
    batch_metrics,
    id_outcomes,
)
from tellerwatch.operators.wire import message_error_reason, parse_messages
from tellerwatch.schemas import TRANSACTION_FIELDS
from tellerwatch.sources.warehouse import batch_budget
from tellerwatch.storage.outlets import OutsideStore
from tellerwatch.storage.workspace import cached
from tellerwatch.streaming.landing import StagedDay, StagingArea, end_of_day
from tellerwatch.streaming.runner import BacklogJob, Run

_log = logging.getLogger(__name__)


def _with_batch_day(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("day", F.date_sub(utc_date(timestamp_col), 1))


def _deliver(
    staging: StagingArea,
    days: Sequence[StagedDay],
    model: ClusterModel,
    grain: Grain,
    store: OutsideStore,
) -> None:
    """Compute the outputs for `days` in one pass, then send each day in turn and mark it as processed."""
    staged_df = staging.read(days)
    latest_df = first_per_key(
        validate_for_archive(staged_df).filter("reason IS NULL"),
        ["transaction_id", "day"],
        [F.desc("msg_offset")],
    )
    scored_df = id_outcomes(
        staged_df.withColumn("updated_at", end_of_day()), model, "msg_offset", grain
    )
    with cached(latest_df) as transactions_df, cached(scored_df) as outcomes_df:
        metrics_df = materialize_locally(
            _with_batch_day(batch_metrics(outcomes_df), "updated_at")
        )
        alerts_df = _with_batch_day(batch_alerts(outcomes_df), "alert_timestamp")
        tables = {
            "transactions": transactions_df,
            "fraud_alerts": alerts_df,
            "metrics": metrics_df,
        }
        row_counts = {
            table_name: dict(df.groupBy("day").count().collect())
            for table_name, df in tables.items()
        }
        for staged_day in days:
            for table_name, df in tables.items():
                if row_count := row_counts[table_name].get(staged_day.day):
                    store.send(
                        table_name,
                        staged_day.day,
                        df.filter(F.col("day") == staged_day.day),
                    )
                    _log.info(
                        "sent %d rows of %s to %s",
                        row_count,
                        staged_day.day,
                        table_name,
                    )
            staging.mark_processed([staged_day])


def start_delivery(
    messages_df: DataFrame,
    model: ClusterModel,
    store: OutsideStore,
    run: Run,
    grain: Grain = Grain.TRANSACTIONS,
) -> BacklogJob:
    """Send one batch per UTC arrival date: transactions that pass archive validation, then alerts, then metrics.

    Metrics are written last, so a metrics row signals to downstream readers that its batch is complete. Tables
    with no rows in a batch are skipped. A failed write raises `DeliveryError`; the next run retries that day with
    the same keys and values, without resending earlier days. A day that receives late messages is resent in full,
    but any alerts they retract are not deleted from the store.
    """
    spark = messages_df.sparkSession
    derived_cols = (
        message_error_reason().alias("reason"),
        utc_date("received_at").alias("day"),
    )
    parsed_df = parse_messages(messages_df).select(
        "msg_offset", *TRANSACTION_FIELDS, *derived_cols
    )
    staging = StagingArea(spark, run, parsed_df.schema)

    def deliver_due_days() -> None:
        for days in staging.due_loads(batch_budget(spark)):
            _deliver(staging, days, model, grain, store)

    return run.drain(parsed_df, staging.land, deliver_due_days)
