"""Jobs that rebuild or repair the stored tables. Each is safe to rerun or interrupt."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.rules import has_id
from tellerwatch.model import ClusterModel
from tellerwatch.operators import alerts, archive, metrics
from tellerwatch.storage.tables import KeyedTable, store
from tellerwatch.storage.workspace import materialize


def compact_alerts(alert_log_df: DataFrame, alerts_path: str) -> DataFrame:
    """Compact the alert log and write the resulting alerts table."""
    return store(alerts.compact_alert_log(alert_log_df), alerts_path)


def merge_into_archive(
    archive_df: DataFrame, feed_df: DataFrame, archive_path: str, rejects_path: str
) -> DataFrame:
    """Upsert the feed into the archive, writing rows without an id (the merge key) to `rejects_path`."""
    store(feed_df.filter(~has_id()), rejects_path)
    return store(archive.upsert_feed(archive_df, feed_df), archive_path)


def rescore(
    archive_df: DataFrame,
    alert_log_df: DataFrame,
    model: ClusterModel,
    alerts_path: str,
) -> DataFrame:
    """Rescore the archive with `model`, rewrite the alerts table, and return the outcome for each id.

    Confirmed and unscored alerts keep their timestamp, new alerts get the current one, and cleared alerts are dropped.
    """
    outcomes_df = materialize(
        alerts.rescoring_outcomes(archive_df, alert_log_df, model)
    )
    raised_at = F.coalesce("previous_alert", F.current_timestamp()).alias(
        "alert_timestamp"
    )
    store(
        outcomes_df.filter("outcome <> 'cleared'").select("transaction_id", raised_at),
        alerts_path,
    )
    return outcomes_df


def backfill_metrics(feed_df: DataFrame, model: ClusterModel, path: str) -> DataFrame:
    """Upsert the hours covered by `feed_df` into an hourly metrics table, and return the whole table."""
    hourly_df = metrics.hourly_metrics(feed_df, model)
    table = KeyedTable(
        feed_df.sparkSession, path, hourly_df.schema, keys=["hour_start"]
    )
    table.upsert(hourly_df, label=f"backfill-{uuid.uuid4().hex}")
    return table.read()
