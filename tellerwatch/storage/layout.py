"""Table definitions shared by a deployment's batch and streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.frames import hash_prefixed_keys, drop_null_rows
from tellerwatch.schemas import (
    ALERT,
    ARCHIVED_TRANSACTION,
    BATCH_METRICS,
    LONG,
    MESSAGE,
    STRING,
    record,
)
from tellerwatch.storage.tables import Commit, KeyedTable, Table

# Each archived row stores its source offset, so an older message can never overwrite it.
ARCHIVE = record(ARCHIVED_TRANSACTION, msg_offset=LONG)
REJECTED_MESSAGE = record(MESSAGE, reason=STRING)


class AlertTable(Table):
    """A table of alerted transaction ids, each with its latest alert timestamp.

    Alerts are stored per batch, identified by `alert_timestamp`, so rescoring a batch replaces its own alerts
    without retracting those of other batches.
    """

    def upsert(self, df: DataFrame, label: str) -> Commit:
        """Write all alerts for one or more batches. A row with a null id marks a batch even if it has no alerts."""
        return self.append(df, label)

    def read_commits(self, *commits: Commit) -> DataFrame:
        """Return the latest active alert per transaction in the given commits."""
        alerts_df = drop_null_rows(self._stored(commits), "transaction_id")
        return alerts_df.groupBy("transaction_id").agg(
            F.max("alert_timestamp").alias("alert_timestamp")
        )

    def _stored(self, commits: Sequence[Commit]) -> DataFrame:
        df = self._scan(commits)
        if len(commits) > 1:
            latest_commits_df = df.groupBy(*hash_prefixed_keys("alert_timestamp")).agg(
                F.max("commit_number").alias("commit_number")
            )
            df = df.join(
                latest_commits_df, ["alert_timestamp", "commit_number"], "left_semi"
            )
        return df.select(*self.schema.names)


@dataclass(frozen=True)
class ServiceTables:
    """The service's archive, rejected message, alert and metrics tables."""

    archive: KeyedTable
    rejected_messages: Table
    alerts: AlertTable
    metrics: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Self:
        """Return the tables under `root`. Each is created on first write and reads as empty until then."""
        return cls(
            archive=KeyedTable(
                spark,
                f"{root}/archive",
                ARCHIVE,
                keys=["transaction_id"],
                version="msg_offset",
            ),
            rejected_messages=Table(
                spark, f"{root}/rejected_messages", REJECTED_MESSAGE
            ),
            alerts=AlertTable(spark, f"{root}/alerts", ALERT),
            metrics=KeyedTable(
                spark, f"{root}/metrics", BATCH_METRICS, keys=["updated_at"]
            ),
        )

    def notifying(
        self, table_name: str, listener: Callable[[DataFrame], object]
    ) -> Self:
        """Return a copy with `listener` registered to receive each batch appended to `table_name`."""
        table = getattr(self, table_name)
        return replace(
            self, **{table_name: replace(table, listeners=(*table.listeners, listener))}
        )
