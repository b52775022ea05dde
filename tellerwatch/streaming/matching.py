"""Match alerts to transactions with a stream-stream join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerwatch.frames import drop_null_rows
from tellerwatch.functions.times import DAY, seconds_between
from tellerwatch.operators.skew import HotKeys, salted_join
from tellerwatch.schemas import ALERT, CENTS, LONG, STRING, record
from tellerwatch.streaming.runner import Run
from tellerwatch.streaming.windows import WATERMARK

# An alert matches if it falls within this many seconds before or after its transaction.
SECONDS_BEFORE = 10
SECONDS_AFTER = 600

MATCH = record(
    ALERT, sender_account=STRING, transaction_amount=CENTS, detection_seconds=LONG
)
NO_HOT_IDS = HotKeys(("transaction_id",))

# Salts are persisted in the state store, so the salt count must not depend on cluster size.
_SALTS = 1_024
_TIME = "transaction_timestamp"


def _with_clamped_watermark(
    df: DataFrame, watermark_col: str, event_time_col: str, watermark: str
) -> DataFrame:
    """Watermark a copy of `event_time_col` clamped to just after the epoch, as Spark treats earlier rows as late."""
    return df.withColumn(
        watermark_col, F.greatest(event_time_col, F.timestamp_micros(F.lit(DAY)))
    ).withWatermark(watermark_col, watermark)


def _within_match_interval(alert_time_col: str, transaction_time_col: str) -> Column:
    return F.expr(
        f"{alert_time_col} >= {transaction_time_col} - INTERVAL {SECONDS_BEFORE} SECONDS "
        f"AND {alert_time_col} <= {transaction_time_col} + INTERVAL {SECONDS_AFTER} SECONDS"
    )


def match_alerts(
    alerts: DataFrame,
    transactions: DataFrame,
    hot_ids: HotKeys = NO_HOT_IDS,
    watermark: str = WATERMARK,
) -> DataFrame:
    """Return one row per distinct alert within the match interval of its transaction.

    Each stream may be out of order by up to `watermark`, and either may run arbitrarily far ahead of the
    other. A row is evicted from state once the slower stream has passed its match interval.
    Alerts for `hot_ids`, the frequently alerted ids, are salted across all tasks to reduce skew.
    """
    alerts = _with_clamped_watermark(
        alerts.select(*ALERT.names), "alert_clock", "alert_timestamp", watermark
    )
    if hot_ids:
        # Streaming deduplication has no map-side combine, so deduplicate with a random salt first to limit skew.
        dedup_salt = (F.rand(1) * hot_ids.salts(_SALTS)).cast("int")
        alerts = alerts.withColumn("lot", dedup_salt).dropDuplicates().drop("lot")
    watermarked_transactions = _with_clamped_watermark(
        drop_null_rows(transactions, "transaction_id", _TIME),
        "paid_clock",
        _TIME,
        watermark,
    )
    joined_df = salted_join(
        alerts.dropDuplicates(),
        watermarked_transactions,
        hot_ids,
        spread_by="alert_timestamp",
        total_salts=_SALTS,
    )
    matched_df = joined_df.filter(
        _within_match_interval("alert_clock", "paid_clock")
        & _within_match_interval("alert_timestamp", _TIME)
    )
    return matched_df.withColumn(
        "detection_seconds", seconds_between(_TIME, "alert_timestamp")
    ).select(*MATCH.names)


def start_matching(
    alerts: DataFrame,
    transactions: DataFrame,
    path: str,
    run: Run,
    hot_ids: HotKeys = NO_HOT_IDS,
) -> StreamingQuery:
    """Append each match exactly once to the directory `path`.

    `hot_ids` determine how state is partitioned, so they are saved with the checkpoint and reused on restart.
    """
    shares = run.first_value(
        alerts.sparkSession, "hot-ids", sorted(hot_ids.shares.items())
    )
    hot_ids = HotKeys(hot_ids.columns, dict(shares))
    # An inner join emits nothing when the watermark advances, so state eviction can wait for new data.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    return run.append_files(match_alerts(alerts, transactions, hot_ids), path, settings)
