"""Two ways to aggregate sliding windows per sender across micro-batches.

`closed_windows` keeps open windows in Spark's state store and drops late rows.
`updated_windows` keeps all windows in the state store (on disk on a cluster) and accepts arbitrarily late rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerwatch.frames import drop_null_rows
from tellerwatch.functions.ratios import sum_or_zero
from tellerwatch.functions.times import DAY, shift_time
from tellerwatch.model import ClusterModel
from tellerwatch.operators import features
from tellerwatch.schemas import DOUBLE, FEATURES, LONG, STRING, TIMESTAMP, record
from tellerwatch.streaming.runner import Run

WATERMARK = "10 seconds"

# Spark's watermark starts at the Unix epoch. This whole-day offset shifts even year 1 timestamps past it.
_EVENT_TIME_OFFSET = 720_000 * DAY

WINDOW = record(window_start=TIMESTAMP, sender_account=STRING)
CLOSED_WINDOW = record(
    sender_account=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    **dict(zip(FEATURES, (LONG, DOUBLE, LONG), strict=True)),
)


def closed_windows(transactions: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Return a stream of sliding windows per sender, each emitted once when the watermark passes its end.

    A closed window's state is evicted, so rows that arrive afterwards are excluded from it.
    """
    shifted_df = transactions.withColumn(
        "clock", shift_time("transaction_timestamp", _EVENT_TIME_OFFSET)
    )
    watermarked_df = drop_null_rows(shifted_df, "clock").withWatermark(
        "clock", watermark
    )
    windows = watermarked_df.groupBy(
        "sender_account", features.SLIDING.of("clock")
    ).agg(*features.feature_aggregates())
    window_bounds = (
        shift_time(f"window.{bound}", -_EVENT_TIME_OFFSET) for bound in ("start", "end")
    )
    return windows.select("sender_account", *window_bounds, *FEATURES).toDF(
        *CLOSED_WINDOW.names
    )


def count_late_drops(transactions: DataFrame, closed_df: DataFrame) -> int:
    """Count the (transaction, window) pairs missing from `closed_df` because the transaction arrived late."""
    last_start, included_count = closed_df.agg(
        F.unix_micros(F.max("window_start")), sum_or_zero(features.COUNT)
    ).first()
    windowed_df = features.assign_windows(transactions, features.SLIDING)
    return (
        windowed_df.filter(F.unix_micros("window_start") <= F.lit(last_start)).count()
        - included_count
    )


def start_closed_windows(
    transactions: DataFrame, path: str, run: Run, model: ClusterModel | None = None
) -> StreamingQuery:
    """Append each window to the directory `path` when it closes, with a `prediction` if `model` is given."""
    windows = closed_windows(transactions)
    return run.append_files(
        windows.withColumn("prediction", model.predict()) if model else windows, path
    )


def updated_windows(transactions: DataFrame) -> DataFrame:
    """Return cumulative features per window. In update mode, each micro-batch emits only the windows it affects."""
    return features.window_features(transactions, features.SLIDING)
