"""Detect bursts of transactions from one sender, using exact timestamps rather than fixed windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.frames import drop_null_rows
from tellerwatch.functions.money import combine_amount_parts, split_amount, sum_finite
from tellerwatch.functions.rules import BURST_LENGTH, FAILED, has_status
from tellerwatch.functions.times import MINUTE, bucket_number
from tellerwatch.operators.running import SUM, trailing_totals
from tellerwatch.operators.skew import find_hot_keys, salted_join

_SENDER = "sender_account"
_TIME = "transaction_timestamp"


def with_velocity(
    transactions: DataFrame,
    row_id: str,
    span: int = MINUTE,
    min_count: int = BURST_LENGTH,
) -> DataFrame:
    """Add the sender's `trailing_count` and `trailing_amount` over `span`, with inclusive bounds.

    `is_burst` is true when the count reaches `min_count`. Rows with a null sender or timestamp are dropped.
    """
    ticks, remainder = split_amount("transaction_amount")
    measures = {"trailing_count": F.lit(1), "_ticks": ticks, "_rest": remainder}
    rows = drop_null_rows(transactions, _SENDER, _TIME).withColumns(measures)
    aggs = dict.fromkeys(measures, SUM)
    totals = trailing_totals(
        rows, _SENDER, _TIME, span, aggs, include_now=True, spread_by=row_id
    )
    derived = {
        "trailing_amount": combine_amount_parts("_ticks", "_rest"),
        "is_burst": F.col("trailing_count") >= min_count,
    }
    return totals.withColumns(derived).drop("_ticks", "_rest")


def _sessionize_slots(slotted: DataFrame, max_gap: int, min_count: int) -> DataFrame:
    """Return each slot in an episode of at least `min_count` rows, with the episode's `started_at`."""
    slots = slotted.groupBy(_SENDER, "slot").agg(
        F.xxhash64(_SENDER).alias("sort_key"),
        F.min(_TIME).alias("first"),
        F.max(_TIME).alias("last"),
        F.count("*").alias("rows"),
    )
    sender_window = Window.partitionBy("sort_key", _SENDER).orderBy("slot")
    is_within_gap = (
        F.unix_micros("first") - F.unix_micros(F.lag("last").over(sender_window))
        <= max_gap
    )
    with_starts = slots.withColumn(
        "opening", F.when(is_within_gap, None).otherwise(F.col("first"))
    )
    sessionized = with_starts.withColumn(
        "started_at", F.max("opening").over(sender_window)
    )
    with_size = sessionized.withColumn(
        "size",
        F.sum("rows").over(Window.partitionBy("sort_key", _SENDER, "started_at")),
    )
    return with_size.filter(F.col("size") >= min_count).select(
        _SENDER, "slot", "started_at"
    )


def find_burst_episodes(
    transactions: DataFrame,
    row_id: str,
    max_gap: int = MINUTE,
    min_count: int = BURST_LENGTH,
) -> DataFrame:
    """Find each sender's episodes: maximal runs of at least `min_count` rows with no gap longer than `max_gap`.

    Rows in the same time slot of length `max_gap` always share an episode, so sessionization runs on
    pre-aggregated slots: at most 1,440 a day for a one-minute gap, however many rows the sender has.
    """
    slotted = drop_null_rows(transactions, _SENDER, _TIME).withColumn(
        "slot", bucket_number(_TIME, max_gap)
    )
    hot_slots = find_hot_keys(slotted, ["slot", _SENDER])
    episode_rows = salted_join(
        slotted,
        _sessionize_slots(slotted, max_gap, min_count),
        hot_slots,
        spread_by=row_id,
    )
    return episode_rows.groupBy(_SENDER, "started_at").agg(
        F.max(_TIME).alias("ended_at"),
        F.count("*").alias("transactions"),
        sum_finite("transaction_amount").alias("total_amount"),
        F.count_if(has_status(FAILED)).alias("failed"),
        F.count_distinct("receiver_account").alias("receivers"),
    )
