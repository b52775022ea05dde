"""Compute the model's three features per account and time window: count, total amount and failures.

Rows with a null timestamp belong to no window. Duplicates and rows without an id are counted, and null
accounts form their own group.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.frames import drop_null_rows, explode_rows
from tellerwatch.functions import alias_columns
from tellerwatch.functions.money import (
    combine_amount_parts,
    split_amount,
    sum_finite,
    sum_subtotals,
)
from tellerwatch.functions.rules import FAILED, failed_flag, has_status
from tellerwatch.functions.times import SECOND, bucket_number, floor_time, shift_time
from tellerwatch.operators.skew import find_hot_keys, with_group_totals
from tellerwatch.schemas import FEATURES

COUNT, AMOUNT, FAILURES = FEATURES
BY_SENDER = ("sender_account",)
PARTIAL_AGGREGATES = ("rows", "ticks", "rest", "failures")


@dataclass(frozen=True)
class TimeWindowSpec:
    """Epoch-aligned event-time windows that last `size` seconds (end exclusive) and start every `slide` seconds."""

    size: int
    slide: int

    def of(self, time: str = "transaction_timestamp") -> Column:
        """Return Spark's window expression, which repeats a row for each window that contains it."""
        return F.window(time, f"{self.size} seconds", f"{self.slide} seconds")


TUMBLING = TimeWindowSpec(size=60, slide=60)
SLIDING = TimeWindowSpec(size=60, slide=30)
HORIZONS = (60, 3_600, 86_400)
WINDOWS_PER_TASK = 1_000_000
_LONGEST_WINDOWS_PER_PERIOD = 32


def feature_aggregates() -> list[Column]:
    """Return the aggregates that compute the three features for a group of transactions."""
    return [
        F.count("*").alias(COUNT),
        sum_finite("transaction_amount").alias(AMOUNT),
        F.count_if(has_status(FAILED)).alias(FAILURES),
    ]


def merged_features() -> list[Column]:
    """Return the aggregates that roll up the three features from subgroups."""
    return [
        F.sum(COUNT).alias(COUNT),
        sum_subtotals(AMOUNT).alias(AMOUNT),
        F.sum(FAILURES).alias(FAILURES),
    ]


def partial_aggregates(prefix: str) -> dict[str, Column]:
    """Return the four plain sums that make up the features, named `<prefix>_<part>`.

    Unlike the features, each is a single aggregate, so it works over a window and can be summed exactly.
    """
    terms = (F.lit(1), *split_amount("transaction_amount"), failed_flag())
    return {
        f"{prefix}_{part}": F.sum(term)
        for part, term in zip(PARTIAL_AGGREGATES, terms, strict=True)
    }


def features_from_partials(prefix: str) -> list[Column]:
    """Build the three features from columns named as in `partial_aggregates`."""
    row_count, ticks, remainder, failures = (
        F.col(f"{prefix}_{part}") for part in PARTIAL_AGGREGATES
    )
    return [row_count, combine_amount_parts(ticks, remainder), failures]


def assign_windows(transactions: DataFrame, window_spec: TimeWindowSpec) -> DataFrame:
    """Return one row per transaction and containing window, with its `window_start`."""
    assigned = transactions.withColumn("_window", window_spec.of())
    return assigned.withColumn("window_start", F.col("_window.start")).drop("_window")


def window_features(
    transactions: DataFrame,
    window_spec: TimeWindowSpec,
    by: Sequence[str] = BY_SENDER,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the features and any `extra` aggregates for each `by` group and non-empty window."""
    extra = extra or {}
    groups = assign_windows(transactions, window_spec).groupBy("window_start", *by)
    return groups.agg(*feature_aggregates(), *alias_columns(**extra)).select(
        *by, "window_start", *FEATURES, *extra
    )


def member_features(
    transactions: DataFrame, window_spec: TimeWindowSpec, by: Sequence[str] = BY_SENDER
) -> DataFrame:
    """For each transaction with an id, return one row per containing window with that window's features."""
    members = assign_windows(transactions, window_spec)
    with_totals = with_group_totals(
        members,
        find_hot_keys(members, [*by, "window_start"]),
        partial_aggregates("_part"),
    )
    feature_columns = dict(zip(FEATURES, features_from_partials("_part"), strict=True))
    return drop_null_rows(with_totals, "transaction_id").select(
        *members.columns, *alias_columns(**feature_columns)
    )


def window_member_lists(
    transactions: DataFrame, window_spec: TimeWindowSpec = SLIDING
) -> DataFrame:
    """Return each sender's windows with their features and a sorted list of their transaction ids.

    Each list is a single value, so one task builds it and it must fit in 2 GB (about 40 million ids).
    Scoring never builds these lists, and `window_member_pages` handles windows of any size.
    """
    with_ids = window_features(
        transactions,
        window_spec,
        extra={"transactions_ids": F.sort_array(F.collect_list("transaction_id"))},
    )
    window_end = shift_time("window_start", window_spec.size * SECOND).alias(
        "window_end"
    )
    return with_ids.select(
        "sender_account", "window_start", window_end, *FEATURES, "transactions_ids"
    )


def window_member_pages(
    transactions: DataFrame,
    row_id: str,
    window_spec: TimeWindowSpec = SLIDING,
    page_rows: int = 100,
) -> DataFrame:
    """Split each sender window's transaction ids into pages of about `page_rows` ids, built in parallel.

    Rows are assigned to pages by hashing the unique column `row_id`, so the pages contain every id exactly once.
    """
    num_pages = F.ceil(F.col(COUNT) / page_rows)
    paged = member_features(transactions, window_spec).withColumn(
        "page", F.pmod(F.xxhash64(row_id), num_pages)
    )
    return paged.groupBy("window_start", "sender_account", "page", *FEATURES).agg(
        F.sort_array(F.collect_list("transaction_id")).alias("transactions_ids")
    )


def horizon_features(
    transactions: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute sender features for several window lengths in seconds, each sliding by half its length.

    Transactions are pre-aggregated into panes of half the shortest length. A sender has at most one pane
    per such interval regardless of volume, so its panes for one period (32 days by default) fit in
    one partition, where all the windows that start in that period are built without another shuffle.

    Spark would size those partitions by the shuffled panes, but each holds several times as many
    windows in memory. This function therefore counts the transactions eagerly and allocates one
    partition per `WINDOWS_PER_TASK` windows that they could produce.
    """
    shortest = min(horizons)
    if any(seconds % shortest for seconds in horizons):
        raise ValueError(
            f"every horizon must be a multiple of the shortest, got {horizons}"
        )
    pane_start = floor_time("transaction_timestamp", shortest * SECOND // 2).alias(
        "pane_start"
    )
    panes = (
        drop_null_rows(transactions, "transaction_timestamp")
        .groupBy(*BY_SENDER, pane_start)
        .agg(*feature_aggregates())
    )
    assignments = []
    for seconds in horizons:
        slide = seconds * SECOND // 2
        latest_start = floor_time("pane_start", slide)
        for start in (latest_start, shift_time(latest_start, -slide)):
            assignments.append(
                {"window_seconds": F.lit(seconds), "window_start": start}
            )
    period = _LONGEST_WINDOWS_PER_PERIOD * max(horizons) * SECOND
    # Replicate panes early in a period to the previous period, where some of their windows start.
    earliest_start = F.least(
        *(assignment["window_start"] for assignment in assignments)
    )
    periods = F.sequence(
        bucket_number(earliest_start, period), bucket_number("pane_start", period)
    )
    parallelism = transactions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        math.ceil(transactions.count() * len(assignments) / WINDOWS_PER_TASK),
    )
    partitioned = panes.withColumn("period", F.explode(periods)).repartition(
        num_partitions, *BY_SENDER, "period"
    )
    assigned = partitioned.select(
        *BY_SENDER, "period", *FEATURES, explode_rows(assignments)
    )
    in_period = assigned.filter(
        bucket_number("window_start", period) == F.col("period")
    )
    return (
        in_period.groupBy("window_seconds", *BY_SENDER, "window_start", "period")
        .agg(*merged_features())
        .drop("period")
    )


def fan_in_features(
    transactions: DataFrame, window_spec: TimeWindowSpec = SLIDING
) -> DataFrame:
    """Compute window features by receiver, with an exact count of distinct senders."""
    by_pair = window_features(
        transactions, window_spec, by=["receiver_account", "sender_account"]
    )
    return by_pair.groupBy("receiver_account", "window_start").agg(
        *merged_features(), F.count("sender_account").alias("distinct_senders")
    )
