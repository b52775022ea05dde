"""Approximate aggregates using mergeable sketches: a single scan, with shuffle size independent of the data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.frames import OVERALL, drop_null_rows, aggregate_with_overall
from tellerwatch.functions import alias_columns
from tellerwatch.functions.money import is_finite
from tellerwatch.functions.ratios import sum_or_zero
from tellerwatch.functions.rules import type_group
from tellerwatch.functions.times import seconds_between, utc_date
from tellerwatch.operators.alerts import latest_alerts
from tellerwatch.operators.skew import parallelism

AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p97": 0.97, "p99": 0.99}
LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
HEAVY_HITTER_SHARE = 0.005

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5_000
# With this many counters, the frequency error is at most 0.022% of the total row count.
_TRACKED_SENDERS = 10_000
_FREQUENCY_ERROR = 0.00022
_MERGE_FAN_IN = 256


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count at the session's parallelism, since each partition emits its own sketches."""
    return df.coalesce(parallelism(df.sparkSession))


def active_accounts(transactions: DataFrame) -> DataFrame:
    """Estimate distinct senders, receivers and ids per event date, merging the same sketches for an 'all' row."""
    sources = {
        "senders": "sender_account",
        "receivers": "receiver_account",
        "transaction_ids": "transaction_id",
    }
    # Hash the values first because the sketch ignores empty strings.
    sketches = {
        name: F.hll_sketch_agg(
            F.when(F.isnotnull(source), F.xxhash64(source)), _HLL_PRECISION
        )
        for name, source in sources.items()
    }
    daily_sketches = (
        _limit_partitions(drop_null_rows(transactions, "transaction_timestamp"))
        .groupBy(utc_date("transaction_timestamp").alias("date"))
        .agg(*alias_columns(row_count=F.count("*"), **sketches))
        .withColumn("period_label", F.col("date").cast("string"))
    )
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name, True)) for name in sources
    }
    return aggregate_with_overall(
        daily_sketches,
        "period_label",
        {"row_count": sum_or_zero("row_count"), **estimates},
    )


def _quantiles(value_col: str, quantiles: Mapping[str, float]) -> list[Column]:
    estimates = F.percentile_approx(value_col, list(quantiles.values()), _RANK_ACCURACY)
    return [
        estimates[index].cast("double").alias(name)
        for index, name in enumerate(quantiles)
    ]


def amount_quantiles(
    transactions: DataFrame, quantiles: Mapping[str, float] = AMOUNT_QUANTILES
) -> DataFrame:
    """Estimate percentiles of the finite amounts for each transaction type."""
    finite = _limit_partitions(transactions.filter(is_finite("transaction_amount")))
    by_type = finite.groupBy(type_group().alias("type_group"))
    exact_stats = alias_columns(
        amounts=F.count("*"), max_amount=F.max("transaction_amount")
    )
    return by_type.agg(*exact_stats, *_quantiles("transaction_amount", quantiles))


def latency_quantiles(
    archive: DataFrame,
    alert_log: DataFrame,
    quantiles: Mapping[str, float] = LATENCY_QUANTILES,
) -> DataFrame:
    """Estimate percentiles of the latency in seconds from a transaction to its latest alert, per alert date."""
    matched = latest_alerts(alert_log).join(
        drop_null_rows(archive, "transaction_timestamp"), "transaction_id"
    )
    latencies = matched.withColumn(
        "seconds", seconds_between("transaction_timestamp", "alert_timestamp")
    )
    exact_stats = alias_columns(
        alerts=F.count("*"), mean_seconds=F.avg("seconds"), max_seconds=F.max("seconds")
    )
    return latencies.groupBy(utc_date("alert_timestamp").alias("alert_date")).agg(
        *exact_stats, *_quantiles("seconds", quantiles)
    )


def heavy_senders(
    transactions: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every sender with at least `min_share` of the rows, and none 0.05 percentage points or more below it.

    Per-partition sketches are merged in two levels, so no single task merges them all.
    """
    if min_share <= 2 * _FREQUENCY_ERROR:
        raise ValueError(
            f"share must be above {2 * _FREQUENCY_ERROR}, twice the sketch's error"
        )
    num_candidates = min(
        int(1 / (min_share - 2 * _FREQUENCY_ERROR)) + 1, _TRACKED_SENDERS
    )
    sketch = F.expr(f"approx_top_k_accumulate(sender_account, {_TRACKED_SENDERS})")
    partial_sketches = (
        drop_null_rows(transactions, "sender_account")
        .select(
            "sender_account", (F.spark_partition_id() % _MERGE_FAN_IN).alias("shard")
        )
        .groupBy("shard")
        .agg(*alias_columns(rows=F.count("*"), sketch=sketch))
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_SENDERS}), {num_candidates})"
    # Without a grouping key, an empty partition would emit an untyped sketch and fail the query.
    merged = partial_sketches.groupBy(F.lit(OVERALL)).agg(
        F.sum("rows").alias("total_rows"), F.expr(top_k_sql).alias("top")
    )
    senders = merged.select(
        F.inline("top").alias("sender_account", "estimated_rows"), "total_rows"
    )
    return senders.filter(
        F.col("estimated_rows") >= (min_share - _FREQUENCY_ERROR) * F.col("total_rows")
    )
