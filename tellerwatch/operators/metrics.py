"""Compute alerts and the seven metric totals for scored batches.

A batch is a set of rows that share `updated_at`, the batch timestamp. Each batch is windowed independently,
and its alerts and detection times all use that timestamp.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.frames import first_per_key, drop_null_rows
from tellerwatch.functions import alias_columns
from tellerwatch.functions.money import sum_finite, sum_subtotals, to_cents
from tellerwatch.functions.ratios import sum_or_zero
from tellerwatch.functions.rules import FAILED, failed_flag, has_status
from tellerwatch.functions.times import HOUR, floor_time, seconds_between
from tellerwatch.model import ClusterModel
from tellerwatch.operators import scoring
from tellerwatch.operators.features import BY_SENDER
from tellerwatch.schemas import LONG

# Larger amounts are corrupt and would distort the dashboard's averages.
MAX_COUNTED_AMOUNT = 1e12


class Grain(StrEnum):
    """The grain at which metrics are counted."""

    PREDICTIONS = "predictions"
    """Count every (row, window prediction) pair with the same id: two for a transaction sent once."""

    TRANSACTIONS = "transactions"
    """Count each scored id once using its latest record, as fraud if any of its windows is fraud."""


def id_outcomes(
    transactions: DataFrame, model: ClusterModel, row_id: str, grain: Grain
) -> DataFrame:
    """Score each batch and aggregate it to one row per `updated_at` and id, for both alerts and metrics.

    An id's `copies`, `amount`, `failures` and `waited` seconds count `fraud_weight` times as fraud
    and `normal_weight` times as normal. Weighting gives the totals over all (row, prediction)
    pairs without materializing them. Rows without an id have zero weight.
    """
    scored = scoring.with_predictions(
        transactions, model, row_id, by=["updated_at", *BY_SENDER]
    )
    is_scored = F.isnotnull("transaction_id") & F.isnotnull("transaction_timestamp")
    measures = {
        "amount": F.when(
            F.abs("transaction_amount") <= MAX_COUNTED_AMOUNT,
            to_cents("transaction_amount"),
        ),
        "failures": failed_flag(),
        "waited": seconds_between("transaction_timestamp", "updated_at"),
    }
    prediction_count = 2 * F.count_if(is_scored)
    fraud_count = sum_or_zero(F.when(is_scored, F.col("earlier") + F.col("later")))
    if grain is Grain.PREDICTIONS:
        aggs = {
            "copies": F.count("*"),
            **{name: F.sum(measure) for name, measure in measures.items()},
        }
    else:
        recency = F.when(is_scored, F.col(row_id))
        aggs = {
            "copies": F.lit(1),
            **{name: F.max_by(measure, recency) for name, measure in measures.items()},
        }
        prediction_count = F.least(prediction_count, F.lit(1))
        fraud_count = F.least(fraud_count, F.lit(1))
    return scored.groupBy("updated_at", "transaction_id").agg(
        *alias_columns(
            messages=F.count("*"),
            fraud_weight=fraud_count,
            normal_weight=prediction_count - fraud_count,
            **aggs
        )
    )


def batch_alerts(outcomes: DataFrame) -> DataFrame:
    """Return one alert per batch and id in a fraud window, using the batch timestamp as the alert time."""
    return outcomes.filter("fraud_weight > 0").select(
        "transaction_id", F.col("updated_at").alias("alert_timestamp")
    )


def batch_metrics(outcomes: DataFrame) -> DataFrame:
    """Return one `schemas.BATCH_METRICS` row per batch. Amounts are summed exactly, then truncated to whole units."""
    fraud_weight = F.col("fraud_weight")
    normal_weight = F.col("normal_weight")

    def sum_weighted(measure: str, weight: Column) -> Column:
        return sum_or_zero(F.col(measure) * weight).cast(LONG)

    return outcomes.groupBy("updated_at").agg(
        sum_weighted("copies", fraud_weight + normal_weight).alias(
            "total_transactions_count"
        ),
        sum_weighted("copies", fraud_weight).alias("fraud_transactions_count"),
        sum_weighted("waited", fraud_weight).alias("total_detection_time"),
        sum_weighted("amount", normal_weight).alias("total_normal_amount"),
        sum_weighted("amount", fraud_weight).alias("total_fraud_amount"),
        sum_weighted("failures", normal_weight).alias("normal_failed_count"),
        sum_weighted("failures", fraud_weight).alias("fraud_failed_count"),
        F.sum("messages").alias("messages"),
        F.count_if(fraud_weight + normal_weight > 0).alias("scored_ids"),
        F.count_if(fraud_weight > 0).alias("fraud_ids"),
    )


def hourly_metrics(feed: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute the seven totals per event hour, using the latest version of each transaction and complete windows.

    Detection time is measured from event time to arrival time, and amounts are not truncated to whole units.
    """
    latest = first_per_key(
        drop_null_rows(feed, "transaction_id"), ["transaction_id"], [F.desc("feed_seq")]
    )
    aggs = {
        "copies": F.count("*"),
        "amount": sum_finite("transaction_amount"),
        "failures": F.count_if(has_status(FAILED)),
        "waited": F.sum(seconds_between("transaction_timestamp", "received_at")),
    }
    fraud = {name: F.when(scoring.is_fraud(), F.col(name)) for name in aggs}
    normal = {
        name: F.when(~scoring.is_fraud(), F.col(name))
        for name in ("amount", "failures")
    }
    hour_start = floor_time(scoring.pane_start(), HOUR).alias("hour_start")
    return (
        scoring.score_panes(latest, model, extra=aggs)
        .groupBy(hour_start)
        .agg(
            F.sum("copies").alias("total_transactions_count"),
            sum_or_zero(fraud["copies"]).alias("fraud_transactions_count"),
            sum_or_zero(fraud["waited"]).alias("total_detection_time"),
            sum_subtotals(normal["amount"]).alias("total_normal_amount"),
            sum_subtotals(fraud["amount"]).alias("total_fraud_amount"),
            sum_or_zero(normal["failures"]).alias("normal_failed_count"),
            sum_or_zero(fraud["failures"]).alias("fraud_failed_count"),
        )
    )
