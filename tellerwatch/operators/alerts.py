"""Investigate alerts against the archive. A transaction is alerted if its id occurs in the alert log.

The log is deduplicated by id before every join, and archive ids are unique, so none of
these joins can be skewed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.frames import (
    OVERALL,
    drop_null_rows,
    window_by_keys,
    top_per_key,
    union_all,
)
from tellerwatch.functions import alias_columns
from tellerwatch.functions.labels import format_hour
from tellerwatch.functions.money import sum_exact
from tellerwatch.functions.ratios import percent, ratio, sum_or_zero
from tellerwatch.functions.rules import (
    COMPLETED,
    FAILED,
    failed_flag,
    has_status,
    type_group,
)
from tellerwatch.functions.times import (
    DAY,
    MINUTE,
    bucket_number,
    floor_time,
    seconds_between,
    shift_time,
    utc_date,
)
from tellerwatch.model import ClusterModel
from tellerwatch.operators import scoring
from tellerwatch.operators.running import MAX, SUM, trailing_totals
from tellerwatch.schemas import TRANSACTION_FIELDS

_ID, _TIME, _AMOUNT, _SENDER, _RECEIVER = TRANSACTION_FIELDS[:5]


def compact_alert_log(alert_log: DataFrame) -> DataFrame:
    """Return one row per id with its first and last alert times, write count and count of replays at other times."""
    write_counts = alert_log.groupBy(_ID, "alert_timestamp").count()
    return write_counts.groupBy(_ID).agg(
        F.max("alert_timestamp").alias("alert_timestamp"),
        F.min("alert_timestamp").alias("first_alert_timestamp"),
        F.sum("count").alias("writes"),
        (F.count("*") - 1).alias("replays"),
    )


def latest_alerts(alert_log: DataFrame) -> DataFrame:
    """Deduplicate the alert log to the latest alert for each id."""
    return alert_log.groupBy(_ID).agg(F.max("alert_timestamp").alias("alert_timestamp"))


def alerted(archive: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Return the archived transactions that have an alert."""
    return archive.join(alert_log.select(_ID).distinct(), _ID, "left_semi")


def with_alert_flag(archive: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Add `is_alerted` to every archived transaction."""
    alerted_ids = alert_log.select(_ID).distinct().withColumn("is_alerted", F.lit(True))
    return archive.join(alerted_ids, _ID, "left").fillna(False, ["is_alerted"])


def details(archive: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Enrich each id's latest alert with its archived transaction, if any, and its detection time."""
    joined = latest_alerts(alert_log).join(
        archive.withColumn("found", F.lit(True)), _ID, "left"
    )
    derived = alias_columns(
        is_archived=F.isnotnull("found"),
        detection_seconds=seconds_between(_TIME, "alert_timestamp"),
    )
    return joined.select(*TRANSACTION_FIELDS, "alert_timestamp", *derived)


def rescoring_outcomes(
    archive: DataFrame, alert_log: DataFrame, model: ClusterModel
) -> DataFrame:
    """Label each id flagged by `model` or already alerted as 'raised', 'confirmed', 'cleared' or 'unscored'."""
    scored = scoring.with_predictions(drop_null_rows(archive, _TIME), model, row_id=_ID)
    predictions = scored.select(_ID, scoring.is_fraud().alias("is_fraud"))
    previous_alerts = latest_alerts(alert_log).withColumnRenamed(
        "alert_timestamp", "previous_alert"
    )
    is_fraud = F.col("is_fraud")
    was_alerted = F.isnotnull("previous_alert")
    outcome = (
        F.when(is_fraud.isNull(), "unscored")
        .when(~is_fraud, "cleared")
        .when(was_alerted, "confirmed")
        .otherwise("raised")
    )
    fraud_or_alerted = predictions.join(previous_alerts, _ID, "full").filter(
        is_fraud | was_alerted
    )
    return fraud_or_alerted.select(_ID, outcome.alias("outcome"), "previous_alert")


def _carry_forward_rows(history: DataFrame, span: int) -> DataFrame:
    """Build rows that carry a sender's previous timestamp, however old, into each period it is active in.

    Each row is placed one microsecond before its period, so it is within `span` of exactly that period's rows.
    """
    periods = history.groupBy(_SENDER, floor_time(_TIME, span).alias("start")).agg(
        F.max(_TIME).alias("last")
    )
    previous_time = F.lag("last").over(window_by_keys(_SENDER).orderBy("start"))
    carried = periods.select(
        _SENDER,
        shift_time("start", -1).alias(_TIME),
        previous_time.alias("previous_timestamp"),
    )
    return drop_null_rows(carried, "previous_timestamp")


def prior_activity(
    archive: DataFrame, alert_log: DataFrame, span: int = DAY
) -> DataFrame:
    """For each alerted transaction, return its sender's totals over the preceding `span` and previous payment time."""
    history = drop_null_rows(archive, _SENDER, _TIME)
    counts = {
        "prior_transactions": F.lit(1),
        "prior_failed": failed_flag(),
        "prior_alerted": F.col("is_alerted").cast("int"),
    }
    measures = alias_columns(
        **counts, prior_amount=F.col(_AMOUNT), previous_timestamp=F.col(_TIME)
    )
    rows = with_alert_flag(history, alert_log).select(
        _ID, _SENDER, _TIME, "is_alerted", *measures
    )
    aggs = {**dict.fromkeys([*counts, "prior_amount"], SUM), "previous_timestamp": MAX}
    rows = union_all(rows, _carry_forward_rows(history, span))
    totals = trailing_totals(
        rows,
        _SENDER,
        _TIME,
        span,
        aggs,
        include_now=False,
        spread_by=_ID,
        sample_from=history,
    )
    return totals.filter("is_alerted").select(
        _ID,
        _SENDER,
        _TIME,
        *(F.zeroifnull(name).alias(name) for name in counts),
        F.zeroifnull("prior_amount").cast("decimal(38,2)").alias("prior_amount"),
        "previous_timestamp",
    )


def sender_profiles(archive: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Return one row per sender with its volume, failures, alert rate, receiver count and peak count per minute.

    Each metric is pre-aggregated at its own grain from only the columns it needs, then merged by sender.
    """
    sent = drop_null_rows(archive, _SENDER)
    by_receiver = sent.groupBy(_SENDER, _RECEIVER).agg(
        *alias_columns(
            rows=F.count("*"),
            failures=F.count_if(has_status(FAILED)),
            amount=F.sum(_AMOUNT),
        )
    )
    by_minute = (
        drop_null_rows(sent, _TIME)
        .groupBy(_SENDER, bucket_number(_TIME, MINUTE))
        .count()
        .select(_SENDER, "count")
    )
    flagged = alerted(sent, alert_log).select(
        _SENDER, _ID, F.col(_AMOUNT).alias("flagged_amount")
    )
    return (
        union_all(by_receiver, by_minute, flagged)
        .groupBy(_SENDER)
        .agg(
            F.sum("rows").alias("transactions"),
            F.sum("failures").alias("failed"),
            F.count(_ID).alias("alerted"),
            percent(F.count(_ID), F.sum("rows")).alias("alerted_pct"),
            sum_exact("amount").alias("total_amount"),
            sum_exact("flagged_amount").alias("alerted_amount"),
            F.count(_RECEIVER).alias("receivers"),
            F.zeroifnull(F.max("count")).alias("peak_minute_count"),
        )
    )


def top_senders(
    archive: DataFrame, alert_log: DataFrame, senders_per_day: int = 20
) -> DataFrame:
    """Return each day's top senders by alerted amount, with the daily total across all senders."""
    sender_totals = (
        alerted(drop_null_rows(archive, _SENDER, _TIME), alert_log)
        .groupBy(utc_date(_TIME).alias("event_date"), _SENDER)
        .agg(F.count("*").alias("alerted"), sum_exact(_AMOUNT).alias("alerted_amount"))
    )
    daily_totals = sender_totals.groupBy("event_date").agg(
        sum_exact("alerted_amount").alias("day_alerted_amount")
    )
    top = top_per_key(
        sender_totals,
        ["event_date"],
        [F.desc("alerted_amount"), F.desc("alerted"), _SENDER],
        senders_per_day,
    )
    ranking = top.select("event_date", "place", _SENDER, "alerted", "alerted_amount")
    return ranking.join(daily_totals, "event_date")


def exposure(archive: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Return the accounts that received completed, alerted payments, and whether they also sent alerted ones."""
    flagged = alerted(archive, alert_log)
    is_receipt = has_status(COMPLETED) & F.isnotnull(_RECEIVER)
    receipts = archive.filter(is_receipt).select(
        _RECEIVER, *alias_columns(receipt=F.lit(1), amount=F.col(_AMOUNT))
    )
    by_pair = flagged.groupBy(
        F.when(is_receipt, F.col(_RECEIVER)).alias("payee"), _SENDER
    ).agg(F.count("*").alias("rows"), F.sum(_AMOUNT).alias("paid"))
    # Explode each alerted pair into one row for the payee and one for the sender.
    roles = by_pair.select(
        "*", F.posexplode(F.array("payee", _SENDER)).alias("role", _RECEIVER)
    )
    is_payee = F.col("role") == 0
    accounts = (
        union_all(receipts, drop_null_rows(roles, _RECEIVER))
        .groupBy(_RECEIVER)
        .agg(
            F.count("receipt").alias("receipts"),
            sum_or_zero(F.when(is_payee, F.col("rows"))).alias("alerted_receipts"),
            sum_exact("amount").alias("received_amount"),
            sum_exact(F.when(is_payee, F.col("paid"))).alias("alerted_amount"),
            F.count(F.when(is_payee, F.col(_SENDER))).alias("alerted_senders"),
            (F.count_if(~is_payee) > 0).alias("sends_alerted"),
        )
    )
    return accounts.filter(F.col("alerted_receipts") > 0)


def rate_breakdown(archive: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Compute the alert rate and average amounts by type and UTC hour of day, with subtotals labelled 'all'."""
    dimensions = {
        "type_group": type_group(),
        "hour_group": F.coalesce(format_hour(_TIME), F.lit("unknown")),
    }
    rows = with_alert_flag(
        archive.select(_ID, _AMOUNT, *alias_columns(**dimensions)), alert_log
    )
    partials = rows.groupBy(*dimensions, "is_alerted").agg(
        F.count("*").alias("rows"), F.sum(_AMOUNT).alias("amount")
    )
    is_alerted = F.col("is_alerted")
    total = F.sum("rows")
    fraud_count = sum_or_zero(F.when(is_alerted, F.col("rows")))
    breakdown = partials.cube(*dimensions).agg(
        total.alias("transactions"),
        fraud_count.alias("fraud_transactions"),
        percent(fraud_count, total).alias("fraud_pct"),
        ratio(
            sum_exact(F.when(~is_alerted, F.col("amount"))), total - fraud_count
        ).alias("avg_normal_amount"),
        ratio(sum_exact(F.when(is_alerted, F.col("amount"))), fraud_count).alias(
            "avg_fraud_amount"
        ),
    )
    return breakdown.fillna(OVERALL, list(dimensions))
