"""Measure how much the reported results depend on the scoring method rather than on the traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tellerwatch.frames import create_local_df, drop_null_rows
from tellerwatch.functions import with_pushdown_barrier, alias_columns
from tellerwatch.functions.ratios import percent, ratio, sum_or_zero
from tellerwatch.functions.rules import amount_band
from tellerwatch.functions.times import DAY, MINUTE, bucket_number, floor_time, utc_date
from tellerwatch.model import (
    FRAUD,
    ClusterModel,
    models_to_literal,
    is_fraud_from_struct,
)
from tellerwatch.operators import scoring
from tellerwatch.operators.bursts import with_velocity
from tellerwatch.operators.features import (
    BY_SENDER,
    COUNT,
    SLIDING,
    merged_features,
    window_features,
)
from tellerwatch.operators.metrics import Grain, batch_metrics, id_outcomes
from tellerwatch.operators.skew import salted_join
from tellerwatch.schemas import LONG, record


def window_shape_effect(transactions: DataFrame, model: ClusterModel) -> DataFrame:
    """Per event date, measure the extra alerts that sliding windows raise over the tumbling windows used in training."""
    panes = scoring.score_panes(
        transactions, model, extra={"members": F.count("transaction_id")}
    )
    member_count = F.col("members")
    earlier = F.col("earlier")
    later = F.col("later")
    tumbling_prediction = F.when(F.col("pane") % 2 == 0, later).otherwise(earlier)
    daily_totals = (
        panes.filter(member_count > 0)
        .groupBy(utc_date(scoring.pane_start()).alias("event_date"))
        .agg(
            F.sum(member_count).alias("transactions"),
            F.sum(member_count * tumbling_prediction).alias("fraud_tumbling"),
            F.sum(member_count * F.greatest(earlier, later)).alias("fraud_sliding"),
            F.sum(member_count * F.abs(earlier - later)).alias("split_verdicts"),
        )
    )
    extra_alerts = F.col("fraud_sliding") - F.col("fraud_tumbling")
    return daily_totals.withColumn(
        "extra_alert_pct", percent(extra_alerts, "fraud_tumbling")
    )


def batch_boundary_effect(
    feed: DataFrame, model: ClusterModel, batch_length: int = MINUTE
) -> DataFrame:
    """Find sender windows split across micro-batches of `batch_length`, and count the fraud rows missed as a result."""
    batched = feed.withColumn("batch", bucket_number("received_at", batch_length))
    prediction = model.predict()
    partial_windows = window_features(
        batched, SLIDING, by=[*BY_SENDER, "batch"]
    ).withColumn("is_fraud", prediction == FRAUD)
    windows = partial_windows.groupBy(*BY_SENDER, "window_start").agg(
        *merged_features(),
        F.count("*").alias("pieces"),
        F.count_if("is_fraud").alias("fraud_pieces"),
        sum_or_zero(F.when(~F.col("is_fraud"), F.col(COUNT))).alias("rows_passed"),
    )
    split_windows = windows.filter(F.col("pieces") > 1).withColumn(
        "whole_prediction", prediction
    )
    missed = (F.col("whole_prediction") * F.col("rows_passed")).alias("missed_rows")
    return split_windows.select(
        *BY_SENDER,
        "window_start",
        "pieces",
        COUNT,
        "whole_prediction",
        "fraud_pieces",
        missed,
    )


def rule_coverage(
    transactions: DataFrame, model: ClusterModel, row_id: str
) -> DataFrame:
    """Compute the model's flag rate for each combination of the burst and high-amount rules."""
    valid = drop_null_rows(transactions, *BY_SENDER, "transaction_timestamp")
    with_rule_flags = with_velocity(
        valid.withColumn("is_high_amount", amount_band() == "high"), row_id
    )
    scored = scoring.with_predictions(valid, model, row_id, onto=with_rule_flags)
    counts = scored.groupBy("is_burst", "is_high_amount").agg(
        F.count("*").alias("transactions"),
        F.count_if(scoring.is_fraud()).alias("flagged"),
    )
    return counts.withColumn("flagged_pct", percent("flagged", "transactions"))


def audit_overcount(feed: DataFrame, model: ClusterModel) -> DataFrame:
    """Compare prediction-grain totals with the true transaction counts for each arrival date."""
    batched = feed.withColumn("updated_at", floor_time("received_at", DAY))
    return batch_metrics(
        id_outcomes(batched, model, "feed_seq", Grain.PREDICTIONS)
    ).select(
        *alias_columns(
            batch_date=utc_date("updated_at"),
            input_rows=F.col("messages"),
            reported_total=F.col("total_transactions_count"),
            reported_fraud=F.col("fraud_transactions_count"),
            true_total=F.col("scored_ids"),
            true_fraud=F.col("fraud_ids"),
            overcount_factor=ratio("total_transactions_count", "scored_ids"),
        )
    )


def _count_by_flagging_versions(
    transactions: DataFrame, models: Sequence[ClusterModel], row_id: str
) -> DataFrame:
    """Count scored `ids` grouped by `flagged_by`, the exact set of model versions that flag them."""
    timestamped = drop_null_rows(transactions, "transaction_timestamp")
    earlier, later = (scoring.side_features(side) for side in scoring.SIDES)
    flagging_models = F.filter(
        models_to_literal(models),
        lambda model: is_fraud_from_struct(model, earlier)
        | is_fraud_from_struct(model, later),
    )
    panes = scoring.pane_windows(timestamped).select(
        *BY_SENDER, "pane", with_pushdown_barrier(versions=flagging_models["version"])
    )
    members = scoring.with_pane(drop_null_rows(timestamped, "transaction_id"))
    joined = salted_join(
        members,
        panes.filter(F.size("versions") > 0),
        scoring.find_hot_panes(timestamped),
        row_id,
        how="left",
    )
    flags = joined.select(
        "transaction_id", F.explode_outer("versions").alias("version")
    )
    versions_by_id = flags.groupBy("transaction_id").agg(
        F.sort_array(F.collect_set("version")).alias("flagged_by")
    )
    return versions_by_id.groupBy("flagged_by").agg(F.count("*").alias("ids"))


def compare_versions(
    transactions: DataFrame, models: Sequence[ClusterModel], row_id: str
) -> DataFrame:
    """Compare each older model's per-id predictions with those of the newest model, in a single pass."""
    *older, newest = sorted(models, key=lambda model: model.version) or [None]
    zero_count_row = create_local_df(
        transactions.sparkSession,
        [([], 0)],
        record(flagged_by=ArrayType(LONG), ids=LONG),
    )
    flag_counts = _count_by_flagging_versions(transactions, models, row_id).unionByName(
        zero_count_row
    )
    flagged_by_older = F.array_contains("flagged_by", F.col("model_version"))
    flagged_by_newest = F.array_contains(
        "flagged_by", F.lit(newest and newest.version).cast(LONG)
    )

    def count_ids(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("ids")))

    return (
        flag_counts.withColumn(
            "model_version", F.explode(models_to_literal(older)["version"])
        )
        .groupBy("model_version")
        .agg(
            count_ids(flagged_by_older & flagged_by_newest).alias("both_flag"),
            count_ids(flagged_by_older & ~flagged_by_newest).alias("only_older"),
            count_ids(~flagged_by_older & flagged_by_newest).alias("only_newest"),
            count_ids(~flagged_by_older & ~flagged_by_newest).alias("neither"),
            percent(
                count_ids(flagged_by_older == flagged_by_newest), F.sum("ids")
            ).alias("agreement_pct"),
        )
    )
