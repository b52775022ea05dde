"""Queries that score the feed or the archive with the saved models."""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.jobs import maintenance
from tellerwatch.operators import audits, explanations, scoring
from tellerwatch.plans import all_models, feed, load_latest_model
from tellerwatch.sources.warehouse import read_table
from tellerwatch.storage.workspace import new_folder


def score_sender_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sliding sender window with its prediction and distances to both cluster centres."""
    return scoring.score_windows(
        feed(spark, data_dir), load_latest_model(spark, data_dir)
    )


def transactions_with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to their window predictions by id, returning the rows that the metrics aggregate."""
    return scoring.join_predictions(
        feed(spark, data_dir), load_latest_model(spark, data_dir), row_id="feed_seq"
    )


def transaction_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per transaction: fraud if any of its windows is predicted as fraud."""
    return scoring.verdicts(
        feed(spark, data_dir), load_latest_model(spark, data_dir), row_id="feed_seq"
    )


def explain_fraud_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window's count, amount and failure feature contributions for each flagged archived transaction."""
    archive = read_table(spark, data_dir, "txn_archive")
    return explanations.explain_predictions(
        archive, load_latest_model(spark, data_dir), row_id="transaction_id"
    )


def farthest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most anomalous senders per day for analyst review."""
    return scoring.review_queue(
        feed(spark, data_dir), load_latest_model(spark, data_dir)
    )


def backfill_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and write the metrics by event hour, counting each transaction once."""
    path = new_folder(spark, "hourly-metrics")
    return maintenance.backfill_metrics(
        feed(spark, data_dir), load_latest_model(spark, data_dir), path
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure prediction agreement between each older model and the latest on the same transactions."""
    return audits.compare_versions(
        feed(spark, data_dir), all_models(spark, data_dir), row_id="feed_seq"
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the extra alerts from scoring sliding windows with a model trained on one-minute tumbling windows."""
    return audits.window_shape_effect(
        feed(spark, data_dir), load_latest_model(spark, data_dir)
    )


def batch_border_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the windows that one-minute micro-batch boundaries would split, and the fraud missed as a result."""
    return audits.batch_boundary_effect(
        feed(spark, data_dir), load_latest_model(spark, data_dir)
    )


def rules_versus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the model's recall on the two known anomaly types: bursts and high amounts."""
    return audits.rule_coverage(
        feed(spark, data_dir), load_latest_model(spark, data_dir), row_id="feed_seq"
    )


def metrics_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much prediction-grain totals overcount transactions and frauds."""
    return audits.audit_overcount(
        feed(spark, data_dir), load_latest_model(spark, data_dir)
    )
