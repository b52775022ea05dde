"""Queries that run the archive and scoring consumers over the topic and return their stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.frames import union_all
from tellerwatch.operators.metrics import Grain
from tellerwatch.plans import load_latest_model, training_records
from tellerwatch.schemas import METRICS, TRANSACTION_FIELDS
from tellerwatch.sources.warehouse import read_table, stream_table
from tellerwatch.storage.layout import ServiceTables
from tellerwatch.storage.outlets import OutsideStore, read_deliveries
from tellerwatch.storage.workspace import new_folder, scratch_folder
from tellerwatch.streaming import (
    archiver,
    dashboard,
    delivery,
    deployment,
    drill,
    scorer,
)
from tellerwatch.streaming.runner import Run, has_caught_up, supervise


def _create_service_tables(spark: SparkSession) -> ServiceTables:
    return ServiceTables.at(spark, new_folder(spark, "service"))


def _stream_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def _score_backlog(spark: SparkSession, data_dir: str, grain: Grain) -> ServiceTables:
    model = load_latest_model(spark, data_dir)
    tables = _create_service_tables(spark)
    with scratch_folder(spark, "checkpoint") as checkpoint:
        supervise(
            scorer.start_daily_scoring(
                _stream_topic_messages(spark, data_dir),
                model,
                tables,
                Run(checkpoint),
                grain,
            )
        )
    return tables


def archive_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the stored archive, and return the archive."""
    tables = _create_service_tables(spark)
    archiver.seed_archive(tables, read_table(spark, data_dir, "txn_archive"))
    with scratch_folder(spark, "checkpoint") as checkpoint:
        supervise(
            archiver.start_archiving(
                _stream_topic_messages(spark, data_dir), tables, Run(checkpoint)
            )
        )
    return tables.archive.read().select(*TRANSACTION_FIELDS)


def score_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic in daily batches, and return the alerts table."""
    return _score_backlog(spark, data_dir, Grain.PREDICTIONS).alerts.read()


def score_stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic in daily batches, and return each batch's metrics at prediction grain."""
    return (
        _score_backlog(spark, data_dir, Grain.PREDICTIONS)
        .metrics.read()
        .select(*METRICS.names)
    )


def score_stream_transaction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic in daily batches, and return metrics that count each transaction once."""
    return (
        _score_backlog(spark, data_dir, Grain.TRANSACTIONS)
        .metrics.read()
        .select(*METRICS.names)
    )


def score_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between the scorer's two writes, recover, and return per-batch counts and persisted alerts."""
    model = load_latest_model(spark, data_dir)
    tables = _create_service_tables(spark)
    drill.simulate_crash_recovery(
        read_table(spark, data_dir, "topic_messages").drop("msg_key"), model, tables
    )
    return drill.stored_counts(tables)


def stream_live_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the long-running scoring stream, stop it once it has caught up, and return its metrics rows."""
    model = load_latest_model(spark, data_dir)
    tables = _create_service_tables(spark)
    with scratch_folder(spark, "checkpoint") as checkpoint:
        run_config = Run(checkpoint, interval="200 milliseconds")
        query = scorer.start_live_scoring(
            _stream_topic_messages(spark, data_dir), model, tables, run_config
        )
        supervise(query, until=lambda: has_caught_up(query))
    return tables.metrics.read()


def archive_and_score_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both consumers on the topic, and return each alert with its archived transaction."""
    model = load_latest_model(spark, data_dir)
    tables = _create_service_tables(spark)
    with scratch_folder(spark, "checkpoints") as checkpoints:
        deployment.run_consumers(
            _stream_topic_messages(spark, data_dir), model, tables, checkpoints
        )
    enriched_alerts = tables.alerts.read().join(
        tables.archive.read(), "transaction_id", "left"
    )
    return enriched_alerts.select(*TRANSACTION_FIELDS, "alert_timestamp")


def score_and_refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic, refreshing the dashboard summary as metrics are written, and return the final summary."""
    model = load_latest_model(spark, data_dir)
    output_dir = new_folder(spark, "dashboard")
    tables = dashboard.with_summary(_create_service_tables(spark), output_dir)
    with scratch_folder(spark, "checkpoint") as checkpoint:
        supervise(
            scorer.start_scoring(
                _stream_topic_messages(spark, data_dir),
                model,
                tables,
                Run(checkpoint),
                Grain.PREDICTIONS,
            )
        )
    return dashboard.read_summary(spark, dashboard.summary_path(output_dir)).drop(
        "batches"
    )


def stream_to_external_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily transactions, alerts and metrics to a file-based store, and read back the transactions and alerts."""
    model = load_latest_model(spark, data_dir)
    output_dir = new_folder(spark, "store")
    with scratch_folder(spark, "checkpoint") as checkpoint:
        store = OutsideStore.in_folder(output_dir)
        run_config = Run(checkpoint)
        supervise(
            delivery.start_delivery(
                _stream_topic_messages(spark, data_dir),
                model,
                store,
                run_config,
                Grain.PREDICTIONS,
            )
        )
    deliveries = (
        read_deliveries(spark, output_dir, table).withColumns(
            {"target_table": F.lit(table), "row_timestamp": F.col(timestamp_col)}
        )
        for table, timestamp_col in (
            ("transactions", "transaction_timestamp"),
            ("fraud_alerts", "alert_timestamp"),
        )
    )
    output_cols = (
        "target_table",
        "batch_date",
        "transaction_id",
        "row_timestamp",
        "transaction_amount",
    )
    return union_all(*deliveries).select(*output_cols)


def train_score_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the CSV files, score the topic with the saved model, and return its parameters and scoring totals."""
    records = training_records(spark, data_dir)
    tables = _create_service_tables(spark)
    with scratch_folder(spark, "checkpoint") as checkpoint:
        models_path = new_folder(spark, "models")
        summary = deployment.train_and_score(
            records,
            _stream_topic_messages(spark, data_dir),
            models_path,
            tables,
            Run(checkpoint),
        )
    metric_cols = (
        "total_transactions_count",
        "fraud_transactions_count",
        "fraud_transactions_pct",
        "alerts",
    )
    return summary.select("scales", "normal_centre", "fraud_centre", *metric_cols)
