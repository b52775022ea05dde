"""Queries that maintain and reconcile the archive and alerts tables."""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.jobs import maintenance
from tellerwatch.operators.archive import reconcile
from tellerwatch.plans import feed, load_latest_model
from tellerwatch.sources.warehouse import read_table
from tellerwatch.storage.workspace import new_folder


def merge_feed_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the archive, write the result, and return each row's merge outcome."""
    output_dir = new_folder(spark, "merge")
    archive = read_table(spark, data_dir, "txn_archive")
    return maintenance.merge_into_archive(
        archive,
        feed(spark, data_dir),
        f"{output_dir}/archive",
        f"{output_dir}/rejected",
    )


def reconcile_topic_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count topic records missing or mismatched in the archive per day, with the offset to replay from."""
    return reconcile(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "txn_archive"),
    )


def compact_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the alert log into a table with the latest record for each transaction id."""
    return maintenance.compact_alerts(
        read_table(spark, data_dir, "alert_log"), new_folder(spark, "alerts")
    )


def rescore_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the archive with the latest model, write the resulting alerts, and return each id's outcome."""
    model = load_latest_model(spark, data_dir)
    archive = read_table(spark, data_dir, "txn_archive")
    alert_log = read_table(spark, data_dir, "alert_log")
    return maintenance.rescore(archive, alert_log, model, new_folder(spark, "alerts"))
