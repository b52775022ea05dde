"""Queries that enrich and analyse alerts using archived transactions."""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.operators import alerts, networks, sketches
from tellerwatch.sources.warehouse import read_table


def _read_archive_and_alerts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "txn_archive"), read_table(
        spark, data_dir, "alert_log"
    )


def alert_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its archived transaction and detection latency, keeping unmatched alerts."""
    return alerts.details(*_read_archive_and_alerts(spark, data_dir))


def alert_prior_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sender's activity in the 24 hours before each alerted transaction."""
    return alerts.prior_activity(*_read_archive_and_alerts(spark, data_dir))


def sender_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's volume, failures, peak minute and alert rate."""
    return alerts.sender_profiles(*_read_archive_and_alerts(spark, data_dir))


def top_alerted_senders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 senders per day by alerted amount."""
    return alerts.top_senders(*_read_archive_and_alerts(spark, data_dir))


def receiver_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receivers of alerted funds, their sender counts, and whether they also send funds."""
    return alerts.exposure(*_read_archive_and_alerts(spark, data_dir))


def alert_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert rate and average amounts by type and hour of day, with subtotals."""
    return alerts.rate_breakdown(*_read_archive_and_alerts(spark, data_dir))


def alerted_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into cases by connected component of the alerted transaction graph."""
    return networks.account_rings(*_read_archive_and_alerts(spark, data_dir))


def trace_alerted_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace alerted funds for up to five hops through accounts that forwarded them within one hour."""
    return networks.trace_funds(*_read_archive_and_alerts(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily detection latency percentiles, since the dashboard shows only the average."""
    return sketches.latency_quantiles(*_read_archive_and_alerts(spark, data_dir))
