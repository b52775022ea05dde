"""Queries that roll up and format the stored metrics."""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.jobs.dashboard import export_summary
from tellerwatch.operators import kpi
from tellerwatch.sources.warehouse import read_table
from tellerwatch.storage.workspace import new_folder


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the all-time KPIs as JSON and return them as a single row."""
    return export_summary(
        read_table(spark, data_dir, "metrics_log"), new_folder(spark, "summary")
    )


def kpi_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time KPIs as the dashboard's JSON payload."""
    return kpi.summary_json(kpi.summary(read_table(spark, data_dir, "metrics_log")))


def kpi_dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's eight formatted KPI cards."""
    return kpi.dashboard_cards(read_table(spark, data_dir, "metrics_log"))


def kpi_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate KPIs by hour to show trends that all-time totals hide."""
    return kpi.hourly_trend(read_table(spark, data_dir, "metrics_log"))


def kpi_running_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative dashboard KPIs as of each metrics write."""
    return kpi.running_history(read_table(spark, data_dir, "metrics_log"))


def format_batch_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each micro-batch's KPIs for the dashboard."""
    return kpi.batch_labels(read_table(spark, data_dir, "metrics_log"))
