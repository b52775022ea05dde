"""Queries that validate and profile the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.jobs import intake
from tellerwatch.operators import quality, repeats, sketches
from tellerwatch.plans import feed
from tellerwatch.storage.workspace import new_folder


def validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each validation rule for ids, timestamps, amounts, accounts, types and statuses."""
    return quality.rule_violations(feed(spark, data_dir))


def split_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid rows partitioned by event date, quarantine the rest, and return each row's destination and errors."""
    output_dir = new_folder(spark, "validation")
    valid, invalid = intake.split_by_validity(
        feed(spark, data_dir), f"{output_dir}/valid", f"{output_dir}/quarantine"
    )
    valid = valid.withColumns({"destination": F.lit("valid"), "faults": F.lit("")})
    combined = valid.unionByName(invalid.withColumn("destination", F.lit("quarantine")))
    return combined.select(
        "feed_seq", "transaction_id", "event_date", "destination", "faults"
    )


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate transaction ids as harmless resends or conflicting versions."""
    return repeats.classify_duplicates(feed(spark, data_dir))


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that would be late under each watermark delay."""
    return quality.lateness_profile(feed(spark, data_dir))


def transaction_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed and expected distributions of transaction types."""
    return quality.type_distribution(feed(spark, data_dir))


def failure_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status distribution and failure rate per transaction type and overall."""
    return quality.failure_rates(feed(spark, data_dir))


def amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and totals for the normal, high, out-of-range and unusable amount bands."""
    return quality.amount_band_totals(feed(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of senders, receivers and transaction ids per day and overall."""
    return sketches.active_accounts(feed(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per transaction type for tuning the high-amount threshold."""
    return sketches.amount_quantiles(feed(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: senders with at least 0.5% of the traffic, which skew windows and the model."""
    return sketches.heavy_senders(feed(spark, data_dir))
