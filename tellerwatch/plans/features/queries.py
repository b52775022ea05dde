"""Queries that build window features and detect bursts."""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.ml.points import SCALED_COLUMNS, standardised_points
from tellerwatch.operators import bursts, features
from tellerwatch.plans import feed
from tellerwatch.schemas import FEATURES


def tumbling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its sender's one-minute tumbling window features, as used for training."""
    txn_features = features.member_features(feed(spark, data_dir), features.TUMBLING)
    return txn_features.select(
        "feed_seq", "transaction_id", "sender_account", "window_start", *FEATURES
    )


def sliding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its sender's features in both sliding windows, as used for scoring."""
    txn_features = features.member_features(feed(spark, data_dir), features.SLIDING)
    return txn_features.select(
        "feed_seq", "window_start", "transaction_id", "sender_account", *FEATURES
    )


def window_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's sliding windows with their features and transaction ids."""
    return features.window_member_lists(feed(spark, data_dir))


def window_member_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each window's transaction ids into pages of about 100 to limit row size for large windows."""
    return features.window_member_pages(feed(spark, data_dir), row_id="feed_seq")


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's training features, scaled to unit standard deviation."""
    return standardised_points(feed(spark, data_dir)).select(
        "feed_seq", "transaction_id", *SCALED_COLUMNS
    )


def multi_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender features over minutes, hours and days to capture both bursts and longer-term patterns."""
    return features.horizon_features(feed(spark, data_dir))


def receiver_fan_in_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding window features and sender counts per receiver to identify high fan-in accounts."""
    return features.fan_in_features(feed(spark, data_dir))


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sender's trailing one-minute count and amount per transaction; a count of 3 or more is a burst."""
    velocity = bursts.with_velocity(feed(spark, data_dir), row_id="feed_seq")
    return velocity.select(
        "feed_seq",
        "transaction_id",
        "sender_account",
        "trailing_count",
        "trailing_amount",
        "is_burst",
    )


def burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sender's sessions of three or more transactions with gaps of at most one minute."""
    return bursts.find_burst_episodes(feed(spark, data_dir), row_id="feed_seq")
