"""Ingestion jobs that publish records and quarantine invalid data."""

from pyspark.sql import DataFrame

from tellerwatch.operators import quality, wire
from tellerwatch.sources.topic import append_to_topic
from tellerwatch.storage.tables import store
from tellerwatch.storage.workspace import cached


def publish(records_df: DataFrame, topic: str, rejects_path: str) -> DataFrame:
    """Publish the wire records that match the schema; write and return the rejects with their missing fields."""
    rejected_df = store(wire.incomplete_records(records_df), rejects_path)
    append_to_topic(wire.encode_messages(records_df), topic)
    return rejected_df


def quarantine(messages_df: DataFrame, path: str) -> DataFrame:
    """Write every invalid message, with its failure reason and raw bytes, for repair and replay."""
    return store(wire.invalid_messages(messages_df), path)


def split_by_validity(
    feed_df: DataFrame, valid_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows partitioned by event date, quarantine the rest with their violations, and return both tables."""
    with cached(quality.with_violations(feed_df)) as checked_df:
        valid_df = store(
            checked_df.filter("faults = ''").drop("faults"),
            valid_path,
            partition_by=["event_date"],
        )
        return valid_df, store(checked_df.filter("faults <> ''"), quarantine_path)
