"""Queries that publish, decode and parse transactions."""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.jobs import intake
from tellerwatch.operators import wire
from tellerwatch.plans import training_records
from tellerwatch.schemas import MESSAGE
from tellerwatch.sources.schema_files import KNOWN_VERSIONS, decode_topic
from tellerwatch.sources.warehouse import read_table, table_path
from tellerwatch.storage.workspace import new_folder


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a topic directory as framed Avro, reject incomplete records, and return the messages."""
    output_dir = new_folder(spark, "publish")
    intake.publish(
        read_table(spark, data_dir, "txn_outbox"),
        f"{output_dir}/topic",
        f"{output_dir}/rejected",
    )
    return (
        spark.read.schema(MESSAGE)
        .parquet(f"{output_dir}/topic")
        .select("msg_key", "msg_value")
    )


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages into flat, typed transactions, skipping undecodable ones."""
    return wire.decode_messages(
        read_table(spark, data_dir, "topic_messages").select("msg_offset", "msg_value")
    )


def decode_with_schema_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message using the schema file for its schema id, or report why decoding failed."""
    return decode_topic(spark, table_path(data_dir, "topic_messages"), KNOWN_VERSIONS)


def quarantine_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their error reason and raw bytes."""
    return intake.quarantine(
        read_table(spark, data_dir, "topic_messages"), new_folder(spark, "quarantine")
    )


def topic_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by magic byte and schema id to detect unexpected producers and schema changes."""
    return wire.audit_headers(
        read_table(spark, data_dir, "topic_messages").drop("received_at")
    )


def load_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training CSV records with their declared types; unparseable values become null."""
    return training_records(spark, data_dir).drop("line_id", "file_name")


def type_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the outbox timestamps, preserving unparseable strings for repair."""
    return wire.parse_records(read_table(spark, data_dir, "txn_outbox"))
