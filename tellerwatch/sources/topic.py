"""Read and write the message topic, backed by Kafka (`kafka://host:9092/name`) or a Parquet directory.

Both backends return the columns of `schemas.MESSAGE`. Kafka requires the `spark-sql-kafka-0-10` package.
Its offsets are monotonic only within a partition, which is enough to order the messages of one
transaction because the transaction id is the message key.
"""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tellerwatch.functions import alias_columns
from tellerwatch.schemas import MESSAGE
from tellerwatch.sources.warehouse import stream_files
from tellerwatch.storage import files


def parse_kafka_address(topic: str) -> tuple[str, str] | None:
    """Return the brokers and topic name of a `kafka://` URL, or None for a directory path."""
    url = urlsplit(topic)
    if url.scheme != "kafka":
        return None
    topic_name = url.path.strip("/")
    if not url.netloc or not topic_name:
        raise ValueError(f"expected kafka://brokers/topic, got {topic!r}")
    return url.netloc, topic_name


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the `MESSAGE` schema."""
    return kafka_df.select("offset", "timestamp", "key", "value").toDF(*MESSAGE.names)


def _kafka_source_options(brokers: str, topic_name: str) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic_name,
        "startingOffsets": "earliest",
    }


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Read all messages currently in a topic as a batch."""
    address = parse_kafka_address(topic)
    if address is None:
        return spark.read.schema(MESSAGE).parquet(topic)
    return from_kafka_records(
        spark.read.format("kafka").options(**_kafka_source_options(*address)).load()
    )


def stream_topic(
    spark: SparkSession, topic: str, max_batch: int | None = None
) -> DataFrame:
    """Stream a topic from its earliest message.

    `max_batch` limits the micro-batch size: in messages for Kafka, in bytes for a directory.
    """
    address = parse_kafka_address(topic)
    if address is None:
        return stream_files(spark, topic, MESSAGE, max_batch)
    options = _kafka_source_options(*address)
    if max_batch is not None:
        options["maxOffsetsPerTrigger"] = str(max_batch)
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def _offset_marker_path(spark: SparkSession, topic: str) -> str:
    """Return the directory for a file-backed topic's next-offset marker, keyed by the current file count."""
    return f"{topic}/_offsets/{len(files.glob(spark, topic, '[^_.]*'))}-files"


def _next_offset(spark: SparkSession, topic: str) -> int:
    """Return the next offset, scanning the messages only if the last producer wrote no marker."""
    if markers := files.glob(spark, _offset_marker_path(spark, topic), "*"):
        return max(int(marker.rpartition("/")[2]) for marker in markers)
    if not files.exists(spark, topic):
        return 0
    return (
        spark.read.schema(MESSAGE)
        .parquet(topic)
        .agg(F.max("msg_offset") + 1)
        .first()[0]
        or 0
    )


def append_to_topic(messages_df: DataFrame, topic: str) -> None:
    """Publish the `msg_key` and `msg_value` columns to a topic.

    A file-backed topic supports one producer at a time. As with a broker, each message gets an arrival timestamp
    and an offset above all earlier ones. Offsets are not contiguous, so that tasks can assign them independently.
    """
    address = parse_kafka_address(topic)
    if address is not None:
        kafka_df = messages_df.select("msg_key", "msg_value").toDF("key", "value")
        kafka_df.write.format("kafka").options(
            **{"kafka.bootstrap.servers": address[0], "topic": address[1]}
        ).save()
        return
    spark = messages_df.sparkSession
    observation = Observation()
    start_offset = _next_offset(spark, topic)
    metadata_cols = alias_columns(
        msg_offset=F.monotonically_increasing_id() + start_offset,
        received_at=F.current_timestamp(),
    )
    output_df = messages_df.select(*metadata_cols, "msg_key", "msg_value").observe(
        observation, (F.max("msg_offset") + 1).alias("next")
    )
    output_df.write.mode("append").parquet(topic)
    files.write_text(
        spark,
        f"{_offset_marker_path(spark, topic)}/{observation.get['next'] or start_offset}",
        "",
    )
