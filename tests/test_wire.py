"""Tests for the Avro codec and topic I/O. All messages, including corrupted ones, are synthetic."""

import math
import struct

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from tellerwatch.frames import create_local_df, drop_null_rows
from tellerwatch.jobs.intake import publish
from tellerwatch.operators import wire
from tellerwatch.plans.ingest.queries import publish_transactions
from tellerwatch.schemas import (
    BINARY,
    INT,
    LONG,
    MESSAGE,
    TIMESTAMP,
    TRANSACTION_FIELDS,
    WIRE_RECORD,
    record,
)
from tellerwatch.sources import topic
from tellerwatch.sources.warehouse import read_table
from tests.support import HEADER, assert_same_rows, at, encode_avro_body, avsc, rows_of

IS_TEXT = {name: name != "transaction_amount" for name in TRANSACTION_FIELDS}
RECORD = ("t1", "2025-03-08 00:00:01", 12.5, "a", "b", "payment", "failed")

texts = st.text() | st.builds(
    lambda length: "é" * length, st.sampled_from([31, 32, 64, 4_096, 9_000])
)
records = st.tuples(
    texts, texts, st.floats(allow_nan=False), texts, texts, texts, texts
)


@st.composite
def damaged_bodies(draw):
    body = encode_avro_body(*draw(records))
    start = draw(st.integers(0, len(body)))
    return (
        body[:start]
        + draw(st.binary(max_size=12))
        + body[draw(st.integers(start, len(body))) :]
    )


def test_published_messages_match_complete_records_byte_for_byte(spark, awkward_dir):
    complete_rows = [
        row
        for row in rows_of(read_table(spark, awkward_dir, "txn_outbox"))
        if None not in row
    ]
    expected = [
        (row[0].encode(), HEADER + encode_avro_body(*row)) for row in complete_rows
    ]
    assert_same_rows(publish_transactions(spark, awkward_dir), expected)


def test_encode_decode_round_trip(spark, awkward_dir):
    outbox_df = read_table(spark, awkward_dir, "txn_outbox")
    expected_df = wire.parse_records(
        drop_null_rows(outbox_df, *TRANSACTION_FIELDS)
    ).drop("unreadable_time")
    assert_same_rows(wire.decode_messages(wire.encode_messages(outbox_df)), expected_df)


def test_publish_rejects_incomplete_records_and_resumes_offsets(spark, tmp_path):
    topic_path = str(tmp_path / "topic")
    rejects_path = str(tmp_path / "rejects")
    incomplete_row = (None, *RECORD[1:6], None)
    rejected_df = publish(
        create_local_df(spark, [RECORD, incomplete_row, RECORD], WIRE_RECORD),
        topic_path,
        rejects_path,
    )
    assert rows_of(rejected_df) == [
        (*incomplete_row, "transaction_id,transaction_status")
    ]
    publish(
        create_local_df(spark, [("t2", *RECORD[1:])], WIRE_RECORD),
        topic_path,
        rejects_path,
    )
    keys_by_offset = dict(
        rows_of(spark.read.parquet(topic_path).select("msg_offset", "msg_key"))
    )
    assert [keys_by_offset[offset] for offset in sorted(keys_by_offset)] == [
        b"t1",
        b"t1",
        b"t2",
    ]


def test_task_retries_do_not_publish_duplicates(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    outbox_df = create_local_df(
        spark, [(f"t{i}", *RECORD[1:]) for i in range(50)], WIRE_RECORD
    ).coalesce(2)
    publish(
        outbox_df.mapInArrow(fail_first_attempt, WIRE_RECORD),
        str(tmp_path / "topic"),
        str(tmp_path / "rejects"),
    )
    offsets, keys = zip(
        *rows_of(
            spark.read.parquet(str(tmp_path / "topic")).select("msg_offset", "msg_key")
        )
    )
    assert len(keys) == len(set(keys)) == len(set(offsets)) == 50


def test_offsets_resume_from_metadata_or_externally_written_files(spark, tmp_path):
    topic_path = str(tmp_path / "topic")
    message_df = wire.encode_messages(
        create_local_df(spark, [RECORD], WIRE_RECORD)
    ).coalesce(1)
    for _ in range(2):
        topic.append_to_topic(message_df, topic_path)
    create_local_df(spark, [(50, at(0), None, None)], MESSAGE).write.mode(
        "append"
    ).parquet(topic_path)
    topic.append_to_topic(message_df, topic_path)
    assert_same_rows(
        spark.read.parquet(topic_path).select("msg_offset"), [(0,), (1,), (50,), (51,)]
    )


def test_custom_schema_can_reorder_and_add_fields(spark):
    fields = [
        (name, "string" if is_text else "double") for name, is_text in IS_TEXT.items()
    ]
    session = spark.newSession()
    body = encode_avro_body("EUR", *reversed(RECORD))
    messages_df = create_local_df(session, [(1, at(0), None, HEADER + body)], MESSAGE)
    session.conf.set(wire.SCHEMA_SETTING, avsc(unit="string", **dict(fields[::-1])))
    assert rows_of(wire.decode_messages(messages_df).select(*TRANSACTION_FIELDS)) == [
        ("t1", at(1), *RECORD[2:])
    ]
    session.conf.set(wire.SCHEMA_SETTING, avsc(**dict(fields[1:])))
    with pytest.raises(ValueError, match="lacks"):
        wire.decode_messages(messages_df)


def test_jvm_codec_matches_default_codec(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(wire.CODEC_SETTING, "jvm")
    try:
        jvm_rows = rows_of(
            wire.decode_messages(read_table(session, awkward_dir, "topic_messages"))
        )
    except AnalysisException as error:
        if not error.getCondition().startswith("AVRO_NOT_LOADED"):
            raise
        pytest.skip("spark-avro is not installed")
    assert_same_rows(
        jvm_rows, wire.decode_messages(read_table(spark, awkward_dir, "topic_messages"))
    )


def test_parse_kafka_address_distinguishes_kafka_uris_from_paths():
    assert topic.parse_kafka_address("kafka://one:9092,two:9092/payments") == (
        "one:9092,two:9092",
        "payments",
    )
    assert topic.parse_kafka_address("hdfs://cluster/topics/payments") is None
    with pytest.raises(ValueError, match="kafka://brokers/topic"):
        topic.parse_kafka_address("kafka://one:9092")


def test_kafka_records_convert_to_message_schema(spark):
    schema = record(
        key=BINARY, value=BINARY, partition=INT, offset=LONG, timestamp=TIMESTAMP
    )
    messages_df = topic.from_kafka_records(
        create_local_df(spark, [(b"k", b"v", 3, 17, at(5))], schema)
    )
    assert messages_df.schema == MESSAGE
    assert rows_of(messages_df) == [(17, at(5), b"k", b"v")]
