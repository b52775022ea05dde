"""Encode, decode and validate framed Avro messages and wire records with string timestamps."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch.frames import drop_null_rows
from tellerwatch.functions import avro, with_pushdown_barrier, alias_columns
from tellerwatch.functions.money import is_finite
from tellerwatch.functions.ratios import sum_or_zero
from tellerwatch.functions.rules import failed_flag
from tellerwatch.functions.times import parse_time
from tellerwatch.schemas import STRING, TRANSACTION_FIELDS, WIRE_RECORD

# A message value starts with a magic byte and a big-endian four-byte schema id.
MAGIC_BYTE = 0
SCHEMA_ID = 1
HEADER_BYTES = 5

# Session config keys for the codec that decodes message bodies (one of `CODECS`) and the Avro writer schema.
CODEC_SETTING = "spark.tellerwatch.avroCodec"
SCHEMA_SETTING = "spark.tellerwatch.avroSchema"
CODECS = {"arrow": avro.decode, "jvm": avro.decode_in_jvm}


def _read_header_uint(position: int, width: int) -> Column:
    """Read an unsigned big-endian integer at a 1-based header position, or null if the header is incomplete."""
    digits = F.conv(F.hex(F.substring("msg_value", position, width)), 16, 10)
    return F.when(F.length("msg_value") >= HEADER_BYTES, digits.cast("long"))


def header_fields() -> list[Column]:
    """Return the `magic_byte` and `schema_id` columns parsed from the message header."""
    return alias_columns(
        magic_byte=_read_header_uint(1, 1).cast("int"),
        schema_id=_read_header_uint(2, 4),
    )


def decode_body(spark: SparkSession, value: Column, schema: StructType) -> Column:
    """Decode the Avro record after the header with the session's codec, leaving string fields as binary."""
    return CODECS[spark.conf.get(CODEC_SETTING, "arrow")](
        F.substr(value, F.lit(HEADER_BYTES + 1)), schema
    )


def is_valid_body(body: Column, schema: StructType) -> Column:
    """Check that `decode_body` decoded all fields and that every non-null string is valid UTF-8."""
    string_cols = (
        body[field.name].cast(STRING) for field in schema if field.dataType == STRING
    )
    return reduce(
        operator.and_,
        (~F.is_valid_utf8(col).eqNullSafe(False) for col in string_cols),
        body.isNotNull(),
    )


def _decode_transaction_body(spark: SparkSession) -> Column:
    avsc = spark.conf.get(SCHEMA_SETTING, None)
    schema = avro.parse_schema(avsc) if avsc else WIRE_RECORD
    if missing := [field.name for field in WIRE_RECORD if field not in schema.fields]:
        raise ValueError(f"the Avro schema lacks {missing}, or gives them other types")
    return decode_body(spark, F.col("msg_value"), schema)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add `is_decodable` and the seven typed fields, which are null for undecodable messages.

    A message is decodable if its body contains all seven fields and its strings are valid UTF-8.
    Header values and trailing bytes are ignored. Unparseable timestamps become null.
    """
    decoded = messages.withColumn(
        "body", _decode_transaction_body(messages.sparkSession)
    )
    values = {
        field.name: F.col("body")[field.name].cast(field.dataType)
        for field in WIRE_RECORD
    }
    validated = decoded.withColumn(
        "is_decodable", is_valid_body(F.col("body"), WIRE_RECORD)
    )
    fields = {
        name: F.when(F.col("is_decodable"), value) for name, value in values.items()
    }
    fields["transaction_timestamp"] = parse_time(fields["transaction_timestamp"])
    return validated.select(
        *messages.columns,
        with_pushdown_barrier(is_decodable=F.col("is_decodable"), **fields),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return decodable messages as typed transactions with the failure flag, dropping the raw key and value."""
    decoded = (
        parse_messages(messages)
        .filter("is_decodable")
        .drop("is_decodable", "msg_key", "msg_value")
    )
    return decoded.withColumn("is_failed_transaction", failed_flag())


def message_error_reason() -> Column:
    """Return the first validation error for a parsed message, or null if it is valid."""
    return (
        F.when(F.isnull("msg_value"), "tombstone")
        .when(F.length("msg_value") <= HEADER_BYTES, "no_body")
        .when(~F.col("is_decodable"), "undecodable")
        .when(F.col("transaction_id") == "", "empty_id")
        .when(F.isnull("transaction_timestamp"), "unreadable_time")
        .when(~is_finite("transaction_amount"), "non_finite_amount")
    )


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their original bytes and the error `reason`."""
    validated = parse_messages(messages).withColumn("reason", message_error_reason())
    return drop_null_rows(validated, "reason").select(
        "msg_offset", "received_at", "reason", "msg_key", "msg_value"
    )


def audit_headers(messages: DataFrame) -> DataFrame:
    """Count messages, decodable bodies and null or mismatched keys by magic byte and schema id."""
    by_header = parse_messages(messages).groupBy(*header_fields())
    return by_header.agg(
        F.count("*").alias("messages"),
        F.count_if(F.isnull("msg_value")).alias("tombstones"),
        F.count_if("is_decodable").alias("decodable"),
        F.count_if(F.isnull("msg_key")).alias("null_keys"),
        F.count_if(F.col("msg_key") != F.col("transaction_id").cast("binary")).alias(
            "wrong_keys"
        ),
        sum_or_zero(F.length("msg_value")).alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def incomplete_records(records: DataFrame) -> DataFrame:
    """Return wire records with null required fields, listing those fields in `missing_fields`."""
    missing = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in TRANSACTION_FIELDS)
    )
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in TRANSACTION_FIELDS)
    return records.filter(is_incomplete).withColumn("missing_fields", missing)


def encode_messages(records: DataFrame, schema_id: int = SCHEMA_ID) -> DataFrame:
    """Encode wire records that have all seven fields as framed Avro messages keyed by transaction id."""
    header = bytes([MAGIC_BYTE]) + schema_id.to_bytes(HEADER_BYTES - 1, "big")
    return drop_null_rows(records, *TRANSACTION_FIELDS).select(
        F.col("transaction_id").cast("binary").alias("msg_key"),
        F.concat(F.lit(header), avro.encode(WIRE_RECORD)).alias("msg_value"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse wire record timestamps and add the failure flag, preserving unparseable strings for repair."""
    parsed = records.withColumn("_instant", parse_time("transaction_timestamp"))
    return parsed.withColumns(
        {
            "is_failed_transaction": failed_flag(),
            "unreadable_time": F.when(
                F.isnull("_instant"), F.col("transaction_timestamp")
            ),
            "transaction_timestamp": F.col("_instant"),
        }
    ).drop("_instant")
