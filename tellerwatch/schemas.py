"""Explicit schemas for all inputs, and column groups shared across modules."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
CENTS = DecimalType(18, 2)
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns`."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _transaction_schema(timestamp_type: DataType, amount_type: DataType) -> StructType:
    return record(
        transaction_id=STRING,
        transaction_timestamp=timestamp_type,
        transaction_amount=amount_type,
        sender_account=STRING,
        receiver_account=STRING,
        transaction_type=STRING,
        transaction_status=STRING,
    )


TRANSACTION = _transaction_schema(TIMESTAMP, DOUBLE)
WIRE_RECORD = _transaction_schema(STRING, DOUBLE)
ARCHIVED_TRANSACTION = _transaction_schema(TIMESTAMP, CENTS)

TRANSACTION_FIELDS = tuple(TRANSACTION.names)
DETAIL_FIELDS = TRANSACTION_FIELDS[1:]
WINDOWED_FIELDS = (
    "transaction_timestamp",
    "transaction_amount",
    "sender_account",
    "transaction_status",
)
SCORED_FIELDS = ("transaction_id", *WINDOWED_FIELDS)

# Model features per sender window, and the short names used in the scale and centroid columns.
FEATURES = (
    "window_transactions_count",
    "window_total_amount",
    "window_failed_transactions",
)
AXES = ("count", "amount", "failed")
CENTRE = record(**{f"centre_{axis}": DOUBLE for axis in AXES})
SCALES = record(**{f"scale_{axis}": DOUBLE for axis in AXES})

METRIC_TOTALS = (
    "total_transactions_count",
    "fraud_transactions_count",
    "total_detection_time",
    "total_normal_amount",
    "total_fraud_amount",
    "normal_failed_count",
    "fraud_failed_count",
)

FEED = record(record(feed_seq=LONG, received_at=TIMESTAMP), TRANSACTION)
MESSAGE = record(
    msg_offset=LONG, received_at=TIMESTAMP, msg_key=BINARY, msg_value=BINARY
)
CSV_LINE = record(line_id=LONG, file_name=STRING, csv_line=STRING)
ALERT = record(transaction_id=STRING, alert_timestamp=TIMESTAMP)
METRICS = record(updated_at=TIMESTAMP, **dict.fromkeys(METRIC_TOTALS, LONG))
BATCH_METRICS = record(METRICS, messages=LONG, scored_ids=LONG, fraud_ids=LONG)
SAVED_MODEL = record(
    model_version=LONG,
    deployed_at=TIMESTAMP,
    **{f"{prefix}_{axis}": DOUBLE for prefix in ("scale", "c0", "c1") for axis in AXES},
)
