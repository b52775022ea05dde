"""Test helpers for building small inputs, running reference SQL, and comparing results."""

import io
import json
import math
import struct
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tellerwatch.frames import create_local_df
from tellerwatch.model import ClusterModel
from tellerwatch.schemas import FEED
from tellerwatch.sources.warehouse import TABLES, stream_files, table_path

START = datetime(2025, 3, 8, tzinfo=UTC)
HEADER = b"\x00\x00\x00\x00\x01"
DAY = 86_400
SMALL_COUNT = 6

# An unscaled model that flags a window as fraud once its total amount is just over 3,025.
MODEL = ClusterModel(
    scales=(1.0, 1.0, 1.0), centres=((1.0, 50.0, 0.0), (3.0, 6_000.0, 1.0))
)


def at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def payment(
    seq,
    seconds,
    amount=100.0,
    sender="a",
    *,
    txn="",
    receiver="b",
    status="completed",
    received=None,
):
    """Build a feed row. The transaction ID defaults to `t<seq>` unless `txn` overrides it."""
    received_at = at(received if received is not None else seconds or 0)
    return (
        seq,
        received_at,
        f"t{seq}" if txn == "" else txn,
        at(seconds),
        amount,
        sender,
        receiver,
        "transfer",
        status,
    )


def create_feed_df(spark, rows):
    return create_local_df(spark, rows, FEED)


def encode_varint(value):
    encoded = bytearray()
    while value > 127:
        encoded.append(value & 127 | 128)
        value >>= 7
    return bytes(encoded + bytes([value]))


def encode_avro_body(*fields):
    def encode_field(field):
        if isinstance(field, float):
            return struct.pack("<d", field)
        data = field.encode() if isinstance(field, str) else field
        return encode_varint(2 * len(data)) + data

    return b"".join(map(encode_field, fields))


def avsc(**field_types):
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    return json.dumps({"type": "record", "name": "Sample", "fields": fields})


def as_message(row):
    """Serialise a feed row as a topic message. All fields must be non-null."""
    seq, received_at, txn, event_time, *rest = row
    return (
        seq,
        received_at,
        txn.encode(),
        HEADER + encode_avro_body(txn, f"{event_time:%Y-%m-%d %H:%M:%S.%f}", *rest),
    )


def write_rows(path, rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir, **tables):
    """Write all of the service's tables to `data_dir`. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_rows(table_path(data_dir, name), tables.get(name, []), schema)
    return str(data_dir)


class FileStreamSource:
    """A streaming source directory to which tests append rows one Parquet file at a time."""

    def __init__(self, spark, source_dir, schema):
        self.spark = spark
        self.folder = source_dir
        self.schema = schema
        self.files = 0
        source_dir.mkdir()

    def deliver(self, rows):
        # Write, then rename atomically, so that a running query never reads a partial file.
        write_rows(self.folder / "_unfinished", rows, self.schema)
        (self.folder / "_unfinished").rename(self.folder / f"{self.files}.parquet")
        self.files += 1

    def stream(self):
        return stream_files(self.spark, str(self.folder), self.schema)


def delete_last_commit(run):
    """Delete the latest checkpoint commit to simulate a crash after a batch's writes and force its replay."""
    commits_dir = Path(run.state_path("progress")) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def rows_of(result):
    """Return the rows of a DataFrame or Arrow table as tuples, with timestamps as timezone-aware datetimes."""
    if isinstance(result, list):
        return [tuple(row) for row in result]
    table = result if isinstance(result, pa.Table) else result.toArrow()
    utc_type = pa.timestamp("us", "UTC")
    columns = (
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def collect_records(df):
    """Collect the rows of a DataFrame as dictionaries."""
    columns = df.columns
    return [dict(zip(columns, row, strict=True)) for row in rows_of(df)]


def values(record, columns):
    return tuple(record[column] for column in columns)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _sort_key(row):
    non_floats = (value for value in row if not isinstance(value, float))
    exact_keys = [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in non_floats
    ]
    return exact_keys, [f"{value:.6e}" for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = sorted(rows_of(actual), key=_sort_key), sorted(
        rows_of(expected), key=_sort_key
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected, strict=False)
        if not _is_close(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first:\n{mismatches[0][0]}\n{mismatches[0][1]}"
    assert len(actual) == len(expected)
