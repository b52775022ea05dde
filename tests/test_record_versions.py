"""Test decoding a topic with multiple schema versions. All messages, including corrupt ones, are synthetic."""

import io
import math
import struct

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tellerwatch.plans.ingest.queries import decode_with_schema_files
from tellerwatch.schemas import MESSAGE
from tellerwatch.sources.schema_files import SchemaFileError, decode_topic
from tellerwatch.sources.warehouse import read_table
from tests.support import (
    assert_same_rows,
    at,
    encode_avro_body,
    avsc,
    rows_of,
    encode_varint,
    write_tables,
)

RECORD = (" T1 ", "no time", math.nan, "", "b", "Zahlung ü", "failed")
BASE_FIELD_TYPES = [
    "string",
    "string",
    "double",
    "string",
    "string",
    "string",
    "string",
]
VALUE_STRATEGIES = {
    "boolean": st.booleans(),
    "int": st.integers(-(2**31), 2**31 - 1),
    "long": st.integers(-(2**63), 2**63 - 1),
    "float": st.floats(width=32, allow_nan=False),
    "double": st.floats(allow_nan=False),
    "bytes": st.binary(),
    "string": st.binary(),
}
primitive_types = st.sampled_from(list(VALUE_STRATEGIES))
field_types = primitive_types | primitive_types.flatmap(
    lambda avro_type: st.permutations(["null", avro_type])
)


def header(schema_id):
    return b"\0" + schema_id.to_bytes(4)


def write(avro_type, value):
    if isinstance(avro_type, list):
        branch = (
            avro_type.index("null") if value is None else 1 - avro_type.index("null")
        )
        return write("long", branch) + (
            b"" if value is None else write(avro_type[branch], value)
        )
    if avro_type in ("int", "long"):
        return encode_varint(2 * value if value >= 0 else -2 * value - 1)
    if avro_type in ("bytes", "string"):
        return encode_avro_body(value)
    return struct.pack(
        {"boolean": "?", "float": "<f", "double": "<d"}[avro_type], value
    )


def read(avro_type, stream):
    """Decode one Avro string or double from the byte stream, raising if it is malformed."""
    if avro_type == "double":
        return struct.unpack("<d", stream.read(8))[0]
    varint_bytes = [stream.read(1)[0]]
    while varint_bytes[-1] > 127:
        varint_bytes.append(stream.read(1)[0])
    size, is_negative = divmod(
        sum((byte & 127) << 7 * i for i, byte in enumerate(varint_bytes)), 2
    )
    if (
        is_negative
        or len(varint_bytes) > 10
        or stream.tell() + size > len(stream.getvalue())
    ):
        raise ValueError
    return stream.read(size).decode()


def reference_decode(value):
    schema_id = (
        int.from_bytes(value[1:5]) if value is not None and len(value) >= 5 else None
    )
    schemas = {1: BASE_FIELD_TYPES, 258: [*BASE_FIELD_TYPES, "string"]}
    if value is None:
        return schema_id, "tombstone"
    if schema_id is None or value[0]:
        return schema_id, "bad_header"
    if schema_id not in schemas:
        return schema_id, "unknown_schema"
    stream = io.BytesIO(value[5:])
    try:
        return (
            schema_id,
            "decoded",
            *[read(avro_type, stream) for avro_type in schemas[schema_id]],
        )
    except (ValueError, IndexError, struct.error):
        return schema_id, "undecodable"


def pad_row(*row):
    return row + (None,) * (11 - len(row))


def test_reports_every_decode_outcome(spark, tmp_path):
    body = encode_avro_body(*RECORD)
    cases = [
        (None, None, "tombstone"),
        (b"", None, "bad_header"),
        (header(1)[:4], None, "bad_header"),
        (b"\1" + header(1)[1:] + body, 1, "bad_header"),
        (header(2**32 - 1) + body, 2**32 - 1, "unknown_schema"),
        (header(1), 1, "undecodable"),
        (header(258) + body, 258, "undecodable"),
        (header(258) + body + encode_avro_body(b"\xff"), 258, "undecodable"),
        (header(1) + body + encode_avro_body(b"\xff"), 1, "decoded", *RECORD),
        (
            header(258) + body + encode_avro_body("web", "more"),
            258,
            "decoded",
            *RECORD,
            "web",
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        topic_messages=[(n, at(0), None, case[0]) for n, case in enumerate(cases)],
    )
    assert_same_rows(
        decode_with_schema_files(spark, data_dir),
        [pad_row(n, *case[1:]) for n, case in enumerate(cases)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_decoded_topic_matches_reference_decoder(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    messages = rows_of(
        read_table(spark, data_dir, "topic_messages").select("msg_offset", "msg_value")
    )
    expected = [pad_row(offset, *reference_decode(value)) for offset, value in messages]
    assert_same_rows(decode_with_schema_files(spark, data_dir), expected)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "[]",
        '{"fields": 1}',
        avsc(),
        avsc(a="text"),
        avsc(a=["int", "long"]),
        avsc(a="int", A="int"),
    ],
)
def test_invalid_schema_file_fails_before_topic_is_accessed(spark, tmp_path, text):
    (tmp_path / "bad.avsc").write_text(text)
    with pytest.raises(SchemaFileError, match="bad.avsc"):
        decode_topic(spark, str(tmp_path / "no topic"), {1: tmp_path / "bad.avsc"})
