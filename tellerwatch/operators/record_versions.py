"""Decode topics with multiple schema versions, using the schema id in each message's header."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tellerwatch.functions import with_pushdown_barrier, alias_columns
from tellerwatch.operators import wire

_METADATA_COLUMNS = ("msg_offset", "schema_id", "outcome")


def _merge_schema_fields(schemas: Iterable[StructType]) -> dict[str, DataType]:
    """Merge the fields of all schema versions, in order of first appearance."""
    field_types: dict[str, DataType] = {}
    for field in (field for schema in schemas for field in schema):
        if field_types.setdefault(field.name, field.dataType) != field.dataType:
            raise ValueError(f"the schemas give {field.name} different types")
    names = [name.lower() for name in (*_METADATA_COLUMNS, *field_types)]
    if duplicate_names := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"more than one column would be called {duplicate_names}")
    return field_types


def decode_by_schema_id(
    messages: DataFrame, schemas: Mapping[int, StructType]
) -> DataFrame:
    """Decode each message into `msg_offset`, `schema_id`, `outcome` and the unmodified fields of all `schemas`.

    The outcome is the first match among 'tombstone', 'bad_header', 'unknown_schema', 'undecodable' and
    'decoded'. A field is null unless the message was decoded and its schema version has that field. Trailing
    bytes are ignored. The topic is scanned once, and each body is decoded only with its own schema.
    """
    if not schemas:
        raise ValueError("at least one schema is needed")
    spark = messages.sparkSession
    schemas = dict(sorted(schemas.items()))
    field_types = _merge_schema_fields(schemas.values())
    schema_id = F.col("schema_id")
    has_header = F.col("magic_byte").eqNullSafe(wire.MAGIC_BYTE)
    decoded = {}
    validated = {}
    field_sources = {name: [] for name in field_types}
    for version_id, schema in schemas.items():
        body = f"body_{version_id}"
        decoded[body] = wire.decode_body(
            spark,
            F.when(has_header & (schema_id == version_id), F.col("msg_value")),
            schema,
        )
        validated[body] = F.when(wire.is_valid_body(F.col(body), schema), F.col(body))
        for name in schema.names:
            field_sources[name].append(F.col(body)[name])
    outcome = (
        F.when(F.isnull("msg_value"), "tombstone")
        .when(~has_header, "bad_header")
        .when(~schema_id.isin(*schemas), "unknown_schema")
        .otherwise(
            F.coalesce(
                *(F.when(F.isnotnull(body), "decoded") for body in validated),
                F.lit("undecodable"),
            )
        )
    )
    fields = {
        name: F.coalesce(*field_sources[name]).cast(data_type)
        for name, data_type in field_types.items()
    }
    with_headers = messages.select("msg_offset", "msg_value", *wire.header_fields())
    with_bodies = with_headers.withColumns(decoded).select(
        *with_headers.columns, with_pushdown_barrier(**validated)
    )
    return with_bodies.select(
        "msg_offset", "schema_id", outcome.alias("outcome"), *alias_columns(**fields)
    )
