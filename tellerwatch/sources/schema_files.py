"""Decode a topic using Avro schema files, one per schema id in the message headers."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tellerwatch.functions.avro import parse_schema
from tellerwatch.operators.record_versions import decode_by_schema_id
from tellerwatch.sources.topic import read_topic

_BUNDLED_SCHEMA_DIR = Path(__file__).parent / "avsc"

# The transaction schema versions that producers currently write.
KNOWN_VERSIONS = {
    1: _BUNDLED_SCHEMA_DIR / "transaction.avsc",
    258: _BUNDLED_SCHEMA_DIR / "transaction_with_channel.avsc",
}


class SchemaFileError(ValueError):
    """Raised when a schema file is missing or does not define a supported Avro record."""


def load_schemas(schema_paths: Mapping[int, str | Path]) -> dict[int, StructType]:
    """Load the schema for each id from local files on the machine that submits the job."""
    schemas = {}
    for schema_id, path in schema_paths.items():
        if not 0 <= schema_id < 2**32:
            raise SchemaFileError(
                f"a schema id must fit four unsigned bytes, got {schema_id}"
            )
        try:
            schemas[schema_id] = parse_schema(Path(path).read_text("utf-8"))
        except (OSError, ValueError) as error:
            raise SchemaFileError(
                f"cannot use {path} for schema id {schema_id}: {error}"
            ) from error
    return schemas


def decode_topic(
    spark: SparkSession, topic: str, schema_paths: Mapping[int, str | Path]
) -> DataFrame:
    """Decode one row per message; see `decode_by_schema_id`. Schema files are validated before the topic is read."""
    schemas = load_schemas(schema_paths)
    return decode_by_schema_id(read_topic(spark, topic), schemas)
