"""Read the service's Parquet tables, always with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tellerwatch import schemas
from tellerwatch.storage import files

TABLES = {
    "txn_feed": schemas.FEED,
    "topic_messages": schemas.MESSAGE,
    "txn_outbox": schemas.WIRE_RECORD,
    "training_lines": schemas.CSV_LINE,
    "txn_archive": schemas.ARCHIVED_TRANSACTION,
    "alert_log": schemas.ALERT,
    "metrics_log": schemas.METRICS,
    "saved_models": schemas.SAVED_MODEL,
}

_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of `TABLES`."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files in place, oldest first, with at most `max_batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so match the single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{files.escape_glob(parent_dir)}{separator}{{{files.escape_glob(file_name)}}}"
    return reader.parquet(path)


def batch_budget(spark: SparkSession) -> int:
    """Return a micro-batch input size in bytes that keeps every core busy and fits in the cluster's cache."""
    return _BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream one of `TABLES` in place, with the micro-batch size limited by `batch_budget`."""
    return stream_files(
        spark, table_path(data_dir, table_name), TABLES[table_name], batch_budget(spark)
    )
