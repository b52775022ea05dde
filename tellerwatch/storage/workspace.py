"""Working folders on the storage that all executors share, named by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.session import is_local
from tellerwatch.storage import files


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tellerwatch-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path on shared storage."""
    return f"{shared_root(spark)}/tellerwatch/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory path and delete it when the `with` block exits."""
    temp_dir = new_folder(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write `rows` to a new directory on shared storage and read them back.

    This truncates the lineage, so later actions neither recompute the data nor depend on any single executor.
    """
    spark = rows.sparkSession
    output_dir = output_dir or new_folder(spark, "rows")
    rows.write.parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` in a temporary directory for the duration of a `with` block."""
    with scratch_folder(rows.sparkSession, "rows") as temp_dir:
        yield materialize(rows, temp_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions in a `with` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
