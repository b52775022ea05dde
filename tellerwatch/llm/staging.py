"""Staging tables on shared storage. They truncate lineage, so losing an executor recomputes at most one step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tellerwatch.storage.workspace import scratch_folder

_STAGING_CONF = {
    # Shuffle files are no longer needed once the table has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def staging_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder for one job's staging tables and remove it on exit.

    Inside the `with` block, shuffle files are cleaned up after each step, so peak disk usage is that of the
    largest step rather than the sum of all steps.
    """
    original_conf = {key: spark.conf.get(key) for key in _STAGING_CONF}
    try:
        for key, value in _STAGING_CONF.items():
            spark.conf.set(key, value)
        with scratch_folder(spark, purpose) as folder:
            yield folder
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
