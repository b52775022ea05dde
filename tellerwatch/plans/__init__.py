"""Named queries over a directory of service tables, each with the signature `(spark, data_dir)`.

A query connects tables to operators and jobs. Any output is written to a new directory under
`spark.checkpoint.dir`; call the job directly or use the CLI to choose the output paths.
Queries that can be expressed in SQL have a `.sql` file of the same name in their package.
"""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.ml.registry import load_model, load_models
from tellerwatch.model import ClusterModel
from tellerwatch.sources.training_csv import parse_csv_lines
from tellerwatch.sources.warehouse import read_table, table_path


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of typed transactions as ingested."""
    return read_table(spark, data_dir, "txn_feed")


def training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training CSV lines into typed records."""
    return parse_csv_lines(read_table(spark, data_dir, "training_lines"))


def load_latest_model(spark: SparkSession, data_dir: str) -> ClusterModel:
    """Load the saved model with the highest version, raising an error if none exists."""
    return load_model(spark, table_path(data_dir, "saved_models"))


def all_models(spark: SparkSession, data_dir: str) -> list[ClusterModel]:
    """Load all saved models, newest first."""
    return load_models(spark, table_path(data_dir, "saved_models"))
