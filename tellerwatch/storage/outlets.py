"""Sinks for writing to external systems."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch.frames import first_per_key, create_local_df
from tellerwatch.schemas import ALERT, ARCHIVED_TRANSACTION, DATE, METRICS, record
from tellerwatch.storage import files

# Table schemas for an external store. The first column of each is its primary key.
STORE_TABLES: dict[str, StructType] = {
    "transactions": ARCHIVED_TRANSACTION,
    "fraud_alerts": ALERT,
    "metrics": METRICS,
}


class DeliveryError(RuntimeError):
    """Raised when writing a batch to an external store fails."""


@dataclass(frozen=True)
class Sink:
    """A sink defined by a Spark format and options. In a keyed store such as Cassandra, appends are upserts."""

    format: str
    options: Mapping[str, str]

    def __call__(self, rows: DataFrame) -> None:
        """Append `rows` to the sink."""
        rows.write.format(self.format).options(**self.options).save(mode="append")


@dataclass(frozen=True)
class OutsideStore:
    """An external store for `STORE_TABLES`, backed by any Spark data source.

    Values in `options` may contain the placeholders `{table}` (table name) and `{batch}` (batch date), as in
    `dbtable=fraud.{table}`. `names` overrides the name of any table that is named differently in the store.
    """

    format: str
    options: Mapping[str, str]
    names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not any("{table}" in value for value in self.options.values()):
            raise ValueError(
                "one option must contain {table}, or all tables would go to the same place"
            )
        if unknown_tables := sorted(self.names.keys() - STORE_TABLES.keys()):
            raise ValueError(
                f"the tables are {', '.join(STORE_TABLES)}, got a name for {unknown_tables}"
            )

    @classmethod
    def in_folder(cls, root: str) -> Self:
        """Create an append-only Parquet store, partitioned by table and batch date; see `read_deliveries`."""
        return cls("parquet", {"path": root + "/{table}/batch_date={batch}"})

    def send(self, table_name: str, batch_date: date, rows: DataFrame) -> None:
        """Append one batch's rows to a table."""
        target_name = self.names.get(table_name, table_name)
        options = {
            key: value.replace("{table}", target_name).replace(
                "{batch}", str(batch_date)
            )
            for key, value in self.options.items()
        }
        try:
            Sink(self.format, options)(rows.select(*STORE_TABLES[table_name].names))
        except Exception as error:
            raise DeliveryError(
                f"could not send the batch of {batch_date} to {target_name}; a restart sends it again"
            ) from error


def read_deliveries(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Read an `OutsideStore.in_folder` table, deduplicated to the latest row per `batch_date` and key."""
    schema = record(STORE_TABLES[table_name], batch_date=DATE)
    path = f"{root}/{table_name}"
    if not files.exists(spark, path):
        return create_local_df(spark, [], schema)
    raw_df = (
        spark.read.schema(schema)
        .parquet(path)
        .select("*", "_metadata.file_modification_time")
    )
    latest_df = first_per_key(
        raw_df, [schema.names[0], "batch_date"], [F.desc("file_modification_time")]
    )
    return latest_df.select(*schema.names)
