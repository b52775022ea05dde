"""Stage a stream by UTC day, for jobs that process daily batches regardless of micro-batch boundaries."""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch.functions.times import DAY
from tellerwatch.storage import files
from tellerwatch.storage.tables import Table
from tellerwatch.streaming.runner import Run


def end_of_day() -> Column:
    """Return the UTC midnight at the end of a staged row's `day`."""
    return F.timestamp_micros((F.unix_date("day") + 1) * DAY)


class StagedDay(NamedTuple):
    """A daily partition, its size in bytes, and the micro-batches appended since it was last processed."""

    day: date
    size: int
    new_parts: list[str]


@dataclass(frozen=True)
class StagingArea:
    """A staging table under the checkpoint of `run`, partitioned by the `day` date column of `schema`.

    Staging a micro-batch never reads earlier ones. Days are processed after the whole backlog is staged, so a run
    handles each day once, however its rows were ordered or batched. A day that gets more rows later is reprocessed.
    """

    spark: SparkSession
    run: Run
    schema: StructType

    @property
    def _table(self) -> Table:
        return Table(
            self.spark,
            self.run.state_path("landed"),
            self.schema,
            partition_by=["day"],
            merges=False,
        )

    def land(self, batch_df: DataFrame, label: str) -> None:
        """Append a micro-batch to the staging table."""
        self._table.append(batch_df, label)

    def days(self) -> list[StagedDay]:
        """Return all days with staged rows, in date order."""
        processed_parts = {
            path.rpartition("/")[2]
            for path in files.glob(self.spark, self.run.state_path("processed"), "*")
        }
        bytes_by_day, parts_by_day = Counter(), {}
        for commit in self._table.commits():
            for partition_dir in files.glob(self.spark, commit.folder, "day=*"):
                day = date.fromisoformat(partition_dir.rpartition("=")[2])
                bytes_by_day[day] += files.size(self.spark, partition_dir)
                parts_by_day.setdefault(day, set()).add(f"{day}_{commit.label}")
        return [
            StagedDay(
                day, bytes_by_day[day], sorted(parts_by_day[day] - processed_parts)
            )
            for day in sorted(bytes_by_day)
        ]

    def due_loads(self, max_bytes: int) -> Iterator[list[StagedDay]]:
        """Yield days with new rows in date order, in batches of up to `max_bytes`. A larger day is yielded alone."""
        batch = []
        for staged_day in (
            staged_day for staged_day in self.days() if staged_day.new_parts
        ):
            if (
                batch
                and sum(batched_day.size for batched_day in batch) + staged_day.size
                > max_bytes
            ):
                yield batch
                batch = []
            batch.append(staged_day)
        if batch:
            yield batch

    def read(self, days: Iterable[StagedDay]) -> DataFrame:
        """Read all staged rows for `days`."""
        return self._table.read().filter(
            F.col("day").isin([staged_day.day for staged_day in days])
        )

    def mark_processed(self, days: Iterable[StagedDay]) -> None:
        """Write marker files recording that the results for `days` are stored."""
        for part in (part for staged_day in days for part in staged_day.new_parts):
            files.write_text(
                self.spark, f"{self.run.state_path('processed')}/{part}", ""
            )
