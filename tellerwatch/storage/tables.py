"""Parquet sinks with atomic, idempotent writes.

Every write is a commit: a new subdirectory that becomes visible once Spark writes its `_SUCCESS` marker.
Each commit has a label (for a stream, its query and micro-batch) and supersedes any earlier commit with
that label, so a replayed micro-batch replaces its first attempt. Nothing is overwritten or deleted, so
concurrent readers are unaffected and an interrupted write has no effect. A table supports one writer at a time.

Commits are grouped into `era` partitions of `ERA_LENGTH` commits. The writer compacts each completed era,
then each pair of compacted runs of equal length. After n writes, a read opens O(log n) commits and each
row has been rewritten O(log n) times.
"""

import logging
import math
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch.frames import first_per_key, create_local_df
from tellerwatch.schemas import LONG, record
from tellerwatch.storage import files

# Reserved label for a commit that supersedes a range of earlier commits.
SNAPSHOT = "snapshot"
ERA_LENGTH = 32

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<folder>era=\d+/commit=(?P<number>\d+)_(?P<first>\d+)_(?P<label>[^/]+)_[0-9a-f]+)/_SUCCESS$"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A completed write that covers commit numbers `first` through `number`."""

    number: int
    first: int
    label: str
    folder: str


@dataclass(frozen=True)
class Table:
    """A table that supports labelled appends and full overwrites.

    `merges` enables automatic compaction, which is unnecessary when appends are few and large.
    Each callback in `listeners` receives the rows of every append after it commits, and again if it is replayed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    _: KW_ONLY
    partition_by: Sequence[str] = ()
    merges: bool = True
    listeners: Sequence[Callable[[DataFrame], object]] = ()

    def append(self, rows: DataFrame, label: str) -> Commit:
        """Append `rows`, superseding any earlier attempt with the same label."""
        if label == SNAPSHOT or not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label must be usable in a folder name and must not be {SNAPSHOT!r}, got {label!r}"
            )
        prior_writes = self.writes()
        commit = self._write(rows, label, prior_writes + 1, first=prior_writes + 1)
        for listener in self.listeners:
            listener(self.read_commits(commit))
        completed_eras, writes_in_era = divmod(prior_writes, ERA_LENGTH)
        if self.merges and completed_eras and not writes_in_era:
            self._merge(
                after=prior_writes - ERA_LENGTH * (completed_eras & -completed_eras)
            )
        return commit

    def replace(self, rows: DataFrame) -> Commit:
        """Replace the table's contents with `rows`, which may be derived from the table itself."""
        return self._write(rows, SNAPSHOT, self.writes() + 1, first=1)

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self.read_commits(*self.commits())

    def read_commits(self, *commits: Commit) -> DataFrame:
        """Read only the rows in the given commits."""
        return self._stored(commits)

    def compact(self) -> list[str]:
        """Compact existing commits and return the superseded directories, which may be expired.

        Safe to run alongside an active stream: the latest commit, which may still be replayed, is not compacted.
        """
        self._merge(after=0)
        return sorted(
            commit.folder for commit in set(self._finished("*")) - set(self.commits())
        )

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first. File listing is skipped for eras covered by a later commit."""
        eras = (
            int(era_dir.rpartition("=")[2])
            for era_dir in files.glob(self.spark, self.path, "era=*")
        )
        commits_by_label, covered_from = {}, math.inf
        for era in sorted(eras, reverse=True):
            if era * ERA_LENGTH + 1 < covered_from:
                for commit in sorted(
                    self._finished(f"{era:06d}"),
                    key=lambda commit: (-commit.number, commit.first),
                ):
                    if commit.number < covered_from:
                        covered_from = commit.first
                        commits_by_label.setdefault(
                            commit.number if commit.label == SNAPSHOT else commit.label,
                            commit,
                        )
        return list(reversed(commits_by_label.values()))

    def writes(self) -> int:
        """Return the total number of appends and overwrites, including those since compacted."""
        return max((commit.number for commit in self.commits()), default=0)

    def _finished(self, era_glob: str) -> list[Commit]:
        matches = filter(
            None,
            map(
                _SUCCESS_MARKER_PATTERN.search,
                files.glob(self.spark, self.path, f"era={era_glob}/commit=*/_SUCCESS"),
            ),
        )
        return [
            Commit(
                int(match["number"]),
                int(match["first"]),
                match["label"],
                f"{self.path}/{match['folder']}",
            )
            for match in matches
        ]

    def _merge(self, after: int) -> None:
        active_commits = self.commits()
        commits_to_merge = [
            commit for commit in active_commits[:-1] if commit.number > after
        ]
        if len(commits_to_merge) > 1:
            # Start the range right after the preceding active commit, so superseded attempts in between stay hidden.
            first = 1 + max(
                (commit.number for commit in active_commits if commit.number <= after),
                default=0,
            )
            merged_df = self._stored(commits_to_merge).hint(
                "rebalance", *self.partition_by
            )
            self._write(merged_df, SNAPSHOT, commits_to_merge[-1].number, first)

    def _stored(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the rows that a snapshot must contain to supersede `commits`."""
        return self._scan(commits).select(*self.schema.names)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        storage_schema = record(self.schema, commit_number=LONG)
        if not commits:
            return create_local_df(self.spark, [], storage_schema)
        reader = self.spark.read.schema(storage_schema).option("basePath", self.path)
        return reader.parquet(*(commit.folder for commit in commits))

    def _write(self, rows: DataFrame, label: str, number: int, first: int) -> Commit:
        era = (number - 1) // ERA_LENGTH
        commit_dir = f"{self.path}/era={era:06d}/commit={number:08d}_{first}_{label}_{uuid.uuid4().hex[:8]}"
        (
            rows.select(
                *self.schema.names, F.lit(number).cast(LONG).alias("commit_number")
            )
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
            .parquet(commit_dir)
        )
        _log.info("wrote %s", commit_dir)
        return Commit(number, first, label, commit_dir)


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per value of `keys`, updated by upserts.

    An upsert writes only the incoming rows. Reads deduplicate each key to the row with the highest
    `version` column, if configured, breaking ties by the latest commit. A key is treated as deleted
    if that row does not satisfy the SQL predicate `keep`.
    """

    keys: Sequence[str]
    version: str | None = None
    keep: str = "true"

    def upsert(self, rows: DataFrame, label: str) -> Commit:
        """Insert or replace `rows`. Duplicate keys are allowed only if the table has a `version` column."""
        return self.append(rows, label)

    def read_commits(self, *commits: Commit) -> DataFrame:
        """Return the latest row per key in the given commits, excluding deleted keys."""
        return self._stored(commits).filter(self.keep)

    def _stored(self, commits: Sequence[Commit]) -> DataFrame:
        df = self._scan(commits)
        if len(commits) > 1 or any(
            self.version and commit.label != SNAPSHOT for commit in commits
        ):
            df = first_per_key(
                df,
                self.keys,
                [F.desc(name) for name in (self.version, "commit_number") if name],
            )
        return df.select(*self.schema.names)


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the contents of the table at `path` with `rows` and read them back."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by=partition_by)
    return table.read_commits(table.replace(rows))
