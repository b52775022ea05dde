"""Start, await and stop streaming queries."""

import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tellerwatch.session import QUERY_SETTINGS, is_local
from tellerwatch.storage import files

# Takes a micro-batch and a label that is unique to that batch and stable across replays.
BatchHandler = Callable[[DataFrame, str], None]

_POLL_SECONDS = 0.05
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Defaults for settings the session leaves unset. On a cluster, RocksDB keeps state off-heap. On a local disk,
# Spark's default checkpoint file manager spawns several subprocesses per commit, which this one avoids.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_PACKAGE}.state.RocksDBStateStoreProvider"
}
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class BacklogJob:
    """A running query and a `finish` callback that `supervise` calls once the query has drained its source."""

    query: StreamingQuery
    finish: Callable[[], None]


@dataclass(frozen=True)
class Run:
    """Checkpoint, trigger and state settings for one streaming query.

    `checkpoint` is a directory on shared storage that no other query uses. With a trigger `interval` such as
    '5 seconds', the query runs until stopped; without one, it processes the backlog and terminates.
    `state_partitions` is fixed by the first run. It defaults to the session's shuffle partition count
    if set, or else to one partition per core.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def state_path(self, name: str) -> str:
        """Return a path under the checkpoint for the query's internal state, as opposed to its output."""
        return f"{self.checkpoint}/{name}"

    def first_value(self, spark: SparkSession, name: str, value: object) -> object:
        """Save `value` as JSON under `name` on this checkpoint's first run, and return the saved value, deserialised."""
        path = self.state_path(f"{name}.json")
        if not files.exists(spark, path):
            temp_path = f"{path}.{uuid.uuid4().hex}"
            files.write_text(spark, temp_path, json.dumps(value))
            files.rename(spark, temp_path, path)
        return json.loads(files.read_text(spark, path))

    def pin(self, spark: SparkSession, name: str, value: object) -> None:
        """Record a value that the query's state depends on, and raise ValueError if it differs on resume."""
        if json.dumps(self.first_value(spark, name, value)) != json.dumps(value):
            raise ValueError(
                f"cannot resume: {name} must stay as recorded in {self.checkpoint}"
            )

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `handler`."""
        spark_context = stream.sparkSession.sparkContext

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                batch_df,
                f"{spark_context.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
            )

        return self._start(
            stream,
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            {},
        )

    def drain(
        self, stream: DataFrame, handler: BatchHandler, finish: Callable[[], None]
    ) -> BacklogJob:
        """Like `for_each_batch`, with a `finish` callback to run after the backlog is processed."""
        if self.interval:
            raise ValueError(
                "this job works on a backlog, so it cannot run at an interval; schedule it instead"
            )
        return BacklogJob(self.for_each_batch(stream, handler), finish)

    def append_files(
        self, stream: DataFrame, path: str, settings: Mapping[str, str] | None = None
    ) -> StreamingQuery:
        """Start a query that appends each row exactly once to the Parquet directory `path`."""
        return self._start(
            stream,
            stream.writeStream.format("parquet").option("path", path),
            settings or {},
        )

    def _start(
        self, stream: DataFrame, writer: DataStreamWriter, settings: Mapping[str, str]
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        spark = stream.sparkSession
        settings = dict(settings)
        num_partitions = (
            self.state_partitions
            or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(num_partitions)
        for name, default in (
            QUERY_SETTINGS | (_LOCAL_SETTINGS if is_local(spark) else _CLUSTER_SETTINGS)
        ).items():
            settings[name] = spark.conf.get(name, default)
        # A query copies the session's settings on start, so the caller's settings can be restored immediately.
        with _temporary_conf(spark, settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.state_path("progress"))
                .start()
            )


def _await_batch_commit(query: StreamingQuery) -> None:
    """Wait for the in-flight micro-batch, if any, to commit."""

    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress["timestamp"]

    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        time.sleep(_POLL_SECONDS)


def supervise(
    *jobs: StreamingQuery | BacklogJob, until: Callable[[], bool] = lambda: False
) -> None:
    """Wait for the jobs to terminate, or stop them between micro-batches once `until()` returns True.

    If any job fails, stop them all and raise its error. A backlog job stopped early completes on its next run.
    """
    queries = [job.query if isinstance(job, BacklogJob) else job for job in jobs]
    pending_jobs = [job for job in jobs if isinstance(job, BacklogJob)]
    try:
        while active_queries := [
            query for query in queries if not query.awaitTermination(_POLL_SECONDS)
        ]:
            if until():
                pending_jobs.clear()
                for query in active_queries:
                    _await_batch_commit(query)
                    query.stop()
    finally:
        for query in queries:
            query.stop()
    for backlog_job in pending_jobs:
        backlog_job.finish()


def has_caught_up(query: StreamingQuery) -> bool:
    """Return whether a long-running query has processed all data currently available in its source."""
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]
