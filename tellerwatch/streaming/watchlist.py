"""Maintain a live watchlist of senders with several distinct transactions within one minute."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerwatch.frames import drop_null_rows
from tellerwatch.functions.rules import BURST_LENGTH
from tellerwatch.functions.times import MINUTE, floor_time
from tellerwatch.operators.wire import decode_messages
from tellerwatch.schemas import LONG, STRING, TIMESTAMP, record
from tellerwatch.storage.tables import Commit, KeyedTable
from tellerwatch.streaming.runner import Run

_SENDER_MINUTE = record(sender_account=STRING, minute=TIMESTAMP)


class Watchlist(KeyedTable):
    """Burst statistics per sender: burst minute count, peak transaction count, and first and last burst minute.

    Rows are upserted per sender and minute and aggregated on read, so writes are independent of each other.
    """

    def read_commits(self, *commits: Commit) -> DataFrame:
        """Aggregate the burst minutes in `commits` by sender."""
        burst_minutes = self._stored(commits)
        return burst_minutes.groupBy("sender_account").agg(
            F.count("*").alias("burst_minutes"),
            F.max("ids").alias("peak_transactions"),
            F.min("minute").alias("first_burst_minute"),
            F.max("minute").alias("last_burst_minute"),
        )


def watchlist_table(spark: SparkSession, path: str) -> Watchlist:
    """Return the watchlist table at `path`."""
    return Watchlist(
        spark, path, record(_SENDER_MINUTE, ids=LONG), keys=_SENDER_MINUTE.names
    )


def start_watchlist(
    messages: DataFrame, watchlist: Watchlist, run: Run, length: int = BURST_LENGTH
) -> StreamingQuery:
    """Upsert senders with at least `length` distinct ids in a UTC minute of event time, however late the rows arrive.

    Seen ids and per-minute counts are held in keyed state, so a micro-batch only updates its own keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate before the shuffle to limit skew, since streaming deduplication has no map-side combine."""
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    minute = floor_time("transaction_timestamp", MINUTE).alias("minute")
    timestamped_df = drop_null_rows(
        decode_messages(messages).select("transaction_id", "sender_account", minute),
        "minute",
    )
    by_sender_minute = (
        timestamped_df.mapInArrow(deduplicate_batches, timestamped_df.schema)
        .dropDuplicates()
        .groupBy(*_SENDER_MINUTE.names)
    )
    bursts = by_sender_minute.agg(F.count("*").alias("ids")).filter(
        F.col("ids") >= length
    )
    return run.for_each_batch(bursts, watchlist.upsert, output_mode="update")
