"""The archive consumer: upsert every valid message from the topic into the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerwatch.operators.archive import parse_and_validate_messages
from tellerwatch.storage.layout import ServiceTables
from tellerwatch.storage.workspace import cached
from tellerwatch.streaming.runner import Run


def seed_archive(tables: ServiceTables, transactions_df: DataFrame) -> None:
    """Seed the archive with historical transactions unless it exists. Any message takes precedence over seed rows."""
    if not tables.archive.writes():
        tables.archive.replace(
            transactions_df.withColumn("msg_offset", F.lit(None).cast("long"))
        )


def start_archiving(
    messages_df: DataFrame, tables: ServiceTables, run: Run
) -> StreamingQuery:
    """Archive the valid message with the highest offset per transaction id, regardless of arrival order.

    The table deduplicates by offset on read or compaction, so archiving itself needs no shuffle.
    Rejected messages are stored with their offset and reason. Tombstones are skipped and delete nothing.
    """

    def archive_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as cached_df:
            tables.archive.upsert(cached_df.filter("reason IS NULL"), label)
            tables.rejected_messages.append(
                cached_df.filter("reason <> 'tombstone'"), label
            )

    # Only rejected messages need their raw bytes while the batch is cached.
    raw_byte_cols = {
        name: F.when(F.isnotnull("reason"), F.col(name))
        for name in ("msg_key", "msg_value")
    }
    return run.for_each_batch(
        parse_and_validate_messages(messages_df).withColumns(raw_byte_cols),
        archive_batch,
    )
