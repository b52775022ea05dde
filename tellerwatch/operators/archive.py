"""The archive stores the latest version of each transaction, with times in milliseconds and amounts in cents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.frames import first_per_key
from tellerwatch.functions.money import to_cents
from tellerwatch.functions.rules import has_id
from tellerwatch.functions.times import MILLISECOND, floor_time, utc_date
from tellerwatch.operators.wire import message_error_reason, parse_messages
from tellerwatch.schemas import DETAIL_FIELDS, TRANSACTION_FIELDS


def _cast_to_archive_types(transactions: DataFrame) -> DataFrame:
    return transactions.withColumns(
        {
            "transaction_timestamp": floor_time("transaction_timestamp", MILLISECOND),
            "transaction_amount": to_cents("transaction_amount"),
        }
    )


def _latest_per_id(transactions: DataFrame, sequence_col: str) -> DataFrame:
    return first_per_key(transactions, ["transaction_id"], [F.desc(sequence_col)])


def _detail_struct(alias: str) -> Column:
    """Pack the six non-id fields into a struct for null-safe comparison."""
    return F.struct(*DETAIL_FIELDS).alias(alias)


def validate_for_archive(parsed: DataFrame) -> DataFrame:
    """Cast parsed messages to archive types and extend `reason` (from `message_error_reason`) to cover overflow."""
    overflow_reason = F.when(F.isnull("transaction_amount"), "amount_too_large")
    return _cast_to_archive_types(parsed).withColumn(
        "reason", F.coalesce("reason", overflow_reason)
    )


def parse_and_validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into archive types and add a rejection `reason`, which is null for valid messages."""
    return validate_for_archive(
        parse_messages(messages).withColumn("reason", message_error_reason())
    ).drop("is_decodable")


def latest_accepted(validated: DataFrame) -> DataFrame:
    """Return the accepted message with the highest offset for each id."""
    accepted = validated.filter(F.isnull("reason")).select(
        "msg_offset", "received_at", *TRANSACTION_FIELDS
    )
    return _latest_per_id(accepted, "msg_offset")


def upsert_feed(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the latest feed row per id into the archive and add `merge_action`. Feed rows without an id are skipped."""
    updates = _cast_to_archive_types(
        _latest_per_id(feed.filter(has_id()), "feed_seq")
    ).select("transaction_id", _detail_struct("new"))
    joined = archive.select("transaction_id", _detail_struct("old")).join(
        updates, "transaction_id", "full"
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "untouched")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        "transaction_id",
        F.coalesce("new", "old").alias("kept"),
        action.alias("merge_action"),
    )
    return merged.select("transaction_id", "kept.*", "merge_action")


def reconcile(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare the topic with the archive, counting missing, differing and matching transactions per arrival date."""
    expected = latest_accepted(parse_and_validate_messages(messages)).select(
        "transaction_id",
        "msg_offset",
        utc_date("received_at").alias("received_date"),
        _detail_struct("sent"),
    )
    joined = expected.join(
        archive.select("transaction_id", _detail_struct("stored")),
        "transaction_id",
        "left",
    )
    return joined.groupBy("received_date").agg(
        F.count("*").alias("topic_ids"),
        F.count_if(F.isnull("stored")).alias("missing"),
        F.count_if(F.col("sent") != F.col("stored")).alias("differing"),
        F.count_if(F.col("sent") == F.col("stored")).alias("matching"),
        F.min(F.when(~F.equal_null("sent", "stored"), F.col("msg_offset"))).alias(
            "first_offset_to_replay"
        ),
    )
