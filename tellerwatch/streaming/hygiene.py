"""Streaming queries that prepare the feed for scoring: route rows by lateness and deduplicate by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerwatch.frames import drop_null_rows, union_all
from tellerwatch.functions import alias_columns
from tellerwatch.functions.money import sum_finite
from tellerwatch.functions.rules import has_id
from tellerwatch.functions.times import SECOND, utc_date
from tellerwatch.operators.repeats import is_duplicate, with_first_copy
from tellerwatch.schemas import FEED, STRING, record
from tellerwatch.storage.tables import Table
from tellerwatch.storage.workspace import cached, staged
from tellerwatch.streaming.runner import Run

ALLOWED_DELAY = 10 * SECOND

_MIN_EVENT_TIME = -(2**63)


def _delay() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("transaction_timestamp")


def routes_table(spark: SparkSession, path: str) -> Table:
    """Return the table of feed rows, partitioned by `route` ('on_time', 'late' or 'untimed')."""
    return Table(spark, path, record(FEED, route=STRING), partition_by=["route"])


def read_route(routes: Table, route: str) -> DataFrame:
    """Read the rows of one route. Partition pruning skips the other routes' files."""
    return routes.read().filter(F.col("route") == route).drop("route")


def start_routing(
    feed: DataFrame, routes: Table, run: Run, allowed_delay: int = ALLOWED_DELAY
) -> StreamingQuery:
    """Assign each row to exactly one route by arrival delay, with one pass and one commit per micro-batch."""
    delay = _delay()
    route = (
        F.when(delay.isNull(), "untimed")
        .when(delay > allowed_delay, "late")
        .otherwise("on_time")
    )
    return run.for_each_batch(feed.withColumn("route", route), routes.append)


def route_totals(routes: Table) -> DataFrame:
    """Return the row count, total amount and maximum delay per route and arrival date."""
    routed_df = routes.read()
    return routed_df.groupBy(
        "route", utc_date("received_at").alias("received_date")
    ).agg(
        F.count("*").alias("transactions"),
        sum_finite("transaction_amount").alias("total_amount"),
        (F.max(_delay()) / SECOND).alias("max_delay_seconds"),
    )


def start_deduplication(feed: DataFrame, passed: Table, run: Run) -> StreamingQuery:
    """Append the first row for each id to `passed`. Rows without an id are always kept.

    Keyed state counts each id's occurrences without a watermark, so duplicates are detected however late
    they arrive and a micro-batch only updates state for its own ids. Within a micro-batch, the row with the
    lowest `feed_seq` is kept, which Spark's streaming deduplication does not guarantee.
    """

    def append_deduplicated(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as cached_df:
            rows = cached_df.filter("copies IS NULL")
            total_counts = drop_null_rows(cached_df, "copies").select(
                "transaction_id", "copies"
            )
            batch_counts = rows.groupBy("transaction_id").agg(
                *alias_columns(own_copies=F.count("*"), own_first=F.min("feed_seq"))
            )
            first_copy = F.when(
                F.col("own_copies") == F.col("copies"), F.col("own_first")
            ).otherwise(_MIN_EVENT_TIME)
            first_copies = batch_counts.join(total_counts, "transaction_id").select(
                "transaction_id", first_copy.alias("first_copy")
            )
            with staged(first_copies) as duplicate_ids:
                passed.append(
                    with_first_copy(rows, "feed_seq", duplicate_ids).filter(
                        ~is_duplicate("feed_seq")
                    ),
                    label,
                )

    duplicate_counts = (
        feed.filter(has_id())
        .groupBy("transaction_id")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return run.for_each_batch(
        union_all(feed, duplicate_counts), append_deduplicated, output_mode="update"
    )
