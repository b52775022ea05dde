"""The scoring consumer: read the topic and write fraud alerts and one metrics row per batch.

Late rows are never dropped. Tombstones and undecodable messages are counted but not scored.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerwatch.frames import union_all
from tellerwatch.functions.times import utc_date
from tellerwatch.model import ClusterModel
from tellerwatch.operators.metrics import (
    Grain,
    batch_alerts,
    batch_metrics,
    id_outcomes,
)
from tellerwatch.operators.wire import parse_messages
from tellerwatch.schemas import SCORED_FIELDS
from tellerwatch.sources.warehouse import batch_budget
from tellerwatch.storage.layout import ServiceTables
from tellerwatch.storage.workspace import cached
from tellerwatch.streaming.landing import StagingArea, end_of_day
from tellerwatch.streaming.runner import BacklogJob, Run


def _score(
    rows: DataFrame,
    model: ClusterModel,
    grain: Grain,
    tables: ServiceTables,
    label: str,
) -> None:
    """Score once, and upsert alerts and metrics from the same predictions and batch timestamp (`updated_at`)."""
    with cached(id_outcomes(rows, model, "msg_offset", grain)) as outcomes:
        batch_timestamps = outcomes.select(
            F.col("updated_at").alias("alert_timestamp")
        ).distinct()
        tables.alerts.upsert(union_all(batch_alerts(outcomes), batch_timestamps), label)
        tables.metrics.upsert(batch_metrics(outcomes), label)


def start_daily_scoring(
    messages: DataFrame,
    model: ClusterModel,
    tables: ServiceTables,
    run: Run,
    grain: Grain = Grain.TRANSACTIONS,
) -> BacklogJob:
    """Score each UTC arrival date as one batch, timestamped with the midnight at the end of that day.

    Results are reproducible because they depend on neither when the job runs nor micro-batch boundaries.
    Micro-batches only stage the messages. Days are then scored once and written in order, which limits
    reprocessing after a failure. If a later run adds rows to a day, it is rescored and its alerts and
    metrics row are replaced.
    """
    spark = messages.sparkSession
    parsed_df = parse_messages(messages).select(
        "msg_offset", *SCORED_FIELDS, utc_date("received_at").alias("day")
    )
    staging = StagingArea(spark, run, parsed_df.schema)

    def score_pending_days() -> None:
        for days in staging.due_loads(batch_budget(spark)):
            _score(
                staging.read(days).withColumn("updated_at", end_of_day()),
                model,
                grain,
                tables,
                uuid.uuid4().hex,
            )
            staging.mark_processed(days)

    return run.drain(parsed_df, staging.land, score_pending_days)


def start_live_scoring(
    messages: DataFrame,
    model: ClusterModel,
    tables: ServiceTables,
    run: Run,
    grain: Grain = Grain.TRANSACTIONS,
) -> StreamingQuery:
    """Score each micro-batch independently on arrival, using processing time for alert and detection times."""

    def score_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as rows:
            _score(
                rows.withColumn("updated_at", F.lit(datetime.now(UTC))),
                model,
                grain,
                tables,
                label,
            )

    return run.for_each_batch(
        parse_messages(messages).select("msg_offset", *SCORED_FIELDS), score_batch
    )


def start_scoring(
    messages: DataFrame,
    model: ClusterModel,
    tables: ServiceTables,
    run: Run,
    grain: Grain,
) -> StreamingQuery | BacklogJob:
    """Start live scoring if `run` has a trigger interval; otherwise score the backlog by day."""
    start_job = start_live_scoring if run.interval else start_daily_scoring
    return start_job(messages, model, tables, run, grain)
