"""Queries that run a stateful stream over a stored table and return its output.

Replay queries deliver their table in chunks, stopping after each and resuming from the checkpoint. There are
three chunks unless the session sets `DELIVERIES_SETTING`. Only closed-window results depend on that number,
since the watermark advances between chunks; the number of late rows they drop is logged.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tellerwatch.model import ClusterModel
from tellerwatch.operators.skew import find_hot_keys
from tellerwatch.plans import all_models, load_latest_model
from tellerwatch.schemas import (
    FEED,
    INT,
    SCALES,
    SCORED_FIELDS,
    TRANSACTION_FIELDS,
    WINDOWED_FIELDS,
    record,
)
from tellerwatch.sources.replay import replay
from tellerwatch.sources.warehouse import read_table, stream_table
from tellerwatch.storage.tables import Table
from tellerwatch.storage.workspace import new_folder, scratch_folder
from tellerwatch.streaming import (
    alerting,
    dashboard,
    hygiene,
    learning,
    matching,
    rollover,
    watchlist,
    windows,
)
from tellerwatch.streaming.runner import BacklogJob, Run, supervise

DELIVERIES_SETTING = "spark.tellerwatch.replayDeliveries"

_DEFAULT_DELIVERIES = 3
_LOGS_IN_ARRIVAL_ORDER = ("txn_feed", "topic_messages")

_log = logging.getLogger(__name__)

_StreamStarter = Callable[..., StreamingQuery | BacklogJob]


class _ReplaySource(NamedTuple):
    """A table to replay, its sort column, and the other columns the stream requires."""

    table: str
    order: str
    columns: Sequence[str]


def _replay(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[_ReplaySource],
    start_query: _StreamStarter,
) -> None:
    """Replay the sources in lockstep, running `start_query(*streams, run=run_config)` once per chunk."""
    num_chunks = int(spark.conf.get(DELIVERIES_SETTING, None) or _DEFAULT_DELIVERIES)
    with scratch_folder(spark, "replay") as temp_dir:
        run_config = Run(f"{temp_dir}/checkpoint")
        replays = []
        for table, order_col, columns in sources:
            df = read_table(spark, data_dir, table).select(order_col, *columns)
            replays.append(
                replay(
                    df,
                    order_col,
                    f"{temp_dir}/{table}",
                    num_chunks,
                    table in _LOGS_IN_ARRIVAL_ORDER,
                )
            )
        for streams in zip(*replays, strict=True):
            supervise(start_query(*streams, run=run_config))


def _drain(stream: DataFrame, start_query: _StreamStarter) -> None:
    """Run `start_query` with a temporary checkpoint until all available data in the stream is processed."""
    with scratch_folder(stream.sparkSession, "checkpoint") as checkpoint:
        supervise(start_query(stream, run=Run(checkpoint)))


def _closed_windows(
    spark: SparkSession, data_dir: str, schema: StructType, model: ClusterModel | None
) -> DataFrame:
    path = new_folder(spark, "closed-windows")
    source = _ReplaySource("txn_feed", "feed_seq", WINDOWED_FIELDS)
    _replay(
        spark,
        data_dir,
        [source],
        partial(windows.start_closed_windows, path=path, model=model),
    )
    closed_windows = spark.read.schema(schema).parquet(path)
    if late_drop_count := windows.count_late_drops(
        read_table(spark, data_dir, source.table), closed_windows
    ):
        _log.warning(
            "%d times a row came too late for one of its two windows", late_drop_count
        )
    return closed_windows


def stream_watermarked_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding sender windows closed by a ten-second watermark, each emitted once."""
    return _closed_windows(spark, data_dir, windows.CLOSED_WINDOW, None)


def stream_closed_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sliding sender window as it closes, so predictions use complete windows with bounded state."""
    schema = record(windows.CLOSED_WINDOW, prediction=INT)
    return _closed_windows(spark, data_dir, schema, load_latest_model(spark, data_dir))


def stream_whole_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts from complete windows, so none are missed due to micro-batch boundaries or late data."""
    model = load_latest_model(spark, data_dir)
    alerts = alerting.window_alerts_table(spark, new_folder(spark, "alerts"))
    source = _ReplaySource("txn_feed", "feed_seq", SCORED_FIELDS)
    _replay(
        spark,
        data_dir,
        [source],
        partial(alerting.start_whole_window_alerts, model=model, alerts=alerts),
    )
    return alerts.read()


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window with the model active at the time, and summarise predictions by model version."""
    predictions = rollover.window_verdicts_table(spark, new_folder(spark, "verdicts"))
    load_models = partial(all_models, spark, data_dir)
    start_query = partial(
        rollover.start_versioned_scoring, load_models=load_models, verdicts=predictions
    )
    _drain(stream_table(spark, data_dir, "txn_feed"), start_query)
    return rollover.verdicts_by_version(predictions.read())


def stream_late_row_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the feed into on-time, late and missing-timestamp tables, and return daily totals for each."""
    routes = hygiene.routes_table(spark, new_folder(spark, "routes"))
    _drain(
        stream_table(spark, data_dir, "txn_feed"),
        partial(hygiene.start_routing, routes=routes),
    )
    return hygiene.route_totals(routes)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by transaction id so that resends do not inflate features and metrics."""
    deduplicated = Table(spark, new_folder(spark, "deduplicated"), FEED)
    source = _ReplaySource("txn_feed", "feed_seq", ["received_at", *TRANSACTION_FIELDS])
    _replay(
        spark,
        data_dir,
        [source],
        partial(hygiene.start_deduplication, passed=deduplicated),
    )
    return deduplicated.read()


def stream_burst_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watchlist of senders with three or more distinct transactions in a minute."""
    senders = watchlist.watchlist_table(spark, new_folder(spark, "watchlist"))
    source = _ReplaySource("topic_messages", "msg_offset", ["msg_value"])
    _replay(
        spark, data_dir, [source], partial(watchlist.start_watchlist, watchlist=senders)
    )
    return senders.read()


def stream_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the dashboard summary from running totals as metrics rows arrive."""
    path = new_folder(spark, "summary")
    _drain(
        stream_table(spark, data_dir, "metrics_log"),
        partial(dashboard.start_summary_refresh, path=path),
    )
    return dashboard.read_summary(spark, path)


def stream_alert_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts raised within ten minutes of their transaction using a stream-stream join."""
    path = new_folder(spark, "matches")
    alert_source = _ReplaySource("alert_log", "alert_timestamp", ["transaction_id"])
    txn_source = _ReplaySource(
        "txn_archive",
        "transaction_timestamp",
        ["transaction_id", "sender_account", "transaction_amount"],
    )
    hot_ids = find_hot_keys(
        read_table(spark, data_dir, "alert_log"), ["transaction_id"]
    )
    _replay(
        spark,
        data_dir,
        [alert_source, txn_source],
        partial(matching.start_matching, path=path, hot_ids=hot_ids),
    )
    return spark.read.schema(matching.MATCH).parquet(path)


def stream_centre_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest model's cluster centres after each day of the feed, and return the update history."""
    model = load_latest_model(spark, data_dir)
    output_dir = new_folder(spark, "centres")
    updates = learning.centre_updates_table(spark, f"{output_dir}/updates")
    start_query = partial(
        learning.start_centre_updates,
        model=model,
        updates=updates,
        models_path=f"{output_dir}/models",
    )
    _drain(stream_table(spark, data_dir, "txn_feed"), start_query)
    return updates.read().drop(*SCALES.names)
