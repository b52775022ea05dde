"""Tests that stateful streaming results are independent of micro-batch boundaries, restarts and replays."""

import itertools
import random
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import pytest

from tellerwatch.frames import create_local_df
from tellerwatch.ml.registry import load_model, load_models
from tellerwatch.operators.skew import find_hot_keys
from tellerwatch.plans import all_models, feed, load_latest_model
from tellerwatch.plans.statements import load_statements
from tellerwatch.plans.streams import queries
from tellerwatch.schemas import CENTRE, FEATURES, FEED, LONG, MESSAGE, SCALES, record
from tellerwatch.sources.replay import replay
from tellerwatch.sources.warehouse import TABLES, read_table
from tellerwatch.storage.tables import Table
from tellerwatch.streaming import (
    alerting,
    dashboard,
    hygiene,
    learning,
    matching,
    rollover,
    runner,
    watchlist,
    windows,
)
from tellerwatch.streaming.runner import supervise
from tests import brute_force
from tests.support import (
    DAY,
    MODEL,
    FileStreamSource,
    as_message,
    assert_same_rows,
    at,
    delete_last_commit,
    payment,
    collect_records,
    rows_of,
    run_sql,
    values,
    write_tables,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed", FEED)


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, tmp_path, run):
    """Stream an edge-case table in two batches, then replay the second to simulate crash recovery.

    Rows arrive in random order unless ``in_order`` is set.
    """

    def run_and_replay(table, start_query, in_order=False):
        rows = rows_of(read_table(spark, awkward_dir, table))
        source = FileStreamSource(spark, tmp_path / table, TABLES[table])
        rows = sorted(rows) if in_order else random.Random(5).sample(rows, len(rows))
        for batch in itertools.batched(rows, len(rows) // 2 + 1):
            source.deliver(batch)
            supervise(start_query(source.stream()))
        delete_last_commit(run)
        supervise(start_query(source.stream()))

    return run_and_replay


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_sql(load_statements()[name], awkward_dir)


def test_replay_delivers_every_row_once_and_in_order(spark, tmp_path):
    sort_keys = [None, *random.Random(6).sample(range(90), 90)]
    df = create_local_df(spark, [(key,) for key in sort_keys], record(place=LONG))
    snapshots = []
    for _ in replay(df, "place", str(tmp_path / "replay"), deliveries=3):
        delivered_df = spark.read.parquet(f"{tmp_path}/replay/inbox-*").fillna(-1)
        snapshots.append(sorted(key for (key,) in rows_of(delivered_df)))
    assert [len(snapshot) for snapshot in snapshots] == [
        pytest.approx(31, abs=4),
        pytest.approx(61, abs=4),
        91,
    ]
    assert all(snapshot == list(range(-1, len(snapshot) - 1)) for snapshot in snapshots)


def test_routing(spark, tmp_path, run, run_with_a_crash, expected):
    routes = hygiene.routes_table(spark, str(tmp_path / "routes"))
    run_with_a_crash(
        "txn_feed", lambda stream: hygiene.start_routing(stream, routes, run)
    )
    assert_same_rows(hygiene.route_totals(routes), expected("stream_late_row_routing"))
    assert rows_of(
        hygiene.read_route(routes, "untimed").select("transaction_timestamp").distinct()
    ) == [(None,)]


def test_deduplication(spark, tmp_path, run, run_with_a_crash, expected, uses_rocksdb):
    sink = Table(spark, str(tmp_path / "passed"), FEED)
    run_with_a_crash(
        "txn_feed",
        lambda stream: hygiene.start_deduplication(stream, sink, run),
        in_order=True,
    )
    assert_same_rows(sink.read(), expected("stream_deduplicate"))


def test_summary_refresh(spark, tmp_path, run, run_with_a_crash, expected):
    path = str(tmp_path / "summary")
    run_with_a_crash(
        "metrics_log", lambda stream: dashboard.start_summary_refresh(stream, path, run)
    )
    assert_same_rows(
        dashboard.read_summary(spark, path), expected("stream_kpi_refresh")
    )


def test_watchlist(spark, tmp_path, run, run_with_a_crash, expected):
    senders = watchlist.watchlist_table(spark, str(tmp_path / "watchlist"))
    run_with_a_crash(
        "topic_messages", lambda stream: watchlist.start_watchlist(stream, senders, run)
    )
    assert_same_rows(senders.read(), expected("stream_burst_senders"))


def test_whole_window_alerts(
    spark, awkward_dir, tmp_path, run, run_with_a_crash, expected
):
    model = load_latest_model(spark, awkward_dir)
    alerts = alerting.window_alerts_table(spark, str(tmp_path / "alerts"))
    run_with_a_crash(
        "txn_feed",
        lambda stream: alerting.start_whole_window_alerts(stream, model, alerts, run),
    )
    assert_same_rows(alerts.read(), expected("stream_whole_window_alerts"))


def test_versioned_scoring(
    spark, awkward_dir, tmp_path, run, run_with_a_crash, expected
):
    models = all_models(spark, awkward_dir)
    verdicts = rollover.window_verdicts_table(spark, str(tmp_path / "verdicts"))
    run_with_a_crash(
        "txn_feed",
        lambda stream: rollover.start_versioned_scoring(
            stream, lambda: models, verdicts, run
        ),
    )
    assert_same_rows(
        rollover.verdicts_by_version(verdicts.read()), expected("stream_model_rollover")
    )


def test_late_row_raises_or_retracts_alerts_for_earlier_rows_in_window(
    spark, tmp_path, inbox, run
):
    alerts = alerting.window_alerts_table(spark, str(tmp_path / "alerts"))
    inbox.deliver(
        [payment(1, 1, 2_000.0, "rising"), payment(2, 1, 6_000.0, "refunded")]
    )
    supervise(alerting.start_whole_window_alerts(inbox.stream(), MODEL, alerts, run))
    assert rows_of(alerts.read()) == [("t2", 2, at(-30))]
    inbox.deliver(
        [
            payment(3, 40, 2_000.0, "rising", txn=None),
            payment(4, 2, -6_000.0, "refunded"),
        ]
    )
    supervise(alerting.start_whole_window_alerts(inbox.stream(), MODEL, alerts, run))
    assert rows_of(alerts.read()) == [("t1", 1, at(0))]


def test_alerting_rejects_restart_with_different_model(spark, tmp_path, inbox, run):
    alerts = alerting.window_alerts_table(spark, str(tmp_path / "alerts"))
    supervise(alerting.start_whole_window_alerts(inbox.stream(), MODEL, alerts, run))
    with pytest.raises(ValueError, match="model must stay as recorded"):
        alerting.start_whole_window_alerts(
            inbox.stream(), replace(MODEL, scales=(1.0, 2.0, 1.0)), alerts, run
        )


def test_scoring_picks_up_new_model_without_restart(spark, tmp_path, inbox, run):
    models = [replace(MODEL, version=1, deployed_at=at(0))]
    verdicts = rollover.window_verdicts_table(spark, str(tmp_path / "verdicts"))
    inbox.deliver([payment(1, 1, 6_000.0)])
    run_config = replace(run, interval="1 second")
    query = rollover.start_versioned_scoring(
        inbox.stream(), lambda: models, verdicts, run_config
    )
    try:
        query.processAllAvailable()
        models.append(
            replace(MODEL, scales=(1.0, 100.0, 1.0), version=2, deployed_at=at(600))
        )
        inbox.deliver([payment(2, 601, 6_000.0)])
    finally:
        supervise(query, until=lambda: verdicts.writes() == len(models))
    expected_rows = [
        (at(-30), None, False),
        (at(0), 1, True),
        (at(570), 1, True),
        (at(600), 2, False),
    ]
    assert_same_rows(verdicts.read().drop("sender_account"), expected_rows)


@pytest.fixture(params=["one machine", "cluster"])
def uses_rocksdb(request, monkeypatch):
    monkeypatch.setattr(
        runner, "is_local", lambda session: request.param == "one machine"
    )
    return request.param == "cluster"


def test_closed_window_is_emitted_once_and_evicted_from_state(
    spark, tmp_path, inbox, run, uses_rocksdb
):
    path = str(tmp_path / "closed")
    within_watermark = payment(3, 25, 2.0)
    too_late = payment(5, 26, 4.0)
    for batch in (
        [payment(1, 20, 1.0), payment(2, 34, 8.0, "b")],
        [within_watermark, payment(4, 500)],
        [too_late],
    ):
        inbox.deliver(batch)
        query = windows.start_closed_windows(inbox.stream(), path, run)
        supervise(query)
    closed_df = spark.read.parquet(path).select(
        "sender_account", "window_start", "window_total_amount"
    )
    assert_same_rows(
        closed_df,
        [("a", at(-30), 3.0), ("a", at(0), 3.0), ("b", at(0), 8.0), ("b", at(30), 8.0)],
    )
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 2
    assert ("rocksdbPutCount" in state["customMetrics"]) == uses_rocksdb


def test_matching_waits_for_slower_stream_before_evicting_state(
    spark, tmp_path, run, uses_rocksdb
):
    alerts, payments = (
        FileStreamSource(spark, tmp_path / name, TABLES[name])
        for name in ("alert_log", "txn_archive")
    )
    path = str(tmp_path / "matches")

    def process_batch(new_alerts, new_payments):
        alerts.deliver([(txn_id, at(seconds)) for txn_id, seconds in new_alerts])
        payments.deliver(
            [(txn_id, at(seconds), *[None] * 5) for txn_id, seconds in new_payments]
        )
        query = matching.start_matching(alerts.stream(), payments.stream(), path, run)
        supervise(query)
        return sum(
            operator["numRowsTotal"]
            for operator in query.lastProgress["stateOperators"]
        )

    pre_epoch_event = ("t0", -2e9)
    unmatched_payments = [(f"quiet {i}", 50_000) for i in range(20)]
    process_batch(
        [pre_epoch_event, ("t1", 5)],
        [pre_epoch_event, ("t1", 0), ("t2", 3_590), *unmatched_payments],
    )
    state_row_count = process_batch(
        [("t1", 5), ("t2", 4_190), ("t2", 4_191), ("t3", 90_000)], [("t4", 90_000)]
    )
    assert process_batch([], [("t3", 90_010)]) < 10 < state_row_count
    matches_df = spark.read.parquet(path).select("transaction_id", "detection_seconds")
    assert_same_rows(matches_df, [("t0", 0), ("t1", 5), ("t2", 600), ("t3", -10)])


def test_matching_resumes_with_original_salts_when_hot_keys_change(
    spark, tmp_path, run, everything_hot
):
    alerts, payments = (
        FileStreamSource(spark, tmp_path / name, TABLES[name])
        for name in ("alert_log", "txn_archive")
    )
    for alerted_id, payment_ids in (("t1", ["t2"]), ("t2", ["t1"])):
        alerts.deliver([(alerted_id, at(5))] * 20)
        payments.deliver([(txn_id, at(0), *[None] * 5) for txn_id in payment_ids])
        hot_keys = find_hot_keys(
            spark.read.parquet(str(alerts.folder)), ["transaction_id"]
        )
        supervise(
            matching.start_matching(
                alerts.stream(),
                payments.stream(),
                str(tmp_path / "matches"),
                run,
                hot_keys,
            )
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "matches")).select("transaction_id"),
        [("t1",), ("t2",)],
    )


def test_windows_include_on_time_pre_epoch_row_and_log_late_rows(
    spark, tmp_path, caplog
):
    event_times = [-2_000_000_010, 0, 600, 900, 1, 1_200]
    data_dir = write_tables(
        tmp_path,
        txn_feed=[payment(seq, seconds) for seq, seconds in enumerate(event_times)],
    )
    closed_df = queries.stream_watermarked_windows(spark, data_dir).select(
        "window_start", "window_transactions_count"
    )
    assert_same_rows(
        closed_df,
        [
            (at(seconds - offset), 1)
            for seconds in event_times[:4]
            for offset in (0, 30)
        ],
    )
    assert "2 times a row came too late" in caplog.text


def test_closed_windows_do_not_depend_on_files_or_partitions(
    spark, awkward_dir, tmp_path
):
    feed(spark, awkward_dir).repartition(7).write.parquet(
        f"{tmp_path}/txn_feed.parquet", compression="none"
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    expected_df = queries.stream_watermarked_windows(spark, awkward_dir)
    assert_same_rows(
        queries.stream_watermarked_windows(other_session, str(tmp_path)), expected_df
    )


def start_with_unlimited_lateness(name, stream, path, run):
    spark = stream.sparkSession
    model = replace(MODEL, version=1, deployed_at=at(0))
    match name:
        case "deduplication":
            return hygiene.start_deduplication(stream, Table(spark, path, FEED), run)
        case "watchlist":
            return watchlist.start_watchlist(
                stream, watchlist.watchlist_table(spark, path), run
            )
        case "alerts":
            return alerting.start_whole_window_alerts(
                stream, model, alerting.window_alerts_table(spark, path), run
            )
    return rollover.start_versioned_scoring(
        stream, lambda: [model], rollover.window_verdicts_table(spark, path), run
    )


@pytest.mark.parametrize("name", ["deduplication", "watchlist", "alerts", "rollover"])
def test_work_per_batch_stays_constant(spark, tmp_path, run, name):
    source = FileStreamSource(
        spark, tmp_path / "source", MESSAGE if name == "watchlist" else FEED
    )
    run_config = replace(run, interval="0 seconds", state_partitions=1)
    query = start_with_unlimited_lateness(
        name, source.stream(), str(tmp_path / "table"), run_config
    )
    try:
        for batch_id in range(20):
            late_payments = [
                payment(5 * batch_id + day, day * DAY, 500.0, received=batch_id * DAY)
                for day in range(5)
            ]
            source.deliver(
                list(map(as_message, late_payments))
                if name == "watchlist"
                else late_payments
            )
            while not query.lastProgress or query.lastProgress["batchId"] < batch_id:
                query.processAllAvailable()
            # Corrupt the input and output files so any later batch that rereads them fails.
            for file in tmp_path.rglob("*.parquet"):
                file.write_bytes(b"damaged for the test")
    finally:
        query.stop()
    batches = [
        progress for progress in query.recentProgress if progress["numInputRows"]
    ]
    row_counts = {
        (progress["numInputRows"], progress["stateOperators"][0]["numRowsUpdated"])
        for progress in batches
    }
    assert (len(batches), len(row_counts)) == (20, 1)


def allowed_features(rows):
    """Yield a window's valid feature vectors, computed from its on-time rows plus each prefix of its late rows."""
    on_time_rows, late_rows = (
        [row for row in rows if row["is_late"] == is_late] for is_late in (False, True)
    )
    for late_count in range(len(late_rows) + 1):
        yield brute_force.features(on_time_rows + late_rows[:late_count])


@pytest.mark.parametrize(
    "query", [queries.stream_watermarked_windows, queries.stream_closed_window_scores]
)
def test_closed_windows_drop_only_late_rows(spark, awkward_dir, query):
    model = load_latest_model(spark, awkward_dir)
    watermark_delay = timedelta(seconds=10)
    rows = collect_records(
        feed(spark, awkward_dir)
        .filter("transaction_timestamp IS NOT NULL")
        .orderBy("feed_seq")
    )
    max_event_time = rows[0]["transaction_timestamp"]
    for row in rows:
        row["is_late"] = (
            row["transaction_timestamp"] <= max_event_time - watermark_delay
        )
        max_event_time = max(max_event_time, row["transaction_timestamp"])
    result = collect_records(query(spark, awkward_dir))
    emitted = {
        (row["sender_account"], row["window_start"].timestamp()): row for row in result
    }
    assert len(emitted) == len(result) > 0
    for (sender, start), window_rows in brute_force.windows(rows, slide=30).items():
        if start + 60 <= (max_event_time - watermark_delay).timestamp():
            actual_features = values(
                emitted.pop((sender, start), dict.fromkeys(FEATURES, 0)), FEATURES
            )
            assert pytest.approx(actual_features) in allowed_features(window_rows)
    assert not emitted
    for row in result:
        (point,) = brute_force.scaled([values(row, FEATURES)], model.scales)
        assert row["window_end"] - row["window_start"] == timedelta(minutes=1)
        assert "prediction" not in row or row[
            "prediction"
        ] == brute_force.nearest_cluster(point, model.centres)


@pytest.fixture(scope="module")
def centre_history(spark, awkward_dir):
    model = load_latest_model(spark, awkward_dir)
    rows_by_day = defaultdict(list)
    for row in collect_records(feed(spark, awkward_dir)):
        rows_by_day[row["received_at"].date()].append(row)
    centres = list(model.centres)
    cluster_points = ([], [])
    history = []
    for day in sorted(rows_by_day):
        points = brute_force.scaled(brute_force.points(rows_by_day[day]), model.scales)
        for cluster, new_points in enumerate(brute_force.clusters(points, centres)):
            cluster_points[cluster].extend(new_points)
            centres[cluster] = (
                brute_force.mean(cluster_points[cluster]) or centres[cluster]
            )
            history.append(
                (
                    day,
                    cluster,
                    len(new_points),
                    len(cluster_points[cluster]),
                    *centres[cluster],
                )
            )
    return history


def test_cluster_centres_update_daily(spark, awkward_dir, centre_history):
    assert_same_rows(queries.stream_centre_updates(spark, awkward_dir), centre_history)


def test_centre_updates_are_idempotent_on_replay(
    spark, awkward_dir, tmp_path, run, run_with_a_crash, centre_history
):
    model = load_latest_model(spark, awkward_dir)
    models_path = str(tmp_path / "models")
    updates = learning.centre_updates_table(spark, str(tmp_path / "updates"))
    run_with_a_crash(
        "txn_feed",
        lambda stream: learning.start_centre_updates(
            stream, model, updates, models_path, run
        ),
    )
    assert_same_rows(updates.read().drop(*SCALES.names), centre_history)
    assert_same_rows(
        list(load_model(spark, models_path).centres),
        [row[-len(CENTRE) :] for row in centre_history[-2:]],
    )
    saved_centres = [
        centre
        for saved_model in reversed(load_models(spark, models_path))
        for centre in saved_model.centres
    ]
    assert saved_centres == [
        pytest.approx(row[-len(CENTRE) :]) for row in centre_history
    ]


@pytest.mark.parametrize(
    "query", [queries.stream_watermarked_windows, queries.stream_centre_updates]
)
def test_empty_feed_returns_no_rows(spark, empty_dir, query):
    assert rows_of(query(spark, empty_dir)) == []
