"""Test checkpoint recovery, replay, failure handling and shutdown of the archive and scoring consumers."""

import itertools
import json
from collections import defaultdict
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tellerwatch.frames import create_local_df
from tellerwatch.jobs.dashboard import export_summary
from tellerwatch.ml.registry import NoModelError
from tellerwatch.operators.metrics import Grain
from tellerwatch.operators.wire import decode_messages
from tellerwatch.plans import training_records
from tellerwatch.plans.service import queries
from tellerwatch.plans.statements import load_statements
from tellerwatch.schemas import ARCHIVED_TRANSACTION, MESSAGE, METRICS
from tellerwatch.sources.topic import stream_topic
from tellerwatch.sources.warehouse import read_table
from tellerwatch.storage.layout import ServiceTables
from tellerwatch.storage.outlets import Sink
from tellerwatch.streaming import archiver, deployment, scorer
from tellerwatch.streaming.runner import Run, has_caught_up, supervise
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
    write_tables,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "topic", MESSAGE)


@pytest.fixture
def tables(spark, tmp_path):
    return ServiceTables.at(spark, str(tmp_path / "tables"))


def messages(*payments):
    return [as_message(row) for row in payments]


def test_archive_keeps_highest_offset_across_restarts_and_replays(
    spark, topic, tables, run
):
    def run_archiver():
        seed_rows = [
            (txn, at(0), Decimal("1.00"), "a", "b", "transfer", "completed")
            for txn in ("t1", "old")
        ]
        archiver.seed_archive(
            tables, create_local_df(spark, seed_rows, ARCHIVED_TRANSACTION)
        )
        supervise(archiver.start_archiving(topic.stream(), tables, run))

    topic.deliver(messages(payment(1, 0, 10.005), payment(9, 0, 90.0, txn="t2")))
    run_archiver()
    tombstone = (10, at(5), b"t1", None)
    non_avro_message = (11, at(5), None, b'{"ping": 1}')
    topic.deliver(
        [
            *messages(payment(2, 0, 20.0), payment(12, 0, 1e16, txn="t1")),
            tombstone,
            non_avro_message,
        ]
    )
    run_archiver()
    delete_last_commit(run)
    run_archiver()
    amounts = dict(
        rows_of(tables.archive.read().select("transaction_id", "transaction_amount"))
    )
    assert amounts == {
        "old": Decimal("1.00"),
        "t1": Decimal("10.01"),
        "t2": Decimal("90.00"),
    }
    rejected_df = tables.rejected_messages.read()
    assert_same_rows(
        rejected_df.select("msg_offset", "reason"),
        [(11, "undecodable"), (12, "amount_too_large")],
    )
    assert rows_of(rejected_df.filter("msg_offset = 11").drop("reason")) == [
        non_avro_message
    ]


def test_day_split_across_micro_batches_is_scored_as_one_batch(topic, tables, run):
    topic.deliver(messages(payment(1, 1, 2_000.0), payment(2, DAY, 6_000.0)))
    supervise(scorer.start_daily_scoring(topic.stream(), MODEL, tables, run))
    assert rows_of(tables.alerts.read()) == [("t2", at(2 * DAY))]
    topic.deliver(
        messages(payment(3, 2, 2_000.0), payment(4, 3, 2_000.0, received=2 * DAY))
    )
    for _ in range(2):
        supervise(scorer.start_daily_scoring(topic.stream(), MODEL, tables, run))
    assert_same_rows(
        tables.alerts.read(), [("t1", at(DAY)), ("t3", at(DAY)), ("t2", at(2 * DAY))]
    )
    counts_df = tables.metrics.read().select("updated_at", "messages", "fraud_ids")
    assert_same_rows(
        counts_df, [(at(DAY), 2, 2), (at(2 * DAY), 1, 1), (at(3 * DAY), 1, 0)]
    )
    assert tables.metrics.writes() == 2


def test_refund_in_later_micro_batch_retracts_only_same_day_alerts(topic, tables, run):
    topic.deliver(
        messages(
            payment(1, 1, 6_000.0),
            payment(2, DAY, 6_000.0, txn="t1"),
            payment(3, DAY + 1),
        )
    )
    supervise(scorer.start_daily_scoring(topic.stream(), MODEL, tables, run))
    assert_same_rows(tables.alerts.read(), [("t1", at(2 * DAY)), ("t3", at(2 * DAY))])
    topic.deliver(messages(payment(4, DAY + 2, -6_000.0)))
    supervise(scorer.start_daily_scoring(topic.stream(), MODEL, tables, run))
    assert rows_of(tables.alerts.read()) == [("t1", at(DAY))]
    assert_same_rows(
        tables.metrics.read().select("updated_at", "fraud_ids"),
        [(at(DAY), 1), (at(2 * DAY), 0)],
    )


@pytest.mark.parametrize("pieces", [1, 3, 10])
def test_daily_results_are_independent_of_micro_batching_and_restarts(
    spark, awkward_dir, topic, tables, run, pieces
):
    rows = rows_of(read_table(spark, awkward_dir, "topic_messages"))
    model = queries.load_latest_model(spark, awkward_dir)
    runs = list(
        itertools.batched(
            (rows[start::pieces] for start in range(pieces)), pieces // 2 + 1
        )
    )
    for batches in runs:
        for batch in batches:
            topic.deliver(batch)
        stream_df = stream_topic(spark, str(topic.folder), max_batch=1)
        supervise(
            scorer.start_daily_scoring(stream_df, model, tables, run, Grain.PREDICTIONS)
        )
    assert tables.metrics.writes() == len(runs)
    assert_same_rows(
        tables.alerts.read(),
        run_sql(load_statements()["score_stream_alerts"], awkward_dir),
    )
    metrics_df = tables.metrics.read().select(*METRICS.names)
    assert_same_rows(
        metrics_df, run_sql(load_statements()["score_stream_metrics"], awkward_dir)
    )


def test_large_days_are_committed_separately_and_only_failed_day_is_retried(
    topic, tables, run, monkeypatch
):
    def fail_on_second_day(metrics_df):
        scored_days.append(collect_records(metrics_df)[0]["updated_at"])
        if len(scored_days) == 2:
            raise ConnectionError

    monkeypatch.setattr(scorer, "batch_budget", lambda spark: 1)
    scored_days = []
    notifying_tables = tables.notifying("metrics", fail_on_second_day)
    topic.deliver(messages(*(payment(day, day * DAY) for day in range(3))))
    with pytest.raises(ConnectionError):
        supervise(
            scorer.start_daily_scoring(topic.stream(), MODEL, notifying_tables, run)
        )
    supervise(scorer.start_daily_scoring(topic.stream(), MODEL, notifying_tables, run))
    assert scored_days == [at(DAY), at(2 * DAY), at(2 * DAY), at(3 * DAY)]
    assert tables.metrics.read().count() == 3


def test_each_batch_is_published_and_updates_summary_without_double_counting(
    spark, topic, tables, run, tmp_path
):
    notifying_tables = tables.notifying(
        "alerts", Sink("json", {"path": str(tmp_path / "sent")})
    )
    notifying_tables = notifying_tables.notifying(
        "metrics", lambda _: export_summary(tables.metrics.read(), str(tmp_path))
    )
    for seq, seconds, amount in (
        (1, 0, 6_000.0),
        (2, DAY, 100.0),
        (3, DAY + 600, 6_000.0),
    ):
        topic.deliver(messages(payment(seq, seconds, amount)))
        supervise(
            scorer.start_daily_scoring(topic.stream(), MODEL, notifying_tables, run)
        )
    assert_same_rows(
        spark.read.json(str(tmp_path / "sent")).select("transaction_id"),
        [("t1",), ("t3",)],
    )
    summaries = [
        json.loads(file.read_text()) for file in sorted(tmp_path.glob("summary-*.json"))
    ]
    assert [summary["total_transactions_count"] for summary in summaries] == [1, 2, 3]


def test_live_query_scores_new_messages_and_replay_overwrites_batch(topic, tables, run):
    live_config = replace(run, interval="100 milliseconds")
    started_at = datetime.now(UTC)
    topic.deliver(messages(payment(1, 1, 6_000.0)))
    query = scorer.start_live_scoring(topic.stream(), MODEL, tables, live_config)
    query.processAllAvailable()
    topic.deliver(messages(payment(2, 500, 7_000.0), payment(3, 900)))
    supervise(query, until=lambda: tables.alerts.writes() == 2)
    assert tables.metrics.writes() == 2
    delete_last_commit(live_config)
    query = scorer.start_live_scoring(topic.stream(), MODEL, tables, live_config)
    supervise(query, until=lambda: has_caught_up(query))
    first_batch, second_batch = collect_records(
        tables.metrics.read().orderBy("updated_at")
    )
    assert (
        started_at
        < first_batch["updated_at"]
        < second_batch["updated_at"]
        < datetime.now(UTC)
    )
    assert dict(rows_of(tables.alerts.read())) == {
        "t1": first_batch["updated_at"],
        "t2": second_batch["updated_at"],
    }
    assert second_batch["total_detection_time"] == int(
        (second_batch["updated_at"] - at(500)).total_seconds()
    )
    assert (second_batch["total_transactions_count"], tables.metrics.writes()) == (2, 3)


def test_both_consumers_stop_when_one_fails_and_resume_independently(
    spark, topic, tables, tmp_path
):
    checkpoints = str(tmp_path / "checkpoints")
    regular_file = tmp_path / "file"
    regular_file.touch()
    broken_tables = replace(
        tables, alerts=replace(tables.alerts, path=str(regular_file))
    )
    topic.deliver(messages(payment(1, 1, 6_000.0)))
    with pytest.raises(StreamingQueryException):
        deployment.run_consumers(
            topic.stream(),
            MODEL,
            broken_tables,
            checkpoints,
            interval="100 milliseconds",
        )
    assert not spark.streams.active
    supervise(
        scorer.start_daily_scoring(
            topic.stream(), MODEL, tables, deployment.scoring_run_config(checkpoints)
        )
    )
    supervise(
        archiver.start_archiving(
            topic.stream(), tables, deployment.archive_run_config(checkpoints)
        )
    )
    assert rows_of(tables.alerts.read()) == [("t1", at(DAY))]
    assert tables.archive.read().count() == 1


def test_writes_from_different_queries_are_not_deduplicated(topic, tables, tmp_path):
    topic.deliver([(1, at(0), None, b"damaged for the test")])
    for name in ("first", "second"):
        supervise(
            archiver.start_archiving(topic.stream(), tables, Run(str(tmp_path / name)))
        )
    assert tables.rejected_messages.read().count() == 2


def test_scoring_fails_without_a_model(spark, tmp_path):
    with pytest.raises(NoModelError):
        queries.score_stream_alerts(spark, write_tables(tmp_path))


def scored_and_fraud_ids(batch, scales, centres):
    members = brute_force.members(batch, slide=30)
    points = brute_force.scaled([point for _, point in members], scales)
    flagged = (
        row
        for (row, _), point in zip(members, points, strict=True)
        if brute_force.nearest_cluster(point, centres)
    )
    return {row["transaction_id"] for row, _ in members}, {
        row["transaction_id"] for row in flagged
    }


@pytest.fixture(scope="module")
def decoded(spark, awkward_dir):
    return collect_records(
        decode_messages(read_table(spark, awkward_dir, "topic_messages"))
    )


def test_live_scoring_counts_each_transaction_once(spark, awkward_dir, decoded):
    model = queries.load_latest_model(spark, awkward_dir)
    scored_ids, fraud_ids = scored_and_fraud_ids(decoded, model.scales, model.centres)
    (batch,) = collect_records(queries.stream_live_scoring(spark, awkward_dir))
    assert (batch["total_transactions_count"], batch["fraud_transactions_count"]) == (
        len(scored_ids),
        len(fraud_ids),
    )


def test_end_to_end_training_scoring_and_summary(spark, awkward_dir, decoded):
    (summary,) = collect_records(queries.train_score_summarize(spark, awkward_dir))
    scales = summary["scales"]
    centres = [summary["normal_centre"], summary["fraud_centre"]]
    points = brute_force.points(collect_records(training_records(spark, awkward_dir)))
    assert scales == pytest.approx(brute_force.standard_deviations(points))
    brute_force.assert_converged(brute_force.scaled(points, scales), centres)
    rows_by_day = defaultdict(list)
    for row in decoded:
        rows_by_day[row["received_at"].date()].append(row)
    scored_ids, fraud_ids = zip(
        *(
            scored_and_fraud_ids(batch, scales, centres)
            for batch in rows_by_day.values()
        ),
        strict=True,
    )
    assert summary["total_transactions_count"] == sum(map(len, scored_ids))
    assert summary["fraud_transactions_count"] == sum(map(len, fraud_ids))
    assert summary["fraud_transactions_pct"] == pytest.approx(
        100 * sum(map(len, fraud_ids)) / sum(map(len, scored_ids))
    )
    assert summary["alerts"] == len(set().union(*fraud_ids)) > 0
