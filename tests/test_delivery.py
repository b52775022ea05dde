"""Tests for batch delivery to an external store and for the dashboard summary."""

import json
from decimal import Decimal

import pytest

from tellerwatch.schemas import MESSAGE
from tellerwatch.storage.layout import ServiceTables
from tellerwatch.storage.outlets import (
    STORE_TABLES,
    DeliveryError,
    OutsideStore,
    read_deliveries,
)
from tellerwatch.streaming import dashboard, delivery, scorer
from tellerwatch.streaming.runner import supervise
from tests.support import (
    DAY,
    MODEL,
    FileStreamSource,
    as_message,
    assert_same_rows,
    at,
    payment,
    rows_of,
)

DAYS = [at(day * DAY).date() for day in range(3)]


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "topic", MESSAGE)


@pytest.fixture
def sent(monkeypatch):
    """Record the table and day index of every successful write to an external store."""
    writes, original_send = [], OutsideStore.send

    def send_and_record(store, table, batch_date, df):
        original_send(store, table, batch_date, df)
        writes.append((table, DAYS.index(batch_date)))

    monkeypatch.setattr(OutsideStore, "send", send_and_record)
    return writes


def test_retries_only_the_failed_batch(spark, topic, run, tmp_path, sent):
    def run_delivery():
        sent.clear()
        supervise(
            delivery.start_delivery(
                topic.stream(), MODEL, OutsideStore.in_folder(store_dir), run
            )
        )

    store_dir = str(tmp_path / "store")
    blocking_file = tmp_path / "store" / "fraud_alerts"
    blocking_file.parent.mkdir()
    blocking_file.touch()
    payments = [
        payment(1, 0, 1.0),
        payment(2, 600.0019, 2.005, txn="t1"),
        payment(3, DAY, 6_000.0, txn="t1"),
    ]
    topic.deliver([*map(as_message, payments), (4, at(2 * DAY), b"t1", None)])
    with pytest.raises(DeliveryError, match=f"{DAYS[1]} to fraud_alerts"):
        run_delivery()
    assert sent == [("transactions", 0), ("metrics", 0), ("transactions", 1)]
    blocking_file.unlink()
    run_delivery()
    assert sent == [
        ("transactions", 1),
        ("fraud_alerts", 1),
        ("metrics", 1),
        ("metrics", 2),
    ]
    run_delivery()
    assert sent == []

    common_fields = ("a", "b", "transfer", "completed")
    assert_same_rows(
        read_deliveries(spark, store_dir, "transactions"),
        [
            ("t1", at(600.001), Decimal("2.01"), *common_fields, DAYS[0]),
            ("t1", at(DAY), Decimal(6_000), *common_fields, DAYS[1]),
        ],
    )
    assert rows_of(read_deliveries(spark, store_dir, "fraud_alerts")) == [
        ("t1", at(2 * DAY), DAYS[1])
    ]
    counts_df = read_deliveries(spark, store_dir, "metrics").select(
        "batch_date", "total_transactions_count"
    )
    assert_same_rows(counts_df, list(zip(DAYS, (1, 1, 0), strict=True)))
    replayed_df = spark.read.parquet(f"{store_dir}/transactions/batch_date={DAYS[1]}")
    assert replayed_df.columns == STORE_TABLES["transactions"].names
    assert (replayed_df.count(), replayed_df.distinct().count()) == (2, 1)


def test_updated_daily_batch_is_resent_and_last_write_wins(spark, topic, run, tmp_path):
    store_dir = str(tmp_path / "store")
    for seq in (1, 2):
        topic.deliver([as_message(payment(seq, 600 * seq, 10.0 * seq, txn="t1"))])
        supervise(
            delivery.start_delivery(
                topic.stream(), MODEL, OutsideStore.in_folder(store_dir), run
            )
        )
    assert rows_of(
        read_deliveries(spark, store_dir, "transactions").select("transaction_amount")
    ) == [(20,)]


def test_store_rejects_shared_destinations_and_unknown_tables():
    with pytest.raises(ValueError, match="same place"):
        OutsideStore("csv", {"path": "out"})
    with pytest.raises(ValueError, match="alarms"):
        OutsideStore("csv", {"path": "out/{table}"}, {"alarms": "x"})


def test_summary_refreshes_per_batch_and_counts_rescored_batch_once(
    spark, topic, run, tmp_path, monkeypatch
):
    def score_payments(*payments):
        topic.deliver(list(map(as_message, payments)))
        tables = dashboard.with_summary(
            ServiceTables.at(spark, str(tmp_path / "tables")), str(dashboard_dir)
        )
        supervise(scorer.start_daily_scoring(topic.stream(), MODEL, tables, run))

    monkeypatch.setattr(scorer, "batch_budget", lambda spark: 1)
    dashboard_dir = tmp_path / "dashboard"
    score_payments(payment(1, 0), payment(2, DAY, 6_000.0))
    score_payments(payment(3, DAY + 1, -6_000.0))
    summaries = [
        json.loads(file.read_text())
        for file in sorted(dashboard_dir.glob("summary-*.json"))
    ]
    count_columns = ["total_transactions_count", "fraud_transactions_count"]
    assert [tuple(map(summary.get, count_columns)) for summary in summaries] == [
        (0, 0),
        (1, 0),
        (2, 1),
        (2, 1),
        (3, 0),
    ]
    assert summaries[0]["updated_at"] == "N/A" and {
        len(summary) for summary in summaries
    } == {9}
    summary_df = dashboard.read_summary(
        spark, dashboard.summary_path(str(dashboard_dir))
    )
    assert rows_of(summary_df.select(*count_columns, "updated_at")) == [
        (3, 0, at(2 * DAY))
    ]
