"""Test a hand-calculated example from features to dashboard, plus outputs that have no reference SQL."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tellerwatch.frames import create_local_df
from tellerwatch.jobs import maintenance
from tellerwatch.jobs.dashboard import export_summary
from tellerwatch.operators import features, kpi, metrics
from tellerwatch.plans import feed
from tellerwatch.plans.dashboard.queries import kpi_summary, kpi_summary_json
from tellerwatch.plans.features.queries import window_member_pages
from tellerwatch.schemas import ALERT, METRIC_TOTALS, METRICS
from tellerwatch.storage.layout import ServiceTables
from tests import brute_force
from tests.support import (
    MODEL,
    assert_same_rows,
    at,
    create_feed_df,
    payment,
    collect_records,
    rows_of,
)

PAYMENTS = [
    payment(1, 10, 100.0),
    payment(2, 20, 6_000.0, status="failed"),
    payment(3, 50, 50.25),
    payment(4, 20, 20.0, "b"),
]


def compute_outcomes(spark, payments, grain):
    batch_df = create_feed_df(spark, payments).withColumn("updated_at", F.lit(at(120)))
    return metrics.id_outcomes(batch_df, MODEL, "feed_seq", grain)


def test_sliding_windows_overlap_by_half(spark):
    expected = [
        ("a", at(-30), 2, 6_100.0, 1),
        ("a", at(0), 3, 6_150.25, 1),
        ("a", at(30), 1, 50.25, 0),
        ("b", at(-30), 1, 20.0, 0),
        ("b", at(0), 1, 20.0, 0),
    ]
    assert_same_rows(
        features.window_features(create_feed_df(spark, PAYMENTS), features.SLIDING),
        expected,
    )


@pytest.mark.parametrize(
    ("payments", "grain", "totals"),
    [
        (PAYMENTS, metrics.Grain.PREDICTIONS, (8, 5, 490, 90, 12_250, 0, 2)),
        (PAYMENTS, metrics.Grain.TRANSACTIONS, (4, 3, 280, 20, 6_150, 0, 1)),
        (
            [payment(1, 0, 20.0), payment(2, 0, 20.0, txn="t1")],
            metrics.Grain.PREDICTIONS,
            (8, 0, 0, 160, 0, 0, 0),
        ),
    ],
)
def test_batch_totals(spark, payments, grain, totals):
    assert rows_of(
        metrics.batch_metrics(compute_outcomes(spark, payments, grain)).select(
            *METRIC_TOTALS
        )
    ) == [totals]


def test_example_produces_expected_alerts_and_dashboard_cards(spark):
    scored_df = compute_outcomes(spark, PAYMENTS, metrics.Grain.PREDICTIONS)
    assert_same_rows(
        metrics.batch_alerts(scored_df),
        [("t1", at(120)), ("t2", at(120)), ("t3", at(120))],
    )
    cards = collect_records(kpi.dashboard_cards(metrics.batch_metrics(scored_df)))
    assert [card["card_value"] for card in cards] == [
        "8",
        "5",
        "62.5%",
        "1.6m",
        "$30.00",
        "$2450.00",
        "0.0%",
        "40.0%",
    ]
    assert {card["last_updated"] for card in cards} == {"00:02:00"}


def test_json_summary_matches_kpi_summary(spark, awkward_dir):
    (summary,) = collect_records(kpi_summary(spark, awkward_dir))
    expected = {
        **summary,
        "updated_at": f"{summary['updated_at']:%Y-%m-%dT%H:%M:%S.%fZ}",
    }
    assert json.loads(kpi_summary_json(spark, awkward_dir).first().value) == expected


def test_empty_metrics_export_zero_kpis_and_no_timestamp(spark, tmp_path):
    export_summary(create_local_df(spark, [], METRICS), str(tmp_path))
    (file,) = tmp_path.glob("summary-*.json")
    assert json.loads(file.read_text()) == {
        **dict.fromkeys(kpi.KPI_DEFINITIONS, 0),
        "updated_at": "N/A",
    }


def test_pages_contain_each_window_member_exactly_once(
    spark, awkward_dir, everything_hot
):
    ids_by_window = defaultdict(list)
    for page in collect_records(window_member_pages(spark, awkward_dir)):
        ids_by_window[page["sender_account"], page["window_start"].timestamp()] += page[
            "transactions_ids"
        ]
    for window, rows in brute_force.windows(
        collect_records(feed(spark, awkward_dir)), slide=30
    ).items():
        expected_ids = [
            row["transaction_id"] for row in rows if row["transaction_id"] is not None
        ]
        assert sorted(ids_by_window.pop(window, [])) == sorted(expected_ids)
    assert not ids_by_window


def test_large_window_is_split_into_pages_near_target_size(spark):
    hot_key_df = create_feed_df(spark, [payment(seq, 1) for seq in range(1_000)])
    pages_df = features.window_member_pages(
        hot_key_df, "feed_seq", features.TUMBLING, page_rows=100
    )
    sizes = [size for (size,) in rows_of(pages_df.select(F.size("transactions_ids")))]
    assert (len(sizes), sum(sizes)) == (10, 1_000)
    assert max(sizes) < 150


def test_backfill_overwrites_only_affected_hours(spark, tmp_path):
    maintenance.backfill_metrics(
        create_feed_df(spark, [*PAYMENTS, payment(5, 3_600)]), MODEL, str(tmp_path)
    )
    hourly_df = maintenance.backfill_metrics(
        create_feed_df(spark, PAYMENTS[:2]), MODEL, str(tmp_path)
    )
    assert_same_rows(
        hourly_df.select("hour_start", "total_transactions_count"),
        [(at(0), 2), (at(3_600), 1)],
    )


def test_rescoring_is_idempotent(spark, tmp_path):
    alerts = ServiceTables.at(spark, str(tmp_path)).alerts
    archive_df = create_feed_df(spark, PAYMENTS)
    alerts.upsert(
        create_local_df(
            spark, [("t1", at(60)), ("t4", at(60)), ("unknown", at(60))], ALERT
        ),
        "earlier",
    )
    maintenance.rescore(archive_df, alerts.read(), MODEL, alerts.path)
    first_run_alerts = dict(rows_of(alerts.read()))
    maintenance.rescore(archive_df, alerts.read(), MODEL, alerts.path)
    assert dict(rows_of(alerts.read())) == first_run_alerts
    assert set(first_run_alerts) == {"t1", "t2", "t3", "unknown"}
    assert first_run_alerts["t1"] == at(60)
