"""Boundary tests for each rule, with hand-calculated expected results. All payments and malformed messages are synthetic."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tellerwatch.jobs import intake, maintenance
from tellerwatch.plans import feed, load_latest_model
from tellerwatch.plans.catalog import named_queries
from tellerwatch.sources.training_csv import HEADER as CSV_HEADER
from tellerwatch.sources.warehouse import read_table
from tests.support import (
    DAY,
    HEADER,
    as_message,
    assert_same_rows,
    at,
    encode_avro_body,
    payment,
    rows_of,
    write_tables,
)

TODAY = date(2025, 3, 8)
YESTERDAY = date(2025, 3, 7)
TOMORROW = date(2025, 3, 9)
A, B = "account-000001", "account-0000002"

# Only the amount affects predictions. The centroids are at totals of 0 and 6,000, so windows above 3,000 are flagged as fraud.
AMOUNT_MODEL_ROW = (2, at(0), 0.0, 1_000.0, 0.0, 0.0, 0.0, 0.0, 0.0, 6.0, 0.0)
# An older model whose fraud cluster is 0, with its centroid at a total of 2,000.
SWAPPED_MODEL_ROW = (1, at(0), 0.0, 1_000.0, 0.0, 0.0, 2.0, 0.0, 0.0, 0.0, 0.0)


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, **tables):
        return named_queries()[name](
            spark,
            write_tables(
                tmp_path,
                **{"saved_models": [SWAPPED_MODEL_ROW, AMOUNT_MODEL_ROW], **tables},
            ),
        )

    return run_query


def with_transaction_type(txn_type, row):
    return (*row[:7], txn_type, row[8])


def make_archived_row(
    txn_id, seconds, amount="1.00", sender="a", receiver="b", status="completed"
):
    return (
        txn_id,
        at(seconds),
        amount and Decimal(amount),
        sender,
        receiver,
        "transfer",
        status,
    )


def alerts(*txn_ids):
    return [(txn_id, at(0)) for txn_id in txn_ids]


def message(offset, value, key=None):
    return (offset, at(0), key, value)


def body(txn_id="t", time="2025-03-08 00:00:00", amount=1.0):
    return encode_avro_body(txn_id, time, amount, "a", "b", "transfer", "completed")


VALIDATION_PAYMENTS = [
    payment(1, 0, 10.0, A, receiver=B),
    payment(2, 0, 10_000.0, A, receiver=A, txn="t1"),
    with_transaction_type(
        "Transfer",
        payment(
            3, None, 9.99, "account-12345", receiver=None, txn=None, status="failed "
        ),
    ),
    payment(4, DAY, math.nan, A + "\n", receiver=B, txn=None),
]


def test_validity_report(query):
    counts = {
        "missing_id": 2,
        "repeated_id": 1,
        "missing_time": 1,
        "bad_amount": 2,
        "bad_sender": 2,
    }
    counts |= {
        "bad_receiver": 1,
        "self_transfer": 1,
        "unknown_type": 1,
        "unknown_status": 1,
    }
    expected = [(rule, count, 4, 25.0 * count) for rule, count in counts.items()]
    assert_same_rows(query("validity_report", txn_feed=VALIDATION_PAYMENTS), expected)


def test_split_valid_transactions(query):
    violated_rules = "missing_id,missing_time,bad_amount,bad_sender,bad_receiver,unknown_type,unknown_status"
    expected = [
        (1, "t1", TODAY, "valid", ""),
        (2, "t1", TODAY, "quarantine", "repeated_id,self_transfer"),
        (3, None, None, "quarantine", violated_rules),
        (4, None, TOMORROW, "quarantine", "missing_id,bad_amount,bad_sender"),
    ]
    assert_same_rows(
        query("split_valid_transactions", txn_feed=VALIDATION_PAYMENTS), expected
    )


def test_repeated_transaction_ids(query):
    resent = [
        payment(seq, None, math.nan, None, txn="x", received=9 - seq) for seq in (1, 2)
    ]
    conflicting = [
        payment(3, 0, txn="y"),
        payment(4, 0, txn="y"),
        payment(5, 0, txn="y", status="failed"),
    ]
    non_duplicates = [
        payment(6, 0, txn="Y"),
        payment(7, 0, txn=None),
        payment(8, 0, txn=None),
    ]
    expected = [
        ("x", 2, 1, "resend", 1, 2, at(7), at(8)),
        ("y", 3, 2, "conflict", 3, 5, at(0), at(0)),
    ]
    assert_same_rows(
        query(
            "repeated_transaction_ids", txn_feed=resent + conflicting + non_duplicates
        ),
        expected,
    )


def test_arrival_lateness_profile(query):
    rows = [
        payment(seq, seconds)
        for seq, seconds in enumerate([1_000, 990, 989.999999, None, 400, 2_000])
    ]
    expected = [
        (10, 2, 5, 40.0),
        (60, 1, 5, 20.0),
        (600, 0, 5, 0.0),
        (3_600, 0, 5, 0.0),
        (86_400, 0, 5, 0.0),
    ]
    assert_same_rows(query("arrival_lateness_profile", txn_feed=rows), expected)


def test_amount_bands(query):
    amounts = [10.0, 5_000.0, 5_001.0, 10_000.0, 5_000.5, 9.5, None, math.inf]
    rows = [
        payment(seq, 0, amount, status="failed" if seq < 3 else "FAILED")
        for seq, amount in enumerate(amounts)
    ]
    expected = [
        ("normal", 2, 25.0, 2, 5_010.0, 10.0, 5_000.0),
        ("high", 2, 25.0, 1, 15_001.0, 5_001.0, 10_000.0),
        ("out_of_range", 2, 25.0, 0, 5_010.0, 9.5, 5_000.5),
        ("unusable", 2, 25.0, 0, None, None, None),
    ]
    assert_same_rows(query("amount_bands", txn_feed=rows), expected)


MIXED_TYPE_PAYMENTS = [
    with_transaction_type(txn_type, payment(seq, 0, status=status))
    for seq, (txn_type, status) in enumerate(
        [("payment", "failed"), ("payment", None), ("all", "completed"), (None, "")]
    )
]


def test_failure_rate_by_type(query):
    expected = [
        ("payment", 2, 1, 0, 1, 50.0),
        ("other", 2, 0, 1, 1, 0.0),
        ("all", 4, 1, 1, 2, 25.0),
    ]
    assert_same_rows(
        query("failure_rate_by_type", txn_feed=MIXED_TYPE_PAYMENTS), expected
    )


def test_transaction_type_mix(query):
    missing_type_shares = {
        "transfer": 30.0,
        "deposit": 15.0,
        "purchase": 20.0,
        "donation": 10.0,
    }
    expected = [
        (txn_type, 0, 0.0, share, 0.0)
        for txn_type, share in missing_type_shares.items()
    ]
    expected += [("payment", 2, 50.0, 25.0, 2.0), ("other", 2, 50.0, 0.0, None)]
    assert_same_rows(
        query("transaction_type_mix", txn_feed=MIXED_TYPE_PAYMENTS), expected
    )


def test_load_training_csv(query):
    lines = [
        CSV_HEADER,
        "",
        't,2025-03-08T05:30:01+05:30,-1.5e2," a,b ",,x,failed,spare',
        "u,2025-02-30 00:00:00,$1",
    ]
    expected = [
        ("t", at(1), -150.0, " a,b ", None, "x", "failed", 1),
        ("u", *[None] * 6, 0),
    ]
    assert_same_rows(
        query(
            "load_training_csv", training_lines=[(0, "a.csv", line) for line in lines]
        ),
        expected,
    )


def test_quarantine_topic_messages(query):
    invalid_cases = [
        ("tombstone", None),
        ("no_body", HEADER),
        ("undecodable", HEADER + body()[:-1]),
        ("undecodable", HEADER + body(b"\xff")),
        ("empty_id", HEADER + body("", "never")),
        ("unreadable_time", HEADER + body(time="never", amount=math.nan)),
        ("non_finite_amount", HEADER + body(amount=-math.inf)),
    ]
    rows = [message(offset, value) for offset, (_, value) in enumerate(invalid_cases)]
    result_df = query(
        "quarantine_topic_messages",
        topic_messages=[*rows, message(9, b"other" + body() + b"tail")],
    )
    assert_same_rows(result_df.select("reason", "msg_value"), invalid_cases)


def test_topic_header_audit(query):
    value = b"\xff\x80\x00\x00\x01" + body()
    rows = [
        message(1, None),
        message(2, HEADER[:4], b"t"),
        message(3, value, b"t"),
        message(4, value, b"T"),
    ]
    expected = [
        (None, None, 2, 1, 0, 1, 0, 4, 1, 2),
        (255, 2**31 + 1, 3, 0, 2, 0, 1, 2 * len(value) + 5, 3, 5),
    ]
    assert_same_rows(
        query(
            "topic_header_audit", topic_messages=[*rows, message(5, value[:5], b"x")]
        ),
        expected,
    )


def test_compact_alert_log(query):
    alert_rows = [("x", at(5)), ("x", at(1)), ("x", at(5)), ("x ", at(3))]
    assert_same_rows(
        query("compact_alert_log", alert_log=alert_rows),
        [("x", at(5), at(1), 3, 1), ("x ", at(3), at(3), 1, 0)],
    )


def test_merge_feed_into_archive(query):
    archive_rows = [
        make_archived_row("t1", 0.001, "2.68"),
        make_archived_row("t2", 0),
        make_archived_row("old", 0),
    ]
    feed_rows = [
        payment(1, 0.001999, 2.675),
        payment(2, 0, 1.0),
        payment(3, 0, -0.005),
        payment(4, 0, txn=None),
    ]
    merged_df = query(
        "merge_feed_into_archive",
        txn_archive=archive_rows,
        txn_feed=[*feed_rows, payment(5, None, 1e16, txn="t2")],
    )
    expected = [
        (*archive_rows[0], "unchanged"),
        (*make_archived_row("t2", None, None), "updated"),
        (*archive_rows[2], "untouched"),
    ]
    assert_same_rows(
        merged_df, [*expected, (*make_archived_row("t3", 0, "-0.01"), "inserted")]
    )


def test_reconcile_topic_with_archive(query):
    archive_rows = [
        make_archived_row("t1", 0, "2.68"),
        make_archived_row("t2", 0, None),
        make_archived_row("only here", 0),
    ]
    topic_payments = [
        payment(1, 0.0009, 2.675),
        payment(2, 0),
        payment(3, 0),
        payment(4, DAY, math.nan, txn="t1"),
    ]
    result_df = query(
        "reconcile_topic_with_archive",
        txn_archive=archive_rows,
        topic_messages=list(map(as_message, topic_payments)),
    )
    assert_same_rows(result_df, [(TODAY, 3, 1, 1, 1, 2)])


def test_burst_episodes(query):
    burst_rows = [
        payment(1, -60, receiver=None),
        payment(2, 0, math.nan, status="failed"),
        payment(3, 60, txn=None),
    ]
    non_burst_rows = [
        payment(4, 120.000001),
        payment(5, 120.000001),
        *(payment(seq, 0, sender=None) for seq in (6, 7, 8)),
    ]
    assert_same_rows(
        query("burst_episodes", txn_feed=burst_rows + non_burst_rows),
        [("a", at(-60), at(60), 3, 200.0, 1, 1)],
    )


def test_multi_horizon_features(query):
    result_df = query(
        "multi_horizon_features",
        txn_feed=[payment(1, 1_799.999999, 1.0), payment(2, 1_800, 2.0)],
    )
    minute_windows = [(60, 1_740, 1.0), (60, 1_770, 3.0), (60, 1_800, 2.0)]
    hour_and_day_windows = [
        (3_600, -1_800, 1.0),
        (3_600, 0, 3.0),
        (3_600, 1_800, 2.0),
        (DAY, -DAY / 2, 3.0),
        (DAY, 0, 3.0),
    ]
    expected = [
        (duration, at(start), total)
        for duration, start, total in minute_windows + hour_and_day_windows
    ]
    assert_same_rows(
        result_df.select("window_seconds", "window_start", "window_total_amount"),
        expected,
    )


def test_receiver_fan_in_windows(query):
    rows = [
        payment(seq, 0, 1.5, sender, receiver=None)
        for seq, sender in enumerate(["a", "a", "A", None])
    ]
    expected = [(None, at(start), 4, 6.0, 0, 2) for start in (-30, 0)]
    assert_same_rows(
        query("receiver_fan_in_windows", txn_feed=[*rows, payment(9, None)]), expected
    )


def test_window_members(query):
    rows = [
        payment(seq, 29, 1.0, txn=txn_id)
        for seq, txn_id in enumerate(["😀", "￮", "x", "x"])
    ]
    result_df = query(
        "window_members", txn_feed=[*rows, payment(9, 30, None, txn=None)]
    ).drop("sender_account")
    sorted_ids = ["x", "x", "￮", "😀"]
    expected = [
        (at(-30), at(30), 4, 4.0, 0, sorted_ids),
        (at(0), at(60), 5, 4.0, 0, sorted_ids),
        (at(30), at(90), 1, 0.0, 0, []),
    ]
    assert_same_rows(result_df, expected)


# Only the 30-90 second window contains both large payments and is flagged as fraud. The third is exactly on the decision boundary.
WINDOW_BOUNDARY_PAYMENTS = [
    payment(1, 59, 2_000.0),
    payment(2, 60, 2_000.0),
    payment(3, 0, 3_000.0, "tie"),
]


def test_transaction_verdicts(query):
    extra_rows = [
        payment(4, 59, 0.0, txn="t1"),
        payment(5, 600, txn="t2"),
        payment(6, None),
    ]
    expected = [
        ("t1", 2, 1, True, at(30)),
        ("t2", 4, 1, True, at(30)),
        ("t3", 2, 0, False, None),
    ]
    assert_same_rows(
        query("transaction_verdicts", txn_feed=WINDOW_BOUNDARY_PAYMENTS + extra_rows),
        expected,
    )


def test_transactions_with_predictions(query):
    rows = [
        WINDOW_BOUNDARY_PAYMENTS[0],
        payment(2, 60, 2_000.0, txn=None),
        payment(3, None, 7.0, txn="t1", status="failed"),
    ]
    expected = [(1, 1, at(0), "t1", 2_000.0, 0, 0), (1, 1, at(30), "t1", 2_000.0, 0, 1)]
    expected += [(3, 1, at(0), "t1", 7.0, 1, 0), (3, 1, at(30), "t1", 7.0, 1, 1)]
    assert_same_rows(query("transactions_with_predictions", txn_feed=rows), expected)


def test_train_serve_skew(query):
    rows = [
        *WINDOW_BOUNDARY_PAYMENTS,
        payment(4, 600, 3_001.0),
        payment(5, 601, 0.0, txn=None),
    ]
    assert_same_rows(
        query("train_serve_skew", txn_feed=rows), [(TODAY, 4, 1, 3, 2, 200.0)]
    )


def test_farthest_windows(query):
    result_df = query(
        "farthest_windows",
        txn_feed=[
            *WINDOW_BOUNDARY_PAYMENTS,
            payment(4, 90, 4_000.0, "B"),
            payment(5, 90, 9e9, None),
        ],
    )
    expected_today = [
        (TODAY, 1, "B", at(60), 4.0),
        (TODAY, 2, "a", at(30), 4.0),
        (TODAY, 3, "tie", at(0), 3.0),
    ]
    projected_df = result_df.select(
        "event_date", "place", "sender_account", "window_start", "distance"
    )
    assert_same_rows(
        projected_df, [*expected_today, (YESTERDAY, 1, "tie", at(-30), 3.0)]
    )


def test_batch_border_effect(query):
    payment_and_refund = [
        payment(4, 0, 4_000.0, "r", received=59.999999),
        payment(5, 30, -4_000.0, "r", received=60),
    ]
    expected = [("a", at(30), 2, 2, 1, 0, 2), ("r", at(0), 2, 2, 0, 1, 0)]
    assert_same_rows(
        query(
            "batch_border_effect",
            txn_feed=WINDOW_BOUNDARY_PAYMENTS + payment_and_refund,
        ),
        expected,
    )


def test_model_version_comparison(query):
    rows = [
        *WINDOW_BOUNDARY_PAYMENTS,
        payment(4, 0, 999.0, "small"),
        payment(5, 0, 1_000.0, "tie for the older"),
    ]
    assert_same_rows(
        query("model_version_comparison", txn_feed=rows), [(1, 2, 2, 0, 1, 60.0)]
    )


def test_rules_versus_model(query):
    burst_rows = [payment(1, 0), payment(2, 60), payment(3, 60)]
    high_amount_rows = [
        payment(4, 0, 5_001.0, "high"),
        payment(5, 0, 10_000.5, "beyond"),
        payment(6, 0, 6_000.0, None),
    ]
    expected = [
        (True, False, 2, 0, 0.0),
        (False, True, 1, 1, 100.0),
        (False, False, 2, 1, 50.0),
    ]
    assert_same_rows(
        query("rules_versus_model", txn_feed=burst_rows + high_amount_rows), expected
    )


# Yields two feature vectors for a minute with three rows totalling 4,500, and one with a total of -1.
MINUTE_WINDOW_PAYMENTS = [
    payment(1, 0, 2_000.0),
    payment(2, 59, 2_000.0, status="failed"),
    payment(3, 1, 500.0, txn=None),
    payment(4, 60, -1.0, None),
]


def test_cluster_distribution(query):
    expected = [(0, 1, 33.33, 1.0, -1.0, 0.0, 0), (1, 2, 66.67, 3.0, 4_500.0, 1.0, 1)]
    assert_same_rows(
        query("cluster_distribution", txn_feed=MINUTE_WINDOW_PAYMENTS), expected
    )


def test_cluster_plot_grid(query):
    expected = [
        (0, 1, 0, -1, 1, -1.0),
        (1, 3, 1, 9, 2, 4_500.0),
        (1, 1, 0, None, 1, 2e12),
    ]
    assert_same_rows(
        query(
            "cluster_plot_grid",
            txn_feed=[*MINUTE_WINDOW_PAYMENTS, payment(5, 600, 2e12)],
        ),
        expected,
    )


def test_fraud_cluster_check(query):
    expected = [(1, 0, 2.0, True, 2, 4_500.0), (1, 1, 0.0, False, 0, None)]
    expected += [(2, 0, 0.0, False, 0, None), (2, 1, 6.0, True, 2, 4_500.0)]
    assert_same_rows(
        query("fraud_cluster_check", txn_feed=MINUTE_WINDOW_PAYMENTS[:3]), expected
    )


def test_feature_drift_daily(query):
    lines = [
        (n, "a.csv", f"t,2025-01-01 00:0{n}:00,{amount}")
        for n, amount in enumerate([10, 20, 30])
    ]
    result_df = query(
        "feature_drift_daily", training_lines=lines, txn_feed=[payment(1, 0, 45.0)]
    ).drop("event_date")
    zero_variance_features = [
        ("count", 1, 1.0, None, 1.0, 0.0, None),
        ("failed", 1, 0.0, None, 0.0, 0.0, None),
    ]
    assert_same_rows(
        result_df, [("amount", 1, 45.0, None, 20.0, 10.0, 2.5), *zero_variance_features]
    )


def test_kpi_hourly_trend(query):
    int32_max = 2**31 - 1
    metric_rows = [
        (at(0), 6, 2, 9, int32_max, 50, 1, None),
        (at(3_599), 4, None, 1, int32_max, 0, 1, 1),
        (at(3_600), *[None] * 7),
    ]
    expected = [
        (at(0), 2, 10, 2, 20.0, 5.0, int32_max / 4, 25.0, 25.0, 50.0),
        (at(3_600), 1, 0, 0, *[0.0] * 6),
    ]
    assert_same_rows(query("kpi_hourly_trend", metrics_log=metric_rows), expected)


def test_alert_details(query):
    alert_rows = [("x", at(1)), ("x", at(9.9)), ("X", at(0))]
    archive_row = make_archived_row("x", 10.1)
    expected = [
        (*archive_row, at(9.9), True, -1),
        ("X", *[None] * 6, at(0), False, None),
    ]
    assert_same_rows(
        query(
            "alert_details",
            alert_log=alert_rows,
            txn_archive=[archive_row, make_archived_row("y", 0)],
        ),
        expected,
    )


def test_alert_prior_activity(query):
    archive_rows = [
        make_archived_row("too old", -0.001),
        make_archived_row("x", 0, "2.50", status="failed"),
        make_archived_row("blank", 5, None),
    ]
    archive_rows += [
        make_archived_row("y", DAY),
        make_archived_row("same time", DAY),
        make_archived_row("z", 9 * DAY),
    ]
    result_df = query(
        "alert_prior_activity",
        txn_archive=archive_rows,
        alert_log=alerts("x", "y", "y", "z"),
    )
    expected = [
        ("x", 1, 0, 0, 1, at(-0.001)),
        ("y", 2, 1, 1, Decimal("2.50"), at(5)),
        ("z", 0, 0, 0, 0, at(DAY)),
    ]
    assert_same_rows(
        result_df.drop("sender_account", "transaction_timestamp"), expected
    )


def test_alert_rate_breakdown(query):
    archive_rows = [
        make_archived_row("x", -1, "9.00"),
        make_archived_row("y", -3_600, None),
        make_archived_row("z", None, "3.00"),
    ]
    hourly_stats = [
        ("23", 2, 1, 50.0, 0.0, 9.0),
        ("unknown", 1, 0, 0.0, 3.0, 0.0),
        ("all", 3, 1, 100 / 3, 1.5, 9.0),
    ]
    expected = [
        (txn_type, *stats) for txn_type in ("transfer", "all") for stats in hourly_stats
    ]
    assert_same_rows(
        query(
            "alert_rate_breakdown", txn_archive=archive_rows, alert_log=alerts("x", "x")
        ),
        expected,
    )


ACCOUNT_TRANSACTIONS = [
    make_archived_row("w", 0, "1.10"),
    make_archived_row("x", 59.999, "2.20"),
    make_archived_row("y", 60, None, receiver="c", status="failed"),
    make_archived_row("z", None, "4.40", "b", None, "pending"),
]


def test_receiver_exposure(query):
    result_df = query(
        "receiver_exposure",
        txn_archive=ACCOUNT_TRANSACTIONS,
        alert_log=alerts("x", "y", "z"),
    )
    assert_same_rows(
        result_df, [("b", 2, 1, Decimal("3.30"), Decimal("2.20"), 1, True)]
    )


def test_sender_risk_profile(query):
    expected = [
        ("a", 3, 1, 1, 100 / 3, Decimal("3.30"), 0, 2, 2),
        ("b", 1, 0, 0, 0.0, Decimal("4.40"), 0, 0, 0),
    ]
    assert_same_rows(
        query(
            "sender_risk_profile",
            txn_archive=ACCOUNT_TRANSACTIONS,
            alert_log=alerts("y"),
        ),
        expected,
    )


def test_top_alerted_senders_daily(query):
    archive_rows = [
        make_archived_row(f"t{n}", 0, sender=f"s{n:02d}") for n in range(22)
    ] + [make_archived_row("more", 1, None, "s21")]
    result_df = query(
        "top_alerted_senders_daily",
        txn_archive=archive_rows,
        alert_log=alerts(*(row[0] for row in archive_rows)),
    )
    tied_senders_by_name = [(TODAY, n + 2, f"s{n:02d}", 1, 1, 22) for n in range(19)]
    assert_same_rows(result_df, [(TODAY, 1, "s21", 2, 1, 22), *tied_senders_by_name])


def test_trace_alerted_funds(query):
    transfer_chain = [
        make_archived_row(f"hop{n}", 3_600 * n, sender=f"s{n}", receiver=f"s{n + 1}")
        for n in range(7)
    ]
    too_soon, too_late = (
        make_archived_row(f"at {seconds}", seconds, sender="s1")
        for seconds in (0, 3_600.001)
    )
    archive_rows = [
        *transfer_chain,
        too_soon,
        too_late,
        make_archived_row("failed", 5, sender="s1", status="failed"),
    ]
    result_df = query(
        "trace_alerted_funds", txn_archive=archive_rows, alert_log=alerts("hop0")
    )
    assert_same_rows(
        result_df.select("transaction_id", "hops"), [(f"hop{n}", n) for n in range(6)]
    )


@pytest.mark.parametrize("job", ["split", "compact", "merge", "backfill", "rescore"])
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    feed_df = feed(spark, awkward_dir)
    model = load_latest_model(spark, awkward_dir)
    archive_df = read_table(spark, awkward_dir, "txn_archive")
    alert_log_df = read_table(spark, awkward_dir, "alert_log")
    run_job = {
        "split": lambda: intake.split_by_validity(feed_df, first_path, second_path),
        "compact": lambda: [maintenance.compact_alerts(alert_log_df, first_path)],
        "merge": lambda: [
            maintenance.merge_into_archive(archive_df, feed_df, first_path, second_path)
        ],
        "backfill": lambda: [maintenance.backfill_metrics(feed_df, model, first_path)],
        "rescore": lambda: [
            maintenance.rescore(archive_df, alert_log_df, model, first_path)
        ],
    }[job]
    for first_run_rows, second_run_df in zip(
        list(map(rows_of, run_job())), run_job(), strict=True
    ):
        assert first_run_rows
        assert_same_rows(second_run_df, first_run_rows)
