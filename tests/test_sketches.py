"""Test that sketch estimates match the exact values within their documented error bounds."""

import math
import statistics
from collections import Counter, defaultdict

import pytest

from tellerwatch.functions.rules import EXPECTED_TYPE_PCT
from tellerwatch.operators import sketches
from tellerwatch.plans import feed
from tellerwatch.plans.investigations.queries import approx_latency_quantiles
from tellerwatch.plans.quality.queries import (
    approx_active_accounts,
    approx_amount_quantiles,
    approx_heavy_senders,
)
from tellerwatch.sources.warehouse import read_table
from tests.support import collect_records, rows_of


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def check_quantiles(row, observed, quantiles):
    sorted_values = sorted(observed)
    size = len(observed)
    for name, probability in quantiles.items():
        lower_bound = sorted_values[
            max(math.floor((probability - 0.001) * size), 1) - 1
        ]
        upper_bound = sorted_values[
            min(math.ceil((probability + 0.001) * size) + 1, size) - 1
        ]
        assert lower_bound <= row[name] <= upper_bound


def test_distinct_counts(spark, data_dir):
    rows_by_period = defaultdict(list, all=[])
    for row in collect_records(feed(spark, data_dir)):
        if row["transaction_timestamp"]:
            rows_by_period["all"].append(row)
            rows_by_period[f"{row['transaction_timestamp']:%Y-%m-%d}"].append(row)
    result = rows_of(approx_active_accounts(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (period, len(rows)) for period, rows in rows_by_period.items()
    )
    for period, _, *estimates in result:
        columns = ("sender_account", "receiver_account", "transaction_id")
        exact_counts = [
            len({row[name] for row in rows_by_period[period]} - {None})
            for name in columns
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_amount_quantiles(spark, data_dir):
    amounts_by_type = defaultdict(list)
    for txn_type, amount in rows_of(
        feed(spark, data_dir).select("transaction_type", "transaction_amount")
    ):
        if amount is not None and math.isfinite(amount):
            amounts_by_type[
                txn_type if txn_type in EXPECTED_TYPE_PCT else "other"
            ].append(amount)
    result = collect_records(approx_amount_quantiles(spark, data_dir))
    assert sorted(row["type_group"] for row in result) == sorted(amounts_by_type)
    for row in result:
        amounts = amounts_by_type[row["type_group"]]
        assert (row["amounts"], row["max_amount"]) == (len(amounts), max(amounts))
        check_quantiles(row, amounts, sketches.AMOUNT_QUANTILES)


def test_latency_quantiles(spark, data_dir):
    event_times = dict(
        rows_of(
            read_table(spark, data_dir, "txn_archive").select(
                "transaction_id", "transaction_timestamp"
            )
        )
    )
    latencies_by_day = defaultdict(list)
    for txn, alerted_at in dict(
        sorted(rows_of(read_table(spark, data_dir, "alert_log")))
    ).items():
        if event_times.get(txn):
            latencies_by_day[alerted_at.date()].append(
                math.floor(alerted_at.timestamp())
                - math.floor(event_times[txn].timestamp())
            )
    result = collect_records(approx_latency_quantiles(spark, data_dir))
    assert sorted(row["alert_date"] for row in result) == sorted(latencies_by_day)
    for row in result:
        latencies = latencies_by_day[row["alert_date"]]
        assert (row["alerts"], row["max_seconds"]) == (len(latencies), max(latencies))
        assert row["mean_seconds"] == pytest.approx(statistics.mean(latencies))
        check_quantiles(row, latencies, sketches.LATENCY_QUANTILES)


def check_heavy_senders(result_df, transactions_df):
    counts = Counter(
        sender
        for (sender,) in rows_of(transactions_df.select("sender_account"))
        if sender is not None
    )
    reported = rows_of(result_df)
    total = counts.total()
    assert {row[0] for row in reported} >= {
        sender for sender, count in counts.items() if count >= 0.005 * total
    }
    for sender, estimate, reported_total in reported:
        assert reported_total == total
        assert counts[sender] >= 0.004 * total
        assert abs(estimate - counts[sender]) <= 0.001 * total


def test_heavy_senders(spark, data_dir):
    check_heavy_senders(approx_heavy_senders(spark, data_dir), feed(spark, data_dir))


def test_heavy_senders_when_cardinality_exceeds_sketch_capacity(spark):
    sender_expr = "CASE WHEN id % 200 = 0 THEN 'at the threshold' WHEN id % 260 = 1 THEN 'below it' ELSE string(id) END"
    transactions_df = spark.range(200_000, numPartitions=4).selectExpr(
        f"{sender_expr} AS sender_account"
    )
    check_heavy_senders(sketches.heavy_senders(transactions_df), transactions_df)
