"""Multi-horizon windows are complete, and the number of windows per task stays bounded as the input grows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tellerwatch.operators import features
from tests.support import DAY, START, assert_same_rows, at, create_feed_df, payment

EPOCH_OFFSET_SECONDS = -int(START.timestamp())


@pytest.mark.parametrize(
    ("rows", "sender", "seconds", "windows"),
    [
        pytest.param(400_000, "string(id)", "0", 6 * 400_000, id="many senders"),
        pytest.param(
            576_000,
            "string(NULL)",
            "id * 60",
            2 * 576_000 + 19_201 + 801,
            id="one long history",
        ),
    ],
)
def test_partitions_hold_at_most_one_million_windows(
    spark, rows, sender, seconds, windows
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    transactions_df = session.range(rows).selectExpr(
        f"{sender} AS sender_account",
        f"timestamp_seconds({seconds}) AS transaction_timestamp",
        "1d AS transaction_amount",
        "'completed' AS transaction_status",
    )
    partition_sizes_df = (
        features.horizon_features(transactions_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    total_windows, max_partition_size = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_windows == windows
    assert max_partition_size <= 1_000_000


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(features, "WINDOWS_PER_TASK", 60)
    parallelism = spark.sparkContext.defaultParallelism
    for num_partitions in (parallelism, 3 * parallelism):
        rows = [payment(seq, 0, sender=str(seq)) for seq in range(10 * num_partitions)]
        assert (
            features.horizon_features(
                create_feed_df(spark, rows)
            ).rdd.getNumPartitions()
            == num_partitions
        )


@pytest.mark.parametrize("horizons", [features.HORIZONS, (45, 15, 30), (60,)])
def test_windows_spanning_period_boundaries_are_complete(spark, horizons):
    max_horizon = max(horizons)
    boundaries = [EPOCH_OFFSET_SECONDS + i * max_horizon / 2 for i in range(-70, 70)]
    events = [
        (sender, boundary + offset)
        for boundary in boundaries
        for offset in (-0.25, 0, 0, 7)
        for sender in ("a", None)
    ]
    rows = [payment(-1, None)]
    values_by_window = defaultdict(list)
    for seq, (sender, event_time) in enumerate(events):
        amount, failed = seq / 4, seq % 3 == 0
        rows.append(
            payment(
                seq,
                event_time,
                amount,
                sender,
                status="failed" if failed else "completed",
            )
        )
        for horizon in horizons:
            latest_start = event_time - (event_time - EPOCH_OFFSET_SECONDS) % (
                horizon / 2
            )
            for start in (latest_start, latest_start - horizon / 2):
                values_by_window[horizon, sender, at(start)].append((1, amount, failed))
    expected = [
        (*key, *map(sum, zip(*values, strict=True)))
        for key, values in values_by_window.items()
    ]
    assert_same_rows(
        features.horizon_features(create_feed_df(spark, rows), horizons), expected
    )
