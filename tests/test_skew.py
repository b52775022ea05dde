"""Tests that skew-aware operators return exact results and distribute hot keys across partitions."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tellerwatch.frames import create_local_df
from tellerwatch.functions.times import SECOND
from tellerwatch.operators import running, skew
from tellerwatch.operators.components import connected_components
from tellerwatch.schemas import LONG, STRING, TIMESTAMP, record
from tests.support import assert_same_rows, at, rows_of

ROWS = 240_000


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame (one third null keys) in a session with AQE and auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 3000) AS key"
    )


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("total").alias("rows")
    )
    return partition_sizes.agg(F.max("rows") / F.sum("rows")).first()[0]


def test_group_totals_avoid_partition_skew(lopsided):
    hot_keys = skew.find_hot_keys(lopsided, ["key"])
    totals_df = skew.with_group_totals(lopsided, hot_keys, {"total": F.count("*")})
    assert list(hot_keys.shares.values()) == [1.0]
    assert sorted(rows_of(totals_df.groupBy("total").count())) == [
        (ROWS // 3000, ROWS * 2 // 3),
        (ROWS // 3, ROWS // 3),
    ]
    assert max_partition_share(totals_df) < 0.2


def test_salted_join_matches_unsalted_join_with_less_skew(lopsided):
    totals_df = lopsided.groupBy("key").agg(F.count("*").alias("total"))
    salted_df = skew.salted_join(
        lopsided, totals_df, skew.find_hot_keys(lopsided, ["key"]), spread_by="id"
    )
    unsalted_df = skew.salted_join(
        lopsided, totals_df, skew.HotKeys(("key",)), spread_by="id"
    )
    assert salted_df.count() == ROWS
    assert salted_df.exceptAll(unsalted_df).isEmpty()
    assert max_partition_share(salted_df) < 0.25
    assert max_partition_share(unsalted_df) > 1 / 3


def test_salt_count_scales_with_key_frequency(spark, everything_hot):
    df = (
        spark.range(2_000)
        .selectExpr("if(id < 1000, -1, id div 10) AS key")
        .union(spark.sql("SELECT -2"))
    )
    salt_counts = dict(
        rows_of(df.select("key", skew.find_hot_keys(df, ["key"]).salts(1_000)))
    )
    assert salt_counts == {-2: 1, -1: 512, **dict.fromkeys(range(100, 200), 8)}


def test_finds_all_hot_keys_at_high_cardinality(spark, everything_hot):
    df = spark.range(60_000).selectExpr("id % 6000 AS key")
    hot_keys = skew.find_hot_keys(df, ["key"])
    assert df.filter(~hot_keys.is_hot()).isEmpty()
    totals_df = skew.with_group_totals(df, hot_keys, {"total": F.count("*")})
    assert rows_of(totals_df.groupBy("total").count()) == [(10, 60_000)]


def test_running_totals_accumulate_across_blocks(spark):
    rng = random.Random(2)
    values = [rng.randrange(-50, 100) for _ in range(500)]
    rows = [(2**60 + index, value, value) for index, value in enumerate(values)]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), record(place=LONG, total=LONG, peak=LONG)
    )
    expected = zip(
        itertools.count(2**60),
        itertools.accumulate(values),
        itertools.accumulate(values, max),
    )
    assert_same_rows(
        running.running_totals(
            df, "place", {"total": running.SUM, "peak": running.MAX}
        ),
        list(expected),
    )


@pytest.mark.parametrize("include_now", [True, False])
def test_trailing_totals_of_hot_and_cold_keys(spark, everything_hot, include_now):
    rng = random.Random(3)
    keys = ["hot"] * 150 + [f"cold-{i % 40}" for i in range(120)]
    micros = [
        rng.randrange(12) * SECOND // 4 + rng.choice([0, 0, 1, -1, 700]) for _ in keys
    ]
    events = list(zip(itertools.count(1), keys, micros))

    def expected_total(key, now):
        return sum(
            seq
            for seq, event_key, time in events
            if event_key == key and now - SECOND <= time < now + include_now
        )

    schema = record(seq=LONG, key=STRING, time=TIMESTAMP, total=LONG)
    df = create_local_df(
        spark, [(seq, key, at(time / SECOND), seq) for seq, key, time in events], schema
    )
    totals_df = running.trailing_totals(
        df,
        "key",
        "time",
        SECOND,
        {"total": running.SUM},
        include_now=include_now,
        spread_by="seq",
    )
    assert_same_rows(
        totals_df.select("seq", "total"),
        [(seq, expected_total(key, now) or None) for seq, key, now in events],
    )


def test_connected_components_converges_quickly_on_long_chain(spark, tmp_path):
    chain = random.Random(4).sample(range(1, 201), 200)
    edges_df = create_local_df(
        spark, [*itertools.pairwise(chain), (901, 900)], record(one=LONG, other=LONG)
    )
    roots_df = connected_components(edges_df, str(tmp_path))
    assert_same_rows(roots_df, [*((node, 1) for node in range(2, 201)), (901, 900)])
    assert len(list(tmp_path.iterdir())) <= 10
