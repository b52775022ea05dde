"""Tests for column expressions against manually computed values."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tellerwatch.frames import create_local_df
from tellerwatch.functions import labels, money, times, vectors
from tellerwatch.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from tests.support import at, rows_of


def assert_expression_results(spark, expression, cases, **input_types):
    """Check `expression` against `cases`, each holding the input column values followed by the expected result."""
    df = create_local_df(spark, [case[:-1] for case in cases], record(**input_types))
    assert [value for (value,) in rows_of(df.select(expression))] == [
        case[-1] for case in cases
    ]


def test_format_count_selects_unit_before_rounding(spark):
    cases = [
        (None, "N/A"),
        (0, "0"),
        (999, "999"),
        (1_000, "1.0K"),
        (1_050, "1.1K"),
        (999_950, "1000.0K"),
    ]
    assert_expression_results(
        spark,
        labels.format_count("n"),
        [*cases, (1_000_000, "1.0M"), (2**40, "1099511.6M")],
        n=LONG,
    )
    assert_expression_results(
        spark, labels.format_count("n"), [(math.nan, "N/A"), (12.5, "13")], n=DOUBLE
    )


def test_format_duration(spark):
    cases = [
        (59, 1, "59.0s"),
        (60, 1, "1.0m"),
        (3_599, 1, "60.0m"),
        (3_600, 1, "1.0h"),
        (490, 5, "1.6m"),
    ]
    edge_cases = [
        (-1, 100, "0.0s"),
        (-7_200, 1, "-7200.0s"),
        (5, 0, "0.0s"),
        (5, None, "N/A"),
    ]
    assert_expression_results(
        spark,
        labels.format_duration("seconds", per="n"),
        cases + edge_cases,
        seconds=LONG,
        n=LONG,
    )


def test_quotients_round_half_away_from_zero_exactly(spark):
    currency_cases = [
        (201, 200, "$1.01"),
        (-201, 200, "$-1.01"),
        (-1, 1_000, "$0.00"),
        (1_234_567, 1, "$1234567.00"),
    ]
    assert_expression_results(
        spark,
        labels.format_currency("amount", per="n"),
        currency_cases,
        amount=LONG,
        n=LONG,
    )
    percent_cases = [
        (7, 2_000, "0.4%"),
        (5, 8, "62.5%"),
        (1, -3, "0.0%"),
        (None, 3, "N/A"),
    ]
    assert_expression_results(
        spark,
        labels.format_percent("part", "whole"),
        percent_cases,
        part=LONG,
        whole=LONG,
    )


def test_parse_time_defaults_to_utc(spark):
    cases = [
        ("2025-03-08 00:00:01", at(1)),
        ("2025-03-08T00:00:01.5Z", at(1.5)),
        ("2025-03-08 05:30:00.000001+05:30", at(0.000001)),
        ("2025-03-07T23:00:00-01:00", at(0)),
    ]
    malformed = [
        "",
        "2025-03-08",
        "2025-02-30 00:00:00",
        "2025-03-08 25:00:00",
        "2025-03-08 00:00:01\n",
        "now",
        None,
    ]
    assert_expression_results(
        spark,
        times.parse_time("text"),
        cases + [(text, None) for text in malformed],
        text=STRING,
    )


def test_pre_epoch_timestamps_are_floored(spark):
    instant = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    minute_start = instant.replace(second=0, microsecond=0)
    assert_expression_results(
        spark,
        times.floor_time("time", times.MINUTE),
        [(instant, minute_start)],
        time=TIMESTAMP,
    )
    assert_expression_results(
        spark, times.utc_date("time"), [(instant, date(1969, 12, 31))], time=TIMESTAMP
    )
    assert_expression_results(
        spark,
        labels.format_iso_timestamp("time"),
        [(instant, "1969-12-31T23:59:59.999999Z")],
        time=TIMESTAMP,
    )


def test_to_cents_rounds_decimal_representation_of_double(spark):
    cases = [
        (1.005, Decimal("1.01")),
        (2.675, Decimal("2.68")),
        (-0.005, Decimal("-0.01")),
    ]
    assert_expression_results(
        spark,
        money.to_cents("amount"),
        [*cases, (1e16, None), (math.nan, None), (math.inf, None)],
        amount=DOUBLE,
    )


def test_sum_finite_is_exact_and_order_independent(spark):
    rng = random.Random(1)
    cents = [rng.randrange(1_000_000) for _ in range(2_000)]
    amounts = [*(cent / 100 for cent in cents), math.nan, -math.inf, None]
    for _ in range(3):
        df = create_local_df(
            spark,
            [(amount,) for amount in rng.sample(amounts, len(amounts))],
            record(amount=DOUBLE),
        )
        assert df.agg(money.sum_finite("amount")).first()[0] == sum(cents) / 100


def test_nearest_centre_breaks_ties_by_lowest_index_and_handles_extreme_values(spark):
    two_centres = [(0.0,), (2.0,)]
    three_centres = [(0.0,), (2.0,), (4.0,)]
    assert_expression_results(
        spark,
        vectors.nearest_centre([F.col("x")], two_centres),
        [(1.0, 0), (1.01, 1), (1e300, 1), (-1e300, 0)],
        x=DOUBLE,
    )
    assert_expression_results(
        spark,
        vectors.nearest_centre([F.col("x")], three_centres),
        [(1.0, 0), (3.0, 1), (3.01, 2)],
        x=DOUBLE,
    )
