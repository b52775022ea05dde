"""Data quality checks for the transaction feed: rule violations, late data and expected distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.frames import (
    drop_null_rows,
    explode_rows,
    union_all,
    aggregate_with_overall,
)
from tellerwatch.functions import with_pushdown_barrier, alias_columns, rules
from tellerwatch.functions.money import is_finite, sum_finite
from tellerwatch.functions.ratios import percent, sum_or_zero
from tellerwatch.functions.times import SECOND, utc_date
from tellerwatch.operators.repeats import is_duplicate, with_first_copy
from tellerwatch.operators.running import MAX, running_totals

ALLOWANCE_SECONDS = (10, 60, 600, 3_600, 86_400)


def rule_violations(feed: DataFrame) -> DataFrame:
    """Return the count and percentage of rows that violate each validation rule.

    Duplicates are counted as rows with an id minus distinct ids, so only the ids are shuffled.
    """
    conditions = rules.rule_violation_conditions(repeated_id=rules.has_id())
    counts = feed.agg(
        F.count("*").alias("rows"),
        *(F.count_if(rule).alias(name) for name, rule in conditions.items()),
    )
    distinct_id_adjustment = feed.filter(rules.has_id()).agg(
        (-F.count_distinct("transaction_id")).alias("repeated_id")
    )
    totals = union_all(counts, distinct_id_adjustment).agg(
        *(F.sum(name).alias(name) for name in counts.columns)
    )
    return totals.unpivot("rows", list(conditions), "rule_name", "violations").select(
        "rule_name",
        "violations",
        *alias_columns(
            rows_checked=F.col("rows"), violation_pct=percent("violations", "rows")
        ),
    )


def with_violations(feed: DataFrame) -> DataFrame:
    """Add `event_date` and `faults`, a comma-separated list of violated rules (an empty string if none)."""
    conditions = rules.rule_violation_conditions(repeated_id=is_duplicate("feed_seq"))
    violations = F.concat_ws(
        ",", *(F.when(rule, name) for name, rule in conditions.items())
    )
    validation_columns = with_pushdown_barrier(
        event_date=utc_date("transaction_timestamp"), faults=violations
    )
    return with_first_copy(feed, "feed_seq").select(*feed.columns, validation_columns)


def lateness_profile(
    feed: DataFrame, thresholds: Sequence[int] = ALLOWANCE_SECONDS
) -> DataFrame:
    """Count the rows that lag the maximum event time seen so far by more than each threshold, in seconds."""
    micros = F.unix_micros("transaction_timestamp")
    events = drop_null_rows(feed, "transaction_timestamp").select(
        "feed_seq", *alias_columns(own=micros, latest=micros)
    )
    lateness = F.col("latest") - F.col("own")
    counts = running_totals(events, "feed_seq", {"latest": MAX}).agg(
        F.count("*").alias("timed_rows"),
        *(
            F.count_if(lateness > seconds * SECOND).alias(f"over_{seconds}")
            for seconds in thresholds
        ),
    )
    rows = [
        {"allowance_seconds": F.lit(seconds), "late_rows": F.col(f"over_{seconds}")}
        for seconds in thresholds
    ]
    return counts.select(explode_rows(rows), "timed_rows").withColumn(
        "late_pct", percent("late_rows", "timed_rows")
    )


def type_distribution(
    transactions: DataFrame, expected: Mapping[str, float] = rules.EXPECTED_TYPE_PCT
) -> DataFrame:
    """Compare the observed and `expected` percentage of each type, grouping unknown types as 'other'."""
    expected = {**expected, rules.OTHER_TYPE: 0.0}
    type_groups = transactions.select(rules.type_group(list(expected)).alias("kind"))
    counts = type_groups.agg(
        F.count("*").alias("rows"),
        F.array(*(F.count_if(F.col("kind") == name) for name in expected)).alias(
            "counts"
        ),
    )
    rows = [
        {
            "transaction_type": F.lit(name),
            "transactions": F.get("counts", index),
            "expected_pct": F.lit(float(pct)),
        }
        for index, (name, pct) in enumerate(expected.items())
    ]
    observed = percent("transactions", "rows")
    return counts.select(explode_rows(rows), "rows").select(
        "transaction_type",
        "transactions",
        observed.alias("observed_pct"),
        "expected_pct",
        F.try_divide(observed, "expected_pct").alias("observed_to_expected"),
    )


def failure_rates(transactions: DataFrame) -> DataFrame:
    """Return status counts and the failure rate per type, plus an overall 'all' row."""
    counts: dict[str, Column] = {
        "transactions": F.count("*"),
        "failed": F.count_if(rules.has_status(rules.FAILED)),
        "completed": F.count_if(rules.has_status(rules.COMPLETED)),
    }
    by_type = transactions.groupBy(rules.type_group().alias("type_group")).agg(
        *alias_columns(**counts)
    )
    totals = aggregate_with_overall(
        by_type, "type_group", {name: sum_or_zero(name) for name in counts}
    )
    return totals.withColumns(
        {
            "other_status": F.col("transactions")
            - F.col("failed")
            - F.col("completed"),
            "failed_pct": percent("failed", "transactions"),
        }
    )


def amount_band_totals(
    transactions: DataFrame,
    normal_range: tuple[float, float] = rules.NORMAL_AMOUNTS,
    high_range: tuple[float, float] = rules.HIGH_AMOUNTS,
) -> DataFrame:
    """Count and sum the transactions in each of the four amount bands, omitting empty bands."""
    finite_amount = F.when(is_finite("transaction_amount"), F.col("transaction_amount"))
    bands = transactions.groupBy(
        rules.amount_band(normal_range, high_range).alias("band")
    ).agg(
        F.count("*").alias("transactions"),
        F.count_if(rules.has_status(rules.FAILED)).alias("failed"),
        F.when(F.count(finite_amount) > 0, sum_finite("transaction_amount")).alias(
            "total_amount"
        ),
        F.min(finite_amount).alias("min_amount"),
        F.max(finite_amount).alias("max_amount"),
    )
    share = percent("transactions", F.sum("transactions").over(Window.partitionBy()))
    return bands.select(
        "band",
        "transactions",
        share.alias("share_pct"),
        "failed",
        "total_amount",
        "min_amount",
        "max_amount",
    )
