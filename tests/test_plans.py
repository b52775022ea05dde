"""Test the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from tellerwatch.plans.catalog import named_queries
from tests.support import get_query_plan


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_query_plan(named_queries()[name](spark, sample_dir))


def count_operators(plan_text, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "decode_topic_messages",
        "decode_with_schema_files",
        "topic_header_audit",
        "reconcile_topic_with_archive",
    ],
)
def test_messages_are_decoded_once_and_in_arrow_batches(plan, name):
    plan_text = plan(name)
    assert (
        count_operators(plan_text, "ArrowEvalPython"),
        count_operators(plan_text, "BatchEvalPython"),
    ) == (1, 0)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_topic_messages", 0),
        ("decode_with_schema_files", 0),
        ("load_training_csv", 0),
        ("format_batch_kpis", 0),
        ("tumbling_features", 1),
        ("sliding_features", 1),
        ("score_sender_windows", 1),
        ("kpi_dashboard_cards", 1),
    ],
)
def test_plan_has_single_scan_and_no_extra_shuffles(plan, name, shuffles):
    plan_text = plan(name)
    assert (
        count_operators(plan_text, "Scan parquet"),
        count_operators(plan_text, "Exchange"),
    ) == (1, shuffles)


def test_scoring_uses_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("score_sender_windows")
    columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_text)[1]
    )
    assert columns == [
        "transaction_timestamp",
        "transaction_amount",
        "sender_account",
        "transaction_status",
    ]
    assert "PushedFilters: [IsNotNull(transaction_timestamp)]" in plan_text


@pytest.mark.parametrize(
    "name",
    ["farthest_windows", "top_alerted_senders_daily", "reconcile_topic_with_archive"],
)
def test_rankings_apply_window_group_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))
