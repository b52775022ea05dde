"""Test promotion of retrained models and explanations of model predictions."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tellerwatch.frames import create_local_df
from tellerwatch.jobs import release
from tellerwatch.ml.registry import NoModelError, load_models, save_model
from tellerwatch.model import ClusterModel
from tellerwatch.operators.explanations import explain_predictions
from tellerwatch.plans.models.queries import retrain_and_promote_model
from tellerwatch.schemas import ARCHIVED_TRANSACTION
from tellerwatch.sources.warehouse import read_table
from tellerwatch.storage.tables import Table
from tests import brute_force
from tests.support import (
    DAY,
    MODEL,
    assert_same_rows,
    at,
    create_feed_df,
    payment,
    collect_records,
    values,
    write_tables,
)

NO_FRAUD_MODEL = replace(MODEL, centres=((1.0, 50.0, 0.0), (1.0, 1e9, 0.0)))
AMOUNTS = (100, 110, 120, 130, 9_000, 9_100)
VERDICT_COLUMNS = (
    "model_role",
    "model_version",
    "holdout_points",
    "fraud_points",
    "in_service",
)


def create_archive_df(spark, days):
    rows = [
        (
            f"t{day}-{n}",
            at(day * DAY + 600 * n),
            Decimal(amount),
            None,
            "b",
            "transfer",
            "completed",
        )
        for day in range(days)
        for n, amount in enumerate(AMOUNTS)
    ]
    return create_local_df(spark, rows, ARCHIVED_TRANSACTION)


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "models"), str(tmp_path / "decisions")


def verdicts(report_df):
    return [values(row, VERDICT_COLUMNS) for row in collect_records(report_df)]


def test_both_models_are_evaluated_on_last_day_using_current_model_scales(
    spark, awkward_dir
):
    current, candidate = report = collect_records(
        retrain_and_promote_model(spark, awkward_dir)
    )
    members = brute_force.members(
        collect_records(read_table(spark, awkward_dir, "txn_archive"))
    )
    last_day = max(row["transaction_timestamp"] for row, _ in members).date()
    train_points = [
        point
        for row, point in members
        if row["transaction_timestamp"].date() < last_day
    ]
    holdout_points = [
        point
        for row, point in members
        if row["transaction_timestamp"].date() == last_day
    ]
    assert candidate["scales"] == pytest.approx(
        brute_force.standard_deviations(train_points)
    )
    centre_columns = ("centre_0", "centre_1")
    brute_force.assert_converged(
        brute_force.scaled(train_points, candidate["scales"]),
        values(candidate, centre_columns),
    )
    for row in report:
        clusters = [[], []]
        for model_point, baseline_point in zip(
            *(
                brute_force.scaled(holdout_points, model["scales"])
                for model in (row, current)
            )
        ):
            clusters[
                brute_force.nearest_cluster(model_point, values(row, centre_columns))
            ].append(baseline_point)
        assert (row["holdout_points"], row["fraud_points"]) == (
            len(holdout_points),
            len(clusters[1]),
        )
        assert row["silhouette"] == (
            pytest.approx(brute_force.silhouette(clusters)) if all(clusters) else None
        )
    assert candidate["in_service"] == (
        (candidate["silhouette"] or -2) > (current["silhouette"] or -2)
    )
    assert current["in_service"] != candidate["in_service"]


def test_promotion_is_idempotent_across_failure_and_rerun(spark, paths, monkeypatch):
    def failing_save(*_):
        raise ConnectionError

    original_model = save_model(spark, paths[0], NO_FRAUD_MODEL)
    archive_df = create_archive_df(spark, days=3)
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(release, "save_model", failing_save)
        release.release(archive_df, *paths)
    assert load_models(spark, paths[0]) == [original_model]
    for df in (archive_df, archive_df.repartition(3)):
        assert verdicts(release.release(df, *paths)) == [
            ("current", 1, 6, 0, False),
            ("candidate", 2, 6, 2, True),
        ]
        assert spark.read.parquet(paths[0]).count() == 2
    assert load_models(spark, paths[0])[1] == original_model
    decisions = Table(spark, paths[1], release.DECISION_SCHEMA)
    (promoted,) = collect_records(decisions.read().filter("in_service"))
    clusters = [
        [(1, amount, 0) for amount in amounts] for amounts in (AMOUNTS[:4], AMOUNTS[4:])
    ]
    assert promoted["silhouette"] == pytest.approx(
        brute_force.silhouette(clusters), rel=1e-12
    )
    assert (promoted["holdout_date"], decisions.writes()) == (at(2 * DAY).date(), 1)


def test_tie_keeps_current_model_and_new_version_triggers_reevaluation(spark, paths):
    archive_df = create_archive_df(spark, days=2)
    save_model(spark, paths[0], MODEL)
    assert verdicts(release.release(archive_df, *paths)) == [
        ("current", 1, 6, 2, True),
        ("candidate", 2, 6, 2, False),
    ]
    assert save_model(spark, paths[0], NO_FRAUD_MODEL).version == 2
    assert verdicts(release.release(archive_df, *paths)) == [
        ("current", 2, 6, 0, False),
        ("candidate", 3, 6, 2, True),
    ]


@pytest.mark.parametrize("days", [0, 1])
def test_no_candidate_without_data_before_holdout_day(spark, paths, days):
    save_model(spark, paths[0], MODEL)
    assert verdicts(release.release(create_archive_df(spark, days), *paths)) == [
        ("current", 1, 6 * days, 2 * days, True)
    ]


def test_release_raises_without_current_model(spark, tmp_path):
    with pytest.raises(NoModelError):
        retrain_and_promote_model(spark, write_tables(tmp_path))


def test_explanation_uses_earliest_fraud_window(spark):
    model = ClusterModel(
        scales=(1.0, 100.0, 0.0), centres=((1.0, 1.0, 0.0), (3.0, 3.0, 1.0))
    )
    burst_payments = [
        payment(seq, seconds, 100.0, None)
        for seq, seconds in ((1, 10), (2, 35), (3, 40))
    ]
    feed_df = create_feed_df(
        spark,
        [
            *burst_payments,
            payment(4, 600, 900.0),
            payment(5, 900),
            payment(6, None, 900.0),
        ],
    )
    flagged_by_count = [
        (f"t{seq}", None, at(0), 4.0, 4.0, -1.0, 7.0, "count") for seq in (1, 2, 3)
    ]
    flagged_by_amount = ("t4", "a", at(570), -4.0, 28.0, -1.0, 23.0, "amount")
    assert_same_rows(
        explain_predictions(feed_df, model, "feed_seq"),
        [*flagged_by_count, flagged_by_amount],
    )
