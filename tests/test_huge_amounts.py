"""A single extreme but finite amount does not crash a job or produce NaN or infinite metrics."""

import math
from fractions import Fraction

import pytest

from tellerwatch.jobs import training
from tellerwatch.operators import features
from tellerwatch.plans import feed, load_latest_model
from tellerwatch.plans.catalog import named_queries
from tellerwatch.schemas import FEATURES
from tests import awkward, brute_force
from tests.support import (
    DAY,
    create_feed_df,
    payment,
    collect_records,
    rows_of,
    values,
    write_tables,
)

NORMAL_PAYMENTS = [
    payment(seq, 25 * seq + DAY * (seq % 2), 400.0 * seq, f"sender-{seq % 2}")
    for seq in range(1, 60)
]
PAYMENTS = [payment(0, 0, 1e200, "whale"), *NORMAL_PAYMENTS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    lines = [(row[0], "a.csv", ",".join(map(str, row[2:]))) for row in PAYMENTS]
    tables = {
        "txn_feed": PAYMENTS,
        "training_lines": lines,
        "saved_models": awkward.MODELS,
    }
    return write_tables(tmp_path_factory.mktemp("huge"), **tables)


@pytest.fixture
def run_query(spark, folder):
    return lambda name: collect_records(named_queries()[name](spark, folder))


@pytest.fixture(scope="module")
def points(spark, folder):
    return brute_force.points(collect_records(feed(spark, folder)))


@pytest.mark.parametrize(
    "name",
    [
        "cluster_training_transactions",
        "choose_cluster_count",
        "cluster_seed_stability",
        "holdout_model_check",
        "train_score_summarize",
        "farthest_windows",
    ],
)
def test_all_float_outputs_are_finite(run_query, name):
    cells = [value for row in run_query(name) for value in row.values()]
    floats = [
        x
        for value in cells
        for x in (value if isinstance(value, list) else [value])
        if isinstance(x, float)
    ]
    assert floats and all(map(math.isfinite, floats))


@pytest.mark.parametrize("name", ["train_fraud_model", "train_spark_ml_model"])
def test_training_scales_by_true_standard_deviation(run_query, points, name):
    report = run_query(name)
    scales = brute_force.standard_deviations(points)
    assert report[0]["scale_amount"] == pytest.approx(scales[1])
    centres = [
        values(row, ["centre_count", "centre_amount", "centre_failed"])
        for row in report
    ]
    clusters = brute_force.assert_converged(brute_force.scaled(points, scales), centres)
    assert report[0]["silhouette"] == pytest.approx(brute_force.silhouette(clusters))


def test_scaled_features_and_drift(run_query, points):
    scaled_amounts = [(row["scaled_amount"],) for row in run_query("scaled_features")]
    assert brute_force.standard_deviations(scaled_amounts) == pytest.approx([1])
    first_day, second_day = sorted(
        (row for row in run_query("feature_drift_daily") if row["feature"] == "amount"),
        key=str,
    )
    assert first_day["train_std"] == pytest.approx(
        brute_force.standard_deviations(points)[1]
    )
    assert (
        first_day["live_std"] == pytest.approx(1e200 / math.sqrt(first_day["points"]))
        and second_day["live_std"] < 1e5
    )


def test_distances_to_saved_centres(spark, folder, run_query):
    model = load_latest_model(spark, folder)
    for row in run_query("score_sender_windows"):
        (point,) = brute_force.scaled([values(row, FEATURES)], model.scales)
        assert [row["distance_0"], row["distance_1"]] == pytest.approx(
            [math.dist(point, centre) for centre in model.centres]
        )


def test_saved_model_silhouette_includes_all_points(spark, folder, run_query, points):
    def sum_squared_distances(others, point):
        return sum(
            (Fraction(x) - Fraction(y)) ** 2
            for other in others
            for x, y in zip(point, other, strict=True)
        )

    model = load_latest_model(spark, folder)
    clusters = ([], [])
    silhouettes = []
    for point in brute_force.scaled(points, model.scales):
        clusters[
            sum_squared_distances(model.centres[1:], point)
            < sum_squared_distances(model.centres[:1], point)
        ].append(point)
    for cluster, other_cluster in (clusters, clusters[::-1]):
        for point in cluster:
            intra_dist = sum_squared_distances(cluster, point) / (len(cluster) - 1)
            inter_dist = sum_squared_distances(other_cluster, point) / len(
                other_cluster
            )
            silhouettes.append(
                float((inter_dist - intra_dist) / max(intra_dist, inter_dist))
            )
    overall_scores = [
        row["overall_silhouette"] for row in run_query("cluster_silhouette")
    ]
    assert overall_scores == pytest.approx([sum(silhouettes) / len(points)] * 2)


def test_sum_overflows_to_infinity_in_direct_and_partial_aggregation(spark, tmp_path):
    feed_df = create_feed_df(
        spark,
        [payment(1, 1, 1.7e308), payment(2, 2, 1.7e308), payment(3, 3, 5.0, "other")],
    )
    direct_df = features.window_features(
        feed_df, features.SLIDING, by=["receiver_account"]
    )
    for windows_df in (direct_df, features.fan_in_features(feed_df)):
        assert rows_of(windows_df.select(features.AMOUNT)) == [(math.inf,)] * 2
    assert rows_of(training.train(feed_df, str(tmp_path)).select("points")) == [
        (1,),
        (2,),
    ]
