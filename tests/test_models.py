"""Validate fitted models against a brute-force reference, accepting any converged k-means centres."""

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler

from tellerwatch.jobs import training
from tellerwatch.ml import lloyd, monitoring, registry, spark_ml
from tellerwatch.ml.points import window_points
from tellerwatch.ml.training import training_set
from tellerwatch.model import ClusterModel
from tellerwatch.operators.features import TUMBLING, member_features
from tellerwatch.plans import feed, load_latest_model, training_records
from tellerwatch.plans.catalog import named_queries
from tellerwatch.plans.models import queries
from tellerwatch.plans.statements import load_statements
from tellerwatch.schemas import CENTRE, FEATURES, SCALES
from tellerwatch.sources.warehouse import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    create_feed_df,
    payment,
    collect_records,
    rows_of,
    run_sql,
    values,
    write_tables,
)

SAMPLE_MODEL = ClusterModel((1.0, 100.0, 0.0), ((1.0, 1.0, 0.0), (3.0, 9.0, 0.0)))


@pytest.fixture(scope="module")
def records(spark, awkward_dir):
    return collect_records(training_records(spark, awkward_dir))


def standardise(raw_points):
    return brute_force.scaled(raw_points, brute_force.standard_deviations(raw_points))


def check_fit(report, raw_points, size="points"):
    """Check a report's scales, centres and cluster sizes; return the scaled points of each cluster."""
    report = sorted(report, key=lambda row: row["cluster"])
    clusters = brute_force.assert_converged(
        standardise(raw_points), [values(row, CENTRE.names) for row in report]
    )
    assert [(row["cluster"], row[size]) for row in report] == list(
        enumerate(map(len, clusters))
    )
    for row in report:
        if "scale_count" in row:
            assert values(row, SCALES.names) == pytest.approx(
                brute_force.standard_deviations(raw_points)
            )
    return clusters


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def event_date(row):
    return row["transaction_timestamp"] and row["transaction_timestamp"].date()


def test_training_reports_converged_fit_and_exact_silhouette(
    spark, awkward_dir, records
):
    report = collect_records(queries.train_fraud_model(spark, awkward_dir))
    points = brute_force.points(records)
    clusters = check_fit(report, points, size="transactions")
    assert len(clusters) == 2
    for row in report:
        assert row["percentage"] == round(100 * row["transactions"] / len(points), 2)
        assert row["silhouette"] == pytest.approx(brute_force.silhouette(clusters))


def test_saved_model_predictions_match_plot_data(spark, tmp_path):
    normal_payments = [payment(seq, 60 * seq, 100.0 + seq) for seq in range(20)]
    burst_payments = [
        payment(seq, 5_000 + seq % 4, 9_000.0, "busy") for seq in range(20, 25)
    ]
    training.train(
        create_feed_df(spark, normal_payments + burst_payments),
        str(tmp_path / "models"),
        plot_path=str(tmp_path / "plot"),
    )
    model = registry.load_model(spark, str(tmp_path / "models"))
    plot_df = spark.read.parquet(str(tmp_path / "plot")).select(
        "transaction_id", "prediction", model.predict()
    )
    assert model.scales[2] == 0.0
    assert_same_rows(
        plot_df, [(f"t{seq}", int(seq >= 20), int(seq >= 20)) for seq in range(25)]
    )


def test_identical_points_form_single_non_fraud_cluster(spark, tmp_path):
    identical_df = create_feed_df(
        spark, [payment(seq, 60 * seq, 0.1) for seq in range(3)]
    )
    report_df = training.train(identical_df, str(tmp_path)).select(
        "cluster", "points", *SCALES.names, "silhouette"
    )
    assert rows_of(report_df) == [(0, 3, 0.0, 0.0, 0.0, None)]
    assert len(set(registry.load_model(spark, str(tmp_path)).centres)) == 1


def test_every_training_transaction_gets_its_features_and_nearest_cluster(
    spark, awkward_dir, records
):
    labelled = collect_records(
        queries.cluster_training_transactions(spark, awkward_dir)
    )
    expected = [
        (row["line_id"], row["transaction_id"], *point)
        for row, point in brute_force.members(records)
    ]
    assert_same_rows(
        [values(row, ["line_id", "transaction_id", *FEATURES]) for row in labelled],
        expected,
    )
    points = standardise([values(row, FEATURES) for row in labelled])
    clusters = [
        [
            point
            for point, row in zip(points, labelled, strict=True)
            if row["prediction"] == label
        ]
        for label in (0, 1)
    ]
    assert (
        brute_force.assert_converged(
            points, [brute_force.mean(members) for members in clusters]
        )
        == clusters
    )


def test_retraining_on_sliding_windows(spark, awkward_dir):
    report = collect_records(queries.retrain_on_serving_features(spark, awkward_dir))
    points = brute_force.points(
        collect_records(read_table(spark, awkward_dir, "txn_archive")), slide=30
    )
    check_fit(report, points)
    assert [row["total_points"] for row in report] == [len(points)] * 2


def test_refinement_matches_reference_kmeans_iterations(spark, awkward_dir, records):
    model = load_latest_model(spark, awkward_dir)
    points, centres, iterations = (
        brute_force.scaled(brute_force.points(records), model.scales),
        model.centres,
        0,
    )
    while iterations < 20:
        clusters = brute_force.clusters(points, centres)
        previous_centres, iterations = centres, iterations + 1
        centres = [
            brute_force.mean(members) if members else centre
            for members, centre in zip(clusters, centres, strict=True)
        ]
        if max(map(math.dist, previous_centres, centres)) <= 1e-4:
            break
    expected = [
        (
            cluster_id,
            *centres[cluster_id],
            len(members),
            brute_force.cost(members, centres[cluster_id]),
            iterations,
        )
        for cluster_id, members in enumerate(brute_force.clusters(points, centres))
    ]
    assert_same_rows(queries.refine_saved_centres(spark, awkward_dir), expected)


def test_refinement_preserves_empty_cluster_and_previous_version(spark, tmp_path):
    original = registry.save_model(spark, str(tmp_path), SAMPLE_MODEL)
    training.refine(
        create_feed_df(spark, [payment(1, 0, 50.0)]), original, str(tmp_path)
    )
    refined, previous = registry.load_models(spark, str(tmp_path))
    assert previous == original
    assert (refined.version, refined.centres) == (
        2,
        ((1.0, 0.5, 0.0), original.centres[1]),
    )


def test_cluster_counts_are_compared_by_silhouette(spark, awkward_dir, records):
    fits = group_rows(
        collect_records(queries.choose_cluster_count(spark, awkward_dir)),
        lambda row: row["k"],
    )
    assert {k: len(report) for k, report in fits.items()} == {k: k for k in range(2, 7)}
    best_k = max(fits, key=lambda k: fits[k][0]["silhouette"])
    for k, report in fits.items():
        clusters = check_fit(report, brute_force.points(records))
        cost = sum(
            brute_force.cost(clusters[row["cluster"]], values(row, CENTRE.names))
            for row in report
        )
        expected = (
            sum(map(len, clusters)),
            cost,
            brute_force.silhouette(clusters),
            k == best_k,
        )
        for row in report:
            assert values(
                row, ["total_points", "cost", "silhouette", "is_best"]
            ) == pytest.approx(expected, rel=1e-9)


def test_no_empty_clusters_when_outliers_skew_random_initialisation(spark):
    skewed_df = create_feed_df(
        spark, [payment(seq, 60 * seq, 30.0**seq) for seq in range(6)]
    )
    with training_set(window_points(skewed_df)) as points:
        assert [cluster.points for cluster in points.fit(k=6).clusters] == [1] * 6


def test_fit_raises_if_not_converged_within_iteration_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        lloyd.PointGroups, "iterate", lambda groups, centres: (centres, 0)
    )
    monkeypatch.setattr(lloyd, "MAX_STARTS", 2)
    with pytest.raises(lloyd.ConvergenceError):
        queries.daily_model_refits(spark, awkward_dir)


@pytest.mark.parametrize("versions", [0, 1_000])
@pytest.mark.parametrize(
    "name", ["fraud_cluster_check", "model_version_comparison", "stream_model_rollover"]
)
def test_queries_handle_zero_or_many_saved_models(spark, tmp_path, name, versions):
    models = [
        (n, at(n % 700), 1.0, 10.0 * n, 0.0, 1.0, n % 3, 0.0, 2.0, 1.5, 0.0)
        for n in range(versions)
    ]
    payments = [
        payment(seq, 20 * seq, 301.7 * seq, txn=f"t{seq % 30}") for seq in range(40)
    ]
    data_dir = write_tables(tmp_path, txn_feed=payments, saved_models=models)
    result = rows_of(named_queries()[name](spark, data_dir))
    assert_same_rows(result, run_sql(load_statements()[name], data_dir))
    assert versions or result == (
        [(None, 28, 0, 0)] if name == "stream_model_rollover" else []
    )


def test_seed_stability_uses_first_seed_as_baseline(spark, awkward_dir, records):
    report = collect_records(queries.cluster_seed_stability(spark, awkward_dir))
    points = standardise(brute_force.points(records))
    centres_by_seed = {
        row["seed"]: values(row, ["normal_centre", "fraud_centre"]) for row in report
    }
    assert sorted(centres_by_seed) == [1, 2, 3, 4, 5]
    for row in report:
        centres = centres_by_seed[row["seed"]]
        clusters = brute_force.assert_converged(points, centres)
        matches = [
            brute_force.nearest_cluster(point, centres)
            == brute_force.nearest_cluster(point, centres_by_seed[1])
            for point in points
        ]
        expected = (
            len(points),
            len(clusters[1]),
            sum(map(brute_force.cost, clusters, centres)),
            100 * statistics.mean(matches),
        )
        assert values(
            row, ["points", "fraud_points", "cost", "agreement_pct"]
        ) == pytest.approx(expected)


def test_last_day_is_held_out_from_training(spark, awkward_dir, records):
    last_day = max(filter(None, map(event_date, records)))
    splits = group_rows(
        records, lambda row: "holdout" if event_date(row) == last_day else "train"
    )
    train_points = brute_force.points(splits["train"])
    report = collect_records(queries.holdout_model_check(spark, awkward_dir))
    assert sorted(row["data_split"] for row in report) == ["holdout", "train"]
    for row in report:
        centres = values(row, ["normal_centre", "fraud_centre"])
        brute_force.assert_converged(standardise(train_points), centres)
        points = brute_force.scaled(
            brute_force.points(splits[row["data_split"]]),
            brute_force.standard_deviations(train_points),
        )
        clusters = brute_force.clusters(points, centres)
        size = len(points)
        expected = (
            size,
            100 * len(clusters[1]) / size,
            sum(map(brute_force.cost, clusters, centres)) / size,
        )
        assert values(row, ["points", "fraud_pct", "mean_cost"]) == pytest.approx(
            expected
        )


def test_daily_models_are_fitted_independently(spark, awkward_dir):
    rows_by_day = group_rows(
        collect_records(read_table(spark, awkward_dir, "txn_archive")), event_date
    )
    points_by_day = {day: brute_force.points(rows) for day, rows in rows_by_day.items()}
    fits = group_rows(
        collect_records(queries.daily_model_refits(spark, awkward_dir)),
        lambda row: row["event_date"],
    )
    assert set(fits) == {
        day for day, points in points_by_day.items() if len(set(points)) > 1
    }
    for day, report in fits.items():
        check_fit(report, points_by_day[day])
        assert [row["day_points"] for row in report] == [len(points_by_day[day])] * 2


def test_spark_ml_predictions_match_converted_model(
    spark, awkward_dir, records, tmp_path
):
    transactions_df = training_records(spark, awkward_dir)
    path = str(tmp_path / "model")
    report = collect_records(training.train_for_spark_ml(transactions_df, path))
    check_fit(report, brute_force.points(records))
    pipeline_model = PipelineModel.load(path)
    scored_df = pipeline_model.transform(member_features(transactions_df, TUMBLING))
    sizes_df = scored_df.groupBy(
        spark_ml.from_spark_ml(pipeline_model).predict(), "prediction"
    ).count()
    assert_same_rows(
        sizes_df,
        [values(row, ["cluster", "stored_cluster", "points"]) for row in report],
    )
    assert report[0]["silhouette"] == pytest.approx(
        ClusteringEvaluator(featuresCol="scaled_point").evaluate(scored_df)
    )


def test_spark_ml_model_trained_on_single_point_has_one_cluster(spark, tmp_path):
    report_df = training.train_for_spark_ml(
        create_feed_df(spark, [payment(1, 0)]), str(tmp_path / "model")
    )
    assert rows_of(report_df.select("cluster", "points", "silhouette")) == [
        (0, 1, None)
    ]


def test_rejects_unsupported_spark_ml_pipeline(spark):
    with pytest.raises(ValueError, match="expected an assembler, a scaler and k-means"):
        spark_ml.from_spark_ml(PipelineModel([VectorAssembler()]))


def test_load_model_raises_without_saved_model(spark, tmp_path):
    for path in (tmp_path, tmp_path / "missing"):
        with pytest.raises(registry.NoModelError):
            registry.load_model(spark, str(path))


def test_plot_sample_is_uniform_and_independent_of_partitioning(spark, sample_dir):
    model = load_latest_model(spark, sample_dir)
    transactions_df = feed(spark, sample_dir)
    points_by_cluster = group_rows(
        (
            (row["feed_seq"], *point)
            for row, point in brute_force.members(collect_records(transactions_df))
        ),
        lambda row: brute_force.nearest_cluster(
            brute_force.scaled([row[1:]], model.scales)[0], model.centres
        ),
    )
    sample = rows_of(queries.cluster_plot_sample(spark, sample_dir))
    assert_same_rows(
        monitoring.plot_sample(transactions_df.repartition(5), model, "feed_seq"),
        sample,
    )
    for cluster, points in points_by_cluster.items():
        sampled_rows, size = [row for row in sample if row[4] == cluster], min(
            len(points), 1_000
        )
        sampled_ids = {row[0] for row in sampled_rows}
        assert len(sampled_ids) == size
        assert_same_rows(
            sampled_rows,
            [
                (*point, cluster, len(points) / size)
                for point in points
                if point[0] in sampled_ids
            ],
        )
        for axis in range(4):
            for decile in statistics.quantiles((point[axis] for point in points), n=10):
                cdf_values = [
                    statistics.mean(row[axis] <= decile for row in rows)
                    for rows in (sampled_rows, points)
                ]
                assert cdf_values[0] == pytest.approx(cdf_values[1], abs=0.08)


def test_plot_sample_is_empty_for_empty_input_and_constant_model(spark, empty_dir):
    constant_model = ClusterModel((0.0, 0.0, 0.0), SAMPLE_MODEL.centres)
    assert (
        rows_of(
            monitoring.plot_sample(feed(spark, empty_dir), constant_model, "feed_seq")
        )
        == []
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.train_fraud_model,
        queries.train_spark_ml_model,
        queries.cluster_training_transactions,
        queries.retrain_on_serving_features,
        queries.choose_cluster_count,
        queries.cluster_seed_stability,
        queries.holdout_model_check,
        queries.daily_model_refits,
        queries.cluster_plot_sample,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows_of(query(spark, empty_dir)) == []
