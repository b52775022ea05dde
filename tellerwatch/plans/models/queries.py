"""Queries that train, evaluate and monitor the model."""

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.jobs import release, training
from tellerwatch.ml import monitoring, studies
from tellerwatch.ml.registry import seed_models
from tellerwatch.operators.features import SLIDING
from tellerwatch.plans import all_models, feed, load_latest_model, training_records
from tellerwatch.schemas import CENTRE, SCALES
from tellerwatch.sources.warehouse import read_table
from tellerwatch.storage.workspace import new_folder


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the CSV files, save the model and its plot data, and report the clusters and silhouette score."""
    output_dir = new_folder(spark, "training")
    report = training.train(
        training_records(spark, data_dir),
        f"{output_dir}/models",
        plot_path=f"{output_dir}/plot",
    )
    cluster_stats = report.withColumnRenamed("points", "transactions")
    return cluster_stats.select(
        "cluster",
        "transactions",
        "percentage",
        *CENTRE.names,
        *SCALES.names,
        "silhouette",
    )


def cluster_training_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and return each training transaction with its features and cluster label."""
    return training.fit_and_label(training_records(spark, data_dir), row_id="line_id")


def train_spark_ml_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model in native Spark ML format, and identify its fraud cluster."""
    report = training.train_for_spark_ml(
        training_records(spark, data_dir), new_folder(spark, "spark-ml")
    )
    return report.select(
        "cluster",
        "stored_cluster",
        "points",
        *CENTRE.names,
        *SCALES.names,
        "silhouette",
    )


def refine_saved_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start training from the latest model's centres to keep cluster labels stable, and save the result."""
    model = load_latest_model(spark, data_dir)
    report = training.refine(
        training_records(spark, data_dir), model, new_folder(spark, "models")
    )
    return report.select("cluster", *CENTRE.names, "points", "cost", "rounds")


def retrain_on_serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the archive, using the same sliding window features as scoring."""
    report = training.train(
        read_table(spark, data_dir, "txn_archive"), new_folder(spark, "models"), SLIDING
    )
    return report.select(
        "cluster", "points", "total_points", *CENTRE.names, *SCALES.names
    )


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the archive and promote the candidate only if it improves cluster separation on the latest day."""
    output_dir = new_folder(spark, "release")
    seed_models(f"{output_dir}/models", read_table(spark, data_dir, "saved_models"))
    return release.release(
        read_table(spark, data_dir, "txn_archive"),
        f"{output_dir}/models",
        f"{output_dir}/decisions",
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models with two to six clusters by silhouette score and cost."""
    return studies.compare_cluster_counts(training_records(spark, data_dir))


def cluster_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models with five random seeds and measure the agreement between their predictions."""
    return studies.compare_seeds(training_records(spark, data_dir))


def holdout_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last day and compare its cost and fraud rate with those of the training days."""
    return studies.evaluate_holdout(training_records(spark, data_dir))


def daily_model_refits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per day of the archive to track drift in scales, centres and fraud rate."""
    return studies.fit_daily_models(read_table(spark, data_dir, "txn_archive"))


def cluster_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and profile of each cluster in the latest model."""
    return monitoring.cluster_profiles(
        feed(spark, data_dir), load_latest_model(spark, data_dir)
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the latest model's clusters on current transactions."""
    return monitoring.cluster_silhouettes(
        feed(spark, data_dir), load_latest_model(spark, data_dir)
    )


def fraud_cluster_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether cluster 1 is the high-activity cluster in every saved model, and report traffic per cluster."""
    return monitoring.check_fraud_clusters(
        feed(spark, data_dir), all_models(spark, data_dir)
    )


def feature_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift against the training data to help decide when to retrain."""
    return monitoring.feature_drift(
        feed(spark, data_dir), training_records(spark, data_dir)
    )


def cluster_plot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin points into weighted grid cells so the cluster plot can cover all transactions."""
    return monitoring.plot_grid(
        feed(spark, data_dir), load_latest_model(spark, data_dir)
    )


def cluster_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 1,000 points per cluster for a scatter plot."""
    return monitoring.plot_sample(
        feed(spark, data_dir), load_latest_model(spark, data_dir), row_id="feed_seq"
    )
