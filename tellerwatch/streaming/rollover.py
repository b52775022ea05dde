"""Score a running stream with the model version active at the start of each window."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerwatch.functions import with_pushdown_barrier
from tellerwatch.model import ClusterModel, models_to_literal, is_fraud_from_struct
from tellerwatch.schemas import BOOLEAN, LONG, record
from tellerwatch.storage.tables import KeyedTable
from tellerwatch.streaming.runner import Run
from tellerwatch.streaming.windows import WINDOW, updated_windows


def window_verdicts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of fraud verdicts and their model versions, keyed by sender and window."""
    return KeyedTable(
        spark,
        path,
        record(WINDOW, model_version=LONG, is_fraud=BOOLEAN),
        keys=WINDOW.names,
    )


def with_active_model(windows: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Add `model_version` and `is_fraud`, using the latest model deployed as of each window's start.

    Windows that start before the first deployment get a null version and are not flagged as fraud.
    """
    model_history = models_to_literal(
        sorted(models, key=lambda model: (model.deployed_at, model.version))
    )

    def advance_binary_search(deployed_count: Column, step: Column) -> Column:
        is_deployed = F.get(model_history, deployed_count + step - 1)[
            "deployed_at"
        ] <= F.col("window_start")
        return F.when(is_deployed, deployed_count + step).otherwise(deployed_count)

    search_steps = F.lit(
        [2**power for power in range(len(models).bit_length(), -1, -1)]
    )
    indexed_df = windows.select(
        "*",
        with_pushdown_barrier(
            deployed=F.aggregate(search_steps, F.lit(0), advance_binary_search)
        ),
    )
    model = F.get(model_history, F.col("deployed") - 1)
    verdict_cols = {
        "model_version": model["version"],
        "is_fraud": F.coalesce(is_fraud_from_struct(model), F.lit(False)),
    }
    return indexed_df.withColumns(verdict_cols).drop("deployed")


def start_versioned_scoring(
    transactions: DataFrame,
    load_models: Callable[[], Sequence[ClusterModel]],
    verdicts: KeyedTable,
    run: Run,
) -> StreamingQuery:
    """Score each window over all its rows so far, using the model active at its start, and upsert the verdict.

    Models are reloaded for each micro-batch, so a new version takes effect without a restart.
    """

    def upsert_verdicts(windows: DataFrame, label: str) -> None:
        verdicts.upsert(with_active_model(windows, load_models()), label)

    return run.for_each_batch(
        updated_windows(transactions), upsert_verdicts, output_mode="update"
    )


def verdicts_by_version(verdicts: DataFrame) -> DataFrame:
    """Count scored windows, fraud windows and distinct flagged senders per model version."""
    return verdicts.groupBy("model_version").agg(
        F.count("*").alias("windows_seen"),
        F.count_if("is_fraud").alias("fraud_windows"),
        F.count_distinct(F.when(F.col("is_fraud"), F.col("sender_account"))).alias(
            "fraud_senders"
        ),
    )
