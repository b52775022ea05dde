"""Score sliding sender windows with a model and join the predictions back to the transactions.

Windows are one minute long and slide every 30 seconds, so each consists of two consecutive 30-second panes.
All transactions in a pane belong to the same two windows: the `earlier` one that ends with the pane and
the `later` one that starts with it. Scoring panes therefore takes half the work of scoring each window's
transactions, and avoids collecting a list of ids per window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.frames import (
    first_per_key,
    hash_prefixed_keys,
    drop_null_rows,
    window_by_keys,
    top_per_key,
    explode_rows,
)
from tellerwatch.functions import with_pushdown_barrier, alias_columns
from tellerwatch.functions.rules import failed_flag
from tellerwatch.functions.times import SECOND, bucket_number, utc_date
from tellerwatch.model import FRAUD, NORMAL, ClusterModel
from tellerwatch.operators import features
from tellerwatch.operators.features import BY_SENDER, SLIDING, window_features
from tellerwatch.operators.repeats import with_first_copy
from tellerwatch.operators.skew import HotKeys, find_hot_keys, salted_join
from tellerwatch.schemas import FEATURES

PANE = SLIDING.slide * SECOND
SIDES = ("earlier", "later")

# Join output grows quadratically with an id's duplicate count, so the hot key threshold is far lower than usual.
_HOT_ID_THRESHOLD = 500


def pane_start(offset: int = 0) -> Column:
    """Return the start timestamp of the pane at index `pane + offset`."""
    return F.timestamp_micros((F.col("pane") + offset) * PANE)


def with_pane(transactions: DataFrame) -> DataFrame:
    """Add each transaction's `pane` index, or null if it has no timestamp."""
    return transactions.withColumn("pane", bucket_number("transaction_timestamp", PANE))


def pane_windows(
    transactions: DataFrame,
    by: Sequence[str] = BY_SENDER,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per `by` group and pane, with `extra` aggregates and partial feature aggregates for both `SIDES`.

    Panes are pre-aggregated before being combined with adjacent panes, so even the busiest sender
    contributes at most 2,880 rows per day to its task.
    """
    panes = (
        with_pane(drop_null_rows(transactions, "transaction_timestamp"))
        .groupBy(*by, "pane")
        .agg(*alias_columns(**features.partial_aggregates("own"), **(extra or {})))
    )
    window_spec = window_by_keys(*by).orderBy("pane")
    sums = {}
    for side, offset in zip(SIDES, (-1, 1), strict=True):
        is_adjacent = F.lead("pane", offset).over(window_spec) == F.col("pane") + offset
        for name in features.PARTIAL_AGGREGATES:
            current = F.col(f"own_{name}")
            sums[f"{side}_{name}"] = current + F.when(
                is_adjacent, F.lead(current, offset).over(window_spec)
            ).otherwise(0)
    return panes.withColumns(sums)


def side_features(side: str) -> list[Column]:
    """Return the three features of the 'earlier' or 'later' window of a `pane_windows` row."""
    return features.features_from_partials(side)


def score_panes(
    transactions: DataFrame,
    model: ClusterModel,
    by: Sequence[str] = BY_SENDER,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per pane with its `earlier` and `later` window predictions and `extra` aggregates."""
    predictions = {side: model.predict(side_features(side)) for side in SIDES}
    return pane_windows(transactions, by, extra).select(
        *by, "pane", *(extra or {}), with_pushdown_barrier(**predictions)
    )


def is_fraud() -> Column:
    """Return whether either window of a scored pane or transaction is predicted as fraud."""
    return F.col("earlier") + F.col("later") > 0


def find_hot_panes(transactions: DataFrame, by: Sequence[str] = BY_SENDER) -> HotKeys:
    """Find the hot keys for the join between transactions and their panes."""
    return find_hot_keys(with_pane(transactions), ["pane", *by])


def with_predictions(
    transactions: DataFrame,
    model: ClusterModel,
    row_id: str,
    by: Sequence[str] = BY_SENDER,
    onto: DataFrame | None = None,
) -> DataFrame:
    """Add each transaction's `pane` and the predictions for its `earlier` and `later` window.

    Both predictions are 0 if the timestamp is null. Only fraud panes, a small minority, are joined back.
    The join target is `transactions`, or `onto` if given, which must be derived from `transactions`.
    """
    fraud_panes = score_panes(transactions, model, by).filter(is_fraud())
    target = with_pane(transactions if onto is None else onto)
    return salted_join(
        target,
        fraud_panes,
        find_hot_panes(transactions, by),
        spread_by=row_id,
        how="left",
    ).fillna(0, SIDES)


def explode_windows() -> Column:
    """Explode a `with_predictions` row into two rows of `window_start` and `prediction`, one per window."""
    earlier = {"window_start": pane_start(-1), "prediction": F.col("earlier")}
    later = {"window_start": pane_start(), "prediction": F.col("later")}
    return explode_rows([earlier, later])


def score_windows(transactions: DataFrame, model: ClusterModel) -> DataFrame:
    """Return every sliding sender window with its features, distance to each centroid and prediction."""
    distances = {
        f"distance_{cluster}": model.distance(cluster) for cluster in model.clusters
    }
    return window_features(transactions, SLIDING).withColumns(
        {**distances, "prediction": model.predict()}
    )


def verdicts(transactions: DataFrame, model: ClusterModel, row_id: str) -> DataFrame:
    """Return one row per transaction id, flagged as fraud if any window containing that id is predicted as fraud.

    Unique ids need no aggregation, so only duplicated ids are grouped.
    """
    timestamped = drop_null_rows(transactions, "transaction_timestamp")
    annotated = with_first_copy(drop_null_rows(timestamped, "transaction_id"), row_id)
    scored = with_predictions(timestamped, model, row_id, onto=annotated)
    unique_results = scored.filter(F.isnull("first_copy")).select(
        "transaction_id",
        F.lit(len(SIDES)).alias("windows_scored"),
        (F.col("earlier") + F.col("later")).alias("fraud_windows"),
        F.when(F.col("earlier") == FRAUD, pane_start(-1))
        .when(is_fraud(), pane_start())
        .alias("first_fraud_window"),
    )
    windows = (
        drop_null_rows(scored, "first_copy")
        .select("transaction_id", *BY_SENDER, explode_windows())
        .distinct()
    )
    is_fraud_window = F.col("prediction") == FRAUD
    duplicate_results = windows.groupBy("transaction_id").agg(
        F.count("*").alias("windows_scored"),
        F.count_if(is_fraud_window).alias("fraud_windows"),
        F.min(F.when(is_fraud_window, F.col("window_start"))).alias(
            "first_fraud_window"
        ),
    )
    return unique_results.unionByName(duplicate_results).selectExpr(
        "transaction_id",
        "windows_scored",
        "fraud_windows",
        "fraud_windows > 0 AS is_fraud",
        "first_fraud_window",
    )


def join_predictions(
    transactions: DataFrame, model: ClusterModel, row_id: str
) -> DataFrame:
    """Join every transaction to all window predictions for its id; `member_seq` identifies the scored row.

    These are the detail rows behind the per-prediction metrics: n copies of an id produce 2 * n^2 rows.
    The metrics themselves multiply counts instead of generating these rows.
    """
    scored = with_predictions(
        drop_null_rows(transactions, "transaction_timestamp"), model, row_id
    )
    predictions = drop_null_rows(scored, "transaction_id").select(
        "transaction_id", F.col(row_id).alias("member_seq"), explode_windows()
    )
    detail_columns = ("transaction_id", "transaction_amount", "is_failed_transaction")
    with_failed_flag = drop_null_rows(transactions, "transaction_id").withColumn(
        "is_failed_transaction", failed_flag()
    )
    details = with_failed_flag.select(row_id, *detail_columns)
    hot_ids = find_hot_keys(details, ["transaction_id"], hot_rows=_HOT_ID_THRESHOLD)
    # A broadcast join would concentrate a hot id's output in the few tasks that read its rows.
    joined = salted_join(
        details,
        predictions.hint("merge") if hot_ids else predictions,
        hot_ids,
        spread_by=row_id,
    )
    return joined.select(
        row_id, "member_seq", "window_start", *detail_columns, "prediction"
    )


def review_queue(
    transactions: DataFrame, model: ClusterModel, senders_per_day: int = 100
) -> DataFrame:
    """Return each day's top senders by maximum distance from the normal centroid, with the corresponding window."""
    windows = window_features(
        drop_null_rows(transactions, *BY_SENDER), SLIDING
    ).withColumns(
        {
            "distance": F.round(model.distance(NORMAL), 6),
            "event_date": utc_date("window_start"),
        }
    )
    most_anomalous = first_per_key(
        windows,
        hash_prefixed_keys(*BY_SENDER, "event_date"),
        [F.desc("distance"), "window_start"],
    )
    queue = top_per_key(
        most_anomalous,
        ["event_date"],
        [F.desc("distance"), *BY_SENDER],
        senders_per_day,
    )
    return queue.select(
        "event_date", "place", *BY_SENDER, "window_start", *FEATURES, "distance"
    )
