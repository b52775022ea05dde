"""Explain to analysts why the model flags a transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.frames import drop_null_rows
from tellerwatch.functions import with_pushdown_barrier, alias_columns, vectors
from tellerwatch.model import FRAUD, ClusterModel
from tellerwatch.operators import scoring
from tellerwatch.operators.features import BY_SENDER
from tellerwatch.operators.skew import salted_join
from tellerwatch.schemas import AXES, FEATURES

CONTRIBUTION_COLUMNS = tuple(f"pull_{axis}" for axis in AXES)


def _first_fraud_windows(transactions: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the start and features of the earliest fraud window for each pane that falls in one."""
    earlier, later = map(scoring.side_features, scoring.SIDES)
    predictions = with_pushdown_barrier(
        earlier=model.predict(earlier), later=model.predict(later)
    )
    fraud_panes = (
        scoring.pane_windows(transactions)
        .select("*", predictions)
        .filter(scoring.is_fraud())
    )
    candidates = zip(
        ("window_start", *FEATURES),
        (scoring.pane_start(-1), *earlier),
        (scoring.pane_start(), *later),
    )
    selected = {
        name: F.when(F.col("earlier") == FRAUD, first).otherwise(second)
        for name, first, second in candidates
    }
    return fraud_panes.select(*BY_SENDER, "pane", *alias_columns(**selected))


def explain_predictions(
    transactions: DataFrame, model: ClusterModel, row_id: str
) -> DataFrame:
    """Return each flagged row with the feature contributions (`pull_*`) of its earliest fraud window.

    A contribution is the scaled feature's squared distance to the normal centre minus that to the fraud centre.
    Contributions sum to the model's decision `margin`, and `main_reason` names the largest (the first on ties).
    They are computed once per pane, and only fraud panes are joined back to the rows.
    """
    timestamped = drop_null_rows(transactions, "transaction_timestamp")
    contributions = dict(
        zip(
            CONTRIBUTION_COLUMNS,
            vectors.squared_distance_deltas(model.scaled(), *model.centres),
            strict=True,
        )
    )
    windows = (
        _first_fraud_windows(timestamped, model)
        .withColumns(contributions)
        .drop(*FEATURES)
    )
    flagged = salted_join(
        scoring.with_pane(timestamped),
        windows,
        scoring.find_hot_panes(timestamped),
        spread_by=row_id,
    )
    reasons = (
        F.when(F.col(name) == F.greatest(*CONTRIBUTION_COLUMNS), axis)
        for name, axis in zip(CONTRIBUTION_COLUMNS, AXES, strict=True)
    )
    summary_columns = alias_columns(
        margin=vectors.total(map(F.col, CONTRIBUTION_COLUMNS)),
        main_reason=F.coalesce(*reasons),
    )
    return flagged.select(
        "transaction_id",
        *BY_SENDER,
        "window_start",
        *CONTRIBUTION_COLUMNS,
        *summary_columns,
    )
