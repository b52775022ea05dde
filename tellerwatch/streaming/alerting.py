"""Generate alerts from full windows, so none are missed due to micro-batch boundaries or late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerwatch.frames import join_null_safe, drop_null_rows, union_all
from tellerwatch.functions import alias_columns
from tellerwatch.model import FRAUD, ClusterModel
from tellerwatch.operators.features import BY_SENDER, COUNT, SLIDING, assign_windows
from tellerwatch.operators.skew import aggregate_for_skew_join
from tellerwatch.schemas import INT, LONG, STRING, TIMESTAMP, record
from tellerwatch.storage.tables import Commit, Table
from tellerwatch.streaming.runner import Run
from tellerwatch.streaming.windows import WINDOW, updated_windows

_MEMBER = record(transaction_id=STRING, transaction_timestamp=TIMESTAMP)
_VERDICT = record(rows=LONG, prediction=INT)


class WindowAlerts(Table):
    """A table of alerted transaction ids, each with its fraud window count and earliest fraud window start.

    Window predictions and member transactions are stored separately and joined on read. When a late row changes
    a prediction, the update takes one new row, regardless of the number or age of the affected transactions.
    """

    def read_commits(self, *commits: Commit) -> DataFrame:
        """Compute alerts from the given commits. A window's latest prediction is the one with the highest row count."""
        stored_df = self._stored(commits)
        latest_prediction = F.max_by("prediction", "rows")
        predictions_df = aggregate_for_skew_join(
            stored_df.filter("part = 'verdict'"),
            WINDOW.names,
            {"last": latest_prediction},
        )
        members_df = assign_windows(
            stored_df.filter("part = 'member'").select(*BY_SENDER, *_MEMBER.names),
            SLIDING,
        )
        flagged_df = join_null_safe(
            members_df,
            predictions_df.filter(F.col("last") == FRAUD),
            WINDOW.names,
            "left_semi",
        )
        windows_by_id = (
            flagged_df.select("transaction_id", *WINDOW.names)
            .distinct()
            .groupBy("transaction_id")
        )
        return windows_by_id.agg(
            *alias_columns(
                fraud_windows=F.count("*"), first_fraud_window=F.min("window_start")
            )
        )


def window_alerts_table(spark: SparkSession, path: str) -> WindowAlerts:
    """Return the window alerts table at `path`."""
    return WindowAlerts(
        spark,
        path,
        record(WINDOW, _MEMBER, _VERDICT, part=STRING),
        partition_by=["part"],
    )


def start_whole_window_alerts(
    feed: DataFrame, model: ClusterModel, alerts: WindowAlerts, run: Run
) -> StreamingQuery:
    """Keep `alerts` consistent with scoring all rows received so far, regardless of micro-batch boundaries.

    Each micro-batch rescores only the affected windows from keyed state, without rereading earlier rows.
    A late row can raise or retract alerts for earlier transactions in its windows. All predictions come
    from one model, so changing the model requires a new checkpoint and table.
    """
    run.pin(feed.sparkSession, "model", (model.scales, model.centres))
    members_df = drop_null_rows(feed, *_MEMBER.names).select(
        *BY_SENDER, *_MEMBER.names, F.lit("member").alias("part")
    )
    prediction_cols = alias_columns(
        rows=F.col(COUNT), prediction=model.predict(), part=F.lit("verdict")
    )
    # Skip non-fraud windows with a single row: they have no earlier prediction to retract.
    predictions_df = (
        updated_windows(feed)
        .select(*WINDOW.names, *prediction_cols)
        .filter(f"prediction = {FRAUD} OR rows > 1")
    )
    return run.for_each_batch(
        union_all(members_df, predictions_df), alerts.append, output_mode="update"
    )
