"""Update a model incrementally: after each day, every centre is the running mean of all points assigned to it."""

import itertools
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.frames import create_local_df
from tellerwatch.functions.times import SECOND, floor_time, utc_date
from tellerwatch.ml.lloyd import Cluster, PointGroups
from tellerwatch.ml.points import distinct_points, with_scaled_features
from tellerwatch.ml.registry import save_model
from tellerwatch.model import ClusterModel, Vector
from tellerwatch.operators.features import (
    BY_SENDER,
    TUMBLING,
    feature_aggregates,
    merged_features,
)
from tellerwatch.schemas import CENTRE, DATE, INT, LONG, SCALES, SCORED_FIELDS, record
from tellerwatch.storage.tables import KeyedTable
from tellerwatch.storage.workspace import staged
from tellerwatch.streaming.landing import StagingArea
from tellerwatch.streaming.runner import BacklogJob, Run

CENTRE_UPDATE = record(
    record(batch_date=DATE, cluster=INT, batch_points=LONG, total_points=LONG),
    CENTRE,
    SCALES,
)


@dataclass(frozen=True)
class _ClusterState:
    """A cluster's state after a day: its centre, cumulative point count and point count for that day."""

    centre: Vector
    total_points: int = 0
    batch_points: int = 0

    def absorb(self, assigned: Cluster) -> Self:
        if not assigned.points:
            return replace(self, batch_points=0)
        total = self.total_points + assigned.points
        coordinate_pairs = zip(self.centre, assigned.mean, strict=True)
        centre = tuple(
            (old * self.total_points + new * assigned.points) / total
            for old, new in coordinate_pairs
        )
        return replace(
            self, centre=centre, total_points=total, batch_points=assigned.points
        )


def centre_updates_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of daily model snapshots, including scales and centres."""
    return KeyedTable(spark, path, CENTRE_UPDATE, keys=["batch_date", "cluster"])


def _window_partials(batch_df: DataFrame) -> DataFrame:
    """Pre-aggregate windows. Null timestamps go in a null window, so a day with only those is still a batch."""
    window_start = floor_time("transaction_timestamp", TUMBLING.size * SECOND).alias(
        "window_start"
    )
    windows = batch_df.groupBy(
        *BY_SENDER, window_start, utc_date("received_at").alias("day")
    )
    return windows.agg(*feature_aggregates(), F.count("transaction_id").alias("weight"))


def _daily_points(partials_df: DataFrame, scales: Vector) -> DataFrame:
    windows = partials_df.filter("window_start IS NOT NULL").groupBy(
        "day", *BY_SENDER, "window_start"
    )
    points = windows.agg(*merged_features(), F.sum("weight").alias("weight")).filter(
        "weight > 0"
    )
    return with_scaled_features(distinct_points(points, by=["day"]), scales).withColumn(
        "group", F.lit(0)
    )


def _cluster_states_before(
    day: date, updates: DataFrame, model: ClusterModel
) -> list[_ClusterState]:
    latest_rows = (
        updates.filter(F.col("batch_date") < day)
        .orderBy(F.desc("batch_date"), "cluster")
        .take(len(model.centres))
    )
    stored_states = [
        _ClusterState(tuple(row[name] for name in CENTRE.names), row.total_points)
        for row in latest_rows
    ]
    return stored_states or [_ClusterState(centre) for centre in model.centres]


def _model_version_for_day(day: date, initial_model: ClusterModel) -> int:
    """Return the model version for `day`: the initial model's version plus the date as a YYYYMMDD integer."""
    return (initial_model.version or 0) + int(f"{day:%Y%m%d}")


def start_centre_updates(
    feed: DataFrame,
    model: ClusterModel,
    updates: KeyedTable,
    models_path: str,
    run: Run,
) -> BacklogJob:
    """Update the centres for each UTC arrival date, windowed independently, and upsert the model into `updates`.

    A run restores the last snapshot before its earliest new row and reprocesses the days from there, so a day
    counts once even if it is split across batches, out of order or replayed. Each day's model is also
    saved to `models_path` for scoring, under a deterministic version that a replay overwrites.
    """
    spark = feed.sparkSession
    feed = feed.select("received_at", *SCORED_FIELDS)
    run.pin(spark, "scales", model.scales)
    version, centres = run.first_value(spark, "start", (model.version, model.centres))
    model = replace(model, version=version, centres=tuple(map(tuple, centres)))
    staging = StagingArea(spark, run, _window_partials(feed).schema)

    def process_pending_days() -> None:
        pending_days = list(
            itertools.dropwhile(
                lambda staged_day: not staged_day.new_parts, staging.days()
            )
        )
        if not pending_days:
            return
        states = _cluster_states_before(pending_days[0].day, updates.read(), model)
        with staged(_daily_points(staging.read(pending_days), model.scales)) as points:
            for day in (staged_day.day for staged_day in pending_days):
                centres = tuple(state.centre for state in states)
                (assignments,) = PointGroups(points.filter(F.col("day") == day)).assign(
                    [centres]
                )
                states = [
                    state.absorb(assigned)
                    for state, assigned in zip(states, assignments, strict=True)
                ]
                updated_model = replace(
                    model, centres=tuple(state.centre for state in states)
                )
                rows = [
                    (
                        day,
                        cluster,
                        state.batch_points,
                        state.total_points,
                        *state.centre,
                        *model.scales,
                    )
                    for cluster, state in enumerate(states)
                ]
                updates.upsert(
                    create_local_df(spark, rows, CENTRE_UPDATE).coalesce(1), str(day)
                )
                save_model(
                    spark,
                    models_path,
                    updated_model,
                    _model_version_for_day(day, model),
                )
        # Mark the earliest day last, so a run interrupted here restarts from that day.
        staging.mark_processed(reversed(pending_days))

    return run.drain(
        feed,
        lambda batch_df, label: staging.land(_window_partials(batch_df), label),
        process_pending_days,
    )
