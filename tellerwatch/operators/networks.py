"""Trace alerted transactions through the account graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.frames import drop_null_rows, explode_rows
from tellerwatch.functions import alias_columns
from tellerwatch.functions.rules import COMPLETED, has_status
from tellerwatch.functions.times import HOUR, floor_div
from tellerwatch.operators.alerts import alerted
from tellerwatch.operators.components import connected_components
from tellerwatch.operators.skew import find_hot_keys, salted_join, with_group_totals
from tellerwatch.schemas import TRANSACTION_FIELDS
from tellerwatch.storage.workspace import materialize, scratch_folder

MAX_HOPS = 5

_ID, _TIME, _AMOUNT, _SENDER, _RECEIVER = TRANSACTION_FIELDS[:5]


def _exclude_self_transfers(archive: DataFrame) -> DataFrame:
    return archive.filter(F.col(_SENDER) != F.col(_RECEIVER))


def account_rings(archive: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Return accounts linked by alerted transactions, with the id, size and totals of their ring (connected component)."""
    endpoints = alias_columns(
        high=F.greatest(_SENDER, _RECEIVER), low=F.least(_SENDER, _RECEIVER)
    )
    by_pair = alerted(_exclude_self_transfers(archive), alert_log).groupBy(*endpoints)
    with scratch_folder(archive.sparkSession, "rings") as scratch_dir:
        edges = materialize(
            by_pair.agg(*alias_columns(rows=F.count("*"), amount=F.sum(_AMOUNT))),
            f"{scratch_dir}/links",
        )
        components = connected_components(
            edges.select("high", "low"), scratch_dir
        ).withColumnRenamed("node", "account")
        # Attribute each edge's totals to its higher account only, to avoid double counting within a ring.
        is_high = F.col("end") == 0
        accounts = (
            edges.select(
                "rows",
                "amount",
                F.posexplode(F.array("high", "low")).alias("end", "account"),
            )
            .groupBy("account")
            .agg(
                *(
                    F.sum(F.when(is_high, F.col(name))).alias(name)
                    for name in ("rows", "amount")
                )
            )
        )
        ring_id = F.coalesce("root", "account").alias("ring_id")
        members = materialize(
            accounts.join(components, "account", "left").select(
                "account", ring_id, "rows", "amount"
            )
        )
    aggregates = {
        "ring_accounts": F.count("*"),
        "ring_transactions": F.sum("rows"),
        "ring_amount": F.sum("amount"),
    }
    rings = with_group_totals(members, find_hot_keys(members, ["ring_id"]), aggregates)
    return rings.withColumn(
        "ring_amount", F.zeroifnull("ring_amount").cast("decimal(38,2)")
    ).drop("rows", "amount")


def _forwarding_windows(incoming_payments: DataFrame, max_delay: int) -> DataFrame:
    """Return the time bounds for forwarding received funds, one row per account and `period` of length `max_delay`.

    An outgoing payment matches if it is later than `after` (the period's first incoming payment) or no later
    than `until` (the previous period's last incoming payment plus `max_delay`). Only these two bounds matter,
    which avoids a many-to-many join between the incoming and outgoing payments of high-volume accounts.
    """
    event_time = F.col("at")
    period = F.col("period")
    null_time = F.lit(None).cast("long")
    current_period_bounds = {"period": period, "after": event_time, "until": null_time}
    next_period_bounds = {
        "period": period + 1,
        "after": null_time,
        "until": event_time + max_delay,
    }
    return (
        incoming_payments.select(
            F.col(_RECEIVER).alias(_SENDER),
            explode_rows([current_period_bounds, next_period_bounds]),
        )
        .groupBy(_SENDER, "period")
        .agg(F.min("after").alias("after"), F.max("until").alias("until"))
    )


def trace_funds(
    archive: DataFrame,
    alert_log: DataFrame,
    max_hops: int = MAX_HOPS,
    max_delay: int = HOUR,
) -> DataFrame:
    """Return the completed payments reachable from alerted payments, with the minimum `hops` to each.

    Payment B is one hop from payment A if B's sender received A before sending B, at most `max_delay` earlier.
    """
    completed = _exclude_self_transfers(drop_null_rows(archive, _TIME)).filter(
        has_status(COMPLETED)
    )
    payments = completed.select(
        _ID, _SENDER, _RECEIVER, _TIME, _AMOUNT, F.unix_micros(_TIME).alias("at")
    )
    payments = materialize(payments.withColumn("period", floor_div("at", max_delay)))
    hot_keys = find_hot_keys(payments, ["period", _SENDER])
    in_window = (F.col("at") > F.col("after")) | (F.col("at") <= F.col("until"))
    frontier = materialize(alerted(payments, alert_log))
    visited = frontier.withColumn("hops", F.lit(0))
    for hops in range(1, max_hops + 1):
        next_hop = salted_join(
            payments, _forwarding_windows(frontier, max_delay), hot_keys, spread_by=_ID
        ).filter(in_window)
        frontier = materialize(
            next_hop.select(*payments.columns).join(visited, _ID, "left_anti")
        )
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier.withColumn("hops", F.lit(hops)))
    return visited.select(_ID, "hops", _SENDER, _RECEIVER, _TIME, _AMOUNT)
