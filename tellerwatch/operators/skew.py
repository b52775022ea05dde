"""Joins and per-group aggregates that stay balanced under data skew.

Adaptive query execution (AQE) cannot split a window partition, or a join directly before or after
an aggregate. These operators therefore detect hot keys themselves by sampling.
Sampling only affects how rows are routed; every row is processed and results are exact.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.frames import join_null_safe, hash_prefixed_keys, window_by_keys
from tellerwatch.functions import alias_columns
from tellerwatch.storage.workspace import materialize

HOT_ROWS_SETTING = "spark.tellerwatch.hotKeyRows"
BROADCAST_ROWS_SETTING = "spark.tellerwatch.broadcastRows"

# Tracking hot keys by hash bucket bounds the size of the list without dropping any of them.
HASH_BUCKETS = 2**18

_DEFAULT_HOT_ROWS = 20_000
_DEFAULT_BROADCAST_ROWS = 500_000
_SAMPLES_PER_HOT_KEY = 20
_SALTS_PER_TASK = 4


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot, configurable through `HOT_ROWS_SETTING`."""
    return int(spark.conf.get(HOT_ROWS_SETTING, None) or _DEFAULT_HOT_ROWS)


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast a narrow DataFrame if it has at most `BROADCAST_ROWS_SETTING` rows; otherwise the join shuffles.

    Triggers a count unless `row_count` is provided.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, None)
        or _DEFAULT_BROADCAST_ROWS
    )
    return (
        F.broadcast(df)
        if (df.count() if row_count is None else row_count) <= limit
        else df
    )


def _hash_bucket_expr(columns: Sequence[str]) -> str:
    return (
        f"pmod(xxhash64({', '.join(f'`{name}`' for name in columns)}), {HASH_BUCKETS})"
    )


@dataclass(frozen=True)
class HotKeys:
    """Key columns and each hot hash bucket's share of all hot rows; falsy if there are no hot keys.

    A cold key that hashes to a hot bucket is harmlessly treated as hot.
    """

    columns: tuple[str, ...]
    shares: Mapping[int, float] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.shares)

    def is_hot(self) -> Column:
        """Return whether a row's key is hot."""
        return self._is_among(self.shares) if self else F.lit(False)

    def salts(self, total_salts: int) -> Column:
        """Return a key's salt count: its share of `total_salts`, rounded up to a power of two, or 1 if cold."""
        buckets_by_salt_count = defaultdict(list)
        for bucket, share in self.shares.items():
            buckets_by_salt_count[
                2 ** math.ceil(math.log2(max(share * total_salts, 1)))
            ].append(bucket)
        cases = (
            F.when(self._is_among(buckets), salt_count)
            for salt_count, buckets in buckets_by_salt_count.items()
        )
        return F.when(self.is_hot(), F.coalesce(*cases)).otherwise(1)

    def _is_among(self, buckets: Iterable[int]) -> Column:
        # A SQL string sends thousands of literals to Spark in one call instead of one call per literal.
        return F.expr(
            f"{_hash_bucket_expr(self.columns)} IN ({', '.join(f'{bucket}L' for bucket in buckets)})"
        )


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    within: Column | None = None,
    hot_rows: int | None = None,
) -> HotKeys:
    """Find all keys with about `hot_rows` rows or more, optionally within one value of `within`."""
    hot_rows = hot_rows or hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows)
    group_keys = [
        F.expr(_hash_bucket_expr(keys)).alias("slot"),
        F.xxhash64(*keys),
        *([] if within is None else [within]),
    ]
    key_counts = df.sample(fraction, seed=1).groupBy(*group_keys).count()
    bucket_counts = dict(
        key_counts.filter(F.col("count") >= hot_rows * fraction)
        .groupBy("slot")
        .sum("count")
        .collect()
    )
    total = sum(bucket_counts.values())
    return HotKeys(
        tuple(keys), {bucket: count / total for bucket, count in bucket_counts.items()}
    )


def with_group_totals(
    df: DataFrame, hot_keys: HotKeys, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-group `aggregates` to every row in one shuffle, treating null as a regular key.

    Cold groups use a window. Hot groups are pre-aggregated and their totals are broadcast back, so
    their rows are not shuffled. If the totals are too large to broadcast, AQE splits the skewed join.
    """
    group_window = window_by_keys(*hot_keys.columns)
    window_columns = {name: agg.over(group_window) for name, agg in aggregates.items()}
    if not hot_keys:
        return df.withColumns(window_columns)
    is_hot = hot_keys.is_hot()
    hot_df = df.filter(is_hot)
    hot_totals = broadcast_if_small(
        materialize(hot_df.groupBy(*hot_keys.columns).agg(*alias_columns(**aggregates)))
    )
    return (
        df.filter(~is_hot)
        .withColumns(window_columns)
        .unionByName(join_null_safe(hot_df, hot_totals, hot_keys.columns))
    )


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by key in a way that lets AQE split a downstream skewed join.

    Also grouping by the key hash forces a shuffle of the small result between the aggregate and the join.
    """
    return (
        df.groupBy(*hash_prefixed_keys(*keys))
        .agg(*alias_columns(**aggregates))
        .select(*keys, *aggregates)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys: HotKeys,
    spread_by: str,
    how: str = "inner",
    total_salts: int | None = None,
) -> DataFrame:
    """Perform a null-safe inner, left or semi join, salting the hot keys of `left` to spread them across tasks.

    The salt is a hash of `spread_by`, a column that varies within a key, so it is deterministic across task
    retries. Only rows of `right` with hot keys are replicated, once per salt. All hot keys share
    `total_salts` (a few per task by default), so `right` does not grow with the number of hot keys.
    """
    if not hot_keys:
        return join_null_safe(left, right, hot_keys.columns, how)
    salt_count = hot_keys.salts(
        total_salts or _SALTS_PER_TASK * parallelism(left.sparkSession)
    )
    salted = left.withColumn("_salt", F.pmod(F.hash(spread_by), salt_count))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return join_null_safe(salted, replicated, [*hot_keys.columns, "_salt"], how).drop(
        "_salt"
    )
