"""Running and trailing aggregates that avoid processing an entire table or key in a single task."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.frames import window_by_keys, union_all
from tellerwatch.functions import ColumnOrName, as_column
from tellerwatch.functions.times import floor_div
from tellerwatch.operators.skew import find_hot_keys, parallelism, salted_join

MAX_BLOCKS = 20_000

_SAMPLES_PER_BLOCK = 200
_SLICES_PER_SPAN = 1_000


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function and a function that merges two of its partial results; null means empty input."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
MAX = MergeableAggregate(F.max, F.greatest)


def _aggregate_by_group(
    df: DataFrame,
    group_keys: list[Column | str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggregates.items())
    )


def assign_range_blocks(
    df: DataFrame, order_col: ColumnOrName, num_blocks: int, output_col: str
) -> DataFrame:
    """Split `order_col` into up to `num_blocks` similarly sized ranges, numbered in `output_col`; nulls go first.

    Unlike range partitioning, this fixes the boundaries up front, so they are consistent across evaluations.
    They come from a bounded sample because a single task merges all the quantile summaries.
    """
    neg_inf, pos_inf = float("-inf"), float("inf")
    with_position = df.withColumn("_position", as_column(order_col).cast("double"))
    sample = with_position.sample(
        min(1.0, _SAMPLES_PER_BLOCK * num_blocks / max(df.count(), 1)), seed=1
    )
    bounds = sample.approxQuantile(
        "_position",
        [index / num_blocks for index in range(1, num_blocks)],
        0.1 / num_blocks,
    )
    bucketizer = Bucketizer(
        splits=[neg_inf, *sorted(set(bounds or [0.0])), pos_inf],
        inputCol="_position",
        outputCol=output_col,
    )
    return bucketizer.transform(with_position.fillna(neg_inf, ["_position"])).select(
        *df.columns, F.col(output_col).cast("int")
    )


def running_totals(
    df: DataFrame, order_col: str, aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Replace each column in `aggregates` with its cumulative aggregate, including the current row.

    `order_col` must be a unique, non-null numeric or timestamp column. Blocks of consecutive rows
    are scanned in parallel, each seeded with the total of the preceding blocks. Only these prefix
    totals, at most `MAX_BLOCKS` rows, are computed in a single task and broadcast.
    """
    blocks = assign_range_blocks(
        df, order_col, min(4 * parallelism(df.sparkSession), MAX_BLOCKS), "_block"
    )
    prefix_window = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix_totals = _aggregate_by_group(blocks, ["_block"], aggregates).select(
        "_block",
        *(
            agg.aggregate(name).over(prefix_window).alias(f"_carry_{name}")
            for name, agg in aggregates.items()
        ),
    )
    block_window = (
        Window.partitionBy("_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_columns = {
        name: agg.merge(F.col(f"_carry_{name}"), agg.aggregate(name).over(block_window))
        for name, agg in aggregates.items()
    }
    return (
        blocks.join(F.broadcast(prefix_totals), "_block")
        .withColumns(running_columns)
        .select(*df.columns)
    )


def _aggregate_trailing_slices(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, MergeableAggregate],
    span: int,
    include_now: bool,
    width: int,
    interior_totals: DataFrame | None = None,
) -> DataFrame:
    """Aggregate from `_at - span` up to `_at` using time slices, in linear time and without subtraction.

    The range consists of a suffix of its first slice, a prefix of the row's own slice, and the full slices
    in between, supplied per slice as `interior_totals`. A copy of each row is shifted forward by `span` to
    move the suffix into the row's own slice, where a backward scan aggregates the copies and a forward
    scan aggregates the originals.
    """
    is_original = F.col("_is_row")
    passthrough = {
        name: F.when(is_original, F.col(name))
        for name in df.columns
        if name not in (key, "_at", *aggregates)
    }
    expanded = df.withColumn("_is_row", F.explode(F.lit([True, False]))).withColumns(
        {**passthrough, "_at": F.col("_at") + F.when(is_original, 0).otherwise(span)}
    )
    if interior_totals is not None:
        slice_end = (F.col("_at") + 1) * width - 1
        expanded = union_all(
            expanded,
            interior_totals.withColumns({"_at": slice_end, "_is_row": F.lit(False)}),
        )
    slice_window = window_by_keys(key, "_slice")
    prefix_window = slice_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, 0 if include_now else -1
    )
    suffix_window = slice_window.orderBy(F.desc("_at")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    totals = {
        name: agg.merge(
            agg.aggregate(F.when(is_original, F.col(name))).over(prefix_window),
            agg.aggregate(F.when(~is_original, F.col(name))).over(suffix_window),
        )
        for name, agg in aggregates.items()
    }
    return (
        expanded.withColumn("_slice", floor_div("_at", width))
        .withColumns(totals)
        .filter(is_original)
        .select(*df.columns)
    )


def _aggregate_trailing_instants(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, MergeableAggregate],
    span: int,
    include_now: bool,
) -> DataFrame:
    """Compute trailing aggregates in narrow slices, pre-aggregating per microsecond so width bounds rows per slice."""
    width = span // _SLICES_PER_SPAN
    num_interior = _SLICES_PER_SPAN - 1
    slices = _aggregate_by_group(
        df, [key, floor_div("_at", width).alias("_at")], aggregates
    )
    interior_totals = _aggregate_trailing_slices(
        slices, key, aggregates, num_interior, include_now=False, width=num_interior
    )
    return _aggregate_trailing_slices(
        _aggregate_by_group(df, [key, "_at"], aggregates),
        key,
        aggregates,
        span,
        include_now,
        width,
        interior_totals,
    )


def trailing_totals(
    df: DataFrame,
    key: str,
    time_col: str,
    span: int,
    aggregates: Mapping[str, MergeableAggregate],
    *,
    include_now: bool,
    spread_by: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Replace each column in `aggregates` with its per-key aggregate over a trailing window of length `span`.

    The window start is inclusive. All rows at the current timestamp are included if `include_now` is set,
    and excluded otherwise. `span` is in microseconds and `time_col` must not be null.

    Most keys need one shuffle, by key and period of length `span`. Keys that are hot within a period are
    aggregated in narrower slices and joined back, salted by `spread_by`, a column that distinguishes rows.
    If `df` is expensive to compute, pass a cheaper upstream DataFrame with `key` and `time_col` as
    `sample_from` for hot key detection.
    """
    if span <= 0 or span % _SLICES_PER_SPAN:
        raise ValueError(
            f"span must be a positive whole number of milliseconds, got {span} microseconds"
        )
    events = df.withColumn("_at", F.unix_micros(time_col))
    sample_source = (
        events
        if sample_from is None
        else sample_from.withColumn("_at", F.unix_micros(time_col))
    )
    hot_keys = find_hot_keys(sample_source, [key], within=floor_div("_at", span))
    is_hot = hot_keys.is_hot()
    totals = _aggregate_trailing_slices(
        events.filter(~is_hot), key, aggregates, span, include_now, width=span
    )
    if hot_keys:
        hot_df = events.filter(is_hot)
        hot_timestamps = find_hot_keys(sample_source.filter(is_hot), ["_at", key])
        hot_totals = _aggregate_trailing_instants(
            hot_df, key, aggregates, span, include_now
        )
        totals = totals.unionByName(
            salted_join(hot_df.drop(*aggregates), hot_totals, hot_timestamps, spread_by)
        )
    return totals.drop("_at")
