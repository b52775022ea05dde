"""Mix sources according to target weights, producing shards that are each representative of the full mix.

Each source's documents are hash-partitioned into blocks. A source's quota includes all of its blocks once per
full epoch, plus enough additional blocks to reach its target. `shard_tree` splits the quotas across shards, and
each shard selects its blocks from a permutation and shuffles them locally. Only one row per source is collected
to the driver.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch.frames import join_null_safe, create_local_df
from tellerwatch.functions import alias_columns
from tellerwatch.llm import shard_tree
from tellerwatch.llm.columns import (
    extract_struct_fields,
    null_to_empty,
    unique_column_name,
    word_count,
)
from tellerwatch.llm.staging import staging_folder
from tellerwatch.llm.words import concat_ranges
from tellerwatch.operators.skew import broadcast_if_small
from tellerwatch.storage.workspace import materialize

Source = str | None


@dataclass(frozen=True)
class Recipe:
    """Configuration for a source mix. All sizes are word counts.

    `weights` maps sources to weights, with missing sources defaulting to 0. It can also be a function that builds
    this mapping from the list of all sources, sorted by code point with null last. The total budget is `share`
    times the corpus size, and each source is capped at `max_epochs` times its own size.
    """

    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    )
    share: float = 1.0
    max_epochs: int = 1
    block_documents: int = 64
    shard_words: int = 2**23
    seed: int = 1

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_epochs, self.block_documents, self.shard_words) < 1
        ):
            raise ValueError(
                "share must not be negative; max_epochs, block_documents and shard_words must be positive"
            )

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return each source's target word count, redistributing any shortfall to the other sources by weight."""
        raw_weights = (
            self.weights(list(sizes)) if callable(self.weights) else self.weights
        )
        weights = {source: Fraction(raw_weights.get(source, 0)) for source in sizes}
        if any(weight < 0 for weight in weights.values()):
            raise ValueError("weights must not be negative")
        targets = dict.fromkeys(sizes, Fraction(0))
        words_left = Fraction(self.share) * sum(sizes.values())
        weight_left = sum(weights.values())
        for source in sorted(
            filter(weights.get, sizes),
            key=lambda source: sizes[source] / weights[source],
        ):
            targets[source] = min(
                words_left * weights[source] / weight_left,
                Fraction(self.max_epochs * sizes[source]),
            )
            words_left = words_left - targets[source]
            weight_left = weight_left - weights[source]
        return targets


def _build_source_lookup(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    return broadcast_if_small(
        create_local_df(spark, rows, StructType.fromDDL(schema)), len(rows)
    )


def _preceding_word_count(*order_by: str) -> Column:
    window = (
        Window.partitionBy("number")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("size").over(window), F.lit(0))


def _find_cutoff_blocks(
    blocks: DataFrame, budgets: DataFrame
) -> dict[int, tuple[int, float]]:
    """Return the block that exhausts each source's word budget (`room`), and the budget remaining for that block.

    The search first narrows to a run of 4096 blocks, so no single task has to sort all blocks of a large source.
    """

    def find_cutoff(df: DataFrame, order_by: str) -> DataFrame:
        return df.withColumn(
            "room", F.col("room") - _preceding_word_count(order_by)
        ).filter("room > 0 AND room <= size")

    blocks = blocks.withColumn("run", F.shiftright("block", 12))
    runs = find_cutoff(
        blocks.groupBy("number", "run")
        .agg(F.sum("size").alias("size"))
        .join(budgets, "number"),
        "run",
    )
    cutoffs = find_cutoff(blocks.join(runs.drop("size"), ["number", "run"]), "block")
    return {row["number"]: (row["block"], row["room"]) for row in cutoffs.collect()}


def _block_shards(
    spark: SparkSession,
    n_blocks: np.ndarray,
    quotas: np.ndarray,
    n_shards: int,
    seed: int,
) -> DataFrame:
    """Return the `shards` that each sampled block is assigned to, ordered by epoch."""
    strides = shard_tree.strides(quotas, seed)

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, starts, counts in shard_tree.shard_quotas(
                quotas, n_shards, shard_range, seed
            ):
                source = np.repeat(np.arange(len(quotas)), counts)
                epoch, block = np.divmod(
                    concat_ranges(starts, counts) * strides[source] % quotas[source],
                    n_blocks[source],
                )
                shards = np.full(len(source), shard, np.int32)
                yield pa.record_batch(
                    {"number": source, "block": block, "epoch": epoch, "shard": shards}
                )

    sampled = spark.range(n_shards).mapInArrow(
        sample_blocks, "number long, block long, epoch long, shard int"
    )
    by_epoch = F.sort_array(F.collect_list(F.struct("epoch", "shard")))
    blocks = sampled.groupBy("number", "block").agg(by_epoch["shard"].alias("shards"))
    return broadcast_if_small(blocks, int(quotas.sum()))


def _assign_shards(df: DataFrame, recipe: Recipe) -> tuple[DataFrame, int]:
    """Return `df` with `source_size`, `target` and `shards` added, along with the number of shards.

    The input must have `source`, `size` and `draw` (the sampling hash) columns.
    """
    spark = df.sparkSession
    counts = dict(df.groupBy("source").count().collect())
    sources = sorted(counts, key=lambda source: (source is None, source))
    min_block_size = (
        2 * recipe.max_epochs * sum(counts.values()) / shard_tree.MAX_BLOCKS
    )
    n_blocks = [
        math.ceil(counts[source] / max(recipe.block_documents, min_block_size))
        for source in sources
    ]
    source_rows = [
        (source, source_id, n_blocks[source_id])
        for source_id, source in enumerate(sources)
    ]
    df = join_null_safe(
        df,
        _build_source_lookup(
            spark, source_rows, "source string, number long, n_blocks long"
        ),
        ["source"],
    )
    df = df.withColumn("block", F.pmod("draw", "n_blocks"))

    with staging_folder(spark, "mixing") as folder:
        blocks = materialize(
            df.groupBy("number", "block").agg(F.sum("size").alias("size")), folder
        )
        sizes = [
            size for _, size in sorted(blocks.groupBy("number").sum("size").collect())
        ]
        targets = list(recipe.targets(dict(zip(sources, sizes))).values())
        epochs = [divmod(target, size or 1) for target, size in zip(targets, sizes)]
        budgets = [
            (source_id, float(budget)) for source_id, (_, budget) in enumerate(epochs)
        ]
        cutoffs = _find_cutoff_blocks(
            blocks, _build_source_lookup(spark, budgets, "number long, room double")
        )

    plans, quotas = [], []
    for source_id, (full_epochs, _) in enumerate(epochs):
        cutoff_block, budget = cutoffs.get(source_id, (-1, 0.0))
        plans.append(
            (
                source_id,
                sizes[source_id],
                float(targets[source_id]),
                cutoff_block,
                budget,
            )
        )
        quotas.append(full_epochs * n_blocks[source_id] + cutoff_block + 1)
    n_shards = max(1, math.ceil(sum(targets) / recipe.shard_words))
    block_shards = _block_shards(
        spark,
        np.array(n_blocks, np.int64),
        np.array(quotas, np.int64),
        n_shards,
        recipe.seed,
    )
    plan_df = _build_source_lookup(
        spark,
        plans,
        "number long, source_size long, target double, last_block long, room double",
    )
    df = df.join(plan_df, "number").join(block_shards, ["number", "block"], "left")

    shards = F.coalesce("shards", F.array().cast("array<int>"))
    is_cutoff = F.col("block") == F.col("last_block")
    fits_budget = _preceding_word_count("draw", "size") + F.col("size") / 2 < F.col(
        "room"
    )
    trimmed_shards = F.when(fits_budget, shards).otherwise(
        F.slice(shards, 1, F.size(shards) - 1)
    )
    full_blocks = df.filter(~is_cutoff).withColumn("shards", shards)
    return (
        full_blocks.unionByName(
            df.filter(is_cutoff).withColumn("shards", trimmed_shards)
        ),
        n_shards,
    )


def _prepare_for_sampling(
    docs: DataFrame, seed: int, id_column: str, text_column: str, source_column: str
) -> DataFrame:
    return docs.select(
        *alias_columns(
            document=F.struct("*"),
            source=F.col(source_column).cast("string"),
            size=word_count(text_column),
            draw=F.xxhash64(F.lit(seed), id_column, null_to_empty(text_column)),
        )
    )


def assign_shards(
    docs: DataFrame,
    recipe: Recipe,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `shards`, which lists one shard id per occurrence of the row in the mix.

    Documents are never truncated, and each source ends up within half a document of its target.
    The result depends only on the data and the recipe, not on row order or partitioning.

    Null is treated as a separate source, and a null text has size 0. Rows with the same id and text share a block
    but are counted separately. Existing columns with any of the four names are overwritten. Empty input returns an
    empty DataFrame.
    """
    fields = ["size", "source_size", "target", "shards"]
    temp_column = unique_column_name(docs, "result")
    df, _ = _assign_shards(
        _prepare_for_sampling(docs, recipe.seed, id_column, text_column, source_column),
        recipe,
    )
    return (
        df.select("document.*", F.struct(*fields).alias(temp_column))
        .withColumns(extract_struct_fields(temp_column, fields))
        .drop(temp_column)
    )


def mix(
    docs: DataFrame,
    recipe: Recipe,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the mixed dataset, with one unchanged copy of each row per assignment made by `assign_shards`.

    Each shard is a single partition in shuffled order, so writing the result produces one file per shard.
    """
    df, n_shards = _assign_shards(
        _prepare_for_sampling(docs, recipe.seed, id_column, text_column, source_column),
        recipe,
    )
    exploded = df.select(
        "document", "draw", F.posexplode("shards").alias("epoch", "shard")
    )
    shuffled = exploded.repartitionById(n_shards, "shard").sortWithinPartitions(
        F.xxhash64("draw", "epoch")
    )
    return shuffled.select("document.*")
