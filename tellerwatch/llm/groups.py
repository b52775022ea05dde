"""Near-duplicate grouping. Exact duplicates collapse into one `node`, so searches and edges can ignore them."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions import alias_columns
from tellerwatch.operators.components import connected_components
from tellerwatch.operators.skew import aggregate_for_skew_join
from tellerwatch.storage.workspace import materialize

LINKS_PER_TASK = 500_000

_BATCHES_PER_CHUNK = 100
_MAX_RANK = 2**63 - 1


def distinct_nodes(rows: DataFrame, content: list[str]) -> DataFrame:
    """Deduplicate on the `content` columns, recording the number of `copies` and the smallest `id`.

    The `node` ids are non-deterministic, so the result must be materialized before it is reused.
    """
    deduplicated = rows.groupBy(*content).agg(
        *alias_columns(first_id=F.min("id"), copies=F.count("*"))
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def local_connected_components(
    one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and, for each, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([one, other]), return_inverse=True)
    parents = np.arange(len(nodes))
    while np.diff(endpoint_roots := parents[endpoints], axis=0).any():
        np.minimum.at(parents, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return nodes, nodes[parents]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in itertools.batched(batches, _BATCHES_PER_CHUNK):
        nodes, roots = local_connected_components(
            *map(np.asarray, pa.concat_batches(chunk).columns)
        )
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def find_roots(edges: DataFrame, folder: str) -> DataFrame:
    """Map each non-root `node` in a materialized edge table to its `root`, the smallest node in its component.

    Each partition (at least one per core) is first contracted to star graphs, which distributed passes then merge.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    partitioned = edges.repartition(
        max(parallelism, math.ceil(edges.count() / LINKS_PER_TASK))
    )
    return connected_components(
        materialize(
            partitioned.mapInArrow(_contract_to_stars, "node long, root long"),
            f"{folder}/stars",
        ),
        folder,
    )


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's `root`, defaulting to the node itself if it is missing from `roots`."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def assign_cross_group_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Partition the pairs that share a `bucket` but not a `root` into tiles of about `tile_rows` by `tile_rows`.

    Each row is replicated to every `tile` that needs it. The left side (`is_left`) holds rows outside the bucket's
    largest group and the right side (`is_right`) holds all rows, so work scales with the rows outside that group
    rather than quadratically with its size. Filtering on left `rank` < right `rank` yields each pair exactly once.
    """
    group_sizes = members.groupBy("bucket", "root").count()
    aggregates = {
        "everyone": F.sum("count"),
        "largest": F.max(F.struct("count", "root")),
    }
    multi_group_members = members.join(
        aggregate_for_skew_join(group_sizes, ["bucket"], aggregates).filter(
            "everyone > largest.count"
        ),
        "bucket",
    )

    is_outside_largest = F.col("root") != F.col("largest.root")
    grid_rows = F.ceil((F.col("everyone") - F.col("largest.count")) / tile_rows)
    grid_columns = F.ceil(F.col("everyone") / tile_rows)
    node_row = F.pmod(F.xxhash64("node"), grid_rows)
    node_column = F.pmod(F.hash("node"), grid_columns)
    step = F.col("step")
    # Replicate each node down its grid column; nodes outside the largest group also fill the rest of their grid row.
    steps = F.sequence(
        F.lit(0),
        grid_rows - 1 + F.when(is_outside_largest, grid_columns - 1).otherwise(0),
    )
    row = F.when(step < grid_rows, step).otherwise(node_row)
    column = (node_column + F.greatest(step - grid_rows + 1, F.lit(0))) % grid_columns
    assignment = {
        "tile": F.xxhash64("bucket", row, column),
        "rank": F.when(is_outside_largest, F.col("root")).otherwise(_MAX_RANK),
        "is_left": is_outside_largest & (row == node_row),
        "is_right": step < grid_rows,
    }
    return multi_group_members.withColumn("step", F.explode(steps)).select(
        *members.columns, *alias_columns(**assignment)
    )


def with_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's `root` and `component_id`: the smallest id in its component, or null if all its ids are null."""
    rooted = with_roots(nodes, roots)
    return rooted.join(
        aggregate_for_skew_join(rooted, ["root"], {"component_id": F.min("first_id")}),
        "root",
    )


def select_component_membership(
    rows: DataFrame, id_column: str, metric: str
) -> DataFrame:
    """Select each row's id, `metric`, `component_id` and `kept`. Rows with no matching node are singletons."""
    component_id = F.coalesce("component_id", "id")
    columns = {
        metric: F.coalesce(metric, F.lit(0)),
        "component_id": component_id,
        "kept": F.equal_null("id", component_id),
    }
    return rows.select(F.col("id").alias(id_column), *alias_columns(**columns))
