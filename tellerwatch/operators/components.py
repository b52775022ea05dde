"""Connected components by alternating star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its
diameter, and the number of edges never grows.
"""

import itertools

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tellerwatch.frames import explode_rows
from tellerwatch.operators.skew import aggregate_for_skew_join
from tellerwatch.storage.workspace import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, other = F.col("node"), F.col("other")
    return edges.select(
        explode_rows([{"node": node, "other": other}, {"node": other, "other": node}])
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.join(
        aggregate_for_skew_join(edges, ["node"], {"lowest": F.min("other")}), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, marking changed edges as `moved`."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges))
    return neighbours.filter("other > node").selectExpr(
        "other AS node", "least(node, lowest) AS other", "lowest < node AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    reconnected = _with_min_neighbour(edges).selectExpr(
        "if(other = lowest, node, other) AS node",
        "lowest AS other",
        "moved OR other <> lowest AS moved",
    )
    return reconnected.groupBy("node", "other").agg(F.bool_or("moved").alias("moved"))


def connected_components(edges: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Map each `node` to `root`, the minimum node of its component, given undirected edges without self-loops.

    Roots themselves get no row. Every iteration is written under `checkpoint_dir`, a new directory on shared
    storage, so losing an executor costs at most one iteration. The result is read from that directory.
    """
    edges = edges.toDF("node", "other")
    for iteration in itertools.count():
        contracted = _small_star(_large_star(edges))
        observation = Observation()
        observed = contracted.observe(observation, F.count_if("moved").alias("moved"))
        edges = materialize(
            observed.drop("moved"), f"{checkpoint_dir}/pass-{iteration}"
        )
        if not observation.get["moved"]:
            return edges.withColumnRenamed("other", "root")
