"""Test that edges are contracted in parallel tasks and that distributed passes merge the partial components."""

from tellerwatch.llm import groups
from tellerwatch.storage.workspace import materialize
from tests.support import assert_same_rows


def test_small_edge_table_is_split_across_tasks(spark, tmp_path):
    edges_df = materialize(
        spark.range(1, 40, numPartitions=1).selectExpr("id AS node", "id - 1 AS other")
    )
    roots_df = groups.find_roots(edges_df, str(tmp_path))
    assert_same_rows(roots_df, [(node, 0) for node in range(1, 40)])
    star_edges_df = spark.read.parquet(str(tmp_path / "stars"))
    assert len(star_edges_df.inputFiles()) >= min(
        spark.sparkContext.defaultParallelism, edges_df.count()
    )
