"""Distributed connected components, without collecting the graph on a single machine."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from patronage.operators.lookup import Lookup
from patronage.workspace import checkpoint_compact


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` holds undirected edges in the columns `node` and `root`. In each iteration, every node
    takes its smallest neighbour as its parent. The edge to the parent is redirected to the
    grandparent, and every other edge to the parents of its endpoints, until each component is a
    star. Path lengths halve in every iteration.
    """
    edges, _ = _orient_edges(edges.withColumn("moved", F.lit(True)))
    while True:
        parent_df = edges.groupBy(F.col("node").alias("child")).agg(
            F.min("root").alias("parent")
        )
        parents = Lookup(parent_df, "child")
        with_parent = parents.join(edges.withColumn("child", F.col("node")))
        with_parent = with_parent.selectExpr(
            "node", "root", "parent AS own", "root AS child"
        )
        with_both_parents = parents.join(
            with_parent, "left", skewed_like=edges.selectExpr("root AS child")
        )
        edges, n_moved = _orient_edges(
            with_both_parents.selectExpr(
                "if(root = own, node, own) AS node",
                "coalesce(parent, root) AS root",
                "root != own OR parent IS NOT NULL AS moved",
            )
        )
        if not n_moved:
            return parents.table.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    observation = Observation()
    loop_free = edges.filter("node != root").observe(
        observation, F.count_if("moved").alias("n")
    )
    checkpointed = checkpoint_compact(loop_free.select(*endpoints))
    return checkpointed, observation.get["n"]
