"""Connected components of an edge list, using only joins and aggregations.

Each iteration points every node at its smallest neighbour, shortcuts that pointer and moves the remaining edges
to the parents. See Liu and Tarjan, "Simple concurrent labeling algorithms for connected components" (2019).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsecast.llm.batches import Materializer
from lapsecast.operators.joins import join_salted


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Given edges from a `node` to a smaller `root`, return one row per node with the smallest node in its component.

    The smallest node of a component has no row of its own. `materializer` persists the result of each iteration.
    """
    edges = materializer(edges.select("node", "root"))
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        edges_with_parents = join_salted(
            edges, parents.toDF("root", "above"), ["root"], "left"
        ).join(parents, "node")
        # A node keeps the edge to its parent. Its other edges are reassigned to that parent.
        src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("above", "root")
        is_changed = F.col("above").isNotNull() | (F.col("root") != F.col("parent"))
        next_edges = edges_with_parents.select(
            F.greatest(src, dst), F.least(src, dst), is_changed
        ).toDF("node", "root", "moved")
        next_edges = materializer(
            next_edges.filter("node != root")
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges
