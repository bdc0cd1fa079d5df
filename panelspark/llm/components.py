"""Connected components of a document graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelspark.functions.expressions import to_aliased_columns
from panelspark.llm.corpus import salted_left_join
from panelspark.session import checkpoint


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS parent"
    return checkpoint(edges.selectExpr(*endpoints).filter("node > parent").distinct())


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to ``class_id``, its component's minimum id. Root nodes are omitted.

    ``input_edges`` has two id columns. Each iteration makes every node's smallest neighbour its
    parent, rewires its other edges to the parents, and halves path lengths (algorithm A of Liu and
    Tarjan, 2019). The iteration count is polylogarithmic in component size, and the edge count
    never increases.
    """
    edges = _orient_edges(input_edges, *input_edges.columns)
    while True:
        endpoints = edges.union(edges.selectExpr("parent", "NULL"))
        node_aggs = to_aliased_columns(lowest="min(parent)", members="count(*)")
        nodes = checkpoint(
            endpoints.groupBy("node").agg(*node_aggs).filter("lowest IS NOT NULL")
        )
        if nodes.filter("members > 1").isEmpty():
            return edges.toDF("doc_id", "class_id")
        edges = salted_left_join(edges, nodes, ["node"], spread_by="parent")
        parents = nodes.toDF("parent", "above", "members")
        edges = salted_left_join(edges, parents, ["parent"], spread_by="node")
        edges = _orient_edges(
            edges, "IF(parent = lowest, node, lowest)", "coalesce(above, parent)"
        )
