"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.operators.joins import salted_join
from drivetrace.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `node` with its `root`, the smallest id in its component.

    Root nodes have no row of their own. The number of iterations is logarithmic in the longest path length, and a
    node's neighbours are never collected into a single task.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        edges = materialize(edges.where("node != root").distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (id, has_smaller)"
    )
    return (
        endpoints.groupBy("id")
        .agg((F.max("has_smaller") & (F.count("*") > 1)).alias("inner"))
        .where("inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest id in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return salted_join(edges, min_neighbours, ["root"], ["node"], "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest id in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = salted_join(edges, min_neighbours, ["node"], ["root"])
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")
