"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.joins import join_dimension
from panelcast.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``root``, its component's smallest node.

    Roots get no row of their own. Each iteration makes a node's smallest neighbor its parent,
    rewires its other edges to their endpoints' parents, and shortcuts the node to its grandparent
    (Liu and Tarjan, 2019). The edge count never increases, and each component converges to a star
    in a number of iterations logarithmic in its size.
    """
    edges = materialize(_canonicalize_edges(input_edges))
    while True:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        with_parents = join_dimension(
            join_dimension(edges, parents, ["high"]),
            parents.toDF("low", "low_parent"),
            ["low"],
        )
        rewired = with_parents.selectExpr(
            "if(low = parent, high, parent) AS a",
            "coalesce(low_parent, low) AS b",
            "low != parent OR low_parent IS NOT NULL AS moved",
        )
        next_edges = materialize(_canonicalize_edges(rewired, "moved"))
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges.distinct().toDF("node", "root")


def _canonicalize_edges(edges: DataFrame, *passthrough: str) -> DataFrame:
    return edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low", *passthrough
    )
