"""Resolve pointer chains of arbitrary length."""

from pyspark.sql import DataFrame

from panelcast.operators.joins import join_dimension
from panelcast.sources.scratch import materialize


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """For each ``node`` with a ``next`` pointer, return its chain's ``end`` and the ``steps`` to it.

    Each node must have at most one pointer, and the graph must be acyclic. Pointer jumping (Wyllie,
    1979) doubles the distance covered by unresolved pointers on each iteration, so the number of
    iterations is logarithmic in the length of the longest chain.
    """
    paths = pointers.selectExpr("node", "next AS end", "1L AS steps", "true AS open")
    while not paths.filter("open").isEmpty():
        successors = paths.toDF("end", "further", "more_steps", "still_open")
        extended_paths = join_dimension(
            paths.filter("open"), successors, ["end"]
        ).selectExpr(
            "node",
            "coalesce(further, end) AS end",
            "steps + coalesce(more_steps, 0) AS steps",
            "coalesce(still_open, false) AS open",
        )
        paths = materialize(extended_paths.union(paths.filter("NOT open")))
    return paths.drop("open")
