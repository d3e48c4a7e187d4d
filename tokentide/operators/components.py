"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically with path length, and the edge count never exceeds
that of the input.
"""

from pyspark.sql import DataFrame

from tokentide.functions.sql import named_columns
from tokentide.runtime import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(node, other)`` edges, return each node's ``root``: the smallest node in its component.

    Root nodes have no row of their own. Every step is materialised, which truncates the lineage and
    leaves a plain shuffle on both sides of each join, so adaptive query execution can split the edges
    of a high-degree node across tasks.
    """
    directed_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    current_edges = stored(directed_edges.distinct())
    while True:
        neighbours = current_edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, other)"
        )
        min_neighbours = stored(
            neighbours.groupBy("node").agg(
                *named_columns(
                    lowest="least(node, min(other))",
                    is_settled="min(other) > node OR count(*) = 1",
                )
            )
        )
        if min_neighbours.filter("NOT is_settled").isEmpty():
            return current_edges
        current_edges = stored(
            _small_star(stored(_large_star(current_edges, min_neighbours)))
        )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node among its current target and that target's neighbours."""
    return edges.join(
        min_neighbours.selectExpr("node AS root", "lowest"), "root"
    ).selectExpr("node", "lowest AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its out-neighbours to the smallest of those neighbours."""
    min_neighbours = stored(
        edges.groupBy("node").agg(*named_columns(lowest="min(root)"))
    )
    updated_edges = edges.join(min_neighbours, "node").selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )
    return updated_edges.distinct()
