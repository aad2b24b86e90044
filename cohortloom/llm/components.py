"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

The edge count never increases, and the number of iterations is logarithmic in the component size. Each node's minimum
neighbour is aggregated and joined back, so no single task has to hold all the edges of a high-degree node.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize


def _find_min_neighbours(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return the minimum id (``least``) among each ``node`` and its neighbours, and a convergence flag.

    The algorithm has converged when every component is a star centred on its minimum id.
    """
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    min_id = F.least("node", F.min("neighbour"))
    nodes = adjacency.groupBy("node").agg(
        min_id.alias("least"), F.max("neighbour").alias("top")
    )
    observation = Observation()
    observed = nodes.observe(
        observation, F.expr("count_if(least < node AND least < top) AS n_inner")
    )
    return materialize(observed.select("node", "least")), not observation.get["n_inner"]


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its minimum reachable id as ``component``.

    ``links`` is an edge list with two id columns and no self-loops.
    """
    edges = materialize(
        links.toDF("a", "b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        nodes, converged = _find_min_neighbours(edges)
        if converged:
            return nodes.toDF("node", "component")
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        edges = skew_safe_join(edges, nodes.toDF("low", "least"), "low").selectExpr(
            "high", "least AS low"
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbours = materialize(
            edges.groupBy("high").agg(F.min("low").alias("least"))
        )
        small_star_edges = skew_safe_join(edges, min_neighbours, "high").selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
        edges = materialize(small_star_edges.distinct())
