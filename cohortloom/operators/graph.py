"""Shortest paths in directed graphs, represented as edge tables with ``source`` and ``target`` columns.

Each iteration doubles the search depth, so a chain of a thousand edges takes ten iterations. A shortest path longer
than the current depth starts with a shortest path of exactly that depth, so only those paths are extended.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cohortloom.operators.frames import first_per_key
from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize


def _extend_paths(paths: DataFrame, suffixes: DataFrame) -> DataFrame:
    prefixes = paths.selectExpr("source", "target AS via", "steps AS steps_to_via")
    joined = skew_safe_join(
        prefixes, suffixes.withColumnRenamed("source", "via"), "via"
    )
    return joined.filter("source != target").selectExpr(
        "source", "target", "steps_to_via + steps AS steps"
    )


def _one_hop_paths(edges: DataFrame) -> DataFrame:
    return edges.filter("source != target").selectExpr("source", "target", "1 AS steps")


def _materialize_with_max_steps(paths: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized = materialize(
        paths.observe(observation, F.max("steps").alias("steps"))
    )
    return materialized, observation.get["steps"] or 0


def shortest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every reachable ``source`` and ``target`` pair with its shortest path length in ``steps``.

    ``nodes`` is a single column of distinct IDs. Paths are restricted to these nodes, and each reaches itself in 0 steps.
    """
    subgraph_edges = edges
    for endpoint in ("source", "target"):
        subgraph_edges = skew_safe_join(
            subgraph_edges, nodes.toDF(endpoint), endpoint, "left_semi", skew_like=edges
        )
    paths, max_steps = _materialize_with_max_steps(
        _one_hop_paths(subgraph_edges).distinct()
    )
    depth = 1
    while max_steps == depth:
        extended = _extend_paths(paths.filter(f"steps = {depth}"), paths)
        shortest = (
            paths.unionByName(extended)
            .groupBy("source", "target")
            .agg(F.min("steps").alias("steps"))
        )
        # Paths up to the current depth are final, so each is materialized once, in the iteration that finds it.
        new_paths, max_steps = _materialize_with_max_steps(
            shortest.filter(f"steps > {depth}")
        )
        paths = paths.unionByName(new_paths)
        depth = depth * 2
    return paths.unionByName(
        nodes.toDF("source").selectExpr("source", "source AS target", "0 AS steps")
    )


def nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest reachable ``target`` and its ``steps`` for each ``source``, breaking ties by lowest ID.

    ``targets`` is a single column of distinct IDs, which are excluded as sources. Unlike `shortest_paths`, this
    discards intermediate paths, so the data size stays linear for a long chain.
    """
    non_target_edges = skew_safe_join(
        edges, targets.toDF("source"), "source", "left_anti"
    )
    frontier = materialize(_one_hop_paths(non_target_edges))
    direct_paths = skew_safe_join(
        frontier, targets.toDF("target"), "target", "left_semi"
    )
    nearest, max_steps = _materialize_with_max_steps(
        first_per_key(direct_paths, ["source"], ["steps", "target"])
    )
    depth = 1
    while max_steps == depth:
        if depth > 1:
            unresolved = skew_safe_join(
                frontier, nearest.select("source"), "source", "left_anti"
            )
            frontier = materialize(_extend_paths(unresolved, frontier).distinct())
        candidates = nearest.unionByName(_extend_paths(frontier, nearest))
        nearest, max_steps = _materialize_with_max_steps(
            first_per_key(candidates, ["source"], ["steps", "target"])
        )
        depth *= 2
    return nearest
