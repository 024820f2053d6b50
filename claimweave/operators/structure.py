"""Structural graph algorithms: shortest paths, k-core decomposition, triangle listing and subtree aggregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from claimweave import limits
from claimweave.functions.sql import aliased_columns
from claimweave.operators import kernels
from claimweave.operators.graph import Graph, both_ways
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import stage, stage_table, union_all

_ROUTES_SCHEMA = "node STRING, source STRING, distance INT, via STRING"
_CORES_SCHEMA = "node STRING, core INT"


def nearest_source(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for every reachable ``node``, with no depth limit.

    ``via`` is the next hop towards that source, or null for a source itself. Ties are broken by the lowest
    source and then by the lowest next hop.
    """
    self_loops = sources.toDF("src").selectExpr("src", "src AS dst")
    return graph.by_component(
        graph.edges.frame.union(self_loops),
        kernels.nearest_source,
        _ROUTES_SCHEMA,
        _bfs_with_joins,
    )


def _bfs_with_joins(edges: DataFrame) -> DataFrame:
    staged_edges = stage(edges).frame
    arcs = both_ways(staged_edges.where("src != dst"))
    sources = staged_edges.where("src = dst").selectExpr(
        "src AS node", "src AS source", "0 AS distance", "string(NULL) AS via"
    )
    levels = [stage(sources)]
    while levels[-1].rows:
        frontier_arcs = lookup_join(
            arcs, levels[-1].select("node AS src", "source", "distance"), "src"
        )
        visited = union_all(level.frame for level in levels[-2:])
        next_frontier = (
            frontier_arcs.selectExpr(
                "dst AS node", "distance + 1 AS distance", "source", "src AS via"
            )
            .union(visited.selectExpr("node", "0", "source", "via"))
            .groupBy("node")
            .agg(*aliased_columns(best="min(struct(distance, source, via))"))
            .where("best.distance > 0")
        )
        levels.append(stage(next_frontier.select("node", "best.*")))
    return union_all(level.frame for level in levels)


def core_numbers(graph: Graph) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``core`` number, the largest k whose k-core contains it."""
    cores = graph.by_component(
        graph.edges.frame, kernels.core_numbers, _CORES_SCHEMA, _cores_with_joins
    )
    return lookup_join(graph.degrees, cores, "node", "left").selectExpr(
        "node", "degree", "coalesce(core, 1) AS core"
    )


def _cores_with_joins(edges: DataFrame) -> DataFrame:
    """Compute core numbers by lowering each node's bound to the h-index of its neighbours' bounds until convergence.

    Each arc stores the bound of its destination. Nodes whose bound drops to 1 are final and are pruned from
    the graph, so they may be missing from the result.
    """
    arcs = stage_table(
        both_ways(edges).selectExpr("src", "dst", f"{2**31 - 1} AS bound"),
        total="sum(bound)",
    )
    while arcs.rows > 2 * limits.TASK_EDGES:
        cumulative_count = "sum(count) OVER (PARTITION BY src ORDER BY bound DESC)"
        bounds = (
            arcs.frame.groupBy("src", "bound")
            .count()
            .selectExpr("src", f"int(least(bound, {cumulative_count})) AS core")
            .groupBy("src")
            .agg(*aliased_columns(core="max(core)"))
        )
        messages = lookup_join(
            arcs.frame.where("bound > 1"), bounds.where("core > 1"), "src"
        )
        updated_arcs = stage_table(
            messages.selectExpr("dst AS src", "src AS dst", "core AS bound"),
            total="sum(bound)",
        )
        if updated_arcs.metrics["total"] == arcs.metrics["total"]:
            updated_arcs.release()
            return bounds.toDF("node", "core")
        arcs.release()
        arcs = updated_arcs
    return (
        arcs.frame.where("src < dst")
        .groupBy()
        .applyInPandas(kernels.core_numbers, _CORES_SCHEMA)
    )


def triangles(graph: Graph) -> DataFrame:
    """List each triangle once, as nodes ``a``, ``b`` and ``c``.

    Each edge is oriented towards its higher-degree endpoint. Hubs then have very few outgoing edges, and no
    out-degree exceeds the square root of twice the number of edges.
    """
    degrees = stage(graph.degrees)
    with_degrees = lookup_join(
        graph.edges.frame, degrees.select("node AS src", "degree AS src_degree"), "src"
    )
    with_degrees = lookup_join(
        with_degrees, degrees.select("node AS dst", "degree AS dst_degree"), "dst"
    )
    oriented = stage(
        with_degrees.where("src_degree > 1 AND dst_degree > 1").selectExpr(
            "IF(src_degree <= dst_degree, src, dst) AS a",
            "IF(src_degree <= dst_degree, dst, src) AS b",
        )
    ).frame
    adjacency = stage(
        oriented.groupBy("a").agg(*aliased_columns(above_a="collect_list(b)"))
    )
    with_neighbours = lookup_join(
        lookup_join(oriented, adjacency, "a"),
        adjacency.select("a AS b", "above_a AS above_b"),
        "b",
    )
    return with_neighbours.selectExpr(
        "a", "b", "explode(array_intersect(above_a, above_b)) AS c"
    )


def subtree_totals(
    tree: DataFrame, height: int, aggregates: Mapping[str, str]
) -> DataFrame:
    """Aggregate values over the subtree of each ``node`` in a forest (``node``, ``parent``, values).

    ``aggregates`` maps a value column to the name of an aggregate function. Pointer jumping doubles the
    distance that totals propagate in each iteration, so a tree of height h takes log2(h) iterations.
    """
    agg_cols = aliased_columns(
        **{column: f"{function}({column})" for column, function in aggregates.items()}
    )
    totals = tree.select("node", "parent", *aggregates)
    prev_stages = []
    for _ in range(height.bit_length()):
        staged = stage_table(totals, replaces=prev_stages)
        prev_stages = [staged]
        contributions = staged.frame.where("parent IS NOT NULL").selectExpr(
            "parent AS node", "NULL", *aggregates
        )
        with_ancestors = lookup_join(
            staged.frame,
            staged.select("node AS parent", "parent AS ancestor"),
            "parent",
            "left",
        )
        totals = (
            with_ancestors.select("node", "ancestor", *aggregates)
            .union(contributions)
            .groupBy("node")
            .agg(*aliased_columns(parent="max(ancestor)"), *agg_cols)
        )
    return totals.drop("parent")
