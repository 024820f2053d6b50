"""Message-passing algorithms in which each node iteratively aggregates its neighbours' state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimweave.functions.sql import aliased_columns
from claimweave.operators.graph import Graph
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import stage, union_all
from claimweave.session import core_count

_PASSES_PER_CHECKPOINT = 5

# 2**11 HyperLogLog registers give a standard error of 2.3%; small sets are counted exactly.
_SKETCH_BITS = 11

# For partition-local sketch propagation: the target arcs per task, and the iterations between checkpoints.
_ARCS_PER_TASK, _PASSES_PER_TASK = 50_000, 10


def personalised_pagerank(
    graph: Graph, seeds: DataFrame, damping: float, num_iterations: int
) -> DataFrame:
    """Compute each ``node``'s personalised PageRank ``score``, given restart weights (``node``, ``seed``)."""
    arcs = stage(lookup_join(graph.arcs.frame, seeds.toDF("dst", "seed"), "dst")).frame
    receiver = aliased_columns(src="dst")
    scores = arcs.groupBy(*receiver).agg(
        *aliased_columns(score="double(max(seed))", degree="count(*)")
    )
    update_aggs = aliased_columns(
        score=f"(1 - {damping}) * max(seed) + {damping} * sum(score / degree)",
        degree="count(*)",
    )
    for iteration in range(num_iterations):
        if iteration and iteration % _PASSES_PER_CHECKPOINT == 0:
            scores = stage(scores).frame
        scores = (
            _join_state_to_arcs(graph, arcs, scores)
            .groupBy(*receiver)
            .agg(*update_aggs)
        )
    return scores.selectExpr("src AS node", "score")


def estimate_reach(graph: Graph, depths: Sequence[int]) -> DataFrame:
    """Estimate ``reach``, the number of nodes within ``depth`` hops, for each ``node`` and requested depth.

    Nodes propagate fixed-size sketches instead of member lists (HyperANF), so the cost of an iteration
    does not depend on neighbourhood size. Sketches are shuffled only for large components.
    """
    small, large = graph.by_size(graph.arcs.frame, "src")
    local_reach = _reach_in_partitions(small, graph.arcs.rows, depths)
    return (
        local_reach
        if large is None
        else local_reach.unionByName(_reach_by_joins(graph, large, depths))
    )


def _reach_in_partitions(
    arcs: DataFrame, arc_count: int, depths: Sequence[int]
) -> DataFrame:
    """Estimate reach on adjacency lists partitioned by component, so an iteration needs no join or shuffle."""
    num_partitions = max(core_count(arcs.sparkSession), arc_count // _ARCS_PER_TASK)
    initial_state = aliased_columns(
        around="collect_list(dst)",
        sketch=f"hll_sketch_agg(src, {_SKETCH_BITS})",
        reaches="array(1L)",
    )
    nodes = (
        arcs.repartition(num_partitions, "leader")
        .groupBy("leader", *aliased_columns(node="src"))
        .agg(*initial_state)
    )
    for depth in range(max(depths)):
        if depth and depth % _PASSES_PER_TASK == 0:
            nodes = stage(nodes).frame.repartition(num_partitions, "leader")
        nodes = (
            nodes.selectExpr("*", "explode(array_append(around, node)) AS hearer")
            .selectExpr(
                "leader",
                "hearer",
                "sketch",
                "IF(hearer = node, struct(around, reaches), NULL) AS own",
            )
            .groupBy("leader", *aliased_columns(node="hearer"))
            .agg(
                *aliased_columns(sketch="hll_union_agg(sketch)", own="first(own, true)")
            )
            .selectExpr(
                "* EXCEPT (own)",
                "own.around",
                "own.reaches || array(hll_sketch_estimate(sketch)) AS reaches",
            )
        )
    depths_sql = ", ".join(map(str, depths))
    return nodes.selectExpr("node", "posexplode(reaches) AS (depth, reach)").where(
        f"depth IN ({depths_sql})"
    )


def _reach_by_joins(graph: Graph, arcs: DataFrame, depths: Sequence[int]) -> DataFrame:
    arcs = stage(arcs.union(arcs.select("src").distinct().select("src", "src"))).frame
    receiver = aliased_columns(src="dst")
    sketches = arcs.groupBy(*receiver).agg(
        *aliased_columns(sketch=f"hll_sketch_agg(src, {_SKETCH_BITS})")
    )
    estimates = []
    for depth in range(1, max(depths) + 1):
        if depth > 1:
            sketches = (
                _join_state_to_arcs(graph, arcs, sketches)
                .groupBy(*receiver)
                .agg(*aliased_columns(sketch="hll_union_agg(sketch)"))
            )
        if depth in depths or depth % _PASSES_PER_CHECKPOINT == 0:
            sketches = stage(sketches).frame
        if depth in depths:
            estimates.append(
                sketches.selectExpr(
                    "src AS node",
                    f"{depth} AS depth",
                    "hll_sketch_estimate(sketch) AS reach",
                )
            )
    return union_all(estimates)


def _join_state_to_arcs(graph: Graph, arcs: DataFrame, state: DataFrame) -> DataFrame:
    """Join each node's state to its outgoing arcs. Without hubs, the join reuses the state's partitioning."""
    state = state.hint("merge")
    return (
        lookup_join(arcs, state, "src") if graph.hubs.rows else arcs.join(state, "src")
    )
