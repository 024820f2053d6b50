"""Depth-limited, multi-source graph traversal over arcs (directed edges ``src``, ``dst``).

``roots`` is a DataFrame with one column of distinct node ids. If the measured size of the arcs is small,
they are broadcast once and the whole traversal is a single query plan. Otherwise each depth is one
skew-aware join whose result is checkpointed. Given a whole graph, only its large components are traversed
this way: the others are shuffled once and traversed locally within tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from claimweave import limits
from claimweave.functions import path_states
from claimweave.functions.sql import aliased_columns
from claimweave.operators import walk_kernels
from claimweave.operators.graph import Graph
from claimweave.operators.joins import (
    make_bucket_pruning_filter,
    skew_join,
    semi_join,
    lookup_join,
)
from claimweave.operators.stages import Stage, stage, union_all
from claimweave.session import shuffle_partition_count

# Callback that takes a depth and the rows found at it, and persists the frontier to expand next.
PersistLevel = Callable[[int, DataFrame], Stage]

_DEPTHS_PER_TASK = 3
_NEXT_STEP_COLUMNS = (f"{path_states.NODE} AS node", f"{path_states.DEPTH} AS depth")


def simple_paths(roots: DataFrame, arcs: Stage, max_depth: int) -> DataFrame:
    """Return every simple path (no repeated node) as ``root``, end ``node``, ``depth`` and ``path``."""
    level = _init_frontier(roots).selectExpr("*", "array(root) AS path")
    if arcs.size <= limits.WALK_BROADCAST_BYTES:
        num_partitions = shuffle_partition_count(roots.sparkSession)
        for depth in range(max_depth):
            level = (
                _expand_frontier(level.repartition(num_partitions, "path"), arcs, depth)
                .where("dst IS NULL OR NOT array_contains(path, dst)")
                .selectExpr(
                    "root",
                    *_NEXT_STEP_COLUMNS,
                    "nvl2(dst, concat(path, array(dst)), path) AS path",
                )
            )
        return level

    completed_levels = []
    for _ in range(max_depth):
        staged_level = stage(level)
        if not staged_level.rows:
            return union_all([*completed_levels, staged_level.frame])
        completed_levels.append(staged_level.frame)
        level = (
            skew_join(staged_level, arcs.select("src AS node", "dst"), ["node"])
            .where("NOT array_contains(path, dst)")
            .selectExpr(
                "root",
                "dst AS node",
                "depth + 1 AS depth",
                "concat(path, array(dst)) AS path",
            )
        )
    # The deepest level is the largest, so pass it downstream without materializing it.
    return union_all([*completed_levels, level])


def path_counts(roots: DataFrame, arcs: Stage, max_depth: int) -> DataFrame:
    """Count the simple paths (``routes``) of length ``depth`` from each ``root`` to each ``node``.

    Paths are counted without being enumerated; see :mod:`claimweave.functions.path_states`.
    """
    level = _init_frontier(roots).selectExpr(
        "*", "slice(array(root), 1, 0) AS via", "1L AS routes"
    )
    if arcs.size <= limits.WALK_BROADCAST_BYTES:
        for depth in range(max_depth):
            level = _advance_path_counts(
                _expand_frontier(_partition_by_root(level, depth), arcs, depth),
                max_depth - depth - 1,
            )
        return level.drop("via")

    completed_levels = []
    for depth in range(max_depth):
        staged_level = stage(level)
        completed_levels.append(staged_level.frame.where("size(via) = 0"))
        level = _advance_path_counts(
            skew_join(staged_level, arcs.select("src AS node", "dst"), ["node"]),
            max_depth - depth - 1,
        )
        if not staged_level.rows:
            break
    return union_all([*completed_levels, level]).drop("via")


def graph_path_counts(roots: DataFrame, graph: Graph, max_depth: int) -> DataFrame:
    """Compute :func:`path_counts` over a whole graph, except that a row may also count shorter paths to its node.

    Small components are traversed locally within tasks. Roots in large components, and roots with too many paths
    for one task, fall back to :func:`path_counts`.
    """
    if graph.arcs.is_small:
        return path_counts(roots, graph.arcs, max_depth)
    root_nodes = roots.toDF("node").dropna().selectExpr("node", "true AS is_root")
    (small_components, large_components), batch_limit = (
        graph.by_size(root_nodes, "node"),
        limits.TASK_EDGES,
    )
    node_type = root_nodes.schema["node"].dataType.simpleString()
    local_counts = graph.walk_in_tasks(
        small_components,
        lambda edges, nodes: walk_kernels.path_ends(
            edges, nodes, max_depth, batch_limit
        ),
        f"root {node_type}, node {node_type}, depth INT, routes BIGINT",
    )
    staged_counts = stage(local_counts, left_over="count_if(node IS NULL)")
    if large_components is None and not staged_counts.metrics["left_over"]:
        return staged_counts.frame
    fallback_roots = staged_counts.frame.where("node IS NULL").selectExpr(
        "root AS node"
    )
    fallback_roots = stage(
        fallback_roots
        if large_components is None
        else fallback_roots.union(large_components.select("node"))
    )
    leaders = stage(
        lookup_join(graph.leaders.frame, fallback_roots, "node", "left_semi")
    )
    arcs_with_leader = lookup_join(
        graph.arcs.frame, graph.leaders.select("node AS src", "leader"), "src"
    )
    arcs = stage(semi_join(arcs_with_leader, leaders, "leader").select("src", "dst"))
    return staged_counts.frame.dropna().unionByName(
        path_counts(fallback_roots.frame, arcs, max_depth)
    )


def _advance_path_counts(expanded: DataFrame, remaining_hops: int) -> DataFrame:
    """Advance each row to its ``dst`` and re-aggregate the path counts. Rows with a null ``dst`` keep their node."""
    return (
        expanded.where(path_states.takes_part(remaining_hops))
        .selectExpr(
            "root",
            *_NEXT_STEP_COLUMNS,
            f"{path_states.ROUTES} AS routes",
            f"explode({path_states.passed_sets(remaining_hops)}) AS via",
        )
        .groupBy("root", "node", "depth", "via")
        .agg(*aliased_columns(routes="sum(routes)"))
        .where("routes > 0")
    )


def path_totals(counts: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate the reached claims per ``root``.

    ``size`` and ``members`` count each claim once; ``amount`` and ``frauds`` count it once per path.
    """
    endpoints = counts.groupBy("root", *aliased_columns(claim_id="node")).agg(
        *aliased_columns(routes="sum(routes)", depth="max(depth)")
    )
    return (
        lookup_join(endpoints, claims, "claim_id")
        .groupBy("root")
        .agg(
            *aliased_columns(
                size="count(*)",
                amount="sum(routes * claim_amount)",
                frauds="sum(IF(is_fraud, routes, 0))",
                longest="max(depth)",
                members="sort_array(collect_list(claim_id))",
            )
        )
    )


def shortest_depths(
    roots: DataFrame,
    arcs: Stage,
    max_depth: int,
    directed: bool = False,
    keep: PersistLevel | None = None,
) -> DataFrame:
    """Return every ``node`` reachable from each ``root``, with its shortest distance as ``depth``.

    In an undirected graph, a neighbour of the frontier is either unvisited or in one of the last two
    BFS levels, so older levels are never read again.
    """
    if keep is None and arcs.size <= limits.WALK_BROADCAST_BYTES:
        return _depths_by_broadcast(roots, arcs, max_depth)

    keep = keep or (lambda _depth, df: stage(df))
    levels = [keep(0, _init_frontier(roots))]
    for depth in range(1, max_depth + 1):
        if not levels[-1].rows:
            break
        expanded = skew_join(levels[-1], arcs.select("src AS node", "dst"), ["node"])
        visited = union_all(
            level.frame for level in (levels if directed else levels[-2:])
        )
        next_frontier = (
            expanded.selectExpr("root", "dst AS node", "depth + 1 AS depth")
            .union(visited.selectExpr("root", "node", "0"))
            .groupBy("root", "node")
            .agg(*aliased_columns(depth="min(depth)"))
            .where("depth > 0")
        )
        levels.append(keep(depth, next_frontier))
    return union_all(level.frame for level in levels)


def _depths_by_broadcast(roots: DataFrame, arcs: Stage, max_depth: int) -> DataFrame:
    min_depth_agg = aliased_columns(depth="min(depth)")
    visited = _init_frontier(roots)
    for depth in range(max_depth):
        expanded = _expand_frontier(
            _partition_by_root(visited, depth), arcs, depth
        ).selectExpr("root", *_NEXT_STEP_COLUMNS)
        visited = expanded.groupBy("root", "node").agg(*min_depth_agg)
    return visited


def _partition_by_root(df: DataFrame, depth: int) -> DataFrame:
    """Partition by ``root`` so that the aggregation at each depth needs no shuffle.

    Each depth holds memory until its task ends, so the rows are repartitioned every few depths.
    The partition count alternates, otherwise Spark would optimize that shuffle away as redundant.
    """
    if depth % _DEPTHS_PER_TASK:
        return df
    return df.repartition(
        shuffle_partition_count(df.sparkSession) * (2 - depth // _DEPTHS_PER_TASK % 2),
        "root",
    )


def _init_frontier(roots: DataFrame) -> DataFrame:
    return roots.toDF("root").selectExpr("root", "root AS node", "0 AS depth")


def _expand_frontier(df: DataFrame, arcs: Stage, depth: int) -> DataFrame:
    """Return every row once with a null ``dst``, plus one row per outgoing arc for rows at ``depth``."""
    with_join_key = df.selectExpr(
        "*", f"explode(IF(depth = {depth}, array(NULL, node), array(NULL))) AS src"
    )
    return with_join_key.join(broadcast(arcs.frame), "src", "left").where(
        "src IS NULL OR dst IS NOT NULL"
    )


def find_reachable_nodes(roots: DataFrame, arcs: DataFrame, max_depth: int) -> Stage:
    """Return every ``node`` within ``max_depth`` hops of any root.

    While the reachable set is small, the arcs are only scanned, not shuffled.
    """
    reachable = stage(roots.toDF("src"))
    for _ in range(max_depth):
        reachable = stage(
            reachable.frame.union(
                semi_join(arcs, reachable, "src").select("dst")
            ).distinct()
        )
    return reachable.select("src AS node")


def fetch_reachable_arcs(
    roots: DataFrame, bucketed_arcs: DataFrame, max_depth: int
) -> Stage:
    """Fetch the arcs traversable within ``max_depth`` hops of the roots from a table bucketed by ``src``."""
    fetched = [bucketed_arcs.where("false")]
    frontier = roots.toDF("src")
    for _ in range(max_depth):
        level = stage(make_bucket_pruning_filter(frontier, "src")(bucketed_arcs))
        if not level.rows:
            break
        fetched.append(level.frame)
        frontier = level.frame.selectExpr("dst AS src").subtract(
            union_all(fetched).select("src").distinct()
        )
    return stage(union_all(fetched))


def graph_totals_by_depth(
    roots: DataFrame, graph: Graph, values: DataFrame, max_depth: int
) -> DataFrame:
    """Compute :func:`totals_by_depth` over a whole graph.

    Small components are aggregated locally within tasks, so their (root, node) pairs are never shuffled.
    """
    if graph.arcs.is_small:
        return totals_by_depth(roots, graph.arcs, graph.hubs, values, max_depth)
    root_nodes = roots.toDF("node").selectExpr("node", "true AS is_root")
    value_schema = values.drop("node").schema
    nodes = values.selectExpr("*", "false AS is_root").unionByName(
        root_nodes, allowMissingColumns=True
    )
    (small_components, large_components), batch_limit = (
        graph.by_size(nodes.where("node IS NOT NULL"), "node"),
        limits.TASK_EDGES,
    )
    totals = graph.walk_in_tasks(
        small_components,
        lambda edges, nodes: walk_kernels.totals_by_depth(
            edges, nodes, value_schema.names, max_depth, batch_limit
        ),
        f"{roots.toDF('root').schema.toDDL()}, depth INT, {value_schema.toDDL()}",
    )
    if large_components is None:
        return totals
    large_components = stage(large_components).frame
    arcs = stage(graph.by_size(graph.arcs.frame, "src")[1])
    roots = large_components.where("is_root").select("node")
    values = large_components.where("NOT is_root").drop("is_root")
    return totals.unionByName(
        totals_by_depth(roots, arcs, graph.hubs, values, max_depth)
    )


def totals_by_depth(
    roots: DataFrame, arcs: Stage, hubs: Stage, values: DataFrame, max_depth: int
) -> DataFrame:
    """Sum ``values`` per ``root`` and ``depth`` over the nodes at exactly that distance.

    ``values`` has ``node``, ``members`` (positive for every node) and any other additive columns. ``hubs``
    lists each high-degree ``node``.

    Enumerating the nodes reachable from every root is quadratic around a hub, so each root's traversal
    stops at the hubs. Roots that reach the same hubs at the same distances share a hub signature
    (``outlook``), and the nodes reachable through those hubs are aggregated once per signature. The totals
    are then corrected per root for nodes that it reaches by a shorter path that avoids the hubs.
    """
    value_columns = [column for column in values.columns if column != "node"]
    sum_exprs = aliased_columns(
        **{column: f"sum({column})" for column in value_columns}
    )
    if not hubs.rows:
        return (
            lookup_join(shortest_depths(roots, arcs, max_depth), values, "node")
            .groupBy("root", "depth")
            .agg(*sum_exprs)
        )

    non_hub_arcs = stage(
        lookup_join(arcs.frame, hubs.select("node AS src"), "src", "left_anti")
    )
    direct_depths = stage(
        shortest_depths(roots, non_hub_arcs, max_depth, directed=True)
    ).frame
    hub_signatures = stage(
        lookup_join(direct_depths, hubs, "node", "left_semi")
        .groupBy("root")
        .agg(
            *aliased_columns(
                gates="sort_array(collect_list(struct(node AS hub, depth AS gap)))"
            )
        )
        .selectExpr("*", "unhex(md5(to_json(gates))) AS outlook")
    )
    depths_to_hubs = stage(
        hub_signatures.frame.selectExpr("outlook", "inline(gates)").distinct()
    )
    depths_from_hubs = shortest_depths(
        depths_to_hubs.frame.select("hub").distinct(), arcs, max_depth
    )
    depths_via_hubs = stage(
        skew_join(
            depths_to_hubs,
            stage(depths_from_hubs.toDF("hub", "node", "onward")),
            ["hub"],
        )
        .where(f"gap + onward <= {max_depth}")
        .groupBy("outlook", "node")
        .agg(*aliased_columns(detour="min(gap + onward)"))
    )
    joined_depths = lookup_join(
        direct_depths, hub_signatures.select("root", "outlook"), "root", "left"
    )
    joined_depths = lookup_join(
        joined_depths, depths_via_hubs, ["outlook", "node"], "left"
    )
    corrections = (
        lookup_join(
            joined_depths.where("detour IS NULL OR depth < detour"), values, "node"
        )
        .selectExpr(
            "root", "stack(2, depth, 1, detour, -1) AS (depth, sign)", *value_columns
        )
        .selectExpr(
            "root",
            "depth",
            *(f"sign * {column} AS {column}" for column in value_columns),
        )
        .where("depth IS NOT NULL")
    )
    signature_totals = (
        lookup_join(depths_via_hubs.frame, values, "node")
        .groupBy("outlook", "detour")
        .agg(*sum_exprs)
    )
    base_totals = lookup_join(
        hub_signatures.frame.drop("gates"), signature_totals, "outlook"
    ).selectExpr("root", "detour AS depth", *value_columns)
    return (
        base_totals.union(corrections)
        .groupBy("root", "depth")
        .agg(*sum_exprs)
        .where("members > 0")
    )
