"""Community detection using the Louvain method with a refinement phase.

Modularity penalises large communities, which stops a hub from merging the graph into one community. Node IDs
and weights are integers, so rows stay narrow and results do not depend on the summation order across tasks.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame

from claimweave import limits
from claimweave.functions.sql import aliased_columns
from claimweave.operators.graph import both_ways
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import Stage, stage, stage_table
from claimweave.sources.keyed import materialise_for_joins

# Each iteration skips one in this many nodes, chosen by hash, so that neighbours do not swap communities forever.
_SHIFTS = 3

# Node volume per salt bucket of candidate communities. Arc weights are at least 1, so a hub spans several buckets.
_LOT_VOLUME = 1_000_000

_NODE_BYTES = 48


def communities(ties: DataFrame, min_gain: float) -> DataFrame:
    """Assign a ``community`` to each ``node`` of a weighted edge list (``src``, ``dst``, ``weight``).

    Individual nodes are moved first. Communities are then repeatedly collapsed into supernodes, which are
    moved in turn, and a final refinement moves individual nodes again. Each loop continues while it
    improves modularity by more than ``min_gain``.
    """
    arcs = stage(_sum_arc_weights(both_ways(ties)), total="coalesce(sum(weight), 1)")
    total = arcs.metrics["total"]
    nodes, out_arcs = _init_level(arcs.frame)
    members, modularity = _optimise_modularity(out_arcs, nodes, total, min_gain)
    prev_modularity = -math.inf
    while modularity - prev_modularity > min_gain:
        community_arcs = lookup_join(
            arcs.frame, members.select("node AS src", "community AS a"), "src"
        )
        community_arcs = lookup_join(
            community_arcs, members.select("node AS dst", "community AS b"), "dst"
        )
        supernodes, supernode_arcs = _init_level(
            stage(
                _sum_arc_weights(
                    community_arcs.selectExpr("a AS src", "b AS dst", "weight")
                )
            ).frame
        )
        prev_modularity, (merged, modularity) = modularity, _optimise_modularity(
            supernode_arcs, supernodes, total, min_gain
        )
        reassigned = lookup_join(
            members.frame,
            merged.select("node AS community", "community AS merged"),
            "community",
        )
        members = stage_table(
            reassigned.selectExpr("node", "volume", "merged AS community"),
            replaces=[members, merged],
        )
    return _optimise_modularity(out_arcs, members, total, min_gain)[0].frame.select(
        "node", "community"
    )


def _sum_arc_weights(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("src", "dst").agg(*aliased_columns(weight="sum(weight)"))


def _init_level(arcs: DataFrame) -> tuple[Stage, DataFrame]:
    """Return singleton communities with their ``volume`` (weighted degree), and the arcs staged for repeated joins."""
    volumes = arcs.groupBy(*aliased_columns(node="src")).agg(
        *aliased_columns(volume="sum(weight)")
    )
    nodes = stage_table(volumes.selectExpr("*", "node AS community"))
    out_arcs = stage(
        lookup_join(
            arcs.withColumnRenamed("src", "node"),
            nodes.select("node", "volume"),
            "node",
        )
    )
    return nodes, (
        out_arcs.frame
        if _can_broadcast(nodes)
        else materialise_for_joins(out_arcs, "dst")
    )


def _can_broadcast(nodes: Stage) -> bool:
    """Return whether the node-to-community mapping is small enough to broadcast."""
    return nodes.rows * _NODE_BYTES <= limits.BROADCAST_BYTES


def _optimise_modularity(
    out_arcs: DataFrame, members: Stage, total: int, min_gain: float
) -> tuple[Stage, float]:
    """Move nodes until modularity converges, and return the community assignments and their modularity.

    Each iteration measures modularity before applying its moves, so the last iteration's moves are discarded.
    """
    modularity = -math.inf
    for iteration in count():
        moves = stage_table(
            _find_best_moves(out_arcs, members, total, iteration),
            replaces=[members],
            standing="sum(standing)",
        )
        prev_modularity = modularity
        modularity = (moves.metrics["standing"] or 0) / total
        if modularity - prev_modularity <= min_gain:
            return moves.select("node", "volume", "current AS community"), modularity
        members = moves.select("node", "volume", "best AS community")


def _find_best_moves(
    out_arcs: DataFrame, members: Stage, total: int, iteration: int
) -> DataFrame:
    """Return each node's ``current`` community, its modularity contribution (``standing``) and its ``best`` move."""
    is_active = f"pmod(xxhash64({iteration // _SHIFTS}, {{}}), {_SHIFTS}) != {iteration % _SHIFTS}".format
    gain = f"weight - volume * ((community_volume - IF(is_own, volume, 0)) / {total})"
    tie_break = (
        "IF(is_own, 1, pmod(xxhash64(node, community), 1000003) / 1000003) / 1000"
    )
    # If two nodes would swap communities, only the smaller one moves.
    swap_guard = f"NOT {is_active('community')} OR (community_volume, community) > (volume, node)"
    is_allowed = f"is_own OR {is_active('node')} AND ({swap_guard})"
    volumes = members.frame.groupBy("community").agg(
        *aliased_columns(community_volume="sum(volume)")
    )
    assignments = lookup_join(members.frame, volumes, "community")
    dst_communities = assignments.selectExpr(
        "node AS dst", "community", "community_volume"
    )
    candidates = (
        out_arcs.join(
            dst_communities.hint(
                "broadcast" if _can_broadcast(members) else "shuffle_hash"
            ),
            "dst",
        )
        .selectExpr(
            "node",
            "volume",
            "community",
            "community_volume",
            "weight",
            "node = dst AS is_own",
        )
        .union(
            assignments.selectExpr(
                "node", "volume", "community", "community_volume", "0L", "true"
            )
        )
        .selectExpr("*", f"pmod(hash(community), volume DIV {_LOT_VOLUME} + 1) AS lot")
        .repartition("node", "lot")
        .groupBy("node", "lot", "volume", "community", "community_volume")
        .agg(
            *aliased_columns(
                inside="sum(weight)",
                weight="sum(IF(is_own, 0, weight))",
                is_own="bool_or(is_own)",
            )
        )
        .selectExpr("*", f"IF({is_allowed}, {gain} + {tie_break}, NULL) AS appeal")
    )
    return (
        candidates.groupBy("node", "lot", "volume")
        .agg(
            *aliased_columns(
                current="max(IF(is_own, community, NULL))",
                standing=f"max(IF(is_own, bigint(rint(inside - volume * (community_volume / {total}))), NULL))",
                best="max_by(community, appeal)",
                appeal="max(appeal)",
            )
        )
        .groupBy("node", "volume")
        .agg(
            *aliased_columns(
                current="max(current)",
                standing="max(standing)",
                best="max_by(best, appeal)",
            )
        )
    )
