"""Incremental connected components, supporting both edge insertions and deletions as nodes change.

A stored grouping has one row (``node``, ``group_id``) per linked node, where the group ID is the minimum node ID.
Only edges incident to changed nodes can differ. A group with no changed node therefore cannot split, and its edges
can be replaced by one edge from each member to the group ID. All other groups are invalidated and recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimweave.operators.graph import Graph, with_component_sizes
from claimweave.operators.joins import semi_join, lookup_join
from claimweave.operators.stages import Stage, stage


def get_group_members(groups: DataFrame, nodes: Stage) -> DataFrame:
    """Return all members of the groups that contain any of the given nodes."""
    group_ids = stage(
        lookup_join(groups, nodes, "node", "left_semi").select("group_id").distinct()
    )
    return lookup_join(groups, group_ids, "group_id", "left_semi").select(
        "node", "group_id"
    )


def find_affected_nodes(groups: DataFrame, changed_nodes: Stage) -> Stage:
    """Return each changed ``node`` and every other member of its group."""
    return stage(
        get_group_members(groups, changed_nodes)
        .select("node")
        .union(changed_nodes.frame)
        .distinct()
    )


def regroup(groups: DataFrame, affected_nodes: Stage, edges: DataFrame) -> Stage:
    """Recompute ``group_id`` for each affected ``node`` (null if now isolated) and all nodes connected to it.

    ``edges`` (``src``, ``dst``) must connect everything that the affected nodes' current links connect. It may
    also include other valid connections.
    """
    new_edges = stage(edges.where("src != dst"))
    endpoints = stage(
        new_edges.frame.selectExpr("explode(array(src, dst)) AS node").distinct()
    )
    unaffected = lookup_join(groups, affected_nodes, "node", "left_anti")
    membership_edges = lookup_join(unaffected, endpoints, "node", "left_semi").select(
        "node", "group_id"
    )
    leaders = Graph(new_edges.frame.union(membership_edges)).leaders
    affected_leaders = stage(
        lookup_join(leaders.frame, affected_nodes, "node", "left_semi")
    )
    affected_components = stage(
        semi_join(leaders.frame, affected_leaders, "leader").select("node", "leader")
    )
    merged_members = lookup_join(
        unaffected, affected_components.select("node AS group_id", "leader"), "group_id"
    ).select("node", "leader")
    grouped = with_component_sizes(
        stage(affected_components.frame.union(merged_members).distinct()).frame
    )
    isolated = lookup_join(affected_nodes.frame, affected_leaders, "node", "left_anti")
    return stage(
        grouped.selectExpr("node", "component AS group_id").unionByName(
            isolated, allowMissingColumns=True
        )
    )
