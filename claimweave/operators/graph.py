"""An undirected graph staged in shared storage, and its connected components."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from claimweave import limits
from claimweave.functions.sql import aliased_columns
from claimweave.operators import kernels
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import Stage, stage, stage_table
from claimweave.session import core_count

# Target number of edges per traversal task. Traversals from many roots are expensive per edge.
_MAX_SINGLE_TASK_EDGES = 50_000


def both_ways(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, keeping other columns, so that matching either endpoint is an equi-join."""
    other_cols = [column for column in edges.columns if column not in ("src", "dst")]
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *other_cols)


def filter_valid_edges(pairs: DataFrame, valid_ids: DataFrame) -> DataFrame:
    """Keep the rows whose ``src`` and ``dst`` differ and both appear in the single column of ``valid_ids``."""
    edges = pairs.where("src != dst")
    for endpoint in ("src", "dst"):
        edges = edges.join(valid_ids.toDF(endpoint), endpoint, "left_semi")
    return edges.select(pairs.columns)


def with_component_sizes(members: DataFrame) -> DataFrame:
    """Replace ``leader`` in staged (``node``, ``leader``) rows with ``component`` (its minimum node) and ``size``."""
    component_stats = members.groupBy("leader").agg(
        *aliased_columns(component="min(node)", size="count(*)")
    )
    return lookup_join(members, component_stats, "leader").drop("leader")


class Graph:
    """An undirected graph built from (``src``, ``dst``) rows, with duplicate edges and self-loops removed."""

    def __init__(self, pairs: DataFrame):
        ordered = pairs.where("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        self.edges = stage(ordered.distinct())

    @classmethod
    def of_links(cls, relationships: DataFrame, claims: DataFrame) -> Graph:
        """Build a graph from the relationships that reference two distinct existing claims."""
        pairs = relationships.selectExpr("claim_id_1 AS src", "claim_id_2 AS dst")
        return cls(filter_valid_edges(pairs, claims.select("claim_id")))

    @cached_property
    def arcs(self) -> Stage:
        return self.edges.multiplied(both_ways, 2)

    @cached_property
    def degrees(self) -> DataFrame:
        """Each ``node`` with its ``degree``."""
        return self.arcs.frame.groupBy(*aliased_columns(node="src")).agg(
            *aliased_columns(degree="count(*)")
        )

    @cached_property
    def hubs(self) -> Stage:
        return stage(self.degrees.where(f"degree > {limits.HUB_DEGREE}"))

    @cached_property
    def leaders(self) -> Stage:
        """Each ``node`` with its ``leader``, the representative node of its connected component."""
        return _connected_components(self.edges, 0)

    def components(self) -> DataFrame:
        """Return each ``node`` with its ``component`` id (the minimum node) and the component's ``size``."""
        return with_component_sizes(self.leaders.frame)

    def by_component(
        self,
        edges: DataFrame,
        local_fn: Callable[[pd.DataFrame], pd.DataFrame],
        schema: str,
        distributed_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Run an algorithm that treats each component independently over edges of this graph.

        Nearly all components are small. They are hashed into buckets of bounded size and processed
        by ``local_fn`` after a single shuffle. Those too large for one task go to ``distributed_fn``.
        """
        labelled = lookup_join(
            edges, self.leaders.select("node AS src", "leader"), "src"
        )
        num_buckets = max(
            core_count(edges.sparkSession), self.edges.rows // limits.TASK_EDGES
        )
        small = (
            lookup_join(labelled, self._giants, "leader", "left_anti")
            if self._giants
            else labelled
        )
        result = (
            small.selectExpr(
                "src", "dst", f"pmod(xxhash64(leader), {num_buckets}) AS bundle"
            )
            .groupBy("bundle")
            .applyInPandas(local_fn, schema)
        )
        if self._giants:
            large = lookup_join(labelled, self._giants, "leader", "left_semi").select(
                "src", "dst"
            )
            result = result.unionByName(distributed_fn(large))
        return result

    def by_size(
        self, df: DataFrame, node_col: str
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into those whose component can be traversed in one task, with ``leader``, and the rest (or None).

        A component qualifies unless it is too large or contains a hub. An isolated node is its own leader.
        """
        labelled = lookup_join(
            df, self.leaders.select(f"node AS {node_col}", "leader"), node_col, "left"
        )
        labelled = labelled.selectExpr(
            *df.columns, f"coalesce(leader, {node_col}) AS leader"
        )
        if not self._unwieldy:
            return labelled, None
        small, large = (
            lookup_join(labelled, self._unwieldy, "leader", how)
            for how in ("left_anti", "left_semi")
        )
        return small.select(labelled.columns), large.select(df.columns)

    def walk_in_tasks(
        self,
        nodes: DataFrame,
        traverse: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``traverse`` on the edges and nodes of each bucket of small components. ``nodes`` must have ``leader``."""
        num_buckets = max(
            core_count(nodes.sparkSession), self.edges.rows // _MAX_SINGLE_TASK_EDGES
        )
        edges, nodes = (
            df.selectExpr(
                "* EXCEPT (leader)",
                f"int(pmod(xxhash64(leader), {num_buckets})) AS bundle",
            )
            for df in (self.by_size(self.edges.frame, "src")[0], nodes)
        )

        def traverse_bucket(table: pa.Table) -> pa.Table:
            return traverse(
                table.filter(table["src"].is_valid()),
                table.filter(table["src"].is_null()),
            )

        combined = edges.unionByName(nodes, allowMissingColumns=True).repartitionById(
            num_buckets, "bundle"
        )
        return combined.groupBy("bundle").applyInArrow(
            lambda table: traverse_bucket(table), schema
        )

    @cached_property
    def _unwieldy(self) -> Stage | None:
        if not self.hubs.rows:
            return self._giants
        hub_leaders = lookup_join(
            self.leaders.frame, self.hubs, "node", "left_semi"
        ).select("leader")
        return stage(
            (
                hub_leaders.union(self._giants.frame) if self._giants else hub_leaders
            ).distinct()
        )

    @cached_property
    def _giants(self) -> Stage | None:
        """The leaders of the components that are too large for one task, or None if there are none."""
        if self.edges.rows <= limits.TASK_EDGES:
            return None
        edge_counts = (
            lookup_join(
                self.edges.frame, self.leaders.select("node AS src", "leader"), "src"
            )
            .groupBy("leader")
            .count()
        )
        oversized = stage(
            edge_counts.where(f"count > {limits.TASK_EDGES}").select("leader")
        )
        return oversized if oversized.rows else None


def _connected_components(edges: Stage, level: int) -> Stage:
    """Compute connected components by randomised contraction.

    Each node is merged into the node with the lowest hash among itself and its neighbours. This shrinks
    any graph, including long chains, by a constant factor, so the number of passes is logarithmic and
    their cost falls geometrically. Hubs are handled by partial aggregation before the shuffle. Once
    the contracted graph is small enough, it is finished in a single task.
    """
    min_hash_endpoint = f"IF(xxhash64({level}, src) < xxhash64({level}, dst), src, dst)"
    assignments = stage(
        edges.frame.selectExpr(
            "explode(array(src, dst)) AS node", f"{min_hash_endpoint} AS pick"
        )
        .groupBy("node")
        .agg(*aliased_columns(leader=f"min_by(pick, xxhash64({level}, pick))"))
    )
    labelled = lookup_join(
        edges.frame, assignments.select("node AS src", "leader AS a"), "src"
    )
    labelled = lookup_join(
        labelled, assignments.select("node AS dst", "leader AS b"), "dst"
    )
    contracted = stage_table(
        labelled.where("a != b")
        .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
        .distinct()
    )
    if not contracted.rows:
        contracted.release()
        return assignments
    if contracted.rows > limits.TASK_EDGES:
        contracted_leaders = _connected_components(contracted, level + 1)
    else:
        contracted_leaders = contracted.multiplied(_components_in_single_task, 2)
    joined = lookup_join(
        assignments.frame,
        contracted_leaders.select("node AS leader", "leader AS top"),
        "leader",
        "left",
    )
    leaders = stage(joined.selectExpr("node", "coalesce(top, leader) AS leader"))
    contracted.release()
    return leaders


def _components_in_single_task(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["src"].dataType.simpleString()
    return (
        edges.coalesce(1)
        .groupBy()
        .applyInPandas(kernels.leaders, f"node {node_type}, leader {node_type}")
    )
