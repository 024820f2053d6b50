"""Identity rings: policyholders transitively connected by shared addresses and phones.

Shared contacts are the graph's nodes, and a policyholder who shares both contacts is an edge between
them. An address used by millions is therefore a single node rather than a clique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimweave.functions.sql import aliased_columns
from claimweave.operators.contacts import (
    ADDRESS_KEY,
    PHONE_KEY,
    SHARES_CONTACT,
    with_contact_counts,
)
from claimweave.operators.graph import Graph, with_component_sizes
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import stage
from claimweave.operators.structure import nearest_source, subtree_totals

_HOLDER_HASH = "xxhash64(policyholder_id)"


class IdentityRings:
    """Identity rings among policyholders (``policyholder_id``, ``address``, ``phone``)."""

    def __init__(self, holders: DataFrame):
        # A policyholder with only one shared contact becomes a self-loop on that contact.
        self._sharers = stage(
            with_contact_counts(holders)
            .where(SHARES_CONTACT)
            .selectExpr(
                *holders.columns,
                f"IF(address_count > 1, {ADDRESS_KEY}, {PHONE_KEY}) AS src",
                f"IF(phone_count > 1, {PHONE_KEY}, {ADDRESS_KEY}) AS dst",
            )
        ).frame
        self._graph = Graph(self._sharers)

    def members(self) -> DataFrame:
        """Return the policyholders in a ring, with ``ring_id`` (its minimum policyholder id) and ``ring_size``."""
        labelled = lookup_join(
            self._sharers,
            self._graph.leaders.select("node AS src", "leader"),
            "src",
            "left",
        )
        staged = stage(
            labelled.selectExpr(
                "policyholder_id AS node",
                "address",
                "phone",
                "coalesce(leader, src) AS leader",
            )
        )
        return with_component_sizes(staged.frame).selectExpr(
            "node AS policyholder_id",
            "address",
            "phone",
            "component AS ring_id",
            "size AS ring_size",
        )

    def brokers(self) -> DataFrame:
        """Return the members whose removal splits their ring, with the ring's id and size and the size of one ``side``.

        A member has two contacts, so removing it leaves at most two components, and splits the ring exactly
        when the member is a bridge. Each edge adds a 64-bit hash (``mark``) to both endpoints. In the XOR over
        a subtree of a spanning tree, internal edges cancel out, so the edge to the subtree's parent is a
        bridge if only its own hash remains (cycle space sampling, with error probability 2**-64).
        """
        roots = self._graph.leaders.frame.where("node = leader").select("node")
        contact_stats = (
            self._sharers.selectExpr(
                "policyholder_id", "stack(2, src, 1L, dst, 0L) AS (node, people)"
            )
            .groupBy("node")
            .agg(
                *aliased_columns(
                    people="sum(people)",
                    mark=f"bit_xor({_HOLDER_HASH})",
                    lowest="min(policyholder_id)",
                )
            )
        )
        tree = stage(
            lookup_join(
                nearest_source(self._graph, roots), contact_stats, "node"
            ).withColumnRenamed("via", "parent"),
            height="coalesce(max(distance), 0)",
        )
        subtree_stats = subtree_totals(
            tree.frame, tree.metrics["height"], {"people": "sum", "mark": "bit_xor"}
        )
        cuts = lookup_join(
            subtree_stats, tree.select("node", "parent", "source"), "node"
        ).selectExpr(
            "least(node, parent) AS src",
            "greatest(node, parent) AS dst",
            "mark",
            "node",
            "people",
            "source",
        )
        edges = self._sharers.where("src != dst").selectExpr(
            "policyholder_id", "src", "dst", f"{_HOLDER_HASH} AS mark"
        )
        rings = tree.frame.groupBy("source").agg(
            *aliased_columns(ring_id="min(lowest)", ring_size="sum(people)")
        )
        return lookup_join(
            edges.join(cuts, ["src", "dst", "mark"]), rings, "source"
        ).selectExpr(
            "policyholder_id",
            "ring_id",
            "ring_size",
            "people - IF(node = src, 1, 0) AS side",
        )
