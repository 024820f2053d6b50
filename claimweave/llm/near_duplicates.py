"""Near-duplicate clustering with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Identical shingle sets are deduplicated first. The distinct sets are routed through several independent trees,
in which every node splits its documents on a few of their MinHash tokens. At each checked depth, a node is

* dropped, if its documents are already known to be connected;
* compared exhaustively, if it is small;
* split further, if it is oversized.

Splitting never breaks up a cluster of near-duplicates, so two pilot trees run first to connect such clusters.
A component that dominates a node (its core) is then separated out and compared once with all the non-core
documents that share a node with it in any tree. Leaves whose documents would need many comparisons, such as
those still oversized at the last depth, are first pruned with the exact filters in :mod:`claimweave.llm.crowds`.
Comparisons are split into tiles of bounded size, use the full sets, and return spanning edges, not all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, md5, pmod, struct

from claimweave.functions.sql import aliased_columns
from claimweave.llm.arrays import odd_constants
from claimweave.llm.batches import make_text_udf, with_struct_fields
from claimweave.llm.chosen_paths import (
    descend,
    link_tiles,
    signatures,
    trees_for_recall,
)
from claimweave.llm.crowds import (
    filter_cross_component_keys,
    best_candidate_partners,
    merge_overlapping,
    prefix_entries,
)
from claimweave.operators.graph import Graph
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import Stage, stage, stage_table, union_all
from claimweave.session import core_count, eager_shuffle_cleanup

_PILOT_TREES = 2

# Minimum size at which a node's largest component is compared separately from the rest.
_MIN_CORE = 4

# Within a comparison group (the ``meeting`` column), every left document is compared with every right document.
_LEFT, _RIGHT, _BOTH = 0, 1, 2


class _ComparisonGroups(NamedTuple):
    """Staged group assignments (``seats``) and the block counts (``lefts``, ``rights``) of each multi-tile group."""

    seats: DataFrame
    blocks: Stage


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words is one
    shingle; a null or blank text has none and matches nothing. There are no false positives.

    ``recall`` sets the number of trees. It is the probability of finding a pair in the worst case: exactly at
    the threshold, and in oversized nodes down to the last of ``depths``. With the defaults, such a pair
    elsewhere is missed less than once in a million times. Each side of a tile holds about ``block_shingles``
    shingles and at most about ``block_documents`` documents; a node whose non-core members exceed that is
    oversized. Documents assigned to more than ``max_tiles`` tiles have their leaves pruned first, if together
    they would fill that many tiles per CPU core. Pruning affects only the cost and loses no matches.
    """

    percent: int = 75
    width: int = 5
    recall: float = 0.99
    depths: tuple[int, ...] = (3, 7, 12)
    block_shingles: int = 400_000
    block_documents: int = 500
    max_tiles: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.recall < 1 and self.width > 0):
            raise ValueError(
                "percent must be from 1 to 100, recall between 0 and 1, and width positive"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

        The component id is the smallest id in the connected component, and the row with that id is kept. Rows
        that share an id are treated as one document with several texts, so they share a component. A row with a
        null id has no component and is kept. Texts are never truncated. Other columns are ignored, and empty
        input gives empty output.
        """
        shingle_counts, components = self._search(docs)
        return lookup_join(shingle_counts, components, "doc_id", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) AS component_id",
            "coalesce(component = doc_id, true) AS kept",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`groups` keeps, unchanged, with one row per distinct id and text."""
        shingle_counts, components = self._search(docs)
        rows = docs.select(struct("*").alias("row"), "doc_id")
        rows = lookup_join(
            rows, components.where("component != doc_id"), "doc_id", "left_anti"
        )
        duplicate_ids = stage(
            shingle_counts.groupBy("doc_id")
            .count()
            .where("count > 1 AND doc_id IS NOT NULL")
        )
        if duplicate_ids.rows:
            duplicates = lookup_join(
                rows, duplicate_ids, "doc_id", "left_semi"
            ).withColumn("digest", md5("row.text"))
            deduplicated = duplicates.dropDuplicates(["doc_id", "digest"]).drop(
                "digest"
            )
            rows = lookup_join(rows, duplicate_ids, "doc_id", "left_anti").unionByName(
                deduplicated
            )
        return rows.select("row.*")

    def _search(self, docs: DataFrame) -> tuple[DataFrame, Stage]:
        """Return ``n_shingles`` for every row, and the ``component`` of every ``doc_id`` that has an edge."""
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        signature_fn = partial(signatures, width=self.width, seed=self.seed)
        signature = make_text_udf(
            signature_fn, "n_shingles BIGINT, digest BINARY, tokens BINARY"
        )("text")
        n_trees = trees_for_recall(self.recall, self.percent / 100, self.depths[-1])
        roots = (
            odd_constants(_PILOT_TREES + n_trees, self.seed + 1).view(np.int64).tolist()
        )
        with eager_shuffle_cleanup(docs.sparkSession):
            hashed = stage(with_struct_fields(texts, signature).drop("text")).frame
            sets, duplicate_edges = self._different_sets(
                hashed.where("n_shingles > 0 AND doc_id IS NOT NULL")
            )
            pilot_edges = self._compare(
                self._arrange(self._scout(sets, roots[:_PILOT_TREES])), texts
            )
            leaves = self._grow_trees(
                _assign_components(sets, pilot_edges), roots[_PILOT_TREES:]
            )
            leaf_edges = self._compare_leaves(leaves, pilot_edges, texts)
            components = Graph(
                union_all([duplicate_edges, pilot_edges, leaf_edges])
            ).components()
            return hashed.select("doc_id", "n_shingles"), stage(
                components.selectExpr("node AS doc_id", "component")
            )

    def _different_sets(self, hashed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the lowest-id row of each distinct set with its tile ``weight``, and edges to its duplicates."""
        canonical = (
            hashed.groupBy("digest")
            .agg(*aliased_columns(src="min(doc_id)", copies="count(*)"))
            .where("copies > 1")
        )
        joined = lookup_join(hashed, stage(canonical), "digest", "left")
        weight = f"least(n_shingles + {self.block_shingles // self.block_documents}, {self.block_shingles // 2})"
        sets = joined.where("src IS NULL OR src = doc_id")
        return (
            sets.selectExpr(
                "doc_id", f"{weight} AS weight", "doc_id AS component", "tokens"
            ),
            joined.where("src != doc_id").selectExpr("src", "doc_id AS dst"),
        )

    def _open_nodes(self, sets: DataFrame, levels: int) -> DataFrame:
        """Descend from each set's ``nodes`` and return the members of nodes that span multiple components."""
        members = sets.select(
            "doc_id", "weight", "component", "tokens", "nodes"
        ).mapInArrow(
            partial(descend, similarity=self.percent / 100, levels=levels),
            "doc_id BIGINT, weight BIGINT, component BIGINT, node BIGINT",
        )
        return filter_cross_component_keys(members, "node")

    def _scout(self, sets: DataFrame, roots: list[int]) -> DataFrame:
        """Build assignments pairing each node's first member with the rest, linking most clusters in linear time."""
        members = self._open_nodes(sets.withColumn("nodes", lit(roots)), self.depths[0])
        side = f"IF(doc_id = lowest, {_LEFT}, {_RIGHT}) AS side"
        return members.selectExpr("lowest AS meeting", side, "doc_id", "weight")

    def _grow_trees(self, sets: DataFrame, roots: list[int]) -> DataFrame:
        """Return the members of leaves that still span multiple components, joined with their leaf's statistics."""
        leaves, frontier = [], None
        active_sets = sets.withColumn("nodes", lit(roots))
        for prev_depth, depth in pairwise((0, *self.depths)):
            members = self._open_nodes(active_sets, depth - prev_depth)
            if frontier:
                frontier.release()
            node_stats = self._census(members, may_split=depth < self.depths[-1])
            members = lookup_join(members, node_stats, "node")
            leaves.append(members.where("NOT crowded"))
            if not node_stats.metrics["any_crowded"]:
                break
            frontier = stage_table(
                members.where("crowded")
                .groupBy("doc_id")
                .agg(*aliased_columns(nodes="collect_set(node)"))
            )
            active_sets = lookup_join(sets, frontier, "doc_id")
        return union_all(leaves)

    def _compare_leaves(
        self, leaves: DataFrame, known_edges: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return edges that, together with ``known_edges``, connect any two matching sets that share a leaf."""
        groups = self._arrange(_leaf_assignments(leaves))
        per_doc = lookup_join(groups.seats, groups.blocks, "meeting", "left").groupBy(
            "doc_id"
        )
        per_doc = per_doc.agg(
            *aliased_columns(
                tiles="sum(coalesce(least(lefts, rights), 1))", weight="max(weight)"
            )
        )
        hot_docs = stage(
            per_doc.where(f"tiles > {self.max_tiles}"),
            load="coalesce(sum(double(tiles) * weight), 0)",
        )
        if hot_docs.metrics[
            "load"
        ] <= self.max_tiles * self.block_shingles * core_count(texts.sparkSession):
            return self._compare(groups, texts)
        hot_nodes = stage(
            lookup_join(leaves, hot_docs, "doc_id", "left_semi")
            .select("node")
            .distinct()
        )
        edges, pruned = self._thin_out(
            lookup_join(leaves, hot_nodes, "node", "left_semi"), known_edges, texts
        )
        assignments = union_all(
            map(
                _leaf_assignments,
                [lookup_join(leaves, hot_nodes, "node", "left_anti"), pruned],
            )
        )
        return edges.union(self._compare(self._arrange(assignments), texts))

    def _thin_out(
        self, leaves: DataFrame, known_edges: DataFrame, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the edges from one comparison per set, and the leaves pruned to sets that may have more matches."""
        unpruned = stage_table(leaves.select("node", "doc_id", "weight", "component"))
        docs = stage(
            unpruned.frame.groupBy("doc_id", "component").agg(
                *aliased_columns(weight="max(weight)")
            )
        )
        prefixes = prefix_entries(
            lookup_join(texts, docs, "doc_id", "left_semi"), self.width, self.percent
        )
        assignments = best_candidate_partners(
            lookup_join(prefixes, docs, "doc_id")
        ).selectExpr(
            "partner.doc_id AS meeting",
            f"stack(2, {_LEFT}, partner.doc_id, partner.weight, {_RIGHT}, doc_id, weight) AS (side, doc_id, weight)",
        )
        edges = self._compare(self._arrange(assignments), texts)
        docs = stage_table(_assign_components(docs.frame, known_edges.union(edges)))
        candidates = filter_cross_component_keys(
            lookup_join(prefixes, docs, "doc_id"), "shingle"
        ).select(docs.frame.columns)
        remaining = lookup_join(
            unpruned.frame.select("node", "doc_id"),
            stage(candidates.distinct()),
            "doc_id",
        )
        pruned = stage_table(remaining, replaces=[unpruned, docs])
        members = filter_cross_component_keys(
            merge_overlapping(pruned.frame, self.block_shingles), "node"
        )
        pruned.release()
        return edges, lookup_join(
            members, self._census(members, may_split=False), "node"
        )

    def _census(self, members: DataFrame, may_split: bool) -> Stage:
        """Compute each node's ``core`` (its dominant component, if any) and a ``leaf`` hash of its non-core members.

        Nodes with the same non-core members get the same hash across all trees, so they are compared only once.
        """
        component_stats = members.groupBy("node", "component").agg(
            *aliased_columns(
                size="count(*)", weight="sum(weight)", name="bit_xor(xxhash64(doc_id))"
            )
        )
        nodes = component_stats.groupBy("node").agg(
            *aliased_columns(
                core=f"max(IF(size >= {_MIN_CORE}, struct(weight, component, name), NULL))",
                parts="count(*)",
                weight="sum(weight)",
                name="bit_xor(name)",
            )
        )
        node_stats = nodes.selectExpr(
            "node",
            "core.component AS core",
            "IF(core IS NULL OR parts > 2, name ^ coalesce(core.name, 0), NULL) AS leaf",
            f"{may_split} AND weight - coalesce(core.weight, 0) > {self.block_shingles} AS crowded",
        )
        return stage(node_stats, any_crowded="any(crowded)")

    def _arrange(self, assignments: DataFrame) -> _ComparisonGroups:
        """Stage distinct (``meeting``, ``side``, ``doc_id``, ``weight``) rows and count each group's blocks."""
        assignments = stage(assignments.distinct()).frame
        block_counts = assignments.groupBy("meeting").agg(
            *aliased_columns(
                lefts=f"ceil(sum(IF(side = {_RIGHT}, 0, weight)) / {self.block_shingles})",
                rights=f"ceil(sum(IF(side = {_LEFT}, 0, weight)) / {self.block_shingles})",
            )
        )
        return _ComparisonGroups(
            assignments, stage(block_counts.where("lefts * rights > 1"))
        )

    def _compare(self, groups: _ComparisonGroups, texts: DataFrame) -> DataFrame:
        """Compare the documents in each group, tile by tile, and return the staged edges."""
        tile = f"""CASE side
            WHEN {_LEFT} THEN xxhash64(meeting, own, other)
            WHEN {_RIGHT} THEN xxhash64(meeting, other, own)
            ELSE xxhash64(meeting, least(own, other), greatest(own, other)) END"""
        tiles = stage(
            lookup_join(groups.seats, groups.blocks, "meeting", "left")
            .selectExpr(
                "*",
                f"pmod(xxhash64(meeting, doc_id), coalesce(IF(side = {_RIGHT}, rights, lefts), 1)) AS own",
                f"explode(sequence(0L, coalesce(IF(side = {_RIGHT}, lefts, rights), 1) - 1)) AS other",
            )
            .selectExpr("doc_id", "weight", f"{tile} AS tile"),
            load="coalesce(sum(weight), 0)",
        )
        n_bundles = max(
            core_count(texts.sparkSession),
            tiles.metrics["load"] // (2 * self.block_shingles),
        )
        width, percent = self.width, self.percent
        edges = (
            lookup_join(texts, tiles.select("doc_id", "tile"), "doc_id")
            .withColumn("bundle", pmod("tile", lit(n_bundles)))
            .groupBy("bundle")
            .applyInArrow(
                lambda bundle: link_tiles(bundle, width, percent),
                "src BIGINT, dst BIGINT",
            )
        )
        return stage(edges).frame


def _assign_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``doc_id`` its connected ``component`` in the graph of ``edges``."""
    joined = lookup_join(
        sets, Graph(edges).leaders.select("node AS doc_id", "leader"), "doc_id", "left"
    )
    return joined.withColumn("component", coalesce("leader", "doc_id")).drop("leader")


def _leaf_assignments(members: DataFrame) -> DataFrame:
    """Build assignments that compare non-core members with their node's core and with each other."""
    return members.selectExpr(
        f"""stack(2,
            core, IF(component = core, {_RIGHT}, {_LEFT}),
            IF(component <=> core, NULL, leaf), {_BOTH}) AS (meeting, side)""",
        "doc_id",
        "weight",
    ).where("meeting IS NOT NULL")
