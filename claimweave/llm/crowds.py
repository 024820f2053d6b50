"""Exact candidate pruning for dense clusters: sets too similar for branching to separate, but not yet known to match.

Pages generated from one template form such a cluster. Prefix filtering (Xiao et al., 2008) sorts its shingles in a
global order, rarest first. Two sets can only overlap from their first common shingle onward, which bounds the size of
a matching set. That bound is the set's ``room`` at that shingle. A set whose prefix yields no candidate within the
bound has no matches and needs no comparison.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, xxhash64

from claimweave.functions.sql import aliased_columns
from claimweave.llm.arrays import list_column
from claimweave.llm.batches import make_text_udf
from claimweave.llm.chosen_paths import shingle_sets
from claimweave.operators.graph import Graph
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import stage


def prefix_entries(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Find the prefix shingles: those that could be the first shared by two matching rows (``doc_id``, ``text``).

    Returns materialized rows of ``doc_id``, ``shingle``, the set's ``size`` and its ``room`` at that shingle.
    """
    shingles = make_text_udf(partial(_shingle_lists, width=width), "ARRAY<BIGINT>")(
        "text"
    )
    distinct_texts = stage(
        texts.withColumn("variant", xxhash64("text")).dropDuplicates(
            ["doc_id", "variant"]
        )
    )
    entries = (
        distinct_texts.spread()
        .select("doc_id", "variant", shingles.alias("shingles"))
        .selectExpr(
            "doc_id",
            "variant",
            "bigint(size(shingles)) AS size",
            "explode(shingles) AS shingle",
        )
    )
    # Rank from the end of each set, so shingles unique to one set do not need to be sorted.
    shared_shingles = stage(entries.groupBy("shingle").count().where("count > 1"))
    remaining_expr = "bigint(row_number() OVER (PARTITION BY doc_id, variant ORDER BY count DESC, shingle))"
    prefixes = stage(
        lookup_join(entries, shared_shingles, "shingle")
        .withColumn("remaining", expr(remaining_expr))
        .where(f"100 * remaining >= {percent} * size")
        .selectExpr(
            "doc_id",
            "shingle",
            "size",
            f"remaining * {100 + percent} DIV {percent} - size AS room",
        )
    ).frame
    limits = stage(
        prefixes.groupBy("shingle").agg(
            *aliased_columns(least_size="min(size)", most_room="max(room)")
        )
    )
    candidates = lookup_join(prefixes, limits, "shingle").where(
        "room >= least_size AND size <= most_room"
    )
    return stage(candidates.select(prefixes.columns)).frame


def filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Materialize the rows whose ``key`` spans more than one ``component``, adding the minimum as ``lowest``."""
    component_ranges = df.groupBy(key).agg(
        *aliased_columns(lowest="min(component)", highest="max(component)")
    )
    return stage(
        lookup_join(
            df, stage(component_ranges.where("lowest < highest").drop("highest")), key
        )
    ).frame


def best_candidate_partners(entries: DataFrame) -> DataFrame:
    """Pick one ``partner`` from another component for each ``doc_id`` and ``weight``, with the same two fields.

    The partner is the set with the most slack (``room - size``) at any of the document's shingles. When a cluster
    is connected through a few short members, comparing against them is enough to link it.
    """
    best_expr = "max(struct(room - size AS spare, doc_id, weight, component))"
    joined = lookup_join(
        entries,
        stage(entries.groupBy("shingle").agg(*aliased_columns(partner=best_expr))),
        "shingle",
    )
    cross_component = joined.where("partner.component != component")
    return cross_component.groupBy("doc_id", "weight").agg(
        *aliased_columns(partner="max(partner)")
    )


def merge_overlapping(members: DataFrame, block_weight: int) -> DataFrame:
    """Merge nodes that share members when that is cheaper than comparing within each node separately.

    Takes and returns rows (``node``, ``doc_id``, ``weight``, ``component``). Sets that shared a node before
    the merge still share one afterward.
    """
    min_doc_ids = stage(
        members.groupBy("node").agg(*aliased_columns(dst="min(doc_id)"))
    )
    graph = Graph(
        lookup_join(members, min_doc_ids, "node").selectExpr("doc_id AS src", "dst")
    )
    clustered = stage(
        lookup_join(
            members, graph.leaders.select("node AS doc_id", "leader AS crowd"), "doc_id"
        )
    ).frame
    separate = _aggregate_weights(clustered, "crowd", "node").groupBy("crowd")
    separate = separate.agg(
        *aliased_columns(cost=f"sum(outside * greatest(outside, {block_weight}))")
    )
    combined = _aggregate_weights(clustered.drop("node").distinct(), "crowd").join(
        separate, "crowd"
    )
    merged_ids = stage(
        combined.where("total * outside <= cost").selectExpr(
            "crowd", "xxhash64(crowd) AS merged"
        )
    )
    relabeled = lookup_join(clustered, merged_ids, "crowd", "left").withColumn(
        "node", coalesce("merged", "node")
    )
    return relabeled.select(members.columns).distinct()


def _aggregate_weights(members: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's ``total`` weight and the weight ``outside`` its heaviest component."""
    by_component = members.groupBy(*keys, "component").agg(
        *aliased_columns(weight="double(sum(weight))")
    )
    return by_component.groupBy(*keys).agg(
        *aliased_columns(total="sum(weight)", outside="sum(weight) - max(weight)")
    )


def _shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    shingles, bounds = shingle_sets(texts, width)
    return list_column(shingles.view(np.int64), bounds)
