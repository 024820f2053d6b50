"""Build node and edge tables for visualising a claim network in any graph viewer.

``paths`` has one row per path: the columns of its last claim, ``depth`` and the array ``path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimweave.functions.sql import aliased_columns
from claimweave.operators.graph import both_ways
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import stage, union_all

# Node colours: red for fraud, blue for other claims, orange for policyholders, green for adjusters.
FRAUD_COLOR = "#ff4444"
CLAIM_COLOR = "#4477ff"
HOLDER_COLOR = "#ff9933"
ADJUSTER_COLOR = "#44dd44"

_COLOR_BY_FRAUD_FLAG = f"IF(is_fraud, '{FRAUD_COLOR}', '{CLAIM_COLOR}')"


def reached_claims(paths: DataFrame) -> DataFrame:
    """Return one row per claim that ends a path, with its minimum ``depth``."""
    columns = [column for column in paths.columns if column not in ("depth", "path")]
    return paths.groupBy(columns).agg(*aliased_columns(depth="min(depth)"))


def claim_nodes(paths: DataFrame) -> DataFrame:
    """Return claim nodes coloured by fraud status and sized by amount, with hover text."""
    fraud_status = "CASE WHEN is_fraud THEN 'fraud' WHEN NOT is_fraud THEN 'not fraud' ELSE 'undecided' END"
    title = (
        r"format_string('%s (%s)\n$%,.2f, %s\nDepth %d, filed by %s', "
        f"claim_id, claim_type, claim_amount, {fraud_status}, depth, coalesce(policyholder_id, 'nobody on record'))"
    )
    return reached_claims(paths).selectExpr(
        "claim_id",
        "depth",
        "left(claim_id, 10) AS label",
        f"{_COLOR_BY_FRAUD_FLAG} AS color",
        "least(50, greatest(15, claim_amount / 1000)) AS size",
        f"{title} AS title",
    )


def claim_edges(paths: DataFrame) -> DataFrame:
    """Return each claim-to-claim edge with its path count and minimum depth."""
    return (
        paths.selectExpr(
            "path", "posexplode(slice(path, 2, depth)) AS (place, dst_claim_id)"
        )
        .groupBy(*aliased_columns(src_claim_id="path[place]"), "dst_claim_id")
        .agg(*aliased_columns(path_count="count(*)", first_depth="min(place) + 1"))
    )


def entity_edges(paths: DataFrame, adjusters: DataFrame) -> DataFrame:
    """Return edges from each claim to the policyholder who filed it and the known adjuster who processed it."""
    claims = reached_claims(paths)
    holder_edges = claims.where("policyholder_id IS NOT NULL").selectExpr(
        "claim_id",
        "'filed_by' AS edge_type",
        "policyholder_id AS entity_id",
        "false AS dashed",
    )
    adjuster_edges = claims.join(adjusters, "adjuster_id").selectExpr(
        "claim_id",
        "'processed_by' AS edge_type",
        "adjuster_id AS entity_id",
        "true AS dashed",
        "name AS adjuster_name",
        "department",
    )
    return holder_edges.unionByName(adjuster_edges, allowMissingColumns=True)


def entity_nodes(paths: DataFrame, adjusters: DataFrame) -> DataFrame:
    """Return nodes for the claims, their policyholders and their known adjusters, styled by entity type."""
    claims = reached_claims(paths)
    assigned_claims = claims.join(adjusters, "adjuster_id", "left_semi")
    size_by_amount = "least(60, greatest(20, claim_amount / 800))"
    return union_all(
        [
            _nodes(
                claims,
                "claim",
                "left(claim_id, 8)",
                "dot",
                _COLOR_BY_FRAUD_FLAG,
                size_by_amount,
            ),
            _nodes(
                claims,
                "policyholder",
                "'PH-' || right(policyholder_id, 4)",
                "square",
                f"'{HOLDER_COLOR}'",
                "35",
            ),
            _nodes(
                assigned_claims,
                "adjuster",
                "'ADJ-' || right(adjuster_id, 3)",
                "triangle",
                f"'{ADJUSTER_COLOR}'",
                "45",
            ),
        ]
    )


def _nodes(
    claims: DataFrame, kind: str, label: str, shape: str, color: str, size: str
) -> DataFrame:
    style = aliased_columns(
        label=label, shape=f"'{shape}'", color=color, size=f"double({size})"
    )
    return (
        claims.select(*aliased_columns(kind=f"'{kind}'", node_id=f"{kind}_id"), *style)
        .dropna(subset="node_id")
        .distinct()
    )


def pairwise_distances(paths: DataFrame, max_depth: int) -> DataFrame:
    """Compute the shortest-path ``distance`` for all claim pairs (``origin``, ``src``) in each ``root``'s network.

    Any two claims are connected through the root, so ``2 * max_depth`` hops are enough.
    """
    last_edges = paths.selectExpr(
        "root", "claim_id AS src", "get(path, depth - 1) AS dst", "1 AS length"
    )
    self_loops = paths.selectExpr(
        "claim_id AS src", "claim_id AS dst", "root", "0 AS length"
    )
    edges = stage(both_ways(last_edges.dropna()).unionByName(self_loops).distinct())
    distances = edges.frame.selectExpr(
        "root", "dst AS origin", "src", "length AS distance"
    )
    for _ in range(2 * max_depth - 1):
        distances = (
            lookup_join(distances, edges, ["root", "src"])
            .groupBy("root", "origin", *aliased_columns(src="dst"))
            .agg(*aliased_columns(distance="min(distance + length)"))
        )
    return distances
