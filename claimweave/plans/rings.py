"""Fraud rings: connected components of the stored link graph that contain a known fraud claim.

Each ring is identified by its minimum claim ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimweave.functions import measures, rules
from claimweave.functions.sql import aliased_columns
from claimweave.operators.evidence import Evidence
from claimweave.operators.graph import Graph
from claimweave.operators.joins import lookup_join
from claimweave.operators.learning import with_segments
from claimweave.operators.stages import stage
from claimweave.operators.structure import nearest_source
from claimweave.plans.link_networks import link_graph
from claimweave.sources.dataset import Dataset, Source, open_dataset
from claimweave.sources.warehouse import Warehouse


def fraud_rings(
    spark: SparkSession, source: Source, output: Warehouse | None = None
) -> DataFrame:
    """Write each member claim with its ring ID and ring size to the ``fraud_rings`` table."""
    dataset = open_dataset(spark, source)
    graph = link_graph(dataset)
    members = lookup_join(
        graph.leaders.frame, _aggregate_rings(_linked_claims(dataset, graph)), "leader"
    )
    ring_assignments = members.selectExpr(
        "node AS claim_id", "fraud_ring_id", "ring_size"
    )
    return (output or Warehouse(spark)).replace("fraud_rings", ring_assignments)


def high_risk_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Return participant counts, amounts and date range per ring; ``high_risk`` flags majority-fraud rings."""
    dataset = open_dataset(spark, source)
    claims = _linked_claims(
        dataset,
        link_graph(dataset),
        "policyholder_id",
        "adjuster_id",
        "claim_amount",
        "claim_date",
    )
    return _aggregate_rings(
        claims,
        fraud_count=measures.FRAUD_COUNT,
        policyholder_count="count(DISTINCT policyholder_id)",
        adjuster_count="count(DISTINCT adjuster_id)",
        total_amount=measures.TOTAL_AMOUNT,
        fraud_amount=measures.FRAUD_AMOUNT,
        first_claim_date="min(claim_date)",
        last_claim_date="max(claim_date)",
        fraud_share=measures.FRAUD_SHARE,
        high_risk=measures.IS_MAJORITY_FRAUD,
    ).drop("leader")


def discover_rings_from_evidence(
    spark: SparkSession, source: Source, output: Warehouse | None = None
) -> DataFrame:
    """Infer rings for data without stored links and return their counts, total amount and risk flag.

    Two claims are linked if their policyholders are the same, share contact details or have a declared
    relationship, and the claims also match on the temporal pattern or share an adjuster or provider
    within 90 days. Each member claim's ``fraud_ring_id`` is written to the ``evidence_rings`` table.
    """
    dataset = open_dataset(spark, source)
    holders = dataset.holders("address", "phone")
    claims = stage(
        dataset.claims(*rules.RULE_COLUMNS, "is_fraud").join(holders, "policyholder_id")
    )
    graph = Graph(
        Evidence(
            claims, dataset.table("holder_ties"), dataset.table("claim_services")
        ).edges()
    )
    rings = stage(
        _aggregate_rings(
            lookup_join(
                claims.frame,
                graph.leaders.select("node AS claim_id", "leader"),
                "claim_id",
            ),
            fraud_count=measures.FRAUD_COUNT,
            policyholder_count="count(DISTINCT policyholder_id)",
            total_amount=measures.TOTAL_AMOUNT,
            high_risk=measures.IS_MAJORITY_FRAUD,
        )
    )
    members = lookup_join(graph.leaders.frame, rings, "leader").selectExpr(
        "node AS claim_id", "fraud_ring_id"
    )
    (output or Warehouse(spark)).replace("evidence_rings", members)
    return rings.frame.drop("leader")


def approx_ring_diameters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the link count, average degree and estimated diameter of each ring.

    Uses a double-sweep BFS: the first pass finds the claim farthest from the ring's minimum-ID claim,
    and the second computes its eccentricity. The estimate is exact for acyclic rings, never exceeds
    the true diameter and is always at least half of it.
    """
    dataset = open_dataset(spark, source)
    graph = link_graph(dataset)
    claims = lookup_join(
        _linked_claims(dataset, graph),
        graph.degrees.toDF("claim_id", "degree"),
        "claim_id",
    )
    rings = stage(
        _aggregate_rings(
            claims, link_count="sum(degree) DIV 2", average_degree="avg(degree)"
        )
    ).frame
    farthest_nodes = stage(
        nearest_source(graph, rings.select("fraud_ring_id"))
        .groupBy(*aliased_columns(fraud_ring_id="source"))
        .agg(*aliased_columns(far_end="max(struct(distance, node)).node"))
    ).frame
    diameters = (
        nearest_source(graph, farthest_nodes.select("far_end"))
        .groupBy(*aliased_columns(far_end="source"))
        .agg(*aliased_columns(diameter="max(distance)"))
    )
    return rings.join(farthest_nodes.join(diameters, "far_end"), "fraud_ring_id").drop(
        "leader", "far_end"
    )


def ring_segments(spark: SparkSession, source: Source, segments: int = 4) -> DataFrame:
    """Cluster rings by size, fraud share and total amount using k-means."""
    dataset = open_dataset(spark, source)
    features = {
        "log_size": "ln(count(*))",
        "fraud_share": measures.FRAUD_SHARE,
        "log_amount": f"ln(1 + sum(IF({rules.COMPARABLE_AMOUNT}, claim_amount, 0)))",
    }
    rings = _aggregate_rings(
        _linked_claims(dataset, link_graph(dataset), "claim_amount"), **features
    )
    return with_segments(
        rings.select("fraud_ring_id", *features), list(features), segments
    )


def _linked_claims(dataset: Dataset, graph: Graph, *columns: str) -> DataFrame:
    return lookup_join(
        dataset.claims("is_fraud", *columns),
        graph.leaders.select("node AS claim_id", "leader"),
        "claim_id",
    )


def _aggregate_rings(linked_claims: DataFrame, **extra_aggregations: str) -> DataFrame:
    aggregations = aliased_columns(
        fraud_ring_id="min(claim_id)",
        ring_size="count(*)",
        **extra_aggregations,
        has_fraud="bool_or(is_fraud)",
    )
    return (
        linked_claims.groupBy("leader")
        .agg(*aggregations)
        .where("has_fraud")
        .drop("has_fraud")
    )
