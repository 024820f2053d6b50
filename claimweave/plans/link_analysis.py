"""Per-claim graph metrics computed from the stored links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimweave.functions import measures
from claimweave.functions.sql import aliased_columns
from claimweave.operators.joins import lookup_join
from claimweave.operators.propagation import personalised_pagerank
from claimweave.operators.stages import stage
from claimweave.operators.structure import core_numbers, nearest_source, triangles
from claimweave.plans.link_networks import fraud_ids, link_graph
from claimweave.sources.dataset import Source, open_dataset


def claim_degree(spark: SparkSession, source: Source) -> DataFrame:
    """Return each claim's degree and its number of neighbours flagged as fraud."""
    data = open_dataset(spark, source)
    fraud_labels = data.claims("is_fraud")
    neighbours = link_graph(data).arcs.frame.join(
        fraud_labels.toDF("dst", "is_fraud"), "dst"
    )
    return (
        neighbours.selectExpr("src AS claim_id", "dst", "is_fraud")
        .unionByName(data.table("claims").select("claim_id"), allowMissingColumns=True)
        .groupBy("claim_id")
        .agg(
            *aliased_columns(degree="count(dst)", fraud_neighbours=measures.FRAUD_COUNT)
        )
    )


def claim_triangles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute triangle counts and the local clustering coefficient for claims with at least two links."""
    data = open_dataset(spark, source)
    graph = link_graph(data)
    fraud_claims = stage(fraud_ids(data))
    triangle_df = triangles(graph)
    for node in "abc":
        triangle_df = lookup_join(
            triangle_df,
            fraud_claims.select(f"claim_id AS {node}", f"true AS {node}_is_fraud"),
            node,
            "left",
        )
    triangle_counts = (
        triangle_df.selectExpr(
            "explode(array(a, b, c)) AS node",
            "a_is_fraud AND b_is_fraud AND c_is_fraud AS is_fraud",
        )
        .groupBy("node")
        .agg(
            *aliased_columns(
                triangle_count="count(*)", fraud_triangles=measures.FRAUD_COUNT
            )
        )
    )
    return (
        graph.degrees.where("degree >= 2")
        .join(triangle_counts, "node", "left")
        .selectExpr(
            "node AS claim_id",
            "degree",
            *measures.coalesce_to_zero("triangle_count", "fraud_triangles"),
        )
        .selectExpr("*", "2 * triangle_count / (degree * (degree - 1D)) AS clustering")
    )


def dense_cores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each linked claim's core number: the largest k for which it belongs to a k-core."""
    return core_numbers(link_graph(open_dataset(spark, source))).toDF(
        "claim_id", "degree", "core_number"
    )


def fraud_propagation_rank(
    spark: SparkSession, source: Source, damping: float = 0.85, iterations: int = 10
) -> DataFrame:
    """Run personalised PageRank seeded with known fraud. Scores sum to the number of linked fraud claims."""
    data = open_dataset(spark, source)
    seeds = data.claims("is_fraud").selectExpr("claim_id", "IF(is_fraud, 1D, 0D)")
    return personalised_pagerank(link_graph(data), seeds, damping, iterations).toDF(
        "claim_id", "score"
    )


def route_to_nearest_fraud(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest fraud claim, distance and next hop for each unflagged claim connected to fraud."""
    data = open_dataset(spark, source)
    return (
        nearest_source(link_graph(data), fraud_ids(data))
        .where("distance > 0")
        .selectExpr(
            "node AS claim_id",
            "source AS nearest_fraud_id",
            "distance",
            "via AS next_claim_id",
        )
    )
