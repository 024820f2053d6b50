"""Jobs that find policyholders who share addresses and phones, and the identity rings they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimweave.functions import measures
from claimweave.functions.cleaning import normal_address, normal_phone
from claimweave.functions.sql import holds, aliased_columns
from claimweave.operators.contacts import (
    SHARES_CONTACT,
    explode_contact_groups,
    by_contact,
    with_contact_counts,
)
from claimweave.operators.graph import Graph, filter_valid_edges
from claimweave.operators.identities import IdentityRings
from claimweave.operators.joins import lookup_join
from claimweave.operators.names import similar_names
from claimweave.operators.stages import stage
from claimweave.sources.dataset import Source, open_dataset
from claimweave.sources.warehouse import Warehouse


def shared_attribute_counts(spark: SparkSession, source: Source) -> DataFrame:
    """For each policyholder, count the policyholders who use their address and those who use their phone."""
    return with_contact_counts(
        open_dataset(spark, source).holders("address", "phone")
    ).selectExpr(
        "policyholder_id",
        "address_count",
        "phone_count",
        f"{SHARES_CONTACT} AS has_shared_attributes",
    )


def ring_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return candidate ring members: policyholders with a fraud claim who share a contact with someone else."""
    dataset = open_dataset(spark, source)
    holders = dataset.holders(
        "address", "phone", f"{holds('is_fraud_ring_member')} AS already_flagged"
    )
    fraud_counts = (
        dataset.claims("policyholder_id", "is_fraud")
        .where("is_fraud")
        .groupBy("policyholder_id")
        .agg(*aliased_columns(fraud_count="count(*)"))
    )
    shared_groups = (
        explode_contact_groups(holders)
        .groupBy("circle")
        .agg(*aliased_columns(others="count(*) - 1"))
        .where("others > 0")
    )
    return (
        lookup_join(
            explode_contact_groups(holders.join(fraud_counts, "policyholder_id")),
            shared_groups,
            "circle",
        )
        .groupBy("policyholder_id", "fraud_count")
        .agg(
            *aliased_columns(
                linked_policyholders="sum(sign * others)",
                already_flagged="bool_or(already_flagged)",
            )
        )
    )


def identity_ring_exposure(
    spark: SparkSession, source: Source, output: Warehouse | None = None
) -> DataFrame:
    """Return claim totals and fraud exposure for each ring of identities connected by shared contacts.

    Writes ring membership to table ``identity_ring_members``.
    """
    dataset = open_dataset(spark, source)
    members = (output or Warehouse(spark)).replace(
        "identity_ring_members",
        IdentityRings(dataset.holders("address", "phone")).members(),
    )
    ring_counts = members.groupBy("ring_id").agg(
        *aliased_columns(
            identity_count="count(*)",
            address_count="count(DISTINCT address)",
            phone_count="count(DISTINCT phone)",
        )
    )
    metric_exprs = {
        "claim_count": measures.CLAIM_COUNT,
        "fraud_count": measures.FRAUD_COUNT,
        "total_amount": measures.TOTAL_AMOUNT,
        "fraud_exposure": measures.FRAUD_AMOUNT,
    }
    exposure = (
        dataset.claims("policyholder_id", "claim_amount", "is_fraud")
        .join(members, "policyholder_id")
        .groupBy("ring_id")
        .agg(*aliased_columns(**metric_exprs))
    )
    return ring_counts.join(exposure, "ring_id", "left").selectExpr(
        *ring_counts.columns, *measures.coalesce_to_zero(*metric_exprs)
    )


def ring_adjuster_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find possible insider collusion: adjusters who handled fraud claims for multiple identities in one ring."""
    dataset = open_dataset(spark, source)
    fraud_claims = dataset.claims(
        "policyholder_id", "adjuster_id", "claim_amount", "is_fraud"
    ).where("is_fraud")
    adjuster_stats = stage(
        fraud_claims.join(
            IdentityRings(dataset.holders("address", "phone")).members(),
            "policyholder_id",
        )
        .groupBy("ring_id", "adjuster_id")
        .agg(
            *aliased_columns(
                policyholder_count="count(DISTINCT policyholder_id)",
                fraud_count=measures.FRAUD_COUNT,
                fraud_amount=measures.FRAUD_AMOUNT,
            )
        )
    ).frame
    ring_totals = adjuster_stats.groupBy("ring_id").agg(
        *aliased_columns(ring_frauds="sum(fraud_count)")
    )
    return (
        lookup_join(
            adjuster_stats.where("adjuster_id IS NOT NULL AND policyholder_count >= 2"),
            ring_totals,
            "ring_id",
        )
        .join(dataset.table("adjusters"), "adjuster_id", "left")
        .selectExpr(
            *adjuster_stats.columns,
            "fraud_count / ring_frauds AS ring_share",
            "is_siu_member",
        )
    )


def ring_brokers(spark: SparkSession, source: Source) -> DataFrame:
    """Find articulation points: policyholders whose removal splits an identity ring in two."""
    brokers = IdentityRings(
        open_dataset(spark, source).holders("address", "phone")
    ).brokers()
    split_metrics = aliased_columns(
        piece_count="2L", largest_piece="greatest(side, ring_size - 1 - side)"
    )
    return brokers.select("policyholder_id", "ring_id", "ring_size", *split_metrics)


def extended_holder_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group policyholders into connected components by normalized contacts and declared relationships.

    Placeholder addresses and phones do not create edges in this job.
    """
    dataset = open_dataset(spark, source)
    normalized_holders = dataset.holders(
        f"{normal_address('address')} AS address", f"{normal_phone('phone')} AS phone"
    )
    contacts = stage(
        by_contact(normalized_holders).selectExpr("policyholder_id AS src", "contact")
    ).frame
    representatives = (
        contacts.groupBy("contact")
        .agg(*aliased_columns(dst="min(src)", users="count(*)"))
        .where("users > 1")
    )
    declared_edges = dataset.table("holder_ties").selectExpr(
        "policyholder_id_1 AS src", "policyholder_id_2 AS dst"
    )
    graph = Graph(
        lookup_join(contacts, representatives, "contact")
        .select("src", "dst")
        .union(filter_valid_edges(declared_edges, dataset.holders()))
    )
    group_columns = aliased_columns(
        group_id="coalesce(component, policyholder_id)", group_size="coalesce(size, 1)"
    )
    return (
        dataset.holders()
        .join(
            graph.components().withColumnRenamed("node", "policyholder_id"),
            "policyholder_id",
            "left",
        )
        .select("policyholder_id", *group_columns)
    )


def similar_name_identities(spark: SparkSession, source: Source) -> DataFrame:
    """Find possible fake identities: policyholders who share a contact and have names within edit distance 2."""
    return similar_names(
        open_dataset(spark, source).holders("name", "address", "phone")
    )
