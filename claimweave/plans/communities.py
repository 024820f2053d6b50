"""Community detection on the full graph of claims, policyholders, adjusters and providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from claimweave.functions import measures
from claimweave.functions.sql import aliased_columns
from claimweave.operators.contacts import by_contact
from claimweave.operators.joins import lookup_join
from claimweave.operators.modularity import communities
from claimweave.operators.ranking import with_global_row_number
from claimweave.operators.stages import Stage, stage, union_all
from claimweave.plans.link_networks import link_graph
from claimweave.sources.dataset import Dataset, Source, open_dataset
from claimweave.sources.warehouse import Warehouse

# Edge weights by relationship type. Adjusters are assigned rather than chosen, so they have the lowest weight.
LINK_WEIGHT = 200
CONTACT_WEIGHT = 400
FILING_WEIGHT = 100
PROVIDER_WEIGHT = 100
ADJUSTER_WEIGHT = 25

# Contacts shared by more policyholders than this (large buildings, placeholders) are down-weighted proportionally.
HOUSEHOLD_SIZE = 8


def entity_communities(
    spark: SparkSession,
    source: Source,
    min_gain: float = 0.005,
    output: Warehouse | None = None,
) -> DataFrame:
    """Assign every claim, policyholder, adjuster and provider to a community, and rank the communities by fraud.

    Detection ignores fraud labels and iterates as long as a step raises modularity by more than
    ``min_gain``. ``fraud_concentration`` is the Wilson lower bound of a community's fraud share, so that
    a single fraud claim does not outrank a ring. Writes one row per community to table ``communities``.
    """
    dataset = open_dataset(spark, source)
    # A claim is always in its policyholder's community, so merge them into one node to shrink the graph.
    claims = stage(
        dataset.claims(
            "policyholder_id", "adjuster_id", "claim_amount", "is_fraud"
        ).selectExpr(
            "*",
            "coalesce('policyholder:' || policyholder_id, 'claim:' || claim_id) AS node",
        )
    )
    services = (
        dataset.table("claim_services")
        .select("claim_id", "provider_id")
        .dropna()
        .distinct()
    )
    services = stage(
        lookup_join(services, claims, "claim_id").select("node", "provider_id")
    ).frame
    assignments = _detect_named_communities(
        _build_weighted_edges(dataset, claims, services), min_gain
    )
    entities = stage(
        lookup_join(
            _build_entity_nodes(dataset, claims.frame, services),
            assignments,
            "node",
            "left",
        )
        .withColumn("community", expr("coalesce(string(community), node)"))
        .drop("node")
    ).frame
    community_stats = (
        entities.groupBy("community")
        .agg(
            *aliased_columns(
                community_id="min(entity)",
                entity_count="count(*)",
                claim_count="count(claim_id)",
                fraud_count=measures.FRAUD_COUNT,
                fraud_amount=measures.FRAUD_AMOUNT,
            )
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(fraud_count, claim_count), 0) AS fraud_share",
            f"{measures.wilson_lower_bound('fraud_count', 'claim_count')} AS fraud_concentration",
        )
    )
    ranked = with_global_row_number(
        community_stats, [desc("fraud_concentration"), "community_id"], "community_rank"
    )
    summary = (output or Warehouse(spark)).replace(
        "communities", ranked.frame.drop("community")
    )
    entity_columns = aliased_columns(
        kind="substring_index(entity, ':', 1)",
        entity_id="substr(entity, instr(entity, ':') + 1)",
    )
    return lookup_join(entities, ranked, "community").select(
        *entity_columns, *summary.columns
    )


def _detect_named_communities(edges: DataFrame, min_gain: float) -> DataFrame:
    """Return the ``community`` of each ``node``. Node names are mapped to sequential integer ids for detection."""
    edges = stage(edges).frame
    node_ids = with_global_row_number(
        edges.selectExpr("explode(array(src, dst)) AS name").distinct(),
        ["name"],
        "serial",
    )
    for endpoint in ("src", "dst"):
        edges = (
            lookup_join(
                edges, node_ids.select(f"name AS {endpoint}", "serial"), endpoint
            )
            .drop(endpoint)
            .withColumnRenamed("serial", endpoint)
        )
    assignments = communities(edges.select("src", "dst", "weight"), min_gain).toDF(
        "serial", "community"
    )
    return lookup_join(assignments, node_ids, "serial").selectExpr(
        "name AS node", "community"
    )


def _build_entity_nodes(
    dataset: Dataset, claims: DataFrame, services: DataFrame
) -> DataFrame:
    """Map every ``entity`` that has its own record or is referenced by a claim to its graph ``node``."""
    entity_sources = [
        (dataset.holders(), "policyholder"),
        (claims, "policyholder"),
        (claims, "adjuster"),
        (services, "provider"),
    ]
    party_nodes = union_all(
        df.selectExpr(f"'{entity_type}:' || {entity_type}_id AS node")
        for df, entity_type in entity_sources
    ).dropna()
    claim_entities = claims.selectExpr(
        "node", "'claim:' || claim_id AS entity", "claim_id", "claim_amount", "is_fraud"
    )
    return claim_entities.unionByName(
        party_nodes.distinct().selectExpr("node", "node AS entity"),
        allowMissingColumns=True,
    )


def _build_weighted_edges(
    dataset: Dataset, claims: Stage, services: DataFrame
) -> DataFrame:
    """Build the weighted edge list (``src``, ``dst``, ``weight``) for all relationship types."""

    def to_edges(df: DataFrame, src: str, dst: str, weight: int | str) -> DataFrame:
        edge_columns = aliased_columns(
            src=src, dst=dst, weight=f"bigint(ceil({weight}))"
        )
        return df.where(f"({dst}) IS NOT NULL").select(*edge_columns)

    links = lookup_join(
        link_graph(dataset).edges.frame,
        claims.select("claim_id AS src", "node AS a"),
        "src",
    )
    links = lookup_join(links, claims.select("claim_id AS dst", "node AS b"), "dst")
    contacts = by_contact(dataset.holders("address", "phone"))
    shared_contacts = lookup_join(
        contacts, contacts.groupBy("contact").count().where("count > 1"), "contact"
    )
    scaled_weight = f"{CONTACT_WEIGHT} * least(1, {HOUSEHOLD_SIZE} / count)"
    return union_all(
        [
            to_edges(claims.frame, "node", "node", FILING_WEIGHT),
            to_edges(
                claims.frame, "node", "'adjuster:' || adjuster_id", ADJUSTER_WEIGHT
            ),
            to_edges(services, "node", "'provider:' || provider_id", PROVIDER_WEIGHT),
            to_edges(links, "a", "b", LINK_WEIGHT),
            to_edges(
                shared_contacts,
                "'policyholder:' || policyholder_id",
                "'contact:' || contact",
                scaled_weight,
            ),
        ]
    )
