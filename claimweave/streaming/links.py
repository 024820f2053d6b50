"""Streaming job that maintains claim clusters (connected components) from the stream of claim links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimweave.functions.sql import aliased_columns
from claimweave.operators.graph import (
    Graph,
    both_ways,
    filter_valid_edges,
    with_component_sizes,
)
from claimweave.operators.joins import make_bucket_pruning_filter, lookup_join
from claimweave.operators.stages import stage
from claimweave.sources.dataset import Source
from claimweave.sources.parts import UpsertTable
from claimweave.streaming.runner import StreamJob


def stream_ring_upkeep(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Assign each linked claim to a cluster, merging clusters as soon as a new link connects them.

    The table is stored twice, bucketed by claim and by cluster, so a batch reads only the affected buckets.
    """
    job = StreamJob(spark, source, state_dir, files_per_batch)
    schema = "claim_id STRING, cluster_id STRING, cluster_size BIGINT, first_linked_at TIMESTAMP"
    clusters = job.upsert_table("clusters", schema, ["claim_id"], keyed_by="claim_id")
    cluster_members = job.upsert_table(
        "cluster_members", schema, ["claim_id"], keyed_by="cluster_id"
    )

    def merge_batch(batch_id: int, batch_df: DataFrame) -> None:
        if batch_id >= clusters.next_version():
            claim_filter = make_bucket_pruning_filter(
                both_ways(batch_df).selectExpr("src AS claim_id"), "claim_id"
            )
            links = stage(
                filter_valid_edges(
                    batch_df, claim_filter(job.data.table("claims").select("claim_id"))
                )
            ).frame
            clusters.upsert(batch_id, _merge_clusters(clusters, cluster_members, links))
        cluster_members.upsert(batch_id, clusters.changes(batch_id))

    link_stream = job.arriving("claim_relationships").selectExpr(
        "claim_id_1 AS src", "claim_id_2 AS dst", "recorded_at"
    )
    job.drain(link_stream, merge_batch)
    return clusters.read()


def _merge_clusters(
    clusters: UpsertTable, cluster_members: UpsertTable, links: DataFrame
) -> DataFrame:
    """Return the updated rows of all clusters affected by the new links.

    Earlier links are not reread: they are represented by one edge from each endpoint to its cluster id,
    so the size of the connected components graph is proportional to the batch.
    """
    endpoints = both_ways(links).selectExpr(
        "src AS claim_id", "src AS cluster_id", "recorded_at AS first_linked_at"
    )
    memberships = stage(
        clusters.read(make_bucket_pruning_filter(endpoints, "claim_id"))
    ).frame
    # Clusters merge but never split, so a claim once assigned to a still-current cluster id still belongs to it.
    affected_members = cluster_members.read(
        make_bucket_pruning_filter(memberships, "cluster_id")
    )
    graph = Graph(
        links.select("src", "dst").union(memberships.select("claim_id", "cluster_id"))
    )
    leaders = graph.leaders.select("node AS cluster_id", "leader")
    merged_members = stage(
        lookup_join(
            endpoints.union(affected_members.select(endpoints.columns)),
            leaders,
            "cluster_id",
        )
        .groupBy(*aliased_columns(node="claim_id"), "leader")
        .agg(*aliased_columns(first_linked_at="min(first_linked_at)"))
    )
    return with_component_sizes(merged_members.frame).selectExpr(
        "node AS claim_id",
        "component AS cluster_id",
        "size AS cluster_size",
        "first_linked_at",
    )
