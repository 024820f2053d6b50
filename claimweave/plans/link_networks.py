"""Discover networks from the claim links recorded by case workers.

A link is a deduplicated, undirected edge between two different existing claims. Path reports
count a claim once for every path that ends at it; membership reports count it only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from claimweave import limits
from claimweave.functions import measures, rules
from claimweave.functions.sql import aliased_columns, string_literals
from claimweave.operators.graph import Graph, both_ways
from claimweave.operators.joins import lookup_join
from claimweave.operators.propagation import estimate_reach
from claimweave.operators.ranking import with_global_row_number
from claimweave.operators.stages import Stage, measure, stage
from claimweave.operators.traversal import (
    graph_path_counts,
    graph_totals_by_depth,
    path_counts,
    path_totals,
    shortest_depths,
    simple_paths,
    find_reachable_nodes,
)
from claimweave.plans.investigation import get_target_claim
from claimweave.sources.dataset import Dataset, Source, open_dataset
from claimweave.sources.parts import AppendTable
from claimweave.sources.schemas import OPEN_STATUSES
from claimweave.sources.workspace import new_scratch_path


def link_graph(data: Dataset) -> Graph:
    return Graph.of_links(data.table("claim_relationships"), data.table("claims"))


def fraud_ids(data: Dataset) -> DataFrame:
    return data.table("claims").where("is_fraud").select("claim_id").distinct()


def fraud_network_bfs(
    spark: SparkSession,
    source: Source,
    start_claim_id: str | None = None,
    max_depth: int = 3,
) -> DataFrame:
    """Traverse the stored links breadth-first from one claim, returning one row per simple path."""
    data = open_dataset(spark, source)
    start = stage(get_target_claim(data, start_claim_id)).frame
    links = data.table("claim_relationships")
    claims = data.table("claims").select(
        "claim_id", "policyholder_id", "claim_amount", "is_fraud"
    )
    if links.count() > limits.LARGE_TABLE_ROWS:
        reachable = find_reachable_nodes(
            start,
            both_ways(links.selectExpr("claim_id_1 AS src", "claim_id_2 AS dst")),
            max_depth,
        )
        links = stage(
            lookup_join(
                links, reachable.select("node AS claim_id_1"), "claim_id_1", "left_semi"
            )
        ).frame
        claims = stage(
            lookup_join(
                claims, reachable.select("node AS claim_id"), "claim_id", "left_semi"
            )
        ).frame
    paths = simple_paths(
        start, Graph.of_links(links, claims).arcs, max_depth
    ).withColumnRenamed("node", "claim_id")
    enriched_paths = lookup_join(paths, claims.distinct(), "claim_id")
    return enriched_paths.selectExpr(
        *claims.columns, "depth", rules.PATH_TEXT, "root AS root_claim_id"
    )


def discover_fraud_networks(
    spark: SparkSession, source: Source, max_depth: int = 5, min_network_size: int = 2
) -> DataFrame:
    """Return each fraud claim's network members, with total amount and fraud count summed over paths."""
    data = open_dataset(spark, source)
    paths = graph_path_counts(fraud_ids(data), link_graph(data), max_depth)
    return (
        path_totals(paths, data.claims("claim_amount", "is_fraud"))
        .where(f"size >= {min_network_size}")
        .orderBy(desc("size"), desc("amount"), "root")
        .selectExpr(
            "root AS root_claim_id",
            "size AS network_size",
            "amount AS total_network_amount",
            "frauds AS fraud_count",
            "longest AS max_depth",
            "members AS network_claims",
        )
    )


def suspicious_chains(
    spark: SparkSession,
    source: Source,
    start_amount: float = 50_000,
    start_links: int = 3,
    step_amount: float = 30_000,
    step_days: int = 90,
    max_length: int = 4,
    min_size: int = 3,
) -> DataFrame:
    """Find chains of linked claims that start at a claim with a very large amount or a high degree.

    A chain extends to a claim above ``step_amount`` or filed less than ``step_days`` days from the
    previous one. This predicate depends only on the edge, so edges are filtered once before traversal.
    """
    data = open_dataset(spark, source)
    graph = link_graph(data)
    degrees = graph.degrees.toDF("claim_id", "degree")
    claims = stage(
        lookup_join(
            data.claims("claim_amount", "claim_date", "is_fraud"),
            degrees,
            "claim_id",
            "left",
        )
        .selectExpr(
            "*",
            f"claim_amount > {float(start_amount)}D OR degree > {start_links} AS is_start",
        )
        .where("is_start OR degree > 0")
    )
    dated_arcs = lookup_join(
        graph.arcs.frame,
        claims.select("claim_id AS src", "claim_date AS previous_date"),
        "src",
    )
    eligible_arcs = stage(
        lookup_join(
            dated_arcs,
            claims.select("claim_id AS dst", "claim_date", "claim_amount"),
            "dst",
        )
        .where(
            f"claim_amount > {float(step_amount)}D OR abs(datediff(claim_date, previous_date)) < {step_days}"
        )
        .select("src", "dst")
    )
    paths = path_counts(
        claims.frame.where("is_start").select("claim_id"), eligible_arcs, max_length
    )
    return (
        path_totals(paths, claims)
        .where(f"size >= {min_size}")
        .orderBy(desc("amount"), desc("size"), "root")
        .selectExpr(
            "root AS chain_start",
            "size AS chain_size",
            "amount AS total_chain_amount",
            "longest AS max_chain_length",
            "members AS chain_claims",
        )
    )


def policyholder_connections(spark: SparkSession, source: Source) -> DataFrame:
    """Map claim links to distinct edges between different policyholders, preserving the stored direction."""
    data = open_dataset(spark, source)
    claim_holders = data.claims("policyholder_id")
    return (
        data.table("claim_relationships")
        .join(claim_holders.toDF("claim_id_1", "ph1"), "claim_id_1")
        .join(claim_holders.toDF("claim_id_2", "ph2"), "claim_id_2")
        .where("ph1 != ph2")
        .selectExpr("ph1", "ph2", "1 AS connection_strength")
        .distinct()
    )


def policyholder_network(
    spark: SparkSession, source: Source, max_depth: int = 3
) -> DataFrame:
    """Return the policyholders reachable from each flagged ring member via :func:`policyholder_connections`."""
    data = open_dataset(spark, source)
    arcs = stage(
        policyholder_connections(spark, data).selectExpr("ph1 AS src", "ph2 AS dst")
    )
    flagged_holders = (
        data.table("policyholders")
        .where("is_fraud_ring_member")
        .select("policyholder_id")
    )
    networks = stage(
        shortest_depths(flagged_holders, arcs, max_depth, directed=True)
        .groupBy(*aliased_columns(root_policyholder="root"))
        .agg(
            *aliased_columns(
                network_size="count(*)",
                network_members="sort_array(collect_list(node))",
            )
        )
        .where("network_size > 1")
    )
    return networks.frame.orderBy(desc("network_size"), "root_policyholder")


def fraud_network_nodes(
    spark: SparkSession,
    source: Source,
    max_depth: int = 5,
    table_dir: str | None = None,
) -> DataFrame:
    """Return the distinct members of each fraud claim's network with their minimum depth.

    The membership table in ``table_dir`` is checkpointed after each depth. If the input is unchanged,
    a rerun with the same directory reuses completed depths to resume or extend the traversal.
    """
    data = open_dataset(spark, source)
    table_path = table_dir or new_scratch_path(spark, "members")
    table = AppendTable(
        spark, table_path, "root_claim_id STRING, claim_id STRING, depth INT"
    )

    def checkpoint_level(depth: int, level: DataFrame) -> Stage:
        return measure(
            table.add(depth, level.toDF("root_claim_id", "claim_id", "depth")).toDF(
                *level.columns
            )
        )

    shortest_depths(
        fraud_ids(data), link_graph(data).arcs, max_depth, keep=checkpoint_level
    )
    return table.read(range(max_depth + 1))


def fraud_network_exposure(
    spark: SparkSession, source: Source, max_depth: int = 10, min_network_size: int = 3
) -> DataFrame:
    """Compute the exposure of each fraud claim's network with a deep traversal that counts each member once."""
    data = open_dataset(spark, source)
    values = data.claims("claim_amount", "is_fraud").select(
        *aliased_columns(node="claim_id", **measures.EXPOSURE_COLUMNS)
    )
    graph = link_graph(data)
    networks = stage(
        graph_totals_by_depth(fraud_ids(data), graph, values, max_depth)
        .groupBy(*aliased_columns(root_claim_id="root"))
        .agg(*aliased_columns(**measures.EXPOSURE_TOTALS, max_depth="max(depth)"))
        .where(f"network_size >= {min_network_size}")
    )
    return networks.frame.orderBy(
        desc("network_size"), desc("total_network_amount"), "root_claim_id"
    )


def investigation_queue(
    spark: SparkSession, source: Source, max_distance: int = 3
) -> DataFrame:
    """Rank open high-value claims near known fraud by ascending distance, then descending amount."""
    data = open_dataset(spark, source)
    candidates = stage(
        data.claims("claim_amount", "claim_status", "is_fraud")
        .where(
            f"is_fraud IS NOT true AND claim_status IN ({string_literals(OPEN_STATUSES)})"
        )
        .where(f"claim_amount > {rules.HIGH_VALUE_AMOUNT}")
        .select("claim_id", "claim_amount")
    )
    fraud_nodes = fraud_ids(data).selectExpr("claim_id AS node", "1L AS members")
    graph = link_graph(data)
    fraud_proximity = (
        graph_totals_by_depth(
            candidates.frame.select("claim_id"), graph, fraud_nodes, max_distance
        )
        .groupBy(*aliased_columns(claim_id="root"))
        .agg(*aliased_columns(fraud_distance="min(depth)", nearby_fraud="sum(members)"))
    )
    queue = candidates.frame.join(fraud_proximity, "claim_id")
    return with_global_row_number(
        queue, ["fraud_distance", desc("claim_amount"), "claim_id"], "queue_position"
    ).frame


def approx_network_reach(
    spark: SparkSession, source: Source, depths: tuple[int, ...] = (3, 5, 10)
) -> DataFrame:
    """Estimate how many claims are within each depth of every linked claim, to size a traversal in advance."""
    reach_exprs = {
        f"reach_{depth}": f"max(IF(depth <= {depth}, reach, 1))" for depth in depths
    }
    estimates = estimate_reach(link_graph(open_dataset(spark, source)), depths)
    return estimates.groupBy(*aliased_columns(claim_id="node")).agg(
        *aliased_columns(**reach_exprs)
    )
