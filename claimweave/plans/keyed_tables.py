"""Publish bucketed tables so that traversals from a single claim can use bucket pruning.

With plain files, every traversal step scans all links and claims. With these tables, it reads only the buckets
containing its frontier. Streaming jobs and SQL functions also benefit when they read from the published schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimweave.functions import rules
from claimweave.functions.sql import aliased_columns, text
from claimweave.operators.joins import make_bucket_pruning_filter, lookup_join
from claimweave.operators.stages import stage, union_all
from claimweave.operators.traversal import fetch_reachable_arcs, simple_paths
from claimweave.plans.link_networks import link_graph
from claimweave.sources.dataset import Source, open_dataset
from claimweave.sources.warehouse import Warehouse

ARCS_TABLE = "claim_arcs"
BUCKET_KEYS = {
    "claims": "claim_id",
    "policyholders": "policyholder_id",
    "claim_relationships": "claim_id_1",
    ARCS_TABLE: "src",
}


def publish_keyed_tables(
    spark: SparkSession, source: Source, output: Warehouse | None = None
) -> DataFrame:
    """Write claims, policyholders and links as tables bucketed and sorted by ID, and return key statistics.

    All rows are copied unchanged. ``claim_arcs`` also stores a snapshot of the cleaned links in both directions.
    The result lists each table's bucket key, row count, distinct key count and maximum rows per key.
    """
    data, output = open_dataset(spark, source), output or Warehouse(spark)
    arcs = link_graph(data).arcs.frame
    output.replace_keyed(
        {
            name: (arcs if name == ARCS_TABLE else data.table(name), key)
            for name, key in BUCKET_KEYS.items()
        }
    )

    def compute_table_stats(name: str, key: str) -> DataFrame:
        aggregations = aliased_columns(
            table_name=text(name),
            key_column=text(key),
            row_count="coalesce(sum(count), 0)",
            key_count=f"count({key})",
            most_rows_per_key=f"coalesce(max(IF({key} IS NULL, 0, count)), 0)",
        )
        return output.read(name).groupBy(key).count().agg(*aggregations)

    return union_all(
        compute_table_stats(name, key) for name, key in BUCKET_KEYS.items()
    )


def lookup_paths(
    warehouse: Warehouse, start_claim_id: str, max_depth: int = 3
) -> DataFrame:
    """Return the same paths as ``fraud_network_bfs``, using key lookups on the bucketed tables."""
    claims = warehouse.read("claims").select(
        "claim_id", "policyholder_id", "claim_amount", "is_fraud"
    )
    start = stage(
        claims.where(col("claim_id") == start_claim_id).select("claim_id").distinct()
    ).frame
    arcs = fetch_reachable_arcs(start, warehouse.read(ARCS_TABLE), max_depth)
    reachable_claims = stage(
        make_bucket_pruning_filter(start.union(arcs.frame.select("dst")), "claim_id")(
            claims
        ).distinct()
    )
    paths = simple_paths(start, arcs, max_depth).withColumnRenamed("node", "claim_id")
    enriched_paths = lookup_join(paths, reachable_claims, "claim_id")
    return enriched_paths.selectExpr(
        *claims.columns, "depth", rules.PATH_TEXT, "root AS root_claim_id"
    )
