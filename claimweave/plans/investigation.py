"""Find the related claims and fraud network of a single suspicious claim.

Jobs default to the most suspicious claim when no claim ID is given, and return no rows if there is none.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from claimweave.functions import measures, rules
from claimweave.functions.rules import (
    MAX_LEADS,
    MAX_LISTED_RELATIONSHIPS,
    PATH_TEXT,
    MAX_TOTAL_PATHS,
    MAX_PATHS_PER_DEPTH,
)
from claimweave.functions.sql import aliased_columns, text
from claimweave.operators import drawing
from claimweave.operators.contact_walk import find_all_paths, find_top_paths
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import Stage, stage
from claimweave.sources.dataset import Dataset, Source, open_dataset
from claimweave.sources.warehouse import Warehouse

DEFAULT_DEPTH = 3

_CLAIM_COLUMNS = (*rules.RULE_COLUMNS, "is_fraud")


def leads(data: Dataset, columns: tuple[str, ...], count: int = MAX_LEADS) -> DataFrame:
    """Return the largest fraud claims above the suspicious amount threshold, breaking ties by lowest ID."""
    suspicious = data.table("claims").where(
        f"is_fraud AND claim_amount > {rules.SUSPICIOUS_AMOUNT}"
    )
    suspicious = suspicious.select(
        *dict.fromkeys(("claim_id", "claim_amount", *columns))
    )
    # Duplicates cannot change the top claim, so skip the deduplication shuffle for a single lead.
    candidates = suspicious.distinct() if count > 1 else suspicious
    return (
        candidates.orderBy(desc("claim_amount"), "claim_id")
        .limit(count)
        .select("claim_id", *columns)
    )


def get_target_claim(
    data: Dataset, claim_id: str | None, columns: tuple[str, ...] = ()
) -> DataFrame:
    """Return the given claim, defaulting to the top lead. The result is empty if no such claim exists."""
    if claim_id is None:
        return leads(data, columns, 1)
    return data.claims(*columns).where(col("claim_id") == claim_id)


class Case:
    """Investigation results for one claim, cached so that all reports describe the same network."""

    def __init__(
        self,
        data: Dataset,
        claim_id: str | None = None,
        max_depth: int = DEFAULT_DEPTH,
        min_amount: float = rules.HIGH_VALUE_AMOUNT,
    ):
        self.data = data
        self.max_depth = max_depth
        self.start = stage(get_target_claim(data, claim_id, _CLAIM_COLUMNS))
        self.high_value = (
            data.table("claims")
            .select("claim_id", *_CLAIM_COLUMNS)
            .where(col("claim_amount") > min_amount)
        )
        self.holders = data.holders("address", "phone")

    @cached_property
    def paths(self) -> DataFrame:
        """The top-ranked paths through shared contacts to other policyholders' high-value claims."""
        top_paths = find_top_paths(
            self.start,
            self.high_value,
            self.holders,
            self.max_depth,
            MAX_PATHS_PER_DEPTH,
        )
        return top_paths.orderBy(
            "depth", desc("claim_amount"), "claim_id", "path"
        ).limit(MAX_TOTAL_PATHS)

    @cached_property
    def _matches(self) -> DataFrame:
        """Other claims that match a rule, with one flag per condition; a claim may appear more than once.

        The target row is inlined as literals, which enables predicate pushdown and avoids full-table
        shuffles. A target with an unknown policyholder has no matches.
        """
        target_df = lookup_join(self.holders, self.start, "policyholder_id")
        row = target_df.first()
        target = struct(
            *(
                lit(row and row[c.name]).cast(c.dataType).alias(c.name)
                for c in target_df.schema
            )
        )
        neighbours = stage(
            self.holders.alias("c")
            .withColumn("t", target)
            .where(rules.same_contact("t", "c"))
            .selectExpr(
                "policyholder_id",
                "t.address = address AS by_address",
                "t.phone = phone AS by_phone",
            )
        )
        claims = self.data.table("claims").select("claim_id", *_CLAIM_COLUMNS)
        other_claims = (
            claims.alias("c").withColumn("t", target).where("t.claim_id != claim_id")
        )
        matches = lookup_join(other_claims.drop("t"), neighbours, "policyholder_id")
        for flag, predicate in (
            ("by_pattern", rules.temporal_pattern),
            ("by_adjuster", rules.same_adjuster),
        ):
            rule_matches = other_claims.where(predicate("t", "c")).selectExpr(
                *claims.columns, f"true AS {flag}"
            )
            matches = matches.unionByName(rule_matches, allowMissingColumns=True)
        return matches

    @cached_property
    def _labelled(self) -> Stage:
        """Matched claims with a known policyholder, labelled with their highest-priority relationship type."""
        label_expr = (
            "CASE WHEN bool_or(by_address) THEN 'Same Address' WHEN bool_or(by_phone) THEN 'Same Phone' "
            "WHEN bool_or(by_pattern) THEN 'Temporal Pattern' ELSE 'Same Adjuster' END"
        )
        valid_matches = self._matches.join(self.holders, "policyholder_id", "left_semi")
        group_columns = [
            *aliased_columns(related_claim_id="claim_id"),
            "claim_amount",
            "is_fraud",
            "claim_type",
        ]
        return stage(
            valid_matches.groupBy(*group_columns).agg(
                *aliased_columns(relationship_type=label_expr)
            )
        )

    def typed_relationships(self) -> DataFrame:
        """Return one row per related claim and matching rule."""
        conditions = {
            rules.POLICYHOLDER_RULE: "by_address OR by_phone",
            rules.PROVIDER_RULE: "by_adjuster",
            rules.TEMPORAL_RULE: "by_pattern",
        }
        rows = ", ".join(
            f"{expr}, {text(rule)}, {rules.RULE_STRENGTHS[rule]}D"
            for rule, expr in conditions.items()
        )
        unpivoted = self._matches.selectExpr(
            "claim_id AS related_claim_id",
            f"stack({len(conditions)}, {rows}) AS (holds, relationship_type, strength)",
        )
        return unpivoted.where("holds").drop("holds").distinct()

    def listed_relationships(self) -> DataFrame:
        """Return related claims ordered by label and ID, up to the display limit."""
        return self._labelled.frame.orderBy(
            "relationship_type", "related_claim_id"
        ).limit(MAX_LISTED_RELATIONSHIPS)

    def relationship_summary(self) -> DataFrame:
        """Count the listed and total related claims per relationship type."""
        return (
            self._labelled.frame.selectExpr("relationship_type", "false AS listed")
            .union(self.listed_relationships().selectExpr("relationship_type", "true"))
            .groupBy("relationship_type")
            .agg(
                *aliased_columns(
                    listed_count="count_if(listed)", total_count="count_if(NOT listed)"
                )
            )
            .orderBy(desc("listed_count"), "relationship_type")
        )

    def network(self) -> DataFrame:
        """Return the network's paths formatted for display."""
        return self.paths.selectExpr(
            "claim_id",
            "policyholder_id",
            "claim_amount",
            "is_fraud",
            "claim_type",
            "claim_date",
            "depth",
            PATH_TEXT,
        )

    def stats_by_depth(self) -> DataFrame:
        """Aggregate path count, total amount, fraud count and distinct claims by depth."""
        aggregations = aliased_columns(
            claim_count="count(*)",
            total_amount="sum(claim_amount)",
            fraud_count=measures.FRAUD_COUNT,
            distinct_claims="count(DISTINCT claim_id)",
        )
        return self.paths.groupBy("depth").agg(*aggregations).orderBy("depth")

    def verdict(self) -> DataFrame:
        """Return the network's totals (counted per path), distinct entity counts and escalation flag."""
        known_adjusters = self.data.table("adjusters").selectExpr(
            "adjuster_id", "adjuster_id AS known_adjuster"
        )
        aggregations = aliased_columns(
            path_count="count(*)",
            total_amount="sum(claim_amount)",
            fraud_count=measures.FRAUD_COUNT,
            fraud_pct=measures.FRAUD_RATE,
            escalate=measures.IS_MAJORITY_FRAUD,
            claim_count="count(DISTINCT claim_id)",
            policyholder_count="count(DISTINCT policyholder_id)",
            adjuster_count="count(DISTINCT known_adjuster)",
        )
        return (
            self.paths.join(known_adjusters, "adjuster_id", "left")
            .groupBy(*aliased_columns(target_claim_id="root"))
            .agg(*aggregations)
            .selectExpr(
                "*", "claim_count + policyholder_count + adjuster_count AS entity_count"
            )
        )


def suspicious_claims(
    spark: SparkSession, source: Source, count: int = MAX_LEADS
) -> DataFrame:
    """Return the largest known fraud claims as starting points for an investigation."""
    columns = (
        "policyholder_id",
        "claim_type",
        "claim_amount",
        "claim_date",
        "is_fraud",
    )
    return leads(open_dataset(spark, source), columns, count)


def discover_fraud_network(
    spark: SparkSession,
    source: Source,
    start_claim_id: str | None = None,
    max_depth: int = DEFAULT_DEPTH,
    min_amount: float = rules.HIGH_VALUE_AMOUNT,
) -> DataFrame:
    """Traverse shared addresses and phone numbers from one claim to other policyholders' high-value claims.

    Returns one row per path, with the columns of its last claim. To keep the graph readable, the result
    is limited to the top 200 paths by claim amount per depth and the first 800 paths overall.
    """
    return Case(
        open_dataset(spark, source), start_claim_id, max_depth, min_amount
    ).network()


def discover_network_open(
    spark: SparkSession,
    source: Source,
    start_claim_id: str | None = None,
    max_depth: int = DEFAULT_DEPTH,
    min_amount: float = rules.HIGH_VALUE_AMOUNT,
) -> DataFrame:
    """Return all shared-contact paths from one claim to high-value claims, including the same policyholder's."""
    case = Case(open_dataset(spark, source), start_claim_id, max_depth, min_amount)
    paths = find_all_paths(case.start, case.high_value, case.holders, max_depth)
    return paths.selectExpr(
        "claim_id", "policyholder_id", "claim_amount", "is_fraud", "depth", PATH_TEXT
    )


def claim_relationships_labelled(
    spark: SparkSession, source: Source, target_claim_id: str | None = None
) -> DataFrame:
    """Return the first 100 directly related claims, each with its highest-priority relationship type."""
    return Case(open_dataset(spark, source), target_claim_id).listed_relationships()


def claim_relationships_typed(
    spark: SparkSession, source: Source, target_claim_id: str | None = None
) -> DataFrame:
    """Return all of a claim's direct relationships and their strengths, one row per related claim and rule."""
    return Case(open_dataset(spark, source), target_claim_id).typed_relationships()


def relationship_summary(
    spark: SparkSession, source: Source, target_claim_id: str | None = None
) -> DataFrame:
    """Count a claim's listed and total direct relationships by type."""
    return Case(open_dataset(spark, source), target_claim_id).relationship_summary()


def network_stats_by_depth(
    spark: SparkSession,
    source: Source,
    start_claim_id: str | None = None,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Aggregate a network's path count, total amount and fraud count by depth, counting a claim once per path."""
    return Case(open_dataset(spark, source), start_claim_id, max_depth).stats_by_depth()


def network_totals(
    spark: SparkSession,
    source: Source,
    start_claim_id: str | None = None,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Summarise a claim's network in one row: total amount, fraud rate, entity counts and escalation flag."""
    return Case(open_dataset(spark, source), start_claim_id, max_depth).verdict()


def graph_nodes(
    spark: SparkSession,
    source: Source,
    start_claim_id: str | None = None,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Return a network's claims as styled nodes for graph visualisation."""
    return drawing.claim_nodes(
        Case(open_dataset(spark, source), start_claim_id, max_depth).paths
    )


def path_edges(
    spark: SparkSession,
    source: Source,
    start_claim_id: str | None = None,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Return a network's directed claim-to-claim edges, with the number of paths that use each edge."""
    return drawing.claim_edges(
        Case(open_dataset(spark, source), start_claim_id, max_depth).paths
    )


def entity_nodes(
    spark: SparkSession,
    source: Source,
    start_claim_id: str | None = None,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Return a network's claims, policyholders and adjusters as styled nodes of a single graph."""
    data = open_dataset(spark, source)
    return drawing.entity_nodes(
        Case(data, start_claim_id, max_depth).paths, data.table("adjusters")
    )


def entity_edges(
    spark: SparkSession,
    source: Source,
    start_claim_id: str | None = None,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Return edges from each claim in a network to its policyholder and adjuster."""
    data = open_dataset(spark, source)
    return drawing.entity_edges(
        Case(data, start_claim_id, max_depth).paths, data.table("adjusters")
    )


def network_metrics(
    spark: SparkSession,
    source: Source,
    start_claim_id: str | None = None,
    max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Compute a network's node and edge counts, average degree, diameter, total amount and fraud count."""
    paths = Case(open_dataset(spark, source), start_claim_id, max_depth).paths
    topology_stats = (
        drawing.pairwise_distances(paths, max_depth)
        .groupBy("root")
        .agg(
            *aliased_columns(
                edge_count="count_if(distance = 1) DIV 2", diameter="max(distance)"
            )
        )
    )
    return (
        drawing.reached_claims(paths)
        .groupBy("root")
        .agg(
            *aliased_columns(
                node_count="count(*)",
                total_amount="sum(claim_amount)",
                fraud_count=measures.FRAUD_COUNT,
            )
        )
        .join(topology_stats, "root")
        .selectExpr(
            "root AS root_claim_id",
            "node_count",
            "edge_count",
            "2 * edge_count / node_count AS average_degree",
            "diameter",
            "total_amount",
            "fraud_count",
        )
    )


def investigate_top_claim(
    spark: SparkSession, source: Source, output: Warehouse | None = None
) -> DataFrame:
    """Run the full investigation of the most suspicious claim and decide whether to escalate it.

    Writes the reports to ``output`` as ``case_*`` tables and returns one row of totals.
    """
    data = open_dataset(spark, source)
    output = output or Warehouse(spark)
    leads_df = output.replace("case_leads", suspicious_claims(spark, data))
    top_lead = leads_df.orderBy(desc("claim_amount"), "claim_id").first()
    case = Case(data, top_lead and top_lead.claim_id)
    adjusters = data.table("adjusters")
    output.replace_all(
        case_relationships=case.listed_relationships(),
        case_relationship_summary=case.relationship_summary(),
        case_network=case.network(),
        case_stats_by_depth=case.stats_by_depth(),
        case_graph_nodes=drawing.claim_nodes(case.paths),
        case_path_edges=drawing.claim_edges(case.paths),
        case_entity_nodes=drawing.entity_nodes(case.paths, adjusters),
        case_entity_edges=drawing.entity_edges(case.paths, adjusters),
        case_verdict=case.verdict(),
    )
    return output.read("case_verdict")


def investigate_catalog(spark: SparkSession, catalog: str, schema: str) -> DataFrame:
    """Run :func:`investigate_top_claim` on catalog tables and write the reports to the same schema."""
    return investigate_top_claim(
        spark,
        Dataset.from_catalog(spark, schema, catalog),
        Warehouse(spark, schema, catalog),
    )


def triage_alerts(
    spark: SparkSession,
    source: Source,
    max_depth: int = DEFAULT_DEPTH,
    output: Warehouse | None = None,
) -> DataFrame:
    """Discover the network of every alerted claim and escalate those that are mostly fraud.

    All networks are traversed together, with one join per depth. Writes the escalated claims' paths to
    ``escalated_networks``, and alerts with no matching claim to ``unmatched_alerts``.
    """
    data = open_dataset(spark, source)
    output = output or Warehouse(spark)
    claims = data.claims("policyholder_id", "claim_amount", "is_fraud")
    alerts = data.table("claim_alerts").distinct()
    alerted_claims = stage(
        claims.join(
            alerts.groupBy("claim_id").agg(*aliased_columns(alert_count="count(*)")),
            "claim_id",
        )
    )
    paths = find_top_paths(
        alerted_claims.select(*claims.columns),
        claims.where(f"claim_amount > {rules.HIGH_VALUE_AMOUNT}"),
        data.holders("address", "phone"),
        max_depth,
        MAX_PATHS_PER_DEPTH,
    )
    aggregations = aliased_columns(
        path_count="count(*)",
        fraud_count=measures.FRAUD_COUNT,
        total_amount=measures.TOTAL_AMOUNT,
        fraud_rate=measures.FRAUD_SHARE,
        escalate=measures.IS_MAJORITY_FRAUD,
    )
    triage_results = stage(
        paths.groupBy(*aliased_columns(claim_id="root")).agg(*aggregations)
    )
    escalated_paths = lookup_join(
        paths,
        triage_results.where("escalate").select("claim_id AS root"),
        "root",
        "left_semi",
    )
    output.replace_all(
        escalated_networks=escalated_paths.selectExpr(
            "root AS alerted_claim_id", *claims.columns, "depth", PATH_TEXT
        ),
        unmatched_alerts=lookup_join(
            alerts, alerted_claims, "claim_id", "left_anti"
        ).select(alerts.columns),
    )
    return lookup_join(
        alerted_claims.frame.select("claim_id", "alert_count"),
        triage_results,
        "claim_id",
    )
