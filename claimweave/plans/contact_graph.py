"""Persisted graph of all connections through shared addresses and phones, linear in the number of claims.

A *junction* is an address or phone shared by claims whose other contact differs. Claims with the same junctions
form an equivalence *class*: they are related to each other, and to exactly the same other claims. The graph links
each class to at most two junctions. A placeholder address whose 100,000 policyholders each have their own phone
is therefore one class with one junction, and a hop from claim to claim is two arcs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimweave import limits
from claimweave.functions import measures, rules
from claimweave.functions.measures import EXPOSURE_COLUMNS
from claimweave.functions.routines import ANY_DEPTH
from claimweave.functions.sql import holds, aliased_columns
from claimweave.operators.joins import make_bucket_pruning_filter, lookup_join
from claimweave.operators.stages import stage
from claimweave.operators.traversal import (
    fetch_reachable_arcs,
    shortest_depths,
    totals_by_depth,
)
from claimweave.plans.investigation import DEFAULT_DEPTH
from claimweave.sources.dataset import Dataset, Source, open_dataset
from claimweave.sources.warehouse import Warehouse

CLAIMS = "contact_claims"
MEMBERS = "contact_members"
ARCS = "contact_arcs"

_CONTACT_COLUMNS = ("address", "phone")
_MEMBER_COLUMNS = ("claim_id", "claim_amount", "is_fraud")
_MATCH_COUNT_EXPRS = {
    "address_matches": "coalesce(address_claims - 1, 0)",
    "phone_matches": "coalesce(phone_claims - 1, 0)",
    "related_count": "coalesce(address_claims + phone_claims - claims, address_claims, phone_claims, 1) - 1",
}


class ContactGraph:
    """Contact graph stored in a schema as three tables keyed for lookups: claim classes, class members and arcs.

    Amounts are stored with the graph, so the depth and amount filter are chosen at query time. A traversal
    follows claims above ``min_amount``, or all claims if it is None.
    """

    def __init__(self, warehouse: Warehouse):
        self._store = warehouse

    @classmethod
    def build(cls, dataset: Dataset, output: Warehouse) -> ContactGraph:
        """Write the three tables, overwriting any previous build. If interrupted, rebuild before reading."""
        contact_key_expr = "IF(coalesce(address, phone) IS NULL, NULL, to_json(struct(address, phone))) AS home"
        claims = dataset.claims("policyholder_id", "claim_amount", "is_fraud")
        claim_contacts = stage(
            claims.join(dataset.holders(*_CONTACT_COLUMNS), "policyholder_id", "left")
        ).frame.selectExpr("*", contact_key_expr)
        claim_classes = lookup_join(
            claim_contacts, _build_contact_classes(claim_contacts), "home", "left"
        )
        claim_classes = stage(
            claim_classes.select(
                *_MEMBER_COLUMNS,
                "class_id",
                "junctions",
                *aliased_columns(**_MATCH_COUNT_EXPRS),
            )
        ).frame

        members = claim_classes.where("class_id IS NOT NULL")
        bidirectional_arcs_expr = "stack(2, class_id, junction, false, junction, class_id, true) AS (src, dst, enters)"
        arcs = (
            members.selectExpr(
                "class_id", "claim_amount", "explode(junctions) AS junction"
            )
            .groupBy("class_id", "junction")
            .agg(*aliased_columns(top_amount="max(claim_amount)"))
            .selectExpr(bidirectional_arcs_expr, "top_amount")
        )
        output.replace_keyed(
            {
                CLAIMS: (claim_classes.drop("junctions"), "claim_id"),
                MEMBERS: (members.select("class_id", *_MEMBER_COLUMNS), "class_id"),
                ARCS: (arcs, "src"),
            }
        )
        return cls(output)

    def network_sizes(
        self,
        max_depth: int = DEFAULT_DEPTH,
        min_amount: float | None = rules.HIGH_VALUE_AMOUNT,
    ) -> DataFrame:
        """Return each claim's direct match counts and its network's size, fraud count, total amount and depth."""
        follow_condition = holds(
            f"{max_depth} > 0 AND class_id IS NOT NULL AND {_min_amount_predicate('claim_amount', min_amount)}"
        )
        claims = self._store.read(CLAIMS).select(
            "*", *aliased_columns(is_followed=follow_condition)
        )
        sum_exprs = {
            name: f"sum({claim_expr})" for name, claim_expr in EXPOSURE_COLUMNS.items()
        }
        class_totals = stage(
            claims.where("is_followed")
            .groupBy(*aliased_columns(node="class_id"))
            .agg(*aliased_columns(**sum_exprs))
        )
        arcs = stage(self._arcs(min_amount))
        hubs = stage(
            arcs.frame.groupBy(*aliased_columns(node="src"))
            .count()
            .where(f"count > {limits.HUB_DEGREE}")
        )
        classes = claims.select("class_id").dropna().distinct()
        network_totals = (
            totals_by_depth(classes, arcs, hubs, class_totals.frame, 2 * max_depth)
            .groupBy(*aliased_columns(class_id="root"))
            .agg(
                *aliased_columns(
                    farthest="int(max(depth) DIV 2)",
                    classmates="sum(IF(depth = 0, members, 0))",
                ),
                *aliased_columns(**{name: f"sum({name})" for name in EXPOSURE_COLUMNS}),
            )
        )
        total_exprs = {
            name: f"(coalesce({name}, 0) + IF(is_followed, 0, {claim_expr}))"
            for name, claim_expr in EXPOSURE_COLUMNS.items()
        }
        metric_columns = aliased_columns(
            network_size=total_exprs["members"],
            fraud_count=total_exprs["frauds"],
            total_network_amount=measures.sum_with_infinities(
                total_exprs["money"],
                total_exprs["endless_gains"],
                total_exprs["endless_losses"],
            ),
            max_depth="greatest(farthest, IF(classmates > int(is_followed), 1, 0))",
        )
        return lookup_join(claims, network_totals, "class_id", "left").select(
            "claim_id", *_MATCH_COUNT_EXPRS, *metric_columns
        )

    def network_of(
        self,
        start_claim_id: str,
        max_depth: int = DEFAULT_DEPTH,
        min_amount: float | None = rules.HIGH_VALUE_AMOUNT,
    ) -> DataFrame:
        """Return the members of one claim's network with their shortest distance, reading only the buckets needed."""
        start_claim = stage(
            self._store.read(CLAIMS).where(col("claim_id") == start_claim_id)
        )
        start_class = start_claim.frame.select("class_id").dropna()
        arcs = fetch_reachable_arcs(start_class, self._arcs(min_amount), 2 * max_depth)
        class_depths = shortest_depths(
            start_class, arcs, 2 * max_depth, directed=True
        ).where("depth % 2 = 0")
        classes = stage(
            class_depths.selectExpr(
                "node AS class_id", "greatest(int(depth DIV 2), 1) AS depth"
            )
        )
        members = make_bucket_pruning_filter(classes.frame, "class_id")(
            self._store.read(MEMBERS)
        )
        candidate_claims = members.where(
            _min_amount_predicate("claim_amount", min_amount)
        ).where(col("claim_id") != start_claim_id)
        reachable_claims = lookup_join(
            candidate_claims, classes.where(f"depth <= {max_depth}"), "class_id"
        ).select(*_MEMBER_COLUMNS, "depth")
        return start_claim.frame.selectExpr(*_MEMBER_COLUMNS, "0 AS depth").union(
            reachable_claims
        )

    def install(self) -> None:
        """Register :meth:`network_of` as SQL function ``contact_graph_network`` for sessions that ``USE`` the schema.

        The function persists across graph rebuilds, and a null ``min_amount`` follows all claims. Each recursion
        level deduplicates classes and junctions, so a placeholder address causes no pairwise explosion. However,
        a recursive CTE cannot read earlier levels, so the query scans the arcs twice for each of ``max_depth`` hops,
        even when there are no new nodes to find.
        """
        claims_table, members_table, arcs_table = map(
            self._store.name_of, (CLAIMS, MEMBERS, ARCS)
        )
        start_clause = f"FROM {claims_table} WHERE claim_id = start_claim_id"
        columns = ", ".join(_MEMBER_COLUMNS)
        self._store.define_function(
            "contact_graph_network",
            f"""(start_claim_id STRING, max_depth INT DEFAULT {DEFAULT_DEPTH},
                min_amount DOUBLE DEFAULT {rules.HIGH_VALUE_AMOUNT})
            RETURNS TABLE (claim_id STRING, claim_amount DOUBLE, is_fraud BOOLEAN, depth INT)
            COMMENT 'Every claim that one claim reaches over shared contacts, at its fewest steps, as of the last build'
            RETURN WITH RECURSIVE walked (node, hops) {ANY_DEPTH} AS (
                SELECT class_id, 0L {start_clause} AND max_depth > 0
                UNION ALL
                SELECT DISTINCT dst, hops + 1 FROM walked JOIN {arcs_table} ON src = node
                WHERE hops < 2L * max_depth AND (NOT enters OR min_amount IS NULL OR top_amount > min_amount)
            )
            SELECT {columns}, 0 {start_clause}
            UNION ALL
            SELECT {columns}, greatest(int(fewest DIV 2), 1)
            FROM (SELECT node, min(hops) AS fewest FROM (SELECT * FROM walked LIMIT ALL) GROUP BY node)
            JOIN {members_table} ON class_id = node
            WHERE claim_id != start_claim_id AND (min_amount IS NULL OR claim_amount > min_amount)""",
        )

    def _arcs(self, min_amount: float | None) -> DataFrame:
        """Return all arcs out of classes, and the arcs into classes with a claim that passes the amount filter."""
        return (
            self._store.read(ARCS)
            .where(f"NOT enters OR {_min_amount_predicate('top_amount', min_amount)}")
            .select("src", "dst")
        )


def build_contact_graph(
    spark: SparkSession,
    source: Source,
    max_depth: int = DEFAULT_DEPTH,
    min_amount: float | None = rules.HIGH_VALUE_AMOUNT,
    output: Warehouse | None = None,
) -> DataFrame:
    """Build and persist the contact graph, then return network metrics for every claim.

    The match counts cover other claims with the same address, the same phone, and either, regardless of amount.
    A network is the claim itself plus the distinct claims reachable through related claims above ``min_amount``.
    To query again without a rebuild, or to list one claim's network, open a :class:`ContactGraph` on ``output``.
    """
    graph = ContactGraph.build(open_dataset(spark, source), output or Warehouse(spark))
    return graph.network_sizes(max_depth, min_amount)


def _build_contact_classes(claim_contacts: DataFrame) -> DataFrame:
    """Return the class, junctions and claim counts for each ``home``, an (address, phone) pair.

    Ids for junctions, and for classes without a junction, are derived from their minimum claim id.
    """
    pair_aggs = aliased_columns(claims="count(*)", lowest="min(claim_id)")
    contact_pairs = enriched_pairs = stage(
        claim_contacts.where("home IS NOT NULL")
        .groupBy("home", *_CONTACT_COLUMNS)
        .agg(*pair_aggs)
    ).frame
    for contact in _CONTACT_COLUMNS:
        junction_expr = f"IF(count(*) > 1, '{contact[0]}' || min(lowest), NULL)"
        contact_aggs = aliased_columns(
            **{f"{contact}_claims": "sum(claims)", f"{contact}_junction": junction_expr}
        )
        enriched_pairs = lookup_join(
            enriched_pairs,
            contact_pairs.groupBy(contact).agg(*contact_aggs),
            contact,
            "left",
        )
    return enriched_pairs.selectExpr(
        "home",
        "claims",
        "address_claims",
        "phone_claims",
        "array_compact(array(address_junction, phone_junction)) AS junctions",
        "IF(size(junctions) = 0, 'c' || lowest, to_json(junctions)) AS class_id",
    )


def _min_amount_predicate(amount_column: str, min_amount: float | None) -> str:
    return "true" if min_amount is None else f"{amount_column} > {float(min_amount)}D"
