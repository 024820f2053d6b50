"""Test graph traversal from a given claim, using an example small enough to verify by hand."""

import random

import pytest

from claimweave import Warehouse
from claimweave.operators.contact_walk import find_top_paths
from claimweave.operators.stages import stage
from claimweave.plans import investigation, investigation_sql
from claimweave.plans.link_networks import fraud_network_bfs
from claimweave.plans.loading import publish_dataset
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, query, collect_rows


@pytest.fixture
def example(folders):
    return folders["example"]


def paths(df) -> list[str]:
    return [row.path.replace(" -> ", ">") for row in df.collect()]


def test_network_paths_are_ordered_and_change_policyholder_at_each_hop(spark, example):
    network_df = investigation.discover_fraud_network(spark, example, "C1")
    assert paths(network_df) == ["C1", "C1>C2", "C1>C2>C4", "C1>C2>C9", "C1>C2>C4>C5"]


def test_max_depth_and_min_amount_are_configurable(spark, example):
    network_df = investigation.discover_fraud_network(
        spark, example, "C1", max_depth=1, min_amount=0
    )
    assert paths(network_df) == ["C1", "C1>C2", "C1>C3"]


def test_open_network_includes_same_policyholder_edges(spark, example):
    network_df = investigation.discover_network_open(spark, example, "C1", max_depth=2)
    assert sorted(paths(network_df)) == [
        "C1",
        "C1>C2",
        "C1>C2>C4",
        "C1>C2>C9",
        "C1>C9",
        "C1>C9>C2",
    ]


def test_isolated_claim_has_network_size_one(spark, example):
    assert collect_rows(investigation.network_metrics(spark, example, "C6")) == [
        ("C6", 1, 0, 0.0, 0, 50000.0, 1)
    ]


def test_relationships_respect_rule_boundaries(spark, example):
    labelled_df = investigation.claim_relationships_labelled(spark, example, "C1")
    labels = collect_rows(labelled_df.select("related_claim_id", "relationship_type"))
    assert labels == [
        ("C2", "Same Address"),
        ("C3", "Same Address"),
        ("C9", "Same Address"),
        ("C7", "Same Adjuster"),
    ]


def test_limit_breaks_amount_ties_by_lowest_claim_id(spark, tmp_path):
    base_claim = {
        "claim_type": "Auto",
        "claim_date": samples.START_DATE,
        "claim_amount": 20000.0,
    }
    tables = {
        "policyholders": [
            {"policyholder_id": holder_id, "phone": ""} for holder_id in "AB"
        ],
        "claims": [base_claim | {"claim_id": "start", "policyholder_id": "A"}]
        + [
            base_claim | {"claim_id": f"C{i:03d}", "policyholder_id": "B"}
            for i in reversed(range(205))
        ],
    }
    network_df = investigation.discover_fraud_network(
        spark, samples.write_tables(tmp_path, tables), "start"
    )
    assert [row.claim_id for row in network_df.collect()] == [
        "start",
        *(f"C{i:03d}" for i in range(200)),
    ]


@pytest.mark.parametrize("limit", [2, 7])
def test_candidate_pruning_preserves_top_paths(spark, limit):
    rng = random.Random(limit)
    holders = {
        f"H{n}": (rng.choice("AAABC"), rng.choice("ppqrstuv")) for n in range(16)
    }
    claims = [
        (f"C{n:03d}", rng.choice(["H0"] * 6 + list(holders)), float(rng.randrange(12)))
        for n in range(120)
    ]
    claims += [(f"D{n}", "H1", 50.0) for n in range(12)]
    expected = []
    for root in claims:
        frontier = [[root]]
        for _ in range(4):
            expected += [([claim[0] for claim in path],) for path in frontier]
            extended_paths = [
                [*path, claim]
                for path in frontier
                for claim in claims
                if claim not in path
                and claim[1] != path[-1][1]
                and any(
                    left == right
                    for left, right in zip(holders[claim[1]], holders[path[-1][1]])
                )
            ]
            frontier = sorted(
                extended_paths, key=lambda path: (-path[-1][2], path[-1][0], path)
            )[:limit]

    claims_df = spark.createDataFrame(
        claims, "claim_id STRING, policyholder_id STRING, claim_amount DOUBLE"
    )
    contacts_df = spark.createDataFrame(
        [(holder_id, *contact) for holder_id, contact in holders.items()],
        "policyholder_id STRING, address STRING, phone STRING",
    )
    assert_same_rows(
        find_top_paths(stage(claims_df), claims_df, contacts_df, 3, limit).select(
            "path"
        ),
        expected,
    )


def test_case_tables_from_published_dataset_match_reference_sql(spark, folders):
    warehouse = Warehouse(spark)
    publish_dataset(spark, folders["small"], warehouse.catalog, warehouse.schema)
    result_df = investigation.investigate_catalog(
        spark, warehouse.catalog, warehouse.schema
    )
    assert_matches_sql(
        result_df, folders["small"], investigation_sql.INVESTIGATE_TOP_CLAIM
    )
    sql_by_table = {
        "case_leads": investigation_sql.SUSPICIOUS_CLAIMS,
        "case_relationships": investigation_sql.CLAIM_RELATIONSHIPS_LABELLED,
        "case_relationship_summary": investigation_sql.RELATIONSHIP_SUMMARY,
        "case_network": investigation_sql.DISCOVER_FRAUD_NETWORK,
        "case_stats_by_depth": investigation_sql.NETWORK_STATS_BY_DEPTH,
        "case_graph_nodes": investigation_sql.GRAPH_NODES,
        "case_path_edges": investigation_sql.PATH_EDGES,
        "case_entity_nodes": investigation_sql.ENTITY_NODES,
        "case_entity_edges": investigation_sql.ENTITY_EDGES,
    }
    for table, sql in sql_by_table.items():
        assert_matches_sql(warehouse.read(table), folders["small"], sql)


def test_triage_writes_escalated_paths_and_unmatched_alerts(spark, folders):
    output = Warehouse(spark)
    triage_df = investigation.triage_alerts(
        spark, folders["awkward"], max_depth=1, output=output
    )
    escalated = collect_rows(
        triage_df.where("escalate").select("claim_id", "path_count")
    )
    assert escalated
    assert_same_rows(
        output.read("escalated_networks").groupBy("alerted_claim_id").count(), escalated
    )
    unmatched = query(
        folders["awkward"],
        "SELECT DISTINCT alert_id FROM claim_alerts ANTI JOIN claims USING (claim_id)",
    )[1]
    assert unmatched
    assert_same_rows(output.read("unmatched_alerts").select("alert_id"), unmatched)
