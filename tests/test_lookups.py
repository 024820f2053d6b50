"""Lookups on the stored graph, rule index and keyed tables return correct results and use bucket pruning."""

import re
from contextlib import contextmanager
from itertools import product

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from claimweave import Dataset, Warehouse
from claimweave.plans import (
    contact_graph_sql,
    investigation_sql,
    keyed_tables,
    link_networks_sql,
    rule_index,
)
from claimweave.plans.contact_graph import ContactGraph
from claimweave.plans.rule_index_sql import EXPAND_RULE_INDEX
from claimweave.sources import keyed
from claimweave.sources.journal import Journal
from claimweave.streaming import alerts, alerts_sql, links, links_sql
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, query

BUCKETS = 16


@pytest.fixture(scope="module")
def session(spark):
    """Force bucketed scans: Spark prunes buckets either way, but only reports it in the plan of a bucketed scan."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(keyed, "_MIN_BUCKETS", BUCKETS)
        patch.setattr(rule_index, "PAGE_CLAIMS", 7)
        yield session


def count_scanned_buckets(df) -> list[int]:
    """Return the number of buckets selected by each keyed table scan in the physical plan."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [
        int(count)
        for count in re.findall(rf"SelectedBucketsCount: (\d+) out of {BUCKETS}", plan)
    ]


@contextmanager
def watching_scans():
    """Record :func:`count_scanned_buckets` for every DataFrame checkpointed within the block."""
    counts, checkpoint = [], DataFrame.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df: counts.extend(count_scanned_buckets(df)) or checkpoint(df),
        )
        yield counts


def test_single_claim_path_lookup_prunes_buckets(session, folders):
    warehouse = Warehouse(session, "published_keyed")
    keyed_tables.publish_keyed_tables(session, folders["awkward"], warehouse)
    top_claim_id = query(folders["awkward"], investigation_sql.INVESTIGATE_TOP_CLAIM)[
        1
    ][0][0]
    paths_df = keyed_tables.lookup_paths(warehouse, top_claim_id)
    assert_matches_sql(
        paths_df, folders["awkward"], link_networks_sql.FRAUD_NETWORK_BFS
    )

    # Simulate a new process, where the table is missing from the catalog.
    session.sql(f"DROP TABLE {warehouse.name_of(keyed_tables.ARCS_TABLE)}")
    Journal(session, warehouse.schema).restore()
    with watching_scans() as scans:
        paths_df = keyed_tables.lookup_paths(warehouse, "C100", max_depth=2).select(
            "path"
        )
    assert_same_rows(
        paths_df, [("C100",), ("C100 -> C100-R1",), ("C100 -> C100-R1 -> C102",)]
    )
    assert (
        scans[:3] == [1, 1, 1]
        and len(scans) == 4
        and scans[3] <= 3
        and not count_scanned_buckets(paths_df)
    )
    assert keyed_tables.lookup_paths(warehouse, "it's gone").collect() == []


@pytest.mark.parametrize(
    ("job", "statement", "table", "row"),
    [
        (
            links.stream_ring_upkeep,
            links_sql.STREAM_RING_UPKEEP,
            "claim_relationships",
            ("C100", "C122"),
        ),
        (
            alerts.stream_alert_claim_match,
            alerts_sql.STREAM_ALERT_CLAIM_MATCH,
            "claim_alerts",
            None,
        ),
    ],
    ids=["links", "alerts"],
)
def test_small_micro_batch_prunes_buckets(
    session, tmp_path, job, statement, table, row
):
    input_dir = samples.write_tables(tmp_path, samples.awkward())
    job(session, input_dir, f"{tmp_path}/state")
    alert = {
        "alert_id": 9_000,
        "claim_id": "C100",
        "raised_at": samples.START_TIMESTAMP,
    }
    samples.append_parquet_file(
        tmp_path, table, samples.make_links([row]) if row else [alert]
    )
    with watching_scans() as scans:
        result_df = job(session, input_dir, f"{tmp_path}/state")
    assert_matches_sql(result_df, input_dir, statement)
    # Only the part written by this micro-batch is scanned in full.
    assert min(scans) <= 2 and sum(count > 2 for count in scans) <= 1


def test_rule_index_expands_to_exact_directed_pairs(session, folders):
    warehouse = Warehouse(session)
    warehouse.replace(rule_index.RANGES, session.range(1))
    rule_index.build_rule_index(session, folders["awkward"], warehouse)
    assert_matches_sql(
        rule_index.expand_rule_index(warehouse), folders["awkward"], EXPAND_RULE_INDEX
    )

    pairs = query(folders["awkward"], EXPAND_RULE_INDEX)[1]
    source_ids = [pair[0] for pair in pairs]
    ids_by_out_degree = sorted(
        set(source_ids), key=lambda claim_id: (source_ids.count(claim_id), claim_id)
    )
    for lookup_id in ("gone", "alone", ids_by_out_degree[-1], ids_by_out_degree[0]):
        df = rule_index.expand_rule_index(warehouse, lookup_id)
        assert_same_rows(df, [pair for pair in pairs if pair[0] == lookup_id])
    assert (
        min(count_scanned_buckets(df)) == 1
        and len(count_scanned_buckets(df)) == 2
        and sum(count_scanned_buckets(df)) <= 4
    )


def create_client_session(warehouse: Warehouse):
    """Create a separate session that uses the warehouse schema without registering anything."""
    client = warehouse.spark.newSession()
    client.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    client.sql(f"USE {warehouse.schema}")
    return client


def test_sql_client_can_query_rule_index_after_rebuild(session, folders):
    warehouse = Warehouse(session)
    rule_index.build_rule_index(session, folders["empty"], warehouse)
    rule_index.install_rule_index(warehouse)
    rule_index.build_rule_index(session, folders["awkward"], warehouse)
    client = create_client_session(warehouse)
    pairs = query(folders["awkward"], EXPAND_RULE_INDEX)[1]
    ids_sql = (
        f"(SELECT claim_id FROM {rule_index.RANGES} UNION VALUES ('gone'), (NULL))"
    )
    assert_same_rows(
        client.sql(f"FROM {ids_sql} AS asked (id), LATERAL indexed_relationships(id)"),
        pairs,
    )

    edges = {pair[:2] for pair in pairs}
    source, target = min(pair for pair in edges if pair[::-1] not in edges)
    relationships_df = client.sql("FROM indexed_relationships(?)", args=[source])
    assert_same_rows(
        relationships_df, [pair[1:] for pair in pairs if pair[0] == source]
    )
    one_way_rules_df = client.sql("FROM rules_between(?, ?)", args=[source, target])
    assert_same_rows(one_way_rules_df, [("temporal_pattern", 0.6)])
    assert min(count_scanned_buckets(relationships_df)) == 1 and count_scanned_buckets(
        one_way_rules_df
    ) == [1, 1]

    sample_ids = {
        source,
        target,
        "gone",
        None,
        *sorted({pair[0] for pair in pairs})[::5],
    }
    client.createDataFrame(
        product(sample_ids, sample_ids), "a STRING, b STRING"
    ).createTempView("asked")
    result_df = client.sql("FROM asked, LATERAL rules_between(a, b)")
    assert_same_rows(
        result_df, [pair for pair in pairs if sample_ids.issuperset(pair[:2])]
    )


@pytest.fixture(scope="module")
def graph_store(session):
    return Warehouse(session)


@pytest.fixture(scope="module")
def graph(session, folders, graph_store):
    return ContactGraph.build(
        Dataset.from_folder(session, folders["awkward"]), graph_store
    )


@pytest.mark.parametrize(
    ("arguments", "max_depth", "followed"),
    [
        ("", 3, "claim_amount > 15000"),
        (", 0", 0, "true"),
        (", min_amount => NULL, max_depth => 2", 2, "true"),
    ],
)
def test_sql_client_can_traverse_stored_graph(
    folders, graph, graph_store, arguments, max_depth, followed
):
    graph.install()
    client = create_client_session(graph_store)
    cte = contact_graph_sql.contact_networks(max_depth, followed)
    client.conf.set("spark.sql.cteRecursionRowLimit", "1")
    rows = query(
        folders["awkward"],
        f"{cte} SELECT root, claim_id, claim_amount, is_fraud, depth FROM network",
    )[1]
    for root in (max(rows, key=lambda row: (row[4], row[0]))[0], "alone", "gone"):
        network_df = client.sql(
            f"FROM contact_graph_network(:start{arguments})", args={"start": root}
        )
        assert_same_rows(network_df, [row[1:] for row in rows if row[0] == root])


@pytest.mark.parametrize(
    ("max_depth", "min_amount"), [(0, None), (1, 15_000), (4, None), (7, 700)]
)
def test_changing_max_depth_or_min_amount_needs_no_rebuild(
    folders, graph, max_depth, min_amount
):
    predicate = "true" if min_amount is None else f"claim_amount > {min_amount}"
    reference_sql = contact_graph_sql.contact_network_sizes(max_depth, predicate)
    assert_matches_sql(
        graph.network_sizes(max_depth, min_amount), folders["awkward"], reference_sql
    )


def test_single_network_lookup_prunes_buckets(folders, graph):
    cte = contact_graph_sql.contact_networks(3, "claim_amount > 15000")
    rows = query(
        folders["awkward"],
        f"{cte} SELECT root, claim_id, claim_amount, is_fraud, depth FROM network",
    )[1]
    deepest_root = max(rows, key=lambda row: (row[4], row[0]))[0]
    for root in (deepest_root, "gone"):
        assert_same_rows(
            graph.network_of(root), [row[1:] for row in rows if row[0] == root]
        )
    with watching_scans() as scans:
        network_df = graph.network_of("alone")
    assert_same_rows(network_df, [row[1:] for row in rows if row[0] == "alone"])
    assert scans[0] == 1 and max(scans + count_scanned_buckets(network_df)) <= 2
    with watching_scans() as scans:
        graph.network_of(deepest_root, max_depth=1)
    assert len(scans) == 3 and max(scans) <= 2
