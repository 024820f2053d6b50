"""Check that similar claims in a policyholder group are matched without replication to every adjacent block."""

import random
from datetime import timedelta

from claimweave.operators.evidence import Evidence
from claimweave.operators.graph import Graph
from claimweave.operators.stages import stage
from tests import brute, samples
from tests.compare import assert_same_rows
from tests.volume import shuffle_meter


def test_pattern_components_match_brute_force_with_bounded_shuffle(spark):
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    claims = [
        (f"C{n:04d}", f"H{n // 60}", rng.randrange(400), 10.0 * rng.randrange(1, 60))
        for n in range(3_000)
    ]
    rows = [
        (claim_id, holder, samples.START_DATE + timedelta(day), amount)
        for claim_id, holder, day, amount in claims
    ]
    schema = (
        "claim_id STRING, policyholder_id STRING, claim_date DATE, claim_amount DOUBLE"
    )
    null_exprs = (
        f"string(NULL) AS {column}" for column in ("adjuster_id", "address", "phone")
    )
    staged_claims = stage(
        session.createDataFrame(rows, schema).selectExpr(
            "*", "'Auto' AS claim_type", *null_exprs
        )
    )
    ties_df = session.createDataFrame(
        [], "policyholder_id_1 STRING, policyholder_id_2 STRING"
    )
    services_df = session.createDataFrame(
        [], "claim_id STRING, provider_id STRING, service_date DATE"
    )
    with shuffle_meter(session) as shuffle_metrics:
        graph = Graph(Evidence(staged_claims, ties_df, services_df).edges())

    def is_similar(a: tuple, b: tuple) -> bool:
        return (
            a != b
            and abs(a[2] - b[2]) < 30
            and abs(a[3] - b[3]) < max(a[3], b[3]) * 0.3
        )

    adjacency = {
        a[0]: {b[0] for b in claims[n // 60 * 60 :][:60] if is_similar(a, b)}
        for n, a in enumerate(claims)
    }
    expected = [
        (node, min(brute.compute_distances(adjacency, node)))
        for node in adjacency
        if adjacency[node]
    ]
    assert_same_rows(graph.components().select("node", "component"), expected)
    assert 0 < shuffle_metrics.bytes < 120 * len(claims)
