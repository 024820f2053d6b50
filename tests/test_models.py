"""Models generalize to held-out data and are free of data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimweave import Warehouse
from claimweave.plans.common_sql import CLAIM_CTE
from claimweave.plans.communities import entity_communities
from claimweave.plans.rings import ring_segments
from claimweave.plans.rings_sql import FRAUD_RINGS
from claimweave.plans.scoring import (
    claim_anomaly_scores,
    fraud_classifier,
    ring_member_classifier,
)
from tests import brute, samples
from tests.compare import JobResult, assert_same_rows, collect_rows, runs

CUTOFF = date(2025, 7, 1)


def read_tables(input_dir: str, *names: str) -> samples.Tables:
    return {
        name: pq.read_table(f"{input_dir}/{name}.parquet").to_pylist() for name in names
    }


@runs(fraud_classifier, "awkward", "medium")
def test_fraud_model_scores_all_claims_on_or_after_cutoff(outcome):
    holdout_ids = outcome.input(
        f"SELECT DISTINCT claim_id FROM claims WHERE claim_date >= '{CUTOFF}'"
    )
    assert_same_rows([row[:1] for row in outcome.rows], holdout_ids)
    assert all(0 <= row.fraud_probability <= 1 for row in outcome.rows)


@runs(fraud_classifier, "medium")
def test_fraud_model_beats_amount_baseline_and_is_calibrated(outcome):
    scores = dict(outcome.rows)
    labeled_rows = outcome.input(
        f"""SELECT DISTINCT claim_id, coalesce(claim_amount, 0), is_fraud FROM claims
        WHERE claim_date >= '{CUTOFF}' AND is_fraud IS NOT NULL"""
    )
    model_auc = brute.area_under_roc(
        (scores[claim_id], label) for claim_id, _, label in labeled_rows
    )
    assert model_auc > brute.area_under_roc(
        (amount, label) for _, amount, label in labeled_rows
    )
    assert fmean(
        scores[claim_id] - label for claim_id, _, label in labeled_rows
    ) == pytest.approx(0, abs=0.03)


@runs(fraud_classifier, "medium")
def test_fraud_model_has_no_post_filing_data_leakage(outcome, spark, tmp_path):
    tables = read_tables(outcome.folder, "claims", "policyholders")
    for claim in tables["claims"]:
        claim |= {"claim_status": "Denied", "processing_days": 1}
        if claim["claim_date"] >= CUTOFF:
            claim["is_fraud"] = not claim["is_fraud"]
    for holder in tables["policyholders"]:
        holder["is_fraud_ring_member"] = True
    output = Warehouse(spark)
    assert_same_rows(
        fraud_classifier(spark, samples.write_tables(tmp_path, tables), output=output),
        outcome.rows,
    )

    labels = {claim["claim_id"]: claim["is_fraud"] for claim in tables["claims"]}
    expected_auc = brute.area_under_roc(
        (score, labels[claim_id]) for claim_id, score in outcome.rows
    )
    assert output.read("fraud_model_quality").first().area_under_roc == pytest.approx(
        expected_auc, abs=0.001
    )


@runs(ring_member_classifier, "awkward", "medium")
def test_member_model_scores_all_policyholders(outcome):
    assert_same_rows(
        [row[:1] for row in outcome.rows],
        outcome.input("SELECT policyholder_id FROM policyholders"),
    )
    assert all(0 <= row.member_probability <= 1 for row in outcome.rows)


@runs(ring_member_classifier, "medium")
def test_member_model_beats_fraud_count_baseline_and_is_calibrated(outcome):
    scores = dict(outcome.rows)
    labeled_rows = outcome.input(f"""WITH {CLAIM_CTE}
        SELECT policyholder_id, count(*) FILTER (fraud), is_fraud_ring_member
        FROM policyholders LEFT JOIN claim USING (policyholder_id)
        WHERE is_fraud_ring_member IS NOT NULL GROUP BY ALL""")
    model_auc = brute.area_under_roc(
        (scores[holder_id], label) for holder_id, _, label in labeled_rows
    )
    assert model_auc > brute.area_under_roc(
        (fraud_count, label) for _, fraud_count, label in labeled_rows
    )
    assert fmean(
        scores[holder_id] - label for holder_id, _, label in labeled_rows
    ) == pytest.approx(0, abs=0.01)


@runs(ring_member_classifier, "medium")
def test_member_score_is_independent_of_own_label(outcome, spark, tmp_path):
    tables = read_tables(outcome.folder, "claims", "policyholders")
    relabeled_holder = next(
        holder for holder in tables["policyholders"] if holder["is_fraud_ring_member"]
    )
    relabeled_holder["is_fraud_ring_member"] = False
    scores_before = dict(outcome.rows)
    scores_after = dict(
        collect_rows(
            ring_member_classifier(spark, samples.write_tables(tmp_path, tables))
        )
    )
    assert (
        scores_after[relabeled_holder["policyholder_id"]]
        == scores_before[relabeled_holder["policyholder_id"]]
    )
    assert scores_after != scores_before


@runs(ring_segments, "awkward", "medium")
def test_rings_are_assigned_to_nearest_segment_centroid(outcome):
    expected = outcome.input(
        f"""
        SELECT fraud_ring_id, ln(count(*)), avg((is_fraud IS TRUE)::INT), ln(1 + sum(greatest(claim_amount, 0)))
        FROM ({FRAUD_RINGS}) JOIN (SELECT DISTINCT * FROM claims) USING (claim_id) GROUP BY fraud_ring_id"""
    )
    assert_same_rows([row[:4] for row in outcome.rows], expected)
    features = np.array([row[1:4] for row in outcome.rows])
    features /= features.std(axis=0)
    segments = np.array([row.segment for row in outcome.rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95


@runs(claim_anomaly_scores, "awkward", "medium")
def test_anomaly_score_is_finite_sum_of_components_for_all_claims(outcome):
    assert_same_rows(
        [row[:1] for row in outcome.rows],
        outcome.input("SELECT DISTINCT claim_id FROM claims"),
    )
    for row in outcome.rows:
        assert math.isfinite(row.anomaly_score) and row.anomaly_score == pytest.approx(
            sum(row[3:])
        )
        assert (
            getattr(row, f"{row.main_reason}_score") == max(row[3:])
            and min(row[3:]) >= 0
        )


@runs(claim_anomaly_scores, "medium")
def test_anomaly_scores_detect_fraud_without_labels(outcome, spark, tmp_path):
    labels = dict(outcome.input("SELECT claim_id, is_fraud IS TRUE FROM claims"))
    assert (
        brute.area_under_roc(
            (row.anomaly_score, labels[row.claim_id]) for row in outcome.rows
        )
        > 0.7
    )
    tables = read_tables(
        outcome.folder, "claims", "policyholders", "claim_relationships"
    )
    for claim in tables["claims"]:
        claim["is_fraud"] = None
    assert_same_rows(
        claim_anomaly_scores(spark, samples.write_tables(tmp_path, tables)),
        outcome.rows,
    )


@runs(entity_communities, "awkward", "medium")
def test_every_entity_is_in_one_ranked_community(outcome):
    entities = outcome.input("""
        FROM (SELECT 'claim', claim_id AS id FROM claims UNION SELECT 'policyholder', policyholder_id FROM claims
              UNION SELECT 'policyholder', policyholder_id FROM policyholders
              UNION SELECT 'adjuster', adjuster_id FROM claims
              UNION SELECT 'provider', provider_id FROM claim_services SEMI JOIN claims USING (claim_id))
        WHERE id IS NOT NULL""")
    assert_same_rows([row[:2] for row in outcome.rows], entities)
    sizes = Counter(row.community_id for row in outcome.rows)
    assert all(row.entity_count == sizes[row.community_id] for row in outcome.rows)
    ranking = sorted(
        {(row.community_rank, row.fraud_concentration) for row in outcome.rows}
    )
    assert [rank for rank, _ in ranking] == list(range(1, len(sizes) + 1))
    assert all(previous[1] >= current[1] for previous, current in pairwise(ranking))


@runs(entity_communities, "medium")
def test_community_modularity_beats_policyholder_baseline(outcome):
    edges = outcome.input("""
        FROM (SELECT claim_id, policyholder_id AS other FROM claims UNION SELECT claim_id, adjuster_id FROM claims
              UNION SELECT claim_id, provider_id FROM claim_services
              UNION SELECT claim_id_1, claim_id_2 FROM claim_relationships)""")
    detected = {row.entity_id: row.community_id for row in outcome.rows}
    edges = [(src, dst) for src, dst in edges if src in detected and dst in detected]
    holder_by_claim = dict(
        outcome.input("SELECT claim_id, policyholder_id FROM claims")
    )

    def modularity(assignments: dict[str, str]) -> float:
        volumes = Counter(assignments[node] for edge in edges for node in edge)
        internal_edge_fraction = fmean(
            assignments[src] == assignments[dst] for src, dst in edges
        )
        return internal_edge_fraction - sum(
            (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
        )

    assert (
        modularity(detected)
        > modularity({node: holder_by_claim.get(node) or node for node in detected})
        + 0.1
    )
    assert max(row.entity_count for row in outcome.rows) < 0.1 * len(outcome.rows)


def test_detects_synthetic_rings_when_all_claims_share_an_adjuster(spark, tmp_path):
    rng = random.Random(3)
    tables = defaultdict(list)
    for ring in range(8):
        for member in range(5):
            holder = f"H{ring}-{member}"
            tables["policyholders"].append(
                {"policyholder_id": holder, "address": f"{ring} Made-up Rd"}
            )
            for claim_id in (f"C{ring}-{member}-{i}" for i in range(3)):
                claim_date = samples.START_DATE + timedelta(rng.randrange(300))
                attrs = {
                    "policyholder_id": holder,
                    "claim_date": claim_date,
                    "adjuster_id": "J",
                    "is_fraud": ring == 6,
                }
                tables["claims"].append({"claim_id": claim_id, **attrs})
                tables["claim_services"].append(
                    {"claim_id": claim_id, "provider_id": f"P{ring}"}
                )
    rows = JobResult.of(
        entity_communities, spark, samples.write_tables(tmp_path, tables)
    ).rows
    ring_ranks = {
        (row.entity_id[1], row.community_rank) for row in rows if row.kind != "adjuster"
    }
    assert len(ring_ranks) == len({rank for _, rank in ring_ranks}) == 8
    assert ("6", 1) in ring_ranks
