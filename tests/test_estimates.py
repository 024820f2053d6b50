"""Check that approximate jobs stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest
from claimweave.plans.common_sql import CLAIM_CTE
from claimweave.plans.link_networks import approx_network_reach
from claimweave.plans.profiles import approx_adjuster_reach
from claimweave.plans.reports import approx_amount_quantiles
from claimweave.plans.rings import approx_ring_diameters
from claimweave.plans.rings_sql import HIGH_RISK_RINGS
from claimweave.plans.rule_networks_sql import RULE_EDGES_CTE
from tests import brute, samples
from tests.compare import query, runs


def compute_exact_rule_networks(data_dir: str, max_depth: int) -> dict[str, tuple]:
    """Return (size, total amount, fraud count, depth, sum of absolute amounts) per fraud claim that reaches others."""
    claims = query(
        data_dir,
        f"WITH {CLAIM_CTE} SELECT claim_id, claim_amount, fraud FROM claim WHERE holder_known",
    )[1]
    index_by_id = {claim_id: i for i, (claim_id, _, _) in enumerate(claims)}
    claim_amounts = np.array([amount or 0.0 for _, amount, _ in claims])
    fraud_mask = np.array([is_fraud for _, _, is_fraud in claims])
    adjacency_rows = query(
        data_dir,
        f"WITH {CLAIM_CTE}, {RULE_EDGES_CTE} SELECT src, list(dst) FROM step GROUP BY src",
    )[1]
    adjacency = {
        index_by_id[src]: np.array([index_by_id[dst] for dst in dst_ids])
        for src, dst_ids in adjacency_rows
    }
    networks = {}
    for root in np.flatnonzero(fraud_mask):
        reached, depth = np.array([root]), 0
        for _ in range(max_depth):
            next_reached = np.unique(
                np.concatenate([adjacency[node] for node in reached])
            )
            depth += len(next_reached) > len(reached)
            reached = next_reached
        if depth:
            amounts = claim_amounts[reached]
            fraud_count = int(fraud_mask[reached].sum())
            networks[claims[root][0]] = (
                len(reached),
                sum(amounts.tolist()),
                fraud_count,
                depth,
                abs(amounts).sum(),
            )
    return networks


def write_dense_core_with_chain(data_dir) -> str:
    """Write 5,000 similar claims and a 12-claim chain linked to them only by adjuster. Both contain fraud."""
    claims = [
        samples.make_linked_claim(f"C{i}", 100.0, i % 2 == 0) for i in range(5_000)
    ]
    claims[0]["adjuster_id"] = "J1"
    for i in range(1, 13):
        overrides = {
            "claim_date": samples.START_DATE + timedelta(80 * i),
            "adjuster_id": "J1",
        }
        claims.append(samples.make_linked_claim(f"tail{i}", 1.0, i == 1) | overrides)
    claims = [claim | {"policyholder_id": "H1"} for claim in claims]
    return samples.write_tables(
        data_dir, {"claims": claims, "policyholders": [{"policyholder_id": "H1"}]}
    )


@runs(approx_amount_quantiles, "awkward", "medium")
def test_quantiles_are_input_values_within_rank_tolerance(outcome):
    groups = outcome.input(f"""WITH {CLAIM_CTE}
        SELECT claim_type, is_fraud, list(claim_amount ORDER BY claim_amount) FROM claim
        WHERE claim_amount IS NOT NULL GROUP BY ALL""")
    amounts = {
        (claim_type, is_fraud): np.nan_to_num(values, nan=math.inf).tolist()
        for claim_type, is_fraud, values in groups
    }
    assert len(outcome.rows) == len(amounts)
    for row in outcome.rows:
        values = amounts[row.claim_type, row.is_fraud]
        assert row.claim_count == len(values)
        tolerance = 0.001 * len(values) + 1
        for quantile, estimate in zip(
            (0.5, 0.9, 0.99), np.nan_to_num([row.p50, row.p90, row.p99], nan=math.inf)
        ):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


@runs(approx_adjuster_reach, "awkward", "medium")
def test_adjuster_reach_is_within_five_percent(outcome):
    exact = outcome.input(
        """
        SELECT adjuster_id, coalesce(period, 'all'), count(DISTINCT policyholder_id),
               count(DISTINCT policyholder_id) FILTER (is_fraud)
        FROM (SELECT *, year(claim_date) || '-Q' || quarter(claim_date) AS period FROM claims)
        WHERE adjuster_id IS NOT NULL AND policyholder_id IS NOT NULL GROUP BY adjuster_id, ROLLUP (period)"""
    )
    for actual, expected in zip(sorted(outcome.rows), sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


@runs(approx_network_reach, "awkward", "tight", "medium")
def test_network_reach_is_within_ten_percent_and_monotonic_in_depth(outcome):
    graph = brute.build_claim_graph(outcome)
    assert sorted(row.claim_id for row in outcome.rows) == sorted(graph)
    for claim_id, *estimates in outcome.rows:
        distances = brute.compute_distances(graph, claim_id).values()
        assert estimates == sorted(estimates)
        exact = [
            sum(distance <= depth for distance in distances) for depth in (3, 5, 10)
        ]
        assert estimates == pytest.approx(exact, rel=0.1)


@runs(approx_ring_diameters, "awkward", "medium")
def test_ring_diameter_is_lower_bound_within_factor_of_two(outcome):
    graph = brute.build_claim_graph(outcome)
    assert sorted(row.fraud_ring_id for row in outcome.rows) == sorted(
        row[0] for row in outcome.input(HIGH_RISK_RINGS)
    )
    for row in outcome.rows:
        ring = brute.compute_distances(graph, row.fraud_ring_id)
        link_count = sum(len(graph[member]) for member in ring) // 2
        diameter = max(
            max(brute.compute_distances(graph, member).values()) for member in ring
        )
        assert (row.ring_size, row.link_count) == (len(ring), link_count)
        assert row.average_degree == pytest.approx(2 * link_count / len(ring))
        assert (
            (diameter if link_count < len(ring) else diameter / 2)
            <= row.diameter
            <= diameter
        )
