"""When links exceed the broadcast limit, traversals shuffle the graph rather than each root's reachable set."""

import pytest

from claimweave import limits
from claimweave.plans import link_networks
from tests import samples
from tests.compare import assert_same_rows, collect_rows
from tests.volume import shuffle_meter

IDS = [f"C{i:03d}" for i in range(300)]


@pytest.fixture
def star(tmp_path, monkeypatch) -> str:
    """Write a star graph of fraud claims centered on the first claim, with the broadcast limits set to zero."""
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(limits, "WALK_BROADCAST_BYTES", 0)
    claims = [samples.make_linked_claim(claim_id, 2.0, True) for claim_id in IDS]
    links = samples.make_links((IDS[0], leaf) for leaf in IDS[1:])
    return samples.write_tables(
        tmp_path, {"claims": claims, "claim_relationships": links}
    )


def test_exposure_does_not_shuffle_root_member_pairs(spark, star, monkeypatch):
    monkeypatch.setattr(limits, "TASK_EDGES", 5_000)
    with shuffle_meter(spark) as shuffle_metrics:
        actual = collect_rows(link_networks.fraud_network_exposure(spark, star))
    assert_same_rows(
        actual, [(root, 300, 600.0, 300, 1 if root == IDS[0] else 2) for root in IDS]
    )
    assert 0 < shuffle_metrics.bytes < 300_000


def test_paths_in_small_components_are_not_reshuffled_at_each_depth(spark, star):
    with shuffle_meter(spark) as shallow_shuffle:
        collect_rows(link_networks.discover_fraud_networks(spark, star, max_depth=2))
    with shuffle_meter(spark) as deep_shuffle:
        actual = collect_rows(link_networks.discover_fraud_networks(spark, star))
    assert_same_rows(
        actual,
        [(root, 300, 600.0, 300, 1 if root == IDS[0] else 2, IDS) for root in IDS],
    )
    assert 0 < deep_shuffle.bytes < 1.2 * shallow_shuffle.bytes


def test_counts_all_paths_when_root_exceeds_task_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(limits, "TASK_EDGES", 100)
    cliques = IDS[:6], IDS[6:9]
    claims = [
        samples.make_linked_claim(claim_id, 1.0, claim_id == ids[0])
        for ids in cliques
        for claim_id in ids
    ]
    links = samples.make_links(
        (src, dst) for ids in cliques for src in ids for dst in ids
    )
    input_dir = samples.write_tables(
        tmp_path, {"claims": claims, "claim_relationships": links}
    )
    expected = [
        (IDS[0], 6, 326.0, 1, 5, cliques[0]),
        (IDS[6], 3, 5.0, 1, 2, cliques[1]),
    ]
    assert_same_rows(link_networks.discover_fraud_networks(spark, input_dir), expected)
