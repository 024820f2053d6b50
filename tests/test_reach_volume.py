"""Reach sketches stay in their connected component's partition, so extra depth adds little shuffle."""

from claimweave.plans.link_networks import approx_network_reach
from tests import samples
from tests.compare import assert_same_rows, collect_rows
from tests.volume import shuffle_meter


def test_approx_reach_shuffle_size_does_not_grow_with_depth(spark, tmp_path):
    ids = [f"C{i:03d}" for i in range(600)]
    claims = [samples.make_linked_claim(claim_id, 1.0, False) for claim_id in ids]
    cycle_links = samples.make_links(zip(ids, ids[1:] + ids[:1]))
    input_dir = samples.write_tables(
        tmp_path, {"claims": claims, "claim_relationships": cycle_links}
    )
    with shuffle_meter(spark) as shallow_shuffle:
        collect_rows(approx_network_reach(spark, input_dir, (1, 2, 3)))
    with shuffle_meter(spark) as deep_shuffle:
        assert_same_rows(
            approx_network_reach(spark, input_dir),
            [(claim_id, 7, 11, 21) for claim_id in ids],
        )
    assert 0 < deep_shuffle.bytes < 1.2 * shallow_shuffle.bytes
