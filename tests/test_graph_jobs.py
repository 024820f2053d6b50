"""Compare exact graph and name-matching jobs that have no SQL equivalent against brute-force results."""

from claimweave.plans.common_sql import NEIGHBOURS_CTE
from claimweave.plans.identities import ring_brokers, similar_name_identities
from claimweave.plans.link_analysis import dense_cores
from tests import brute
from tests.compare import assert_same_rows, runs

NEIGHBOUR_PAIRS_SQL = f"WITH {NEIGHBOURS_CTE} FROM neighbour WHERE src < dst"


@runs(dense_cores, "awkward", "tight", "medium")
def test_core_numbers_match_iterative_peeling(outcome):
    graph = brute.build_claim_graph(outcome)
    core_numbers = brute.compute_core_numbers(graph)
    assert max(core_numbers.values()) > 2
    assert_same_rows(
        outcome.rows,
        [(node, len(graph[node]), core) for node, core in core_numbers.items()],
    )


@runs(ring_brokers, "awkward", "tight", "medium")
def test_ring_brokers_are_articulation_points(outcome):
    graph = brute.build_adjacency_map(outcome.input(NEIGHBOUR_PAIRS_SQL))
    expected = []
    for node in graph:
        ring = brute.compute_distances(graph, node)
        components = {
            frozenset(brute.compute_distances(graph, neighbour, without=node))
            for neighbour in graph[node]
        }
        if len(components) > 1:
            expected.append(
                (node, min(ring), len(ring), len(components), max(map(len, components)))
            )
    assert expected
    assert_same_rows(outcome.rows, expected)


@runs(similar_name_identities, "awkward", "tight", "medium")
def test_similar_names_match_shared_contact_pairs_within_edit_distance_two(outcome):
    names = {
        holder_id: (name or "").strip(" ").lower()
        for holder_id, name in outcome.input(
            "SELECT policyholder_id, name FROM policyholders"
        )
    }
    candidate_pairs = [
        (a, b) for a, b in outcome.input(NEIGHBOUR_PAIRS_SQL) if names[a] and names[b]
    ]
    scored_pairs = [
        (a, b, brute.edit_distance(names[a], names[b])) for a, b in candidate_pairs
    ]
    expected = [pair for pair in scored_pairs if pair[2] <= 2]
    assert {1, 2} <= {distance for _, _, distance in expected}
    assert_same_rows(outcome.rows, expected)
