"""Brute-force reference implementations for verifying the Spark graph and text algorithms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from claimweave.plans.common_sql import LINKS_CTE
from tests.compare import JobResult

AdjacencyMap = dict[str, set[str]]


def build_adjacency_map(edges: Iterable[tuple[str, str]]) -> AdjacencyMap:
    graph = defaultdict(set)
    for a, b in edges:
        graph[a].add(b)
        graph[b].add(a)
    return dict(graph)


def build_claim_graph(result: JobResult) -> AdjacencyMap:
    return build_adjacency_map(result.input(f"WITH {LINKS_CTE} FROM link"))


def compute_distances(
    graph: AdjacencyMap, start: str, without: str | None = None
) -> dict[str, int]:
    distances = {start: 0}
    queue = [start]
    for node in queue:
        for neighbour in graph[node] - distances.keys() - {without}:
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def compute_core_numbers(graph: AdjacencyMap) -> dict[str, int]:
    core_numbers, remaining, k = {}, set(graph), 1
    while remaining:
        core_numbers |= dict.fromkeys(remaining, k)
        k += 1
        while low_degree_nodes := {
            node for node in remaining if len(graph[node] & remaining) < k
        }:
            remaining -= low_degree_nodes
    return core_numbers


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j] + (x != y), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def area_under_roc(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    """Return the probability that a positive scores higher than a negative, counting ties as half."""
    counts = defaultdict(lambda: [0, 0])
    for score, label in scores_and_labels:
        counts[score][label] += 1
    concordant_pairs = cumulative_negatives = 0
    for _, (negatives, positives) in sorted(counts.items()):
        concordant_pairs += positives * (cumulative_negatives + negatives / 2)
        cumulative_negatives += negatives
    return concordant_pairs / (
        cumulative_negatives * sum(positives for _, positives in counts.values())
    )
