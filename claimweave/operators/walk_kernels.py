"""Multi-source traversal kernels that run within one task, on a size-limited batch of whole components.

``edges`` has ``src`` and ``dst``. ``nodes`` has a row with ``is_root`` set for each root ``node``, and may also
have non-root rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _IndexedGraph:
    """Adjacency lists over dictionary-encoded nodes; ``listed`` holds the node index of each row of ``nodes``."""

    def __init__(self, edges: pa.Table, nodes: pa.Table):
        id_arrays = [
            column.combine_chunks()
            for column in (edges["src"], edges["dst"], nodes["node"])
        ]
        encoded = pa.concat_arrays(id_arrays).dictionary_encode()
        src, dst, self.listed = np.split(
            encoded.indices.to_numpy().astype(np.int64), [len(edges), 2 * len(edges)]
        )
        self.names = encoded.dictionary
        self.is_root = nodes["is_root"].to_numpy()
        self.degree = np.bincount(np.append(src, dst), minlength=len(self.names))
        self._first = np.cumsum(self.degree) - self.degree
        self._neighbours = np.append(dst, src)[np.argsort(np.append(src, dst))]

    def step(self, frontier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the source's position in ``frontier`` and the destination node for every outgoing arc."""
        degrees = self.degree[frontier]
        offsets = np.repeat(
            self._first[frontier] - (np.cumsum(degrees) - degrees), degrees
        )
        return (
            np.repeat(np.arange(len(frontier)), degrees),
            self._neighbours[np.arange(len(offsets)) + offsets],
        )


def totals_by_depth(
    edges: pa.Table,
    nodes: pa.Table,
    columns: list[str],
    max_depth: int,
    batch_limit: int,
) -> pa.Table:
    """Sum ``columns`` per ``root`` and ``depth`` over the non-root rows of ``nodes`` at exactly that distance.

    A batch of roots is split in two if its next hop would traverse more than ``batch_limit`` arcs.
    """
    graph = _IndexedGraph(edges, nodes)
    num_nodes, values = len(graph.names), {}
    for column in columns:
        row_values = nodes[column].fill_null(0).to_numpy()
        values[column] = np.zeros(num_nodes, row_values.dtype)
        np.add.at(values[column], graph.listed, row_values)

    def aggregate_level(level: np.ndarray, depth: int) -> pa.Table:
        roots, frontier = np.divmod(
            level[values["members"][level % num_nodes] > 0], num_nodes
        )
        group_starts = np.flatnonzero(np.diff(roots, prepend=-1))
        sums = {
            column: np.add.reduceat(node_values[frontier], group_starts)
            for column, node_values in values.items()
        }
        return pa.table(
            {
                "root": graph.names.take(roots[group_starts]),
                "depth": np.full(len(group_starts), depth, "i4"),
                **sums,
            }
        )

    # A BFS level is a sorted array of (root, node) pairs encoded as root * num_nodes + node.
    # A neighbour is either unvisited or in the current or previous level.
    level = np.sort(graph.listed[graph.is_root]) * (num_nodes + 1)
    results = [aggregate_level(level, 0)]
    pending = [(0, level[:0], level)]
    while pending:
        depth, prev_level, level = pending.pop()
        if depth >= max_depth or not len(level):
            continue
        roots, frontier = np.divmod(level, num_nodes)
        if roots[0] < roots[-1] and graph.degree[frontier].sum() > batch_limit:
            split_key = (roots[0] + roots[-1] + 1) // 2 * num_nodes
            halves = (
                np.split(pairs, [np.searchsorted(pairs, split_key)])
                for pairs in (prev_level, level)
            )
            pending += [(depth, *half) for half in zip(*halves)]
            continue
        src_positions, neighbours = graph.step(frontier)
        tagged_pairs = np.sort(
            np.concatenate(
                [
                    2 * prev_level,
                    2 * level,
                    2 * (roots[src_positions] * num_nodes + neighbours) + 1,
                ]
            )
        )
        next_level = (
            tagged_pairs[
                (np.diff(tagged_pairs >> 1, prepend=-1) > 0) & (tagged_pairs & 1 == 1)
            ]
            >> 1
        )
        results.append(aggregate_level(next_level, depth + 1))
        pending.append((depth + 1, level, next_level))
    return pa.concat_tables(results).combine_chunks()


def path_ends(
    edges: pa.Table, nodes: pa.Table, max_depth: int, batch_limit: int
) -> pa.Table:
    """Return the number of simple paths (``routes``) and their maximum ``depth`` per ``root`` and end ``node``.

    A batch of roots that exceeds ``batch_limit`` paths is split in two and retried. A single root that exceeds the
    limit gets one row with a null ``node``, so that the caller can count its paths with a fallback.
    """
    graph = _IndexedGraph(edges, nodes)
    num_nodes = len(graph.names)

    def find_endpoints_by_depth(roots: np.ndarray) -> list[np.ndarray] | None:
        paths = roots[:, None]
        endpoints = [roots * (num_nodes + 1)]
        while len(endpoints) <= max_depth and len(paths):
            if (
                sum(map(len, endpoints)) + graph.degree[paths[:, -1]].sum()
                > batch_limit
            ):
                return None
            src_positions, neighbours = graph.step(paths[:, -1])
            paths = np.column_stack([paths[src_positions], neighbours])
            paths = paths[(paths[:, :-1] != paths[:, -1:]).all(axis=1)]
            endpoints.append(paths[:, 0] * num_nodes + paths[:, -1])
        return endpoints

    results = []
    pending = [graph.listed[graph.is_root]]
    while pending:
        roots = pending.pop()
        endpoints = find_endpoints_by_depth(roots)
        if endpoints is None and len(roots) > 1:
            pending += np.array_split(roots, 2)
            continue
        levels = endpoints or [roots * (num_nodes + 1)]
        pairs, deepest_indices, counts = np.unique(
            np.concatenate(levels)[::-1], return_index=True, return_counts=True
        )
        depths = np.repeat(np.arange(len(levels), dtype="i4"), [*map(len, levels)])[
            ::-1
        ][deepest_indices]
        end_nodes = (
            graph.names.take(pairs % num_nodes)
            if endpoints
            else pa.nulls(1, graph.names.type)
        )
        results.append(
            pa.table(
                dict(
                    root=graph.names.take(pairs // num_nodes),
                    node=end_nodes,
                    depth=depths,
                    routes=counts,
                )
            )
        )
    return pa.concat_tables(results).combine_chunks()
