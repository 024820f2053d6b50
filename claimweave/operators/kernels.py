"""NumPy routines that run inside a task on one bounded batch of rows, usually edges (``src``, ``dst``).

In Spark, each would need one job per hop of a component's diameter, or dozens of shuffled copies of the data.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Adjacency:
    """Adjacency lists, with nodes indexed in sorted order of their names."""

    def __init__(self, edges: pd.DataFrame):
        endpoints, self.names = pd.factorize(
            np.concatenate([edges["src"], edges["dst"]]), sort=True
        )
        self.src, self.dst = np.split(endpoints, 2)
        self.degree = np.bincount(endpoints)
        self._first = np.cumsum(self.degree) - self.degree
        self._neighbours = np.concatenate([self.dst, self.src])[np.argsort(endpoints)]

    def arcs_from(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.degree[nodes]
        offsets = np.repeat(self._first[nodes] - (np.cumsum(counts) - counts), counts)
        return (
            np.repeat(nodes, counts),
            self._neighbours[np.arange(len(offsets)) + offsets],
        )


def leaders(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node with the minimum node of its connected component."""
    graph = _Adjacency(edges)
    leader = np.arange(len(graph.names))
    while (leader[graph.src] != leader[graph.dst]).any():
        endpoint_leaders = leader[graph.src], leader[graph.dst]
        np.minimum.at(
            leader, np.maximum(*endpoint_leaders), np.minimum(*endpoint_leaders)
        )
        while (leader != leader[leader]).any():
            leader = leader[leader]
    return pd.DataFrame({"node": graph.names, "leader": graph.names[leader]})


def nearest_source(edges: pd.DataFrame) -> pd.DataFrame:
    """Run a multi-source BFS from the nodes with a self-loop, breaking ties by lowest source, then predecessor."""
    graph = _Adjacency(edges)
    num_nodes = len(graph.names)
    distance = np.full(num_nodes, -1, dtype=np.int32)
    route = np.full(
        num_nodes, num_nodes * num_nodes
    )  # Encoded as source * num_nodes + predecessor
    frontier = np.unique(graph.src[graph.src == graph.dst])
    distance[frontier], route[frontier] = 0, frontier * num_nodes
    while len(frontier):
        src, dst = graph.arcs_from(frontier)
        unvisited = distance[dst] < 0
        src, dst = src[unvisited], dst[unvisited]
        np.minimum.at(route, dst, route[src] // num_nodes * num_nodes + src)
        distance[dst] = distance[src] + 1
        frontier = np.unique(dst)
    reached = distance >= 0
    source, predecessor = np.divmod(route[reached], num_nodes)
    return pd.DataFrame(
        {
            "node": graph.names[reached],
            "source": graph.names[source],
            "distance": distance[reached],
            "via": np.where(distance[reached] > 0, graph.names[predecessor], None),
        }
    )


def core_numbers(edges: pd.DataFrame) -> pd.DataFrame:
    """Compute k-cores by peeling minimum-degree nodes; a node's core number is the level at which it is removed."""
    graph = _Adjacency(edges)
    degree = graph.degree.copy()
    core = np.zeros(len(degree), dtype=np.int32)
    while (remaining := np.flatnonzero(core == 0)).size:
        level = degree[remaining].min()
        peeled = remaining[degree[remaining] == level]
        while len(peeled):
            core[peeled] = level
            neighbours, decrements = np.unique(
                graph.arcs_from(peeled)[1], return_counts=True
            )
            degree[neighbours] -= decrements
            peeled = neighbours[(core[neighbours] == 0) & (degree[neighbours] <= level)]
    return pd.DataFrame({"node": graph.names, "core": core})


def union_bitmaps_in_range(table: pa.Table, width: int) -> pa.Table:
    """Return each query row (null ``seen``) with the union of its matching source bitmaps, dropping empty unions.

    A query matches the sources in its ``lane`` within ``reach`` of its ``day`` whose ``value`` is between its ``low``
    and ``high``, inclusive. Its day range is split into aligned spans of 1, 2, 4, ... days, as in a segment tree.
    """
    is_source = table["seen"].is_valid().to_numpy()
    sources = table.filter(is_source)
    queries = table.filter(~is_source)
    groups = np.unique(table["lane"].to_numpy(), return_inverse=True)[1]
    days = table["day"].to_numpy().astype(np.int64)
    day_radius = queries["reach"].to_numpy()
    days -= days.min() - day_radius.max(initial=0)
    groups *= days.max() + day_radius.max(initial=0) + 1
    values, ranks = np.unique(sources["value"].to_numpy(), return_inverse=True)
    low = queries["low"].to_numpy()
    high = queries["high"].to_numpy()
    rank_bounds = np.searchsorted(values, low), np.searchsorted(
        values, high, side="right"
    )
    bitmaps = np.frombuffer(b"".join(sources["seen"].to_numpy()), np.uint64).reshape(
        len(sources), width // 8
    )

    result = np.zeros((len(queries), width // 8), np.uint64)
    source_groups = groups[is_source]
    query_groups = groups[~is_source]
    source_spans = days[is_source]
    start = days[~is_source] - day_radius
    stop = days[~is_source] + day_radius + 1
    while (is_active := start < stop).any():
        active_sources = np.flatnonzero(np.isin(source_groups, query_groups[is_active]))
        keys = ((source_groups + source_spans) * len(values) + ranks)[active_sources]
        order = np.argsort(keys)
        at_start = np.flatnonzero(is_active & (start % 2 == 1))
        at_stop = np.flatnonzero(is_active & (stop % 2 == 1))
        query_idx, query_spans = np.append(at_start, at_stop), np.append(
            start[at_start], stop[at_stop] - 1
        )
        ranges = [
            np.searchsorted(
                keys[order],
                (query_groups[query_idx] + query_spans) * len(values)
                + bound[query_idx],
            )
            for bound in rank_bounds
        ]
        # With few source claims, most spans are empty, so skip the bitmap operations for those.
        non_empty = np.flatnonzero(ranges[0] < ranges[1])
        range_unions = _union_bitmap_ranges(
            bitmaps[active_sources[order]], *(bound[non_empty] for bound in ranges)
        )
        split_points = [np.searchsorted(non_empty, len(at_start))]
        for matched_idx, unions in zip(
            np.split(query_idx[non_empty], split_points),
            np.split(range_unions, split_points),
        ):
            result[matched_idx] |= unions
        source_spans = source_spans // 2
        start = (start + 1) // 2
        stop = stop // 2
    has_bits = result.any(axis=1)
    return (
        queries.filter(has_bits)
        .drop_columns("seen")
        .append_column("seen", _to_binary_array(result[has_bits]))
    )


def sums_by_bit(
    batches: Iterator[pd.DataFrame], chunk_size: int = 256
) -> Iterator[pd.DataFrame]:
    """For each ``bitmap`` and ``bit`` in a batch, sum the other columns over the rows with that bit set in ``seen``."""
    for batch in batches:
        for bitmap_id, group in batch.groupby("bitmap"):
            values = group.drop(columns=["bitmap", "seen"])
            bitmaps = np.frombuffer(b"".join(group["seen"]), np.uint8).reshape(
                len(group), -1
            )
            split_points = range(chunk_size, len(group), chunk_size)
            chunks = zip(
                np.split(bitmaps, split_points),
                np.split(values.to_numpy(float), split_points),
            )
            sums = sum(
                np.unpackbits(bits, axis=1, bitorder="little").T @ chunk
                for bits, chunk in chunks
            )
            nonzero_bits = np.flatnonzero(sums.any(axis=1))
            yield pd.DataFrame(sums[nonzero_bits], columns=values.columns).assign(
                bitmap=bitmap_id, bit=nonzero_bits
            )


def with_set_bit_sums(
    pdf: pd.DataFrame,
    bit_values: pd.DataFrame,
    flags: Sequence[str],
    chunk_size: int = 128,
) -> pd.DataFrame:
    """Add to each row the sums of ``bit_values`` over the bits set in its ``seen``. The leading bits are ``flags``."""
    values = bit_values.drop(columns=["bit", *pdf.columns], errors="ignore")
    weights = np.eye(len(flags) + len(values), len(flags) + values.shape[1])
    weights[bit_values["bit"], len(flags) :] = values.to_numpy()
    codes, uniques = pd.factorize(pdf["seen"])
    bitmaps = np.frombuffer(b"".join(uniques), np.uint8).reshape(len(uniques), -1)
    chunks = np.split(bitmaps, range(chunk_size, len(bitmaps), chunk_size))
    sums = np.vstack(
        [
            np.unpackbits(chunk, axis=1, count=len(weights), bitorder="little")
            @ weights
            for chunk in chunks
        ]
    )
    return pdf.join(pd.DataFrame(sums[codes], columns=[*flags, *values.columns]))


def find_reachable_ranges(tile: pa.Table, day_radius: int) -> pa.Table:
    """Return the tile's claims (rows with ``edge`` 0) with the maximal contiguous ranges of positions they reach.

    The other rows map an amount on a ``day`` to a cumulative position (``passed``): ``edge`` -1 rows cover the claims'
    ``low`` amounts, and ``edge`` 1 rows their ``high`` amounts. Each day's first row is a sentinel below all amounts.
    """
    row_types = tile["edge"].to_numpy()
    claims = tile.filter(row_types == 0).sort_by(
        [("day", "ascending"), ("low", "ascending")]
    )
    claim_days = claims["day"].to_numpy()

    def lookup_positions(amounts: np.ndarray, row_type: int, side: str) -> np.ndarray:
        points = tile.filter(row_types == row_type).sort_by(
            [("day", "ascending"), ("claim_amount", "ascending")]
        )
        values = points["claim_amount"].to_numpy()
        positions = points["passed"].to_numpy()
        result = np.zeros((len(claims), 2 * day_radius + 1), np.int64)
        for day, start, count in zip(
            *np.unique(points["day"].to_numpy(), return_index=True, return_counts=True)
        ):
            in_window = np.arange(
                *np.searchsorted(claim_days, [day - day_radius, day + day_radius + 1])
            )
            insertion_idx = np.searchsorted(
                values[start : start + count], amounts[in_window], side
            )
            result[in_window, day - claim_days[in_window] + day_radius] = positions[
                start + insertion_idx - 1
            ]
        return result

    lows = lookup_positions(claims["low"].to_numpy(), -1, "left")
    highs = lookup_positions(claims["high"].to_numpy(), 1, "right")
    claim_idx, day_idx = np.nonzero(lows < highs)
    starts = lows[claim_idx, day_idx] + 1
    ends = highs[claim_idx, day_idx]
    is_boundary = np.ones(len(claim_idx) + 1, bool)
    is_boundary[1:-1] = (claim_idx[1:] != claim_idx[:-1]) | (starts[1:] > ends[:-1] + 1)
    offsets = np.searchsorted(
        claim_idx[is_boundary[:-1]], np.arange(len(lows) + 1)
    ).astype(np.int32)
    return (
        claims.select(["claim_id", "claim_position"])
        .append_column(
            "range_starts", pa.ListArray.from_arrays(offsets, starts[is_boundary[:-1]])
        )
        .append_column(
            "range_ends", pa.ListArray.from_arrays(offsets, ends[is_boundary[1:]])
        )
        .append_column("reached", pa.array((highs - lows).sum(axis=1)))
    )


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def _union_bitmap_ranges(
    bitmaps: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """OR the bitmaps in each ``[start, stop)`` range using two overlapping power-of-two ranges, as in a sparse table."""
    unions = np.zeros((len(start), bitmaps.shape[1]), np.uint64)
    for power in range(int((stop - start).max(initial=0)).bit_length()):
        length = 1 << power
        if power:
            bitmaps = bitmaps[: -length // 2] | bitmaps[length // 2 :]
        range_idx = np.flatnonzero((stop - start) >> power == 1)
        unions[range_idx] = (
            bitmaps[start[range_idx]] | bitmaps[stop[range_idx] - length]
        )
    return unions
