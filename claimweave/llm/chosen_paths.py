"""Executor-side steps of the Chosen Path similarity join: MinHash signatures, branching and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from claimweave.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_column,
    binary_values,
    lengths_to_bounds,
    factorize,
    mix64,
    odd_constants,
    segment_ids,
    concat_ranges,
    run_start_mask,
    struct_column,
)
from claimweave.llm.batches import chunk_slices
from claimweave.llm.words import Words, deduplicate_segments

TOKENS = 128

_PATHS_PER_BATCH = 50_000
_CELLS_PER_BATCH = 4 << 20


def trees_for_recall(recall: float, similarity: float, depth: int) -> int:
    """Return the number of trees needed for a pair at ``similarity`` to collide at ``depth`` with probability ``recall``."""
    return next(
        num_trees
        for num_trees in count(1)
        if miss_probability(num_trees, similarity, depth) <= 1 - recall
    )


def miss_probability(num_trees: int, similarity: float, depth: int) -> float:
    """Return the probability that every tree misses a pair exactly at the similarity threshold.

    All trees sample the same MinHash tokens, so the result is averaged over the number of tokens the pair shares.
    """
    shared_tokens = np.arange(TOKENS + 1)
    binomial_coeffs = np.array([math.comb(TOKENS, k) for k in shared_tokens], float)
    min_children, extra_child_prob = divmod(1 / similarity, 1)
    miss_prob = np.zeros(TOKENS + 1)
    for _ in range(depth):
        child_miss_prob = 1 - shared_tokens / TOKENS * (1 - miss_prob)
        miss_prob = child_miss_prob**min_children * (
            1 - extra_child_prob + extra_child_prob * child_miss_prob
        )
    return (
        binomial_coeffs
        * similarity**shared_tokens
        * (1 - similarity) ** (TOKENS - shared_tokens)
    ) @ miss_prob**num_trees


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return deduplicate_segments(*Words.of(texts, lower=True).shingles(width))


def signatures(texts: pa.Array, width: int, seed: int) -> pa.Array:
    """Return the size, 128-bit digest and 16-bit MinHash tokens of each text's shingle set."""
    shingles, bounds = shingle_sets(texts, width)
    is_nonempty = np.diff(bounds) > 0
    starts = bounds[:-1][is_nonempty]
    digests = np.zeros((len(texts), 2), np.uint64)
    digests[is_nonempty] = np.column_stack(
        [np.add.reduceat(shingles, starts), np.add.reduceat(mix64(shingles), starts)]
    )
    tokens = np.zeros((len(texts), TOKENS), np.uint16)
    hashes = shingles.astype(np.uint32)
    multipliers = odd_constants(TOKENS, seed).astype(np.uint32)
    tokens[is_nonempty] = np.column_stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    row_bounds = np.arange(len(texts) + 1)
    return struct_column(
        n_shingles=np.diff(bounds),
        digest=binary_column(digests, 2 * row_bounds),
        tokens=binary_column(tokens, TOKENS * row_bounds),
    )


def descend(
    batches: Iterator[pa.RecordBatch], similarity: float, levels: int
) -> Iterator[pa.RecordBatch]:
    """Route sets (``tokens``, ``nodes``) down ``levels`` levels, yielding the other columns once per ``node`` reached.

    Each node uses its hash to sample ``1 / similarity`` token positions on average, and routes each set
    to the children keyed by its tokens at those positions. Two sets at that similarity therefore collide
    in one child on average, while less similar sets diverge.
    """
    for batch in batches:
        passthrough = batch.drop_columns(["tokens", "nodes"])
        tokens = binary_values(batch["tokens"], np.uint16)[0].reshape(-1, TOKENS)
        start_nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        start_rows = segment_ids(batch["nodes"].value_lengths().to_numpy())
        for offset in range(0, len(start_nodes), _PATHS_PER_BATCH):
            rows = start_rows[offset : offset + _PATHS_PER_BATCH]
            nodes = start_nodes[offset : offset + _PATHS_PER_BATCH]
            for _ in range(levels):
                fanouts = (1 / similarity + nodes / 2.0**64).astype(np.int64)
                rows = np.repeat(rows, fanouts)
                branch_hashes = mix64(
                    np.repeat(nodes, fanouts)
                    + concat_ranges(1, fanouts).view(np.uint64) * GOLDEN_RATIO_64
                )
                nodes = mix64(branch_hashes ^ tokens[rows, branch_hashes % TOKENS])
            yield passthrough.take(rows).append_column(
                "node", pa.array(nodes.view(np.int64))
            )


def link_tiles(candidates: pa.Table, width: int, percent: int) -> pa.Table:
    """Compare rows (``tile``, ``doc_id``, ``text``) within each tile by exact Jaccard similarity.

    Returns edges (``src``, ``dst``) spanning each connected component, so a tile has fewer edges than documents.
    """
    candidates = (
        candidates.group_by(["tile", "doc_id", "text"], use_threads=False)
        .aggregate([])
        .sort_by("tile")
    )
    chunks = [
        shingle_sets(candidates["text"][row_slice], width)
        for row_slice in chunk_slices(candidates["text"])
    ]
    shingles = np.concatenate([values for values, _ in chunks])
    set_sizes = np.concatenate([np.diff(bounds) for _, bounds in chunks])
    bounds = lengths_to_bounds(set_sizes)
    roots = np.empty(len(candidates), np.int64)
    for start, stop in pairwise(
        [
            *np.flatnonzero(run_start_mask(candidates["tile"].to_numpy())),
            len(candidates),
        ]
    ):
        tile_set_sizes = set_sizes[start:stop]
        overlaps = _intersection_sizes(
            shingles[bounds[start] : bounds[stop]], tile_set_sizes
        )
        roots[start:stop] = start + _component_roots(
            100 * overlaps
            >= percent * (tile_set_sizes[:, None] + tile_set_sizes - overlaps)
        )
    doc_ids = candidates["doc_id"].to_numpy()
    is_non_root = doc_ids != doc_ids[roots]
    return pa.table({"src": doc_ids[roots][is_non_root], "dst": doc_ids[is_non_root]})


def _intersection_sizes(shingles: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, as the incidence matrix times its transpose."""
    codes = factorize(shingles)[1]
    is_shared = np.bincount(codes) > 1
    rows = segment_ids(set_sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((len(set_sizes), len(set_sizes)), np.int64)
    block_width = max(_CELLS_PER_BATCH // len(set_sizes), 1)
    for start in range(0, num_shared := is_shared.sum(), block_width):
        in_block = (start <= columns) & (columns < start + block_width)
        incidence = np.zeros(
            (len(set_sizes), min(num_shared - start, block_width)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its connected component."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_roots = (
            np.where(adjacency, roots, roots[:, None]).min(axis=1).clip(max=roots)
        )
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
