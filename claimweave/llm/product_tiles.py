"""Exact top-k search by inner product or distance between blocks of vectors, using int8 quantization.

A vector is represented as ``scale * (code + residual)``, with integer codes from -127 to 127. By the Cauchy-Schwarz
inequality, the inner product of two vectors lies within ::

    scale_q * scale_x * (|residual_q| * |code_x| + |code_q + residual_q| * |residual_x|)

of ``scale_q * scale_x`` times the inner product of their codes. A pair is pruned only if these bounds prove that
``k`` others score higher, so quantization error can cost time but never drops a true neighbour.
"""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np

from claimweave.llm.arrays import run_start_mask

_MAX_CODE = 127

# Inner products of codes are exact in float32 up to this dimension, so BLAS can compute them.
_FLOAT32_WIDTH = 2**24 // _MAX_CODE**2

# If more than this fraction of a tile remains after pruning, one float64 matmul is cheaper than scoring each pair.
_DENSE_SHARE = 1 / 16
_ENTRIES_PER_BATCH = 1 << 20


class QuantizedBlock:
    """Non-zero vectors of equal dimension, with their ``ids``, int8 ``codes`` and the norms that bound the error."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        max_abs = np.abs(vectors).max(axis=1).astype(np.float64)
        scaled = vectors / max_abs[:, None] * _MAX_CODE
        self.steps = max_abs / _MAX_CODE
        self.codes = np.rint(scaled).astype(np.int8)
        self.norms = np.maximum(
            np.linalg.norm(scaled, axis=1), np.linalg.norm(self.codes, axis=1)
        )
        # Include the rounding error of float64 summation in the residual.
        self.roundoff = self.norms * (vectors.shape[1] + 8) * np.finfo(np.float64).eps
        self.residues = np.linalg.norm(scaled - self.codes, axis=1) + self.roundoff

    @cached_property
    def squares(self) -> np.ndarray:
        """The squared L2 norm of each vector."""
        return np.square(self.vectors, dtype=np.float64).sum(axis=1)


def bounds(
    queries: QuantizedBlock, candidates: QuantizedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's inner product as estimated from the codes, and its error bound."""
    exact_dtype = np.float32 if queries.codes.shape[1] <= _FLOAT32_WIDTH else np.float64
    estimates = np.outer(queries.steps, candidates.steps)
    estimates *= (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    query_factors = np.array([queries.residues, queries.norms]) * queries.steps
    candidate_factors = (
        np.array([candidates.norms, candidates.residues]) * candidates.steps
    )
    return estimates, query_factors.T @ candidate_factors


class TopKHeaps:
    """Maintains a heap of the top ``k`` candidates seen so far for each query in a block."""

    def __init__(self, queries: QuantizedBlock, k: int, skip_own: bool):
        self._queries = queries
        self._k = k
        self._skip_own = skip_own
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        # Per-query pruning threshold: a lower bound on the k-th best score.
        self._floors = np.full(len(queries.ids), np.finfo(np.float64).min)
        self.rescored = 0

    def offer(self, candidates: QuantizedBlock) -> None:
        rows, columns = self._survivors(candidates)
        scores = self._scores(candidates, rows, columns)
        self.rescored += len(scores)
        meets_threshold = scores >= self._floors[rows]
        rows = rows[meets_threshold]
        ids = candidates.ids[columns[meets_threshold]]
        for row, score, vec_id in zip(
            rows.tolist(), scores[meets_threshold].tolist(), ids.tolist()
        ):
            heap = self._heaps[row]
            (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
        for row in rows[run_start_mask(rows)].tolist():
            if len(self._heaps[row]) == self._k:
                self._floors[row] = self._heaps[row][0][0]

    def ranked(self) -> list[list[tuple[float, int]]]:
        """Return each query's candidates as (negated score, id) tuples, best first."""
        return [
            sorted((-score, -neg_id) for score, neg_id in heap) for heap in self._heaps
        ]

    def _survivors(self, candidates: QuantizedBlock) -> tuple[np.ndarray, np.ndarray]:
        queries = self._queries
        pairs = self._unbeaten(candidates, *bounds(queries, candidates))
        if len(pairs) > _DENSE_SHARE * len(queries.ids) * len(candidates.ids):
            products = (
                queries.vectors.astype(np.float64)
                @ candidates.vectors.astype(np.float64).T
            )
            errors = np.outer(
                2 * queries.roundoff * queries.steps,
                candidates.norms * candidates.steps,
            )
            pairs = self._unbeaten(candidates, products, errors)
        return np.divmod(pairs, len(candidates.ids))

    def _unbeaten(
        self, candidates: QuantizedBlock, products: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return the flat indices of pairs whose upper bound meets their query's threshold.

        For queries with many such pairs, the threshold is first tightened using the lower bounds.
        """
        estimates, errors = self._score_bounds(candidates, products, errors)
        if self._skip_own:
            shared_id_columns = np.flatnonzero(
                np.isin(candidates.ids, self._queries.ids)
            )
            rows, columns = np.nonzero(
                self._queries.ids[:, None] == candidates.ids[shared_id_columns]
            )
            estimates[rows, shared_id_columns[columns]] = -np.inf
        upper_bounds = estimates + errors
        is_eligible = upper_bounds >= self._floors[:, None]
        dense_rows = np.flatnonzero(np.count_nonzero(is_eligible, axis=1) > 2 * self._k)
        if len(dense_rows):
            kth_lower_bounds = np.partition(
                estimates[dense_rows] - errors[dense_rows], -self._k, axis=1
            )[:, -self._k]
            self._floors[dense_rows] = np.maximum(
                self._floors[dense_rows], kth_lower_bounds
            )
            is_eligible[dense_rows] = (
                upper_bounds[dense_rows] >= self._floors[dense_rows, None]
            )
        return np.flatnonzero(is_eligible)

    def _scores(
        self, candidates: QuantizedBlock, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute float64 scores, summing left to right so that identical vectors tie regardless of their tile."""
        scores = np.zeros(len(rows))
        batch_size = _ENTRIES_PER_BATCH // candidates.vectors.shape[1] + 1
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            terms = self._terms(
                self._queries.vectors[rows[batch]], candidates.vectors[columns[batch]]
            )
            scores[batch] += terms.cumsum(axis=1)[:, -1]
        return scores

    def _score_bounds(
        self, candidates: QuantizedBlock, products: np.ndarray, errors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Convert inner product estimates and error bounds to score estimates and error bounds."""
        return products, errors

    def _terms(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each dimension's contribution to a pair's score."""
        return np.multiply(queries, candidates, dtype=np.float64)


class DistanceTopKHeaps(TopKHeaps):
    """Scores each pair by its negated squared Euclidean distance.

    The bounds follow from writing the score as twice the inner product minus both squared norms. Unpruned pairs
    are rescored from element-wise differences to avoid catastrophic cancellation for near-duplicates.
    """

    def _score_bounds(
        self, candidates: QuantizedBlock, products: np.ndarray, errors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        squared_norm_sums = self._queries.squares[:, None] + candidates.squares
        finfo = np.finfo(np.float64)
        roundoff = (
            4 * (candidates.vectors.shape[1] + 8) * finfo.eps * squared_norm_sums
            + finfo.tiny
        )
        return 2 * products - squared_norm_sums, 2 * errors + roundoff

    def _terms(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return -np.square(np.subtract(queries, candidates, dtype=np.float64))
