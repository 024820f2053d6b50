"""Compute the leading eigenpairs of a symmetric matrix (Golub and Van Loan, "Matrix Computations", chapter 8).

Householder reflections reduce the matrix to tridiagonal form. Sturm counts give the number of eigenvalues below
any shift, so bisection finds only the requested eigenvalues. Inverse iteration then computes their eigenvectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPSILON = float(np.finfo(np.float64).eps)
_BISECTIONS = 64
_ITERATIONS = 4
_PANEL = 32

# Eigenvalues closer than this fraction of the matrix norm form a cluster, whose eigenvectors are reorthogonalized.
_CLUSTER_GAP = 1e-3


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its ``diagonal`` and off-diagonal (``beside``) entries."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """An upper bound on the magnitude of every eigenvalue."""
        return float(
            np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues below each shift (the Sturm count) by counting negative pivots."""
        counts = np.zeros(len(shifts), np.int64)
        pivots = np.ones(len(shifts))
        min_pivot = _EPSILON**2 * self.norm
        for entry, off_diag_squared in zip(self.diagonal, np.append(0, self.beside**2)):
            pivots = entry - shifts - off_diag_squared / pivots
            pivots[np.abs(pivots) < min_pivot] = min_pivot
            counts += pivots < 0
        return counts

    def largest_values(self, count: int) -> np.ndarray:
        """Return the ``count`` largest eigenvalues in descending order, using vectorized bisection."""
        ranks = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -2 * self.norm)
        high = np.full(count, 2 * self.norm)
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            too_high = self.count_below(middle) > ranks
            low = np.where(too_high, low, middle)
            high = np.where(too_high, middle, high)
        return low

    def vectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Compute unit eigenvectors, one per row, by inverse iteration. ``eigenvalues`` must be in descending order."""
        eigenvectors = np.random.default_rng(0).uniform(
            -1, 1, (len(eigenvalues), len(self.diagonal))
        )
        cluster_start, shift = 0, np.inf
        for i, eigenvalue in enumerate(eigenvalues.tolist()):
            if shift - eigenvalue > _CLUSTER_GAP * self.norm:
                cluster_start = i
            # Perturb equal shifts, which would otherwise converge to the same eigenvector.
            shift = min(eigenvalue, shift - 4 * _EPSILON * self.norm)
            cluster_basis = eigenvectors[cluster_start:i]
            for _ in range(_ITERATIONS):
                vector = self._solve(shift, eigenvectors[i])
                # One Gram-Schmidt pass is not enough when the vector lies almost in the span of the basis.
                for _ in range(2):
                    vector -= cluster_basis.T @ (cluster_basis @ vector)
                eigenvectors[i] = vector / np.linalg.norm(vector)
        return eigenvectors

    def _solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(self - shift) x = rhs`` with partial pivoting, replacing near-zero pivots with a small value."""
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        rhs = rhs.tolist()
        min_pivot = _EPSILON * self.norm

        def clamp_pivot(pivot: float) -> float:
            return pivot if abs(pivot) > min_pivot else min_pivot

        # Each row holds three entries starting at the diagonal, followed by its right-hand side.
        upper = []
        row = (diagonal[0], off_diagonal[0], 0.0, rhs[0])
        for next_row in zip(off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:]):
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            upper.append(row)
            factor = next_row[0] / clamp_pivot(row[0])
            row = (
                next_row[1] - factor * row[1],
                next_row[2] - factor * row[2],
                0.0,
                next_row[3] - factor * row[3],
            )
        solution = [0.0, 0.0]
        for pivot, second, third, row_rhs in [row, *reversed(upper)]:
            solution.append(
                (row_rhs - second * solution[-1] - third * solution[-2])
                / clamp_pivot(pivot)
            )
        return np.array(solution[:1:-1])


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues and the unit Householder vectors that produce it.

    A reflector with n entries acts on the last n coordinates. Each panel's updates are accumulated as
    ``left.T @ right`` and subtracted in one product at the end of the panel (Dongarra, Hammarling and Sorensen, 1989).
    """
    trailing = matrix.astype(np.float64)
    diagonal = []
    off_diagonal = []
    reflectors = []
    tolerance = _EPSILON**2 * np.abs(trailing.diagonal()).max(initial=0)
    while panel_size := min(_PANEL, len(trailing)):
        left, right = np.zeros((2, 2 * panel_size, len(trailing)))
        for i in range(panel_size):
            row = trailing[i, i:] - left[:, i] @ right[:, i:]
            column, tail = row[1:], slice(i + 1, None)
            diagonal.append(row[0])
            if np.linalg.norm(column[1:]) <= tolerance:
                off_diagonal.extend(column[:1])
                continue
            alpha = -np.copysign(np.linalg.norm(column), column[0])
            reflector = np.append(column[0] - alpha, column[1:])
            reflector /= np.linalg.norm(reflector)
            update = 2 * (
                trailing[tail, tail] @ reflector
                - (right[:, tail] @ reflector) @ left[:, tail]
            )
            update -= (reflector @ update) * reflector
            left[2 * i : 2 * i + 2, tail] = reflector, update
            right[2 * i : 2 * i + 2, tail] = update, reflector
            off_diagonal.append(alpha)
            reflectors.append(reflector)
        trailing = (
            trailing[panel_size:, panel_size:]
            - left[:, panel_size:].T @ right[:, panel_size:]
        )
    return Tridiagonal(np.array(diagonal), np.array(off_diagonal)), reflectors


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` of the largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(count), np.eye(len(matrix), count)
    reduced, reflectors = tridiagonalise(matrix / scale)
    values = reduced.largest_values(count)
    vectors = reduced.vectors(values).T
    for reflector in reversed(reflectors):
        tail = vectors[-len(reflector) :]
        tail -= np.outer(2 * reflector, reflector @ tail)
    return values * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    )
