"""Convert embedding columns to NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from claimweave.llm.arrays import distinct


def vector_widths(vectors: pa.Array) -> np.ndarray:
    """Return the length of each vector, or 0 for nulls."""
    return vectors.value_lengths().fill_null(0).to_numpy()


def to_matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the finite vectors of length ``width``, and those vectors as float64 matrix rows."""
    indices = np.flatnonzero(vector_widths(vectors) == width)
    values = vectors.take(indices).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(len(indices), width)
    is_finite = np.isfinite(matrix).all(axis=1) & (width > 0)
    return indices[is_finite], matrix[is_finite]


def to_matrices_by_width(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply :func:`to_matrix` for each distinct non-zero width."""
    return (
        to_matrix(vectors, width)
        for width in distinct(vector_widths(vectors)).tolist()
        if width
    )
