"""Shared utilities for the NumPy classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def draw(df: DataFrame, seed: int = 0) -> Column:
    """Return a deterministic pseudorandom value in [0, 1) per row, hashed from ``text`` and, if present, ``doc_id``."""
    key_columns = [name for name in ("doc_id", "text") if name in df.columns]
    return (shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) / 2**53).alias(
        "draw"
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        lr = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            param -= (
                lr
                / (1 - 0.9**self._done)
                * exp_avg
                / (np.sqrt(exp_avg_sq / (1 - 0.999**self._done)) + 1e-8)
            )
