"""Language identification with a byte-level convolutional network (based on Kim, 2014).

Filters of several widths are convolved over a window of one-hot bytes and max-pooled, and a softmax
layer outputs language probabilities. Each text is split into consecutive windows, whose probabilities
are averaged, weighted by the number of letter bytes in each window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimweave.functions.sql import aliased_columns
from claimweave.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    struct_column,
)
from claimweave.llm.batches import make_text_udf, with_struct_fields
from claimweave.llm.learning import Adam, draw, softmax
from claimweave.llm.words import PAD_BYTE, text_bytes
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import stage

UNDETERMINED = "und"
WIDTHS = (2, 3, 5)
FILTERS = 32

# Number of filter positions per window. Consecutive windows overlap by max(WIDTHS) - 1 bytes.
WINDOW = 128

_PADDED_WINDOW = WINDOW + max(WIDTHS) - 1
_BATCH = 32
_LEARNING_RATE = 0.02
_LETTER_BYTES = np.array(
    [
        value > 0x7F and value != PAD_BYTE or bytes([value]).isalpha()
        for value in range(256)
    ]
)


@dataclass(frozen=True)
class ByteNetwork:
    """``filters[w]`` has the shape (width, byte value, filter); ``output`` and ``bias`` are the softmax layer."""

    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, num_classes: int, rng: np.random.Generator) -> ByteNetwork:
        def init_weights(*shape: int) -> np.ndarray:
            return 0.1 * rng.standard_normal(shape, np.float32)

        filters = [init_weights(width, 256, FILTERS) for width in WIDTHS]
        return cls(
            filters,
            init_weights(len(WIDTHS) * FILTERS, num_classes),
            np.zeros(num_classes, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.output, self.bias]

    def chances(self, windows: np.ndarray) -> np.ndarray:
        pooled = [
            np.hstack(
                [
                    feature_map.max(axis=0)
                    for feature_map in self._responses(windows[start : start + _BATCH])
                ]
            )
            for start in range(0, len(windows), _BATCH)
        ]
        return softmax(
            np.maximum(np.vstack(pooled), 0).astype(np.float64) @ self.output
            + self.bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy. Max pooling routes each filter's gradient to its argmax."""
        feature_maps = self._responses(windows)
        pooled = [feature_map.max(axis=0) for feature_map in feature_maps]
        hidden = np.maximum(np.hstack(pooled), 0)
        logit_grads = softmax(hidden @ self.output + self.bias)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            logit_grads @ self.output.T * (hidden > 0), len(WIDTHS)
        )
        gradients = []
        for bank, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads
        ):
            taps = np.arange(len(bank))[:, None, None]
            input_bytes = windows[
                np.arange(len(windows))[:, None], feature_map.argmax(axis=0) + taps
            ]
            indices = (taps * 256 + input_bytes) * FILTERS + np.arange(FILTERS)
            flat_grad = np.bincount(
                indices.ravel(),
                np.broadcast_to(pooled_grad, indices.shape).ravel(),
                bank.size,
            )
            gradients.append(flat_grad.reshape(bank.shape).astype(bank.dtype))
        return [*gradients, hidden.T @ logit_grads, logit_grads.sum(axis=0)]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return a (position, window, filter) feature map per width. One-hot convolution is a sum of lookups."""
        columns = windows.T.astype(np.intp, order="C")
        feature_maps = []
        for bank in self.filters:
            feature_map = bank[0].take(columns[:WINDOW], axis=0)
            for tap in range(1, len(bank)):
                feature_map += bank[tap].take(columns[tap : tap + WINDOW], axis=0)
            feature_maps.append(feature_map)
        return feature_maps


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteNetwork | None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the predicted language of the whole ``text``, and ``score``, its weighted probability.

        Only ``text`` is read. Null texts and texts without letters get ``und`` and 0, as do all texts if the model
        has no languages. Ties go to the language that sorts first. Duplicate rows get identical results. Existing
        columns are preserved unless they have one of these names. Empty input produces empty output.
        """
        return with_struct_fields(
            docs, make_text_udf(self.vote, "lang_pred STRING, score DOUBLE")("text")
        )

    def vote(self, texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(self.languages) + 1))
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if self.network and has_letters.true_count:
            data, bounds = text_bytes(texts.filter(has_letters), lower=True)
            counts = -(-np.diff(bounds) // WINDOW)
            starts = bounds[segment_ids(counts)] + WINDOW * concat_ranges(0, counts)
            windows = _padded_windows(
                _sliding_windows(data), starts, bounds[segment_ids(counts) + 1] - starts
            )
            weighted = self.network.chances(windows) * _LETTER_BYTES[windows].sum(
                axis=1, keepdims=True
            )
            totals = np.add.reduceat(weighted, lengths_to_bounds(counts)[:-1])
            scores[has_letters.to_numpy(zero_copy_only=False), 1:] = (
                totals / totals.sum(axis=1, keepdims=True)
            )
        names = pa.array([UNDETERMINED, *self.languages])
        return struct_column(
            lang_pred=names.take(scores.argmax(axis=1)), score=scores.max(axis=1)
        )


def train(
    docs: DataFrame,
    rows_per_language: int = 1_000,
    max_rows: int = 100_000,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on rows (``text``, ``lang``), skipping those with a null language or no letters.

    The network is fitted on a bounded, reproducible stratified sample: about ``rows_per_language`` rows per language
    and at most ``max_rows`` in total. Windows for the training ``steps`` are sampled from anywhere in those texts,
    and only the windows are collected to the driver. All languages are weighted equally regardless of frequency.
    """
    labeled = docs.where(r"lang IS NOT NULL AND text RLIKE r'\p{L}'").select(
        col("lang").cast("string"), col("text").cast("binary"), draw(docs, seed)
    )
    lang_stats = stage(
        labeled.groupBy("lang").agg(
            *aliased_columns(size="count(*)", lowest="min(draw)")
        )
    )
    if not lang_stats.rows:
        return LanguageModel([], None)
    row_quota = max(1, min(rows_per_language, max_rows // lang_stats.rows))
    window_quota = max(row_quota, steps * _BATCH // lang_stats.rows)
    start = f"int(pmod(xxhash64(draw, turn), greatest(length(text) - {_PADDED_WINDOW}, 0) + 1)) + 1"
    sample = (
        lookup_join(labeled, lang_stats, "lang")
        .selectExpr("*", "(draw - lowest) * size AS place")
        .where(f"place < {row_quota}")
        .selectExpr(
            "*",
            f"sequence(1, int(ceil({window_quota} / least(size, {row_quota})))) AS turns",
        )
        .selectExpr(
            "lang",
            "place",
            f"transform(turns, turn -> substring(text, {start}, {_PADDED_WINDOW})) AS windows",
        )
        .orderBy("place")
        .limit(min(max_rows, row_quota * lang_stats.rows))
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    languages = sample["lang"].combine_chunks().dictionary_encode()
    windows = sample["windows"].combine_chunks()
    class_sizes = np.bincount(
        np.repeat(languages.indices.to_numpy(), windows.value_lengths().to_numpy())
    )
    return LanguageModel(
        languages.dictionary.to_pylist(),
        fit(windows.flatten(), class_sizes, steps, seed),
    )


def fit(
    windows: pa.Array, class_sizes: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Fit the network on windows sorted by class. About half are truncated to simulate short texts."""
    rng = np.random.default_rng(seed)
    data, bounds = text_bytes(windows, lower=True)
    window_view = _sliding_windows(data)
    class_bounds = lengths_to_bounds(class_sizes)
    network = ByteNetwork.random(len(class_sizes), rng)
    optimizer = Adam(network.parameters, _LEARNING_RATE, steps)
    for _ in range(steps):
        labels = rng.integers(len(class_sizes), size=_BATCH)
        indices = rng.integers(class_bounds[labels], class_bounds[labels + 1])
        lengths = np.minimum(
            rng.integers(8, 2 * _PADDED_WINDOW, _BATCH).clip(max=_PADDED_WINDOW),
            bounds[indices + 1] - bounds[indices],
        )
        starts = rng.integers(
            bounds[indices], bounds[indices + 1] - lengths, endpoint=True
        )
        optimizer.step(
            network.gradients(_padded_windows(window_view, starts, lengths), labels)
        )
    return network


def _sliding_windows(data: bytes) -> np.ndarray:
    """Return a view of the byte window starting at each position."""
    return sliding_window_view(
        np.frombuffer(data + bytes(_PADDED_WINDOW), np.uint8), _PADDED_WINDOW
    )


def _padded_windows(
    window_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the windows at ``starts``, padded with ``PAD_BYTE`` after the first ``lengths`` bytes."""
    return np.where(
        np.arange(_PADDED_WINDOW) < lengths[:, None],
        window_view[starts],
        np.uint8(PAD_BYTE),
    )
