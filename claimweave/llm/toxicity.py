"""Toxicity scoring with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderators confirm toxic texts, but clean texts stay unlabelled. Given ``prior``, the fraction of toxic texts in
the corpus, the loss on the clean ones can still be estimated::

    risk = prior * loss(confirmed as toxic) + max(0, loss(unlabelled as clean) - prior * loss(confirmed as clean))

The features are words and their four- to eight-byte prefixes, which group inflected forms. All are hashed into a
fixed-size feature space and counted over all unlabelled text. Those that indicate toxicity are selected as the
features (*cues*) of a logistic model, whose weights are fitted in NumPy on a bounded sample.

A text is scored by max pooling over overlapping windows, with a penalty for the number of windows. This stops
harmless cues from accumulating over a long document, and stops padding from diluting a toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, struct, xxhash64

from claimweave.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    factorize,
    index_in,
    list_column,
    mix64,
    segment_at,
    segment_ids,
    struct_column,
)
from claimweave.llm.batches import rechunk_batches, make_text_udf
from claimweave.llm.learning import Adam, draw, sigmoid
from claimweave.llm.shards import pack_messages, message_schema, unpack_messages
from claimweave.llm.words import ALPHANUMERIC, Words, sliding_uint64_view
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import stage
from claimweave.session import shuffle_partition_count

FEATURES = 1 << 22

# Window stride in words. Each window is two strides long.
STRIDE = 256

# A text's log-odds are reduced by this coefficient times the log of its window count.
WINDOW_DISCOUNT = 0.25

_STEM_BYTES = np.arange(4, 9)

# Number of consecutive features whose counts share a shuffle message.
_STRIPE = 1 << 12

# Feature selection thresholds: minimum probability of coming from a toxic text, and minimum G-test statistic.
_MIN_PRECISION = 0.4
_MIN_EVIDENCE = 12.0

_STEPS = 400
_LEARNING_RATE = 0.2

# Weight decay for the cue with the highest G-test statistic. Decay is inversely proportional to that statistic.
_FEATURE_DECAY = 1e-5
_BIAS_DECAY = 5e-4

_EXAMPLE_SCHEMA = (
    "windows BIGINT, cells ARRAY<STRUCT<window: BIGINT, cue: BIGINT, value: DOUBLE>>"
)


class Examples(NamedTuple):
    """A sparse matrix of windows by cues. Text ``t`` has the windows ``bounds[t]:bounds[t + 1]``, at least one."""

    bounds: np.ndarray
    window: np.ndarray
    cue: np.ndarray
    value: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the score of each text. The last weight is the bias."""
        return self._pooled(weights)[0]

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score, which is the loss for labelling these texts as clean, and its gradient."""
        scores, pool_weights = self._pooled(weights)
        logit_gradient = scores * (1 - scores) / len(scores)
        window_gradient = pool_weights * np.repeat(logit_gradient, np.diff(self.bounds))
        cue_gradient = np.bincount(
            self.cue, self.value * window_gradient[self.window], len(weights) - 1
        )
        return scores.mean(), np.append(cue_gradient, logit_gradient.sum())

    def _pooled(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled scores and each window's pooling weight, split evenly among a text's top windows."""
        window_counts = np.diff(self.bounds)
        starts = self.bounds[:-1]
        logits = np.bincount(
            self.window, self.value * weights[self.cue], self.bounds[-1]
        )
        max_logits = np.maximum.reduceat(logits, starts)
        is_max = logits == np.repeat(max_logits, window_counts)
        scores = sigmoid(
            max_logits - WINDOW_DISCOUNT * np.log(window_counts) + weights[-1]
        )
        return scores, is_max / np.repeat(
            np.add.reduceat(is_max, starts), window_counts
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The selected features (``cues``) and their ``weights``, with the bias as the last weight."""

    cues: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 for the full ``text``, and ``predicted``: 1 if ``score >= 0.5``.

        The score depends only on the text, so identical texts get identical scores. Null and empty texts score
        the same as a short text without cues, and long texts are never truncated. Existing columns with these
        names are overwritten, others are preserved, and empty input gives empty output.
        """
        scored = docs.withColumn("score", make_text_udf(self.chances, "DOUBLE")("text"))
        return scored.withColumn("predicted", expr("int(score >= 0.5)"))

    def remove_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below 0.5, unchanged."""
        return (
            self.score(docs.select(struct("*").alias("row"), "text"))
            .where("predicted = 0")
            .select("row.*")
        )

    def chances(self, texts: pa.Array) -> pa.Array:
        return pa.array(_Vocabulary(texts).examples(self.cues).scores(self.weights))


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Train on the ``text`` of confirmed toxic rows and of unlabelled rows, a ``prior`` fraction of which are toxic.

    Features are counted over all rows, and every informative one is selected. Their weights are fitted on a
    reproducible random sample of at most ``max_examples`` rows from each input. Rows are not
    deduplicated. If either input is empty, every text scores 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"prior must be a share from 0 to 1, not {prior}")
    row_counts = positives.count(), unlabelled.count()
    if not (prior and all(row_counts)):
        return ToxicityModel(np.empty(0, np.int64), np.array([-np.inf]))
    cues, g_stats = _select_features(positives, unlabelled, prior, row_counts)
    positive_sample, unlabelled_sample = (
        _sample(df, row_count, cues, max_examples)
        for df, row_count in zip((positives, unlabelled), row_counts)
    )
    decay = np.append(_FEATURE_DECAY * g_stats.max(initial=0) / g_stats, _BIAS_DECAY)
    return ToxicityModel(cues, fit(positive_sample, unlabelled_sample, prior, decay))


def train_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> ToxicityModel:
    """Train on (``doc_id``, ``text``) rows, a random subset of which has (``doc_id``, ``toxic``) labels.

    Up to ``max_examples`` documents labelled 1 form the positive set, and all documents form the
    unlabelled set. Labels of 0 are used only to estimate the prior. Null labels and labels for unknown
    documents are ignored, and conflicting labels resolve to 1.
    """
    texts = docs.select("doc_id", "text")
    valid_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) AS toxic"))
    )
    valid_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    prior = valid_labels.agg(avg("toxic")).first()[0] or 0.0
    positive_ids = (
        valid_labels.where("toxic = 1")
        .select("doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return train(
        lookup_join(texts, stage(positive_ids), "doc_id", "left_semi"),
        texts,
        prior,
        max_examples,
    )


def fit(
    positives: Examples, unlabelled: Examples, prior: float, decay: np.ndarray
) -> np.ndarray:
    """Minimise the non-negative risk. Cue weights are kept non-negative so that padding cannot hide abuse."""
    weights = np.zeros(len(decay))
    optimiser = Adam([weights], _LEARNING_RATE, _STEPS)
    for _ in range(_STEPS):
        optimiser.step(
            [
                non_negative_risk(weights, positives, unlabelled, prior)[1]
                + decay * weights
            ]
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


def non_negative_risk(
    weights: np.ndarray, positives: Examples, unlabelled: Examples, prior: float
) -> tuple[float, np.ndarray]:
    """Return the risk under the sigmoid loss and the gradient for the next descent step.

    A negative risk estimate for the clean texts means that the model is overfitting the
    positives, so that term's gradient is then reversed.
    """
    (positive_score, positive_gradient), (unlabelled_score, unlabelled_gradient) = (
        positives.mean_score(weights),
        unlabelled.mean_score(weights),
    )
    clean_risk = unlabelled_score - prior * positive_score
    clean_gradient = unlabelled_gradient - prior * positive_gradient
    risk = prior * (1 - positive_score) + max(clean_risk, 0)
    return (
        risk,
        (clean_gradient if clean_risk >= 0 else -clean_gradient)
        - prior * positive_gradient,
    )


def features_of(word: str) -> list[int]:
    """Return the feature ids of a word and its stems, for lookup in a model's cues."""
    features = _Vocabulary(pa.array([word])).features
    return features[features >= 0].tolist()


class _Vocabulary:
    """The distinct words in a batch of texts. ``features`` holds word and stem feature ids, -1 for missing stems."""

    def __init__(self, texts: pa.Array):
        self._words = words = Words.of(texts, ALPHANUMERIC, lower=True)
        hashes, self._which = factorize(words.hashes)
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[self._which] = np.arange(len(self._which))
        starts = words.starts[unique_indices]
        lengths = (words.stops - words.starts)[unique_indices]
        unused_bits = (64 - 8 * _STEM_BYTES).astype(np.uint64)
        stems = mix64(
            (sliding_uint64_view(words.data)[starts, None] << unused_bits)
            ^ GOLDEN_RATIO_64
        )
        self.features = (
            np.column_stack([hashes, stems]) & np.uint64(FEATURES - 1)
        ).view(np.int64)
        self.features[:, 1:][lengths[:, None] < _STEM_BYTES] = -1

    def count_into(self, totals: np.ndarray) -> None:
        """Add feature counts to ``totals`` in place, counting each distinct (text, word) pair once."""
        pairs = np.unique(
            segment_ids(self._words.counts) << 32 | self._which, return_counts=True
        )[0]
        doc_freqs = np.broadcast_to(
            np.bincount(pairs & 0xFFFFFFFF)[:, None], self.features.shape
        )
        np.add.at(
            totals,
            self.features[self.features >= 0],
            doc_freqs[self.features >= 0].astype(totals.dtype),
        )

    def examples(self, cues: np.ndarray) -> Examples:
        """Build the feature matrix. A cue's value is log1p of the summed sqrt(count) of its words in a window."""
        words = self._words
        word_cues = index_in(self.features.ravel(), cues).reshape(self.features.shape)
        bounds = lengths_to_bounds(np.maximum((words.counts - 1) // STRIDE, 1))
        positions = np.flatnonzero((word_cues >= 0).any(axis=1)[self._which])
        text_ids = segment_at(words.bounds, positions)
        # Each word belongs to the window that starts in its stride and to the previous window.
        windows = (
            bounds[text_ids]
            + (positions - words.bounds[text_ids]) // STRIDE
            - np.array([[0], [1]])
        )
        in_bounds = (windows >= bounds[text_ids]) & (windows < bounds[text_ids + 1])
        pairs, term_freqs = np.unique(
            (windows << 32 | self._which[positions])[in_bounds], return_counts=True
        )
        pair_cues = word_cues[pairs & 0xFFFFFFFF]
        pair_indices = np.nonzero(pair_cues >= 0)[0]
        cells, cell_codes = np.unique(
            pairs[pair_indices] >> 32 << 32 | pair_cues[pair_cues >= 0],
            return_inverse=True,
        )
        return Examples(
            bounds,
            cells >> 32,
            cells & 0xFFFFFFFF,
            np.log1p(np.bincount(cell_codes, np.sqrt(term_freqs[pair_indices]))),
        )


def _feature_counts(df: DataFrame) -> np.ndarray:
    """Count every feature over all rows. Tasks aggregate incrementally, so no group is ever fully held in memory."""
    schema = message_schema("feature", "uses")

    def pack_counts(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
        feature_ids = np.flatnonzero(totals)
        return iter(
            pack_messages(
                feature_ids // _STRIPE,
                0,
                feature=feature_ids.astype(np.int32),
                uses=totals[feature_ids],
            ).to_batches()
        )

    def merge_counts(messages: Iterator[pa.RecordBatch], dtype: type) -> np.ndarray:
        totals = np.zeros(FEATURES, np.int64)
        for batch in messages:
            np.add.at(
                totals,
                unpack_messages(batch, "feature", np.int32),
                unpack_messages(batch, "uses", dtype).astype(np.int64),
            )
        return totals

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(FEATURES, np.uint32)
        for chunk in rechunk_batches(batches):
            _Vocabulary(chunk["text"]).count_into(totals)
        return pack_counts(totals)

    partial_counts = (
        df.select("text")
        .mapInArrow(count_partition, schema)
        .repartitionById(shuffle_partition_count(df.sparkSession), "address")
    )
    merged_counts = partial_counts.mapInArrow(
        lambda batches: pack_counts(merge_counts(batches, np.uint32)), schema
    )
    return merge_counts(merged_counts.toArrow().to_batches(), np.int64)


def _select_features(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    row_counts: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that are strongly overrepresented in the positives, and their G-test statistics."""
    positive_counts = _feature_counts(positives)
    candidates = np.flatnonzero(positive_counts > 1)
    positive_counts = positive_counts[candidates]
    unlabelled_counts = np.maximum(_feature_counts(unlabelled)[candidates], 1)
    positive_rate = positive_counts / row_counts[0]
    unlabelled_rate = unlabelled_counts / row_counts[1]
    pooled_rate = (positive_counts + unlabelled_counts) / sum(row_counts)
    g_stats = 2 * (
        positive_counts * np.log(positive_rate / pooled_rate)
        + unlabelled_counts * np.log(unlabelled_rate / pooled_rate)
    )
    is_selected = (
        prior * positive_rate >= max(_MIN_PRECISION, prior) * unlabelled_rate
    ) & (g_stats >= _MIN_EVIDENCE)
    return candidates[is_selected], g_stats[is_selected]


def _feature_values(texts: pa.Array, cues: np.ndarray) -> pa.Array:
    examples = _Vocabulary(texts).examples(cues)
    window_in_text = (
        examples.window - examples.bounds[segment_at(examples.bounds, examples.window)]
    )
    cells = struct_column(window=window_in_text, cue=examples.cue, value=examples.value)
    cells_by_text = list_column(
        cells, np.searchsorted(examples.window, examples.bounds)
    )
    return struct_column(windows=np.diff(examples.bounds), cells=cells_by_text)


def _sample(df: DataFrame, row_count: int, cues: np.ndarray, most: int) -> Examples:
    """Sample up to ``most`` of the ``row_count`` rows and collect their feature values."""
    with_random = df.select("text", draw(df))
    features_udf = make_text_udf(partial(_feature_values, cues=cues), _EXAMPLE_SCHEMA)
    sample = with_random.where(col("draw") < most / row_count).select(
        "draw", features_udf("text").alias("example")
    )
    window_counts, cells = (
        sample.orderBy("draw")
        .limit(most)
        .toArrow()["example"]
        .combine_chunks()
        .flatten()
    )
    window, cue, value = (field.to_numpy() for field in cells.flatten().flatten())
    bounds = lengths_to_bounds(window_counts.to_numpy())
    return Examples(
        bounds,
        bounds[segment_ids(cells.value_lengths().to_numpy())] + window,
        cue,
        value,
    )
