"""Test positive-unlabelled (PU) learning of toxicity. The "toxic" words are synthetic nonsense."""

import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest

from claimweave.llm import toxicity
from tests.llm.corpus import awkward, to_multiset, frame, generate_words

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_texts(rng, count):
    """Yield random texts. Every fifth contains toxic words built from two stems and rarely repeated suffixes."""
    for i in range(count):
        words = generate_words(rng, rng.randrange(20, 120), vocabulary=300)
        if i % 5 == 0:
            words += [
                f"{rng.choice(['Grobl', 'znärk'])}{rng.randrange(10**6)}!"
                for _ in range(3)
            ]
        yield " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with labels for only a quarter of the texts, so most toxic texts are unlabelled."""
    docs = frame(
        spark,
        [
            *enumerate(generate_texts(random.Random(1), 1_200)),
            (None, None),
            (5_000, ""),
        ],
        clashing=True,
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels += [(0, 1), (5, 0), (301, None), (None, 1), (9_999, 1)]
    return toxicity.train_from_labels(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=1_000
    )


def test_classifies_unseen_texts(spark, model):
    rows = model.score(
        frame(spark, list(enumerate(generate_texts(random.Random(2), 300))))
    ).collect()
    assert [row.predicted for row in rows] == [int(row.doc_id % 5 == 0) for row in rows]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = " ".join(generate_words(random.Random(3), 200_000, vocabulary=300))
    docs = frame(spark, [(1, long_text), (2, long_text + " grobla groblu znärki")])
    assert [row.doc_id for row in model.remove_toxic(docs).collect()] == [1]


def test_scores_match_sliding_window_reference(spark, model):
    weights = dict(zip(model.cues.tolist(), model.weights))
    get_features = cache(toxicity.features_of)

    def compute_reference_score(text):
        words = re.findall(r"\w+", text.lower())
        starts = range(0, max(len(words) - toxicity.STRIDE, 1), toxicity.STRIDE)
        window_scores = []
        for start in starts:
            counts = Counter()
            for word, frequency in Counter(
                words[start : start + 2 * toxicity.STRIDE]
            ).items():
                counts.update(
                    {feature: math.sqrt(frequency) for feature in get_features(word)}
                )
            window_scores.append(
                sum(
                    weights.get(feature, 0) * math.log1p(count)
                    for feature, count in counts.items()
                )
            )
        return 1 / (
            1
            + math.exp(
                toxicity.WINDOW_DISCOUNT * math.log(len(starts))
                - max(window_scores)
                - model.weights[-1]
            )
        )

    rng = random.Random(5)
    lengths = [
        0,
        1,
        *(
            toxicity.STRIDE * strides + delta
            for strides in (1, 2, 3, 9)
            for delta in (-1, 0, 1)
        ),
    ]
    words = [*generate_words(rng, 300, vocabulary=300), "Grobla", "znärki"]
    rows = [
        (length, " ".join([*rng.choices(words, k=length), "groblo"][1:]))
        for length in lengths
    ]
    actual = model.score(frame(spark, rows)).collect()
    assert [row.score for row in actual] == pytest.approx(
        [compute_reference_score(text) for _, text in rows]
    )


def test_weak_features_do_not_accumulate_across_long_text(spark):
    features = [toxicity.features_of(f"c{i}")[0] for i in range(100)]
    weak_model = toxicity.ToxicityModel(
        np.array(features), np.array([1.0] * 100 + [-3.0])
    )
    sparse_text, dense_text = (
        " ".join(f"c{i}" + " w" * gap for i in range(100)) for gap in (400, 0)
    )
    rows = [(1, sparse_text), (2, f"{sparse_text} {dense_text}")]
    assert [
        row.predicted for row in weak_model.score(frame(spark, rows)).collect()
    ] == [0, 1]


def test_feature_selection_keeps_all_informative_features(spark):
    insults = [f"x{i:04d}" for i in range(3_000)]
    toxic_df = frame(spark, [(0, " ".join(insults))] * 12)
    model = toxicity.train(
        toxic_df, toxic_df.union(frame(spark, [(1, "w")] * 108)), prior=0.1
    )
    assert len(model.cues) > 3_000 and set(
        toxicity.features_of(" ".join(insults))
    ) == set(model.cues)


def test_repeated_insults_raise_score_less_than_distinct_insults(spark, model):
    docs = frame(
        spark,
        list(
            enumerate(
                ["grobla", "grobla w1 grobla w2 grobla", "grobla w1 groblo w2 groblu"]
            )
        ),
    )
    single_score, repeated_score, distinct_score = (
        row.score for row in model.score(docs).collect()
    )
    assert single_score < repeated_score < distinct_score


def test_edge_case_rows_are_non_toxic_and_unchanged(spark, model):
    docs = frame(spark, awkward(), clashing=True)
    assert all(0 <= row.score < 0.5 for row in model.score(docs).collect())
    assert to_multiset(model.remove_toxic(docs).collect()) == to_multiset(
        docs.collect()
    )


@pytest.mark.parametrize(
    "rows, labels",
    [
        ([], []),
        ([(1, "a")], [(1, 0)]),
        ([(1, None), (2, ""), (3, "")], [(1, 1), (2, 0), (3, 0)]),
    ],
)
def test_predicts_non_toxic_without_training_signal(spark, rows, labels):
    model = toxicity.train_from_labels(
        frame(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert [row.predicted for row in model.score(frame(spark, rows)).collect()] == [
        0
    ] * len(rows)


def examples(values):
    indices = np.flatnonzero(values)
    return toxicity.Examples(
        np.arange(len(values) + 1),
        indices,
        np.zeros_like(indices),
        np.array(values, float)[indices],
    )


def test_pu_risk_matches_supervised_risk():
    toxic = [2, 1]
    clean = [0, 0, 0, 0, 1, 0]
    weights = np.array([1.5, -1.0])

    def compute_risk(params):
        return toxicity.non_negative_risk(
            params, examples(toxic), examples(toxic + clean), prior=0.25
        )

    losses = [*(1 - examples(toxic).scores(weights)), *examples(clean).scores(weights)]
    assert compute_risk(weights)[0] == pytest.approx(np.mean(losses))
    numerical_grad = [
        (compute_risk(weights + step)[0] - compute_risk(weights - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(2)
    ]
    assert compute_risk(weights)[1] == pytest.approx(numerical_grad)


def test_risk_stays_non_negative_when_overfitting_positives():
    risk, _ = toxicity.non_negative_risk(
        np.array([40.0, -20.0]), examples([1, 1]), examples([0] * 8), prior=0.25
    )
    assert 0 <= risk < 1e-6
