"""Test byte-level language identification on synthetic languages, including full coverage of long texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from claimweave.llm import language
from tests.llm.corpus import awkward, frame

LABELLED_SCHEMA = "text STRING, lang STRING"

# The first two languages use the same letters and differ only in letter order.
SYLLABLES = {
    "aa": ["tak", "mil", "nor"],
    "bb": ["kat", "lim", "ron"],
    "cc": ["жу", "日", "ßé"],
}


def generate_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, lang, rng.randrange(1, 400)), lang)
        for lang in ["aa"] * 200 + ["bb"] * 20 + ["cc"] * 5
    ]
    rows += [(None, "dd"), ("123", "dd"), ("unlabelled", None), rows[0]]
    docs = spark.createDataFrame(rows, LABELLED_SCHEMA).withColumns(
        {"draw": lit(1), "bytes": lit("clash")}
    )
    return language.train(docs, rows_per_language=50, steps=150)


def test_identifies_common_and_rare_languages_in_unseen_texts(spark, model):
    rng = random.Random(2)
    rows = [
        (generate_text(rng, lang, num_words), lang)
        for lang in SYLLABLES
        for num_words in range(3, 100, 4)
    ]
    assert model.languages == sorted(SYLLABLES)
    predictions = model.identify(spark.createDataFrame(rows, LABELLED_SCHEMA)).collect()
    assert [row.lang_pred for row in predictions] == [lang for _, lang in rows]


def test_prediction_uses_entire_text(spark, model):
    rng = random.Random(3)
    (row,) = model.identify(
        frame(
            spark,
            [(1, generate_text(rng, "aa", 40_000) + generate_text(rng, "bb", 60_000))],
        )
    ).collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.6, abs=0.03))


def test_edge_case_rows(spark, model):
    rows = [*awkward(), (11, "12 + 34 = 😀 §"), (12, "7" * 1_000 + "é")]
    predictions = model.identify(frame(spark, rows, clashing=True)).collect()
    assert [(row.doc_id, row.text) for row in predictions] == rows
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letters else ["und"])
        assert 0 < row.score <= 1 if has_letters else row.score == 0


def test_empty_tables(spark, model):
    assert model.identify(frame(spark, [])).collect() == []
    untrained_model = language.train(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        untrained_model.identify(frame(spark, [(1, "words")])).first().lang_pred
        == "und"
    )


def test_training_samples_all_sections_of_long_texts(spark):
    """Each language has one training text with eight long sections, each using a different letter."""
    letters_by_lang = {"aa": "abcdefgh", "bb": "nopqrstu"}
    rows = [
        (" ".join(letter * 5_000 for letter in letters), lang)
        for lang, letters in letters_by_lang.items()
    ]
    model = language.train(spark.createDataFrame(rows, LABELLED_SCHEMA), steps=60)
    for lang, letters in letters_by_lang.items():
        assert (
            model.vote(pa.array([letter * 200 for letter in letters]))
            .field("lang_pred")
            .to_pylist()
            == [lang] * 8
        )


def test_capped_training_sample_includes_every_language(spark):
    rows = [(f"text {i}", f"l{i % 300}") for i in range(3_000)]
    assert (
        len(
            language.train(
                spark.createDataFrame(rows, LABELLED_SCHEMA), max_rows=400, steps=2
            ).languages
        )
        == 300
    )


def test_vote_matches_naive_convolution_and_breaks_ties_by_language_order():
    network = language.ByteNetwork.random(3, np.random.default_rng(1))
    text = generate_text(random.Random(4), "cc", 25) + " 123 Tak"
    data, votes = text.encode().lower(), np.zeros(3)
    span = language.WINDOW + max(language.WIDTHS) - 1
    for start in range(0, len(data), language.WINDOW):
        window = data[start : start + span].ljust(span, b"\xff")
        feature_maps = [
            [
                sum(
                    weights[window[pos + offset]]
                    for offset, weights in enumerate(filter_bank)
                )
                for pos in range(language.WINDOW)
            ]
            for filter_bank in network.filters
        ]
        exp_logits = np.exp(
            np.max(feature_maps, axis=1).clip(0).ravel() @ network.output + network.bias
        )
        votes += (
            exp_logits
            / exp_logits.sum()
            * sum(0x80 <= byte < 0xFF or bytes([byte]).isalpha() for byte in window)
        )
    (prediction,) = (
        language.LanguageModel(list("xyz"), network).vote(pa.array([text])).to_pylist()
    )
    assert prediction == {
        "lang_pred": "xyz"[votes.argmax()],
        "score": pytest.approx(votes.max() / votes.sum(), rel=1e-5),
    }

    network.output[:] = 0
    (tied_prediction,) = (
        language.LanguageModel(list("xyz"), network).vote(pa.array([text])).to_pylist()
    )
    assert tied_prediction == {"lang_pred": "x", "score": pytest.approx(1 / 3)}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    *filters, output, bias = (
        param.astype(float) for param in language.ByteNetwork.random(3, rng).parameters
    )
    network = language.ByteNetwork(filters, output, bias)
    windows = rng.integers(
        256, size=(4, language.WINDOW + max(language.WIDTHS) - 1), dtype=np.uint8
    )
    labels = np.array([0, 2, 1, 2])

    def compute_loss():
        return -np.log(network.chances(windows)[np.arange(4), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        step = 1e-8 * rng.standard_normal(param.shape)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
