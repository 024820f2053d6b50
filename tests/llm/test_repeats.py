"""Check that block-anchor deduplication removes exactly the word windows found in an earlier document."""

import random

import pytest

from claimweave.llm.repeats import remove_repeats
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    awkward,
    to_multiset,
    frame,
    generate_words,
    split_on_whitespace,
)


def brute_force_remove_repeats(rows, window):
    def extract_ngrams(text):
        words = split_on_whitespace(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id.update(dict.fromkeys(extract_ngrams(text), doc_id))
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_doc_id[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        words = split_on_whitespace(text)
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def generate_overlapping_documents(seed):
    """Generate documents that share source passages of varied length and alignment; some use a two-word vocabulary."""
    rng = random.Random(seed)
    source = generate_words(rng, 1_500)
    rows = []
    for doc_id in rng.sample(range(1_000), 150):
        words = []
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(source))
            words += (
                generate_words(rng, rng.randrange(9))
                + source[start : start + rng.randrange(1, 30)]
            )
        rows.append(
            (
                doc_id,
                " ".join(
                    generate_words(rng, 40, vocabulary=2) if doc_id % 7 == 0 else words
                ),
            )
        )
    return rows


def outcome(rows):
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in rows
    )


@pytest.mark.parametrize("window", [1, 2, 6, 13])
def test_matches_brute_force(spark, window):
    rows = generate_overlapping_documents(window)
    deduped = remove_repeats(frame(spark, rows), window, shard_bytes=2_000).collect()
    assert outcome(deduped) == to_multiset(brute_force_remove_repeats(rows, window))
    assert all(
        row.n_removed == sum(repeat.length for repeat in row.repeats) for row in deduped
    )


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    deduped = remove_repeats(frame(spark, awkward(), clashing=True)).collect()
    assert outcome(deduped) == to_multiset(brute_force_remove_repeats(awkward(), 13))
    assert {
        row[name]
        for row in deduped
        for name in CONFLICTING_COLUMN_NAMES
        if name != "n_words"
    } == {"mine"}
    assert {(row.doc_id, row.text) for row in deduped if not row.n_removed} <= set(
        awkward()
    )


def test_reports_full_repeat_span_and_preserves_surrounding_whitespace(spark):
    rows = [
        (5, "x a b c d e y"),
        (9, " Start\n\na b  c\td e\nend. "),
        (7, "a b z p q r p q r"),
    ]
    deduped = {
        row.doc_id: row
        for row in remove_repeats(frame(spark, rows), window=3).collect()
    }
    assert (deduped[9].text, [tuple(repeat) for repeat in deduped[9].repeats]) == (
        " Start\n\nend. ",
        [(1, 5, 5)],
    )
    assert (deduped[5].text, deduped[7].text) == (rows[0][1], rows[2][1])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(frame(spark, [])).collect() == []
