"""Test online periodic run detection against a brute-force search on synthetic texts."""

import hashlib
import random
import time
from itertools import groupby, pairwise, product

import pytest

from claimweave.llm.periodic_runs import collapse_runs
from claimweave.llm.queries import describe_runs
from claimweave.llm.squares import OnlineSquareDetector
from tests.llm.corpus import awkward, frame, generate_words, split_on_whitespace


def brute_force_periodic_runs(words, min_words=0, min_repeats=2):
    min_period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        for is_match, positions in groupby(
            range(len(words) - period), lambda i: words[i] == words[i + period]
        ):
            positions = list(positions)
            if is_match and len(positions) >= period:
                min_period_by_span.setdefault(
                    (positions[0], len(positions) + period), period
                )
    runs = [
        (start, length, period)
        for (start, length), period in min_period_by_span.items()
    ]
    return sorted(
        (run for run in runs if run[1] >= max(min_words, min_repeats * run[2])),
        key=lambda run: run[::2],
    )


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def generate_nested_repeats(rng, depth):
    """Generate recursively nested repeats, truncated at a random position at each level."""
    if not depth:
        return generate_words(rng, rng.randrange(1, 4), vocabulary=3)
    unit = [
        word
        for _ in range(rng.randrange(1, 3))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randrange(len(unit), 6 * len(unit))]


def test_matches_brute_force_on_all_short_binary_sequences():
    for length in range(13):
        for words in product("ab", repeat=length):
            assert OnlineSquareDetector().extend(
                words
            ).runs() == brute_force_periodic_runs(words)


def test_nested_and_overlapping_runs():
    rng = random.Random(0)
    for words in [
        fibonacci_word(700),
        *(generate_nested_repeats(rng, 3)[:400] for _ in range(150)),
    ]:
        assert OnlineSquareDetector().extend(words).runs() == brute_force_periodic_runs(
            words
        )


def test_detects_square_on_last_word_for_every_period_and_offset():
    for period, start in product(range(1, 70), range(35)):
        words = [*range(100, 100 + start), *range(period), *range(period)]
        detector = OnlineSquareDetector().extend(words[:-1])
        assert detector.runs() == []
        assert detector.extend(words[-1:]).runs() == [(start, 2 * period, period)]


@pytest.mark.parametrize(
    "words",
    ["a" * 60_000, ("a" * 15_000 + "b") * 4, fibonacci_word(60_000)],
    ids=["one word", "broken stretches", "most squares"],
)
def test_adversarial_inputs_run_in_subquadratic_time(words):
    start_time = time.process_time()
    assert OnlineSquareDetector().extend(words).runs()
    assert time.process_time() - start_time < 15


def test_accepts_input_in_arbitrary_chunks():
    rng = random.Random(3)
    for words in (generate_nested_repeats(rng, 3)[:300] for _ in range(40)):
        detector = OnlineSquareDetector()
        split_points = sorted(rng.choices(range(len(words)), k=20))
        for start, stop in pairwise([0, *split_points, len(words)]):
            detector.extend(words[start:stop])
        assert detector.runs() == brute_force_periodic_runs(words)


def test_any_single_word_substitution_breaks_a_long_square():
    for edit_index in range(200):
        words = [*range(100)] * 2
        words[edit_index] = "other"
        assert OnlineSquareDetector().extend(words).runs() == []


@pytest.mark.parametrize(
    "words", [range(2**15), "ab" * 2**14], ids=["no repeat", "all repeats"]
)
def test_active_catcher_count_is_logarithmic_in_input_length(words):
    assert (
        sum(map(len, OnlineSquareDetector().extend(words)._catchers.values())) <= 2 * 15
    )


def test_collapse_runs_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(generate_nested_repeats(rng, 2))) for doc_id in range(100)
    ]
    for row in collapse_runs(frame(spark, rows)).collect():
        words = row.text.split()
        runs = brute_force_periodic_runs(words, 6, 4)
        dropped_positions = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        assert (row.n_words, list(map(tuple, row.runs)), row.n_dropped) == (
            len(words),
            runs,
            len(dropped_positions),
        )
        assert row.collapsed.split() == [
            word for i, word in enumerate(words) if i not in dropped_positions
        ]


def test_collapse_runs_preserves_whitespace_and_is_case_sensitive(spark):
    rows = [
        (1, "\n Title\n\nhé hé\thé hé  hé\nhé\n\nEnd \n"),
        (2, "ha ha ha Ha ha ha ha"),
        (3, "a a\x1fa " * 5),
    ]
    collapsed = [row.collapsed for row in collapse_runs(frame(spark, rows)).collect()]
    assert collapsed == ["\n Title\n\nhé\n\nEnd \n", rows[1][1], rows[2][1]]


def test_collapses_long_period_run_at_end_of_long_text(spark):
    prefix = generate_words(random.Random(2), 100_001)
    repeat_unit = [f"r{i}" for i in range(30_000)]
    (row,) = collapse_runs(
        frame(spark, [(1, " ".join(prefix + repeat_unit * 4))])
    ).collect()
    assert (list(map(tuple, row.runs)), row.collapsed.split()) == (
        [(100_001, 120_000, 30_000)],
        prefix + repeat_unit,
    )


def test_edge_case_rows_and_empty_tables(spark):
    rows = collapse_runs(frame(spark, awkward(), clashing=True)).collect()
    actual = [
        (row.doc_id, row.collapsed, row.n_words, row.runs, row.start) for row in rows
    ]
    assert actual == [
        (doc_id, text, len(split_on_whitespace(text)), [], "mine")
        for doc_id, text in awkward()
    ]
    assert collapse_runs(frame(spark, [])).collect() == []


def test_describe_runs_reports_first_run_with_most_repeats(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [
        (1, "a b c " * 4 + "d e " * 7 + "f " * 7),
        (2, "a b c " * 4 + "a"),
        (3, None),
    ]
    assert list(
        map(tuple, describe_runs(frame(spark, rows, clashing=True)).collect())
    ) == [
        (
            1,
            3,
            12,
            14,
            2,
            7_000,
            sha256_hex("0,12,3\n12,14,2\n26,7,1\n"),
            sha256_hex("a b c d e f"),
        ),
        (2, 1, 0, 13, 3, 4_333, sha256_hex("0,13,3\n"), sha256_hex("a b c")),
        (3, 0, None, None, None, None, sha256_hex(""), sha256_hex("")),
    ]
