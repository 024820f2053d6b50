"""Validate byte-level word scanning and tokenisation against pure Python and the underlying tokenizer."""

import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimweave.llm import tokens
from claimweave.llm.batches import chunk_slices
from claimweave.llm.words import ALPHANUMERIC, NOT_SPACE, Words, deduplicate_segments
from tests.llm.corpus import lower, shingle_set

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x00\x1c\x85\xa0 .,'!=<|>aAsJ7éÉßİΣǅµ̸́̌日😀",
    "'ll",
    "longerword",
    "<|endoftext|>",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
TEXTS = st.lists(st.none() | EDGE_CASE_TEXT | st.text(), min_size=1, max_size=6)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def column(texts):
    """Return the texts as an Arrow array, sliced so that it has a non-zero buffer offset."""
    return pa.array(["before", *texts], pa.string())[1:]


@pytest.mark.parametrize(
    "byte_class, pattern",
    [
        (NOT_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["spaced", "alphanumeric"],
)
@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_words_match_reference_regex(byte_class, pattern, texts):
    words = Words.of(column(texts), byte_class, lower=True)
    actual = [
        words.data[start:stop].decode()
        for start, stop in zip(words.starts, words.stops)
    ]
    expected = [re.findall(pattern, lower(text)) for text in texts]
    assert [actual[start:stop] for start, stop in pairwise(words.bounds)] == expected
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes)))
    )


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_shingle_set_sizes_and_overlaps_match_reference(texts):
    hashes, bounds = deduplicate_segments(
        *Words.of(column(texts), lower=True).shingles(3)
    )
    actual = [set(hashes[start:stop]) for start, stop in pairwise(bounds)]
    expected = [shingle_set(text, 3) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_no_collisions_on_words_that_break_polynomial_hashes():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    adversarial_words = [thue_morse, thue_morse.translate(str.maketrans("ab", "ba"))]
    adversarial_words += ["a", "a\x00", "12345678abcdefgh", "abcdefgh12345678"]
    assert len(set(Words.of(column(adversarial_words)).hashes)) == len(
        adversarial_words
    )


def test_chunks_cover_all_rows_and_end_after_a_long_text():
    assert chunk_slices(column(["abc", None, "d" * 50, "e", ""]), 10) == [
        slice(0, 3),
        slice(3, 5),
    ]


@pytest.fixture(scope="module")
def encoders(tokenizer_folder):
    tokenizer_json = (tokenizer_folder / tokens.DEFAULT_VOCABULARY).read_text("utf-8")
    with pytest.MonkeyPatch.context() as patch:
        # Use a tiny cache to force frequent evictions and resets.
        patch.setattr(tokens, "_CACHE_BITS", 5)
        patch.setattr(tokens, "_CACHE_IDS", 300)
        yield tokens.make_encoder(tokenizer_json), tokens.TextEncoder(tokenizer_json)


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_word_cache_preserves_token_ids(encoders, texts):
    cached, uncached = (
        [array.tolist() for array in encoder.encode(column(texts))]
        for encoder in encoders
    )
    assert cached == uncached


def test_encoders_agree_on_one_and_two_byte_characters_next_to_letters_and_punctuation(
    encoders,
):
    texts = column(
        [f"a{char}. {char}'s {char}{char}" for char in map(chr, range(0x800))]
    )
    cached, uncached = (encoder.encode(texts)[0].tolist() for encoder in encoders)
    assert cached == uncached


def test_word_cache_is_used_only_when_tokenizer_drops_whitespace(
    encoders, tokenizer_folder
):
    assert type(encoders[0]) is tokens.WordEncoder
    assert (
        type(
            tokens.make_encoder(
                (tokenizer_folder / "byte_bpe_50k.json").read_text("utf-8")
            )
        )
        is tokens.TextEncoder
    )
