"""Test that sequence packing preserves every document's tokens exactly."""

from collections import Counter

import numpy as np
import pytest

from claimweave.llm.packing import decompose, pack_documents
from tests.llm.corpus import awkward, frame


def test_decomposes_lengths_into_powers_of_two():
    doc_indices, exponents = decompose(np.array([1, 2048, 2 * 2048 + 1024 + 5]), top=11)
    assert list(zip(doc_indices, 2**exponents)) == [
        (0, 1),
        (1, 2048),
        (2, 2048),
        (2, 2048),
        (2, 1024),
        (2, 4),
        (2, 1),
    ]


def test_every_token_is_packed_into_exactly_one_sequence(spark, vocabulary, plain_ids):
    rows = awkward()
    expected = Counter()
    for doc_id, text in rows:
        token_ids, start = plain_ids(text), 0
        while start < len(token_ids):
            length = min(2 ** ((len(token_ids) - start).bit_length() - 1), 64)
            expected[
                doc_id,
                start,
                length,
                len(token_ids),
                np.array(token_ids[start : start + length], "<u4").tobytes(),
            ] += 1
            start += length
    packed = pack_documents(
        frame(spark, rows, clashing=True), vocabulary, max_length=64
    )
    packed = packed.orderBy("sequence_id").collect()
    assert (
        Counter(
            (row.doc_id, row.start, row.length, row.doc_tokens, bytes(row.ids))
            for row in packed
        )
        == expected
    )
    assert [row.sequence_id for row in packed] == list(range(len(packed)))
    assert [2**row.bucket for row in packed] == sorted(row.length for row in packed)


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(frame(spark, []), vocabulary).collect() == []


def test_max_length_must_be_a_power_of_two(spark, vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(frame(spark, []), vocabulary, max_length=1000)
