"""Test suffix-array contamination detection against a brute-force search."""

import random
import re
from os.path import commonprefix

import numpy as np
import pytest

from claimweave.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from claimweave.llm.suffix_array import BREAK, SuffixArray
from tests.llm.corpus import awkward, to_multiset, frame, lower, generate_words

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force_contamination(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for pos in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[pos : pos + window]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for pos in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[pos : pos + width])):
                    hit_positions.update(range(pos, pos + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def outcome(result_df):
    return to_multiset(
        result_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect()
    )


@pytest.fixture(scope="module")
def tangled():
    """Return documents and benchmark items with a vocabulary so small that n-grams repeat within and across items."""
    rng = random.Random(4)
    items = [
        (item_id, " ".join(generate_words(rng, rng.randrange(3, 12), 4)))
        for item_id in range(5, 17)
    ]
    items += [
        (3, "w0 " * 30),
        (20, None),
        (21, "?!"),
        items[0],
        (6, "w3, W2; w3"),
        (None, "w1 w1 w2 w2"),
    ]
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(120), 5)))
        for doc_id in range(60)
    ]
    return [*rows, (60, "W0-" * 50)], items


@pytest.mark.parametrize("alphabet", [2, 3, 50])
def test_suffixes_are_sorted_up_to_first_separator(alphabet):
    symbols = np.append(
        np.random.default_rng(alphabet).integers(alphabet, size=400), [1] * 70 + [BREAK]
    ).tolist()
    order = SuffixArray(np.array(symbols)).order.tolist()
    suffixes = [symbols[pos : symbols.index(BREAK, pos)] for pos in order]
    assert sorted(order) == list(range(len(symbols)))
    assert suffixes == sorted(suffixes)


def test_matches_brute_force_across_block_and_pass_sizes(spark, tangled):
    rows, items = tangled
    docs = frame(spark, rows)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    single_block_df, multi_block_df = (
        find_contamination(docs, benchmark, window=5, block_bytes=size)
        for size in (1 << 20, 500)
    )
    assert outcome(single_block_df) == to_multiset(
        brute_force_contamination(rows, items, 5)
    )
    assert to_multiset(
        multi_block_df.select(single_block_df.columns).collect()
    ) == to_multiset(single_block_df.collect())
    multi_pass_df = find_contamination(
        docs, benchmark, window=5, block_bytes=200, pass_bytes=600
    )
    assert to_multiset(
        multi_pass_df.select(single_block_df.columns).collect()
    ) == to_multiset(single_block_df.collect())


def test_multi_block_benchmark_scans_documents_once(spark, tangled, tmp_path):
    rows, items = tangled
    frame(spark, rows).write.parquet(f"{tmp_path}/documents")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = spark.read.parquet(f"{tmp_path}/documents")
    result_df = find_contamination(
        docs.mapInArrow(count_rows, docs.schema),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        5,
        5,
        150,
    )
    assert outcome(result_df) == to_multiset(brute_force_contamination(rows, items, 5))
    assert (
        rows_read.value,
        result_df._jdf.queryExecution().sparkPlan().toString().count("FileScan"),
    ) == (len(rows), 1)


def test_locates_longest_match_per_item(spark, tangled):
    rows, items = tangled[0][:25], tangled[1][:8]
    expected = []
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        neg_length, *location = min(
            (
                -len(
                    commonprefix(
                        [
                            words[doc_start : doc_start + len(item_words)],
                            item_words[item_start:],
                        ]
                    )
                ),
                doc_id,
                doc_start,
                item_start,
            )
            for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows)
            for doc_start in range(len(words))
            for item_start in range(len(item_words))
        )
        expected.append((str(item_id), -neg_length, *location))
    benchmark = spark.createDataFrame([*items, (99, "unheard of")], ITEMS_SCHEMA)
    assert to_multiset(
        longest_matches(frame(spark, rows[::-1]), benchmark, block_bytes=300).collect()
    ) == to_multiset(expected)


def test_matches_do_not_span_documents_and_threshold_is_inclusive(spark):
    rows = [
        (1, "z " * 37 + "a b"),
        (2, "c z"),
        (3, "A.b,C" + " z" * 57),
        (4, "a b c" + " z" * 58),
    ]
    result_df = find_contamination(
        frame(spark, rows).coalesce(1),
        spark.createDataFrame([(1, "a b c")], ITEMS_SCHEMA),
    )
    assert [(row.n_hit, row.contaminated) for row in result_df.collect()] == [
        (0, False),
        (0, False),
        (3, True),
        (3, False),
    ]


def test_edge_case_rows_and_conflicting_column_names(spark):
    rows = awkward()
    items = [(10, rows[0][1]), (9, "ONE"), (2, rows[8][1][5_000:5_400])]
    docs = frame(spark, rows, clashing=True)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    expected = list(brute_force_contamination(rows, items, 13))
    assert outcome(find_contamination(docs, benchmark)) == to_multiset(expected)
    clean_rows = [
        row
        for row, expected_row in zip(docs.collect(), expected)
        if not expected_row[-1]
    ]
    assert to_multiset(remove_contaminated(docs, benchmark).collect()) == to_multiset(
        clean_rows
    )


def test_long_item_is_matched_in_full(spark):
    item = " ".join(generate_words(random.Random(6), 30_000))
    result_df = find_contamination(
        frame(spark, [(1, f"before {item} after")]),
        spark.createDataFrame([(1, item)], ITEMS_SCHEMA),
    )
    assert [tuple(match) for match in result_df.first().matches] == [(1, 30_000)]


def test_empty_tables(spark):
    assert (
        find_contamination(
            frame(spark, []), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        frame(spark, [(1, "a b")]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert outcome(result_df) == to_multiset([(1, 2, 0, [], False)])
