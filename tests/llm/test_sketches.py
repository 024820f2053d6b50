"""Check that sketches merge exactly and closely estimate the true overlaps."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, substring_index, upper

from claimweave.llm import sketches
from claimweave.llm.queries import describe_edits
from claimweave.llm.sketches import containment, fingerprint, resemblance, sketch
from claimweave.llm.succession import with_next_text
from tests.llm.corpus import awkward, to_multiset, frame, generate_words, shingle_set

FIRST, SECOND = "first", "second"


def build_sketch_pairs(spark, pairs, scale=sketches.SCALE):
    pairs_df = spark.createDataFrame(pairs, "a STRING, b STRING")
    return pairs_df.select(
        "*", sketch("a", scale).alias("first"), sketch("b", scale).alias("second")
    )


@pytest.fixture(scope="module")
def book():
    return generate_words(random.Random(3), 100_000)


def test_estimates_are_exact_without_sampling(spark, book):
    pairs = [
        (" ".join(book[:count]), " ".join(book[20:90]).upper())
        for count in (3, 30, 60, 200)
    ]
    rows = (
        build_sketch_pairs(spark, pairs, scale=1)
        .select(resemblance(FIRST, SECOND), containment(FIRST, SECOND))
        .collect()
    )
    shingle_sets = [tuple(map(shingle_set, pair)) for pair in pairs]
    assert list(map(tuple, rows)) == [
        (len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_sets
    ]


def test_containment_detects_short_text_in_long_text(spark, book):
    filler = generate_words(random.Random(4), 2_000)
    pairs = [
        (" ".join(book[500 : 500 + overlap] + filler[overlap:]), " ".join(book))
        for overlap in (0, 1_000, 2_000)
    ]
    metrics = containment(FIRST, SECOND), resemblance(FIRST, SECOND), F.size(SECOND)
    rows = build_sketch_pairs(spark, pairs).select(*metrics).collect()
    assert [row[0] for row in rows] == [0, pytest.approx(0.5, abs=0.1), 1]
    assert all(
        row[1] < 0.03 and row[2] == pytest.approx(len(book) / sketches.SCALE, rel=0.03)
        for row in rows
    )


def test_merge_and_downsample_match_recomputed_sketches(spark, book):
    # The parts overlap by four words, so the union of their shingles equals the shingles of the full text.
    splits = [(start, start + size) for start in range(0, 400, 20) for size in (1, 40)]
    pairs = [
        (" ".join(book[start : split + 4]), " ".join(book[split : split + 5]))
        for start, split in splits
    ]
    full_text = concat_ws(" ", "a", substring_index("b", " ", -1))
    df = build_sketch_pairs(spark, pairs).select(
        "*", sketch(full_text).alias("whole"), sketch("a", 32).alias("coarse")
    )
    checks_df = df.select(
        sketches.merge(FIRST, SECOND) == col("whole"),
        sketches.downsample_sketch(FIRST, 32) == col("coarse"),
    )
    assert all(map(all, checks_df.collect()))


def test_containment_in_collection(spark, book):
    chapters = [
        (start, " ".join(book[start : start + 1_004]))
        for start in range(0, 3_000, 1_000)
    ]
    excerpts = [
        (1, " ".join(book[500:2_500])),
        (2, " ".join(book[5_000:6_000])),
        (3, None),
    ]
    sketch_dfs = (
        sketches.with_sketches(frame(spark, rows)) for rows in (excerpts, chapters)
    )
    result = sketches.containment_in_collection(*sketch_dfs)
    assert dict(result.collect()) == {1: 1.0, 2: 0.0, 3: None}


def test_sketch_contains_exactly_the_hashes_below_threshold(spark, book):
    texts = [" ".join(book[i : i + 1 + i % 40]) for i in range(200)]
    shingles = sorted({shingle for text in texts for shingle in shingle_set(text)})
    hash_rows = (
        frame(spark, [(0, " ".join(shingle)) for shingle in shingles])
        .select(sketch("text", 1)[0])
        .collect()
    )
    hashes = {shingle: row[0] for shingle, row in zip(shingles, hash_rows)}
    expected = [
        sorted(
            h for h in map(hashes.get, shingle_set(text)) if h < 2**63 // sketches.SCALE
        )
        for text in texts
    ]
    assert [] in expected
    assert [
        row.sketch
        for row in sketches.with_sketches(
            frame(spark, list(enumerate(texts)))
        ).collect()
    ] == expected


def test_fingerprints_distinguish_texts_with_empty_sketches(spark):
    pairs = [(None, ""), ("", "word"), ("one", "two"), ("Same words", "same  words")]
    similarity = sketches.fingerprint_similarity(
        fingerprint("a", 10**9), fingerprint("b", 10**9)
    )
    df = build_sketch_pairs(spark, pairs, scale=10**9).select(
        similarity, resemblance(FIRST, SECOND), containment(FIRST, SECOND)
    )
    assert list(map(tuple, df.collect())) == [
        (1, None, None),
        (0, None, None),
        (0, None, None),
        (1, None, None),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = frame(spark, awkward(), clashing=True).withColumn("sketch", lit("replaced"))
    docs = docs.withColumn("all", fingerprint("text", 1))
    rows = (
        sketches.with_sketches(docs, scale=1)
        .withColumn("hex", sketches.format_fingerprint(col("all")))
        .collect()
    )
    assert [(row.doc_id, row.text) for row in rows] == awkward()
    for row in rows:
        assert row.sketch == sorted(set(row.sketch)) and len(row.sketch) == len(
            shingle_set(row.text)
        )
        assert row.hex == f"{row.all.digest % 2**64:016x}:" + "".join(
            f"{value:016x}" for value in row.sketch
        )
    assert sketches.with_sketches(frame(spark, [])).collect() == []


@pytest.mark.parametrize(
    "rows",
    [[], [(5, "only")], awkward() + [(2**62 + n, f"t{n}") for n in range(500)]],
    ids=len,
)
def test_each_text_is_compared_with_the_next_by_id(spark, rows):
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    expected += [(None, text or "", "") for doc_id, text in rows if doc_id is None]
    paired_df = with_next_text(frame(spark, rows, clashing=True))
    assert to_multiset(paired_df.collect()) == to_multiset(expected)
    edit_stats = describe_edits(
        paired_df.withColumn("edited_text", upper("text")).where("doc_id = 4")
    ).collect()
    assert [(row.n_chars, row.near_edited, row.near_next) for row in edit_stats] == [
        (3, 1, 1)
    ] * (len(rows) > 1)
