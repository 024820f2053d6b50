"""Test that the Chosen Path join finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimweave.llm import chosen_paths, crowds
from claimweave.llm.arrays import odd_constants
from claimweave.llm.near_duplicates import ChosenPathJoin
from tests.llm.corpus import awkward, to_multiset, frame, generate_words, shingle_set


def brute_force_near_duplicates(rows):
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        overlap = len(left & right)
        if (
            overlap
            and None not in (left_id, right_id)
            and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
        ):
            if groups[left_id] is not groups[right_id]:
                groups.update(
                    dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
                )
    return [
        (doc_id, len(shingles), min(groups[doc_id]), min(groups[doc_id]) == doc_id)
        for doc_id, shingles in doc_shingles
    ]


def build_edge_case_corpus():
    """Build a corpus with a large cluster (a third of the rows), a chain, a shared passage, and pairs on both sides of the threshold."""
    rng = random.Random(2)

    def replace_random_words(words, num_edits):
        positions = set(rng.sample(range(len(words)), num_edits))
        return [
            f"edit{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    original = generate_words(rng, 200)
    long_text = generate_words(rng, 700)
    passage = generate_words(rng, 64)
    texts = [replace_random_words(original, rng.randrange(8)) for _ in range(150)]
    texts += [long_text[start : start + 104] for start in range(0, 560, 14)]
    texts += [passage + generate_words(rng, rng.randrange(8, 60)) for _ in range(140)]
    for num_extra_words in [20, 21] * 30:
        texts += [
            (words := generate_words(rng, 64)),
            words + generate_words(rng, num_extra_words),
        ]
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "join", [ChosenPathJoin(), ChosenPathJoin(block_shingles=1_500, block_documents=10)]
)
def test_matches_brute_force_with_default_and_small_blocks(spark, join):
    rows = build_edge_case_corpus()
    assert to_multiset(join.groups(frame(spark, rows)).collect()) == to_multiset(
        brute_force_near_duplicates(rows)
    )


def test_edge_case_rows_with_broadcast_disabled(spark, tight_limits):
    groups = ChosenPathJoin().groups(frame(spark, awkward(), clashing=True))
    assert to_multiset(groups.collect()) == to_multiset(
        brute_force_near_duplicates(awkward())
    )


def test_filtering_every_leaf_preserves_matches_on_edge_case_rows(spark, tight_limits):
    rows = awkward() + [
        (doc_id + 100, text) for doc_id, text in build_edge_case_corpus()
    ]
    groups = ChosenPathJoin(max_tiles=0).groups(frame(spark, rows, clashing=True))
    assert to_multiset(groups.collect()) == to_multiset(
        brute_force_near_duplicates(rows)
    )


def test_templated_corpus_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(3)
    template = generate_words(rng, 104)
    suffix_lengths = [rng.randrange(18, 40) for _ in range(600)] + [1]
    rows = [
        (doc_id, " ".join(template + generate_words(rng, length)))
        for doc_id, length in enumerate(suffix_lengths)
    ]
    assignment_counts = []
    original_compare = ChosenPathJoin._compare

    def compare_spy(join, comparisons, texts):
        assignment_counts.append(comparisons.seats.count())
        assert comparisons.blocks.frame.where("least(lefts, rights) > 1").isEmpty()
        return original_compare(join, comparisons, texts)

    monkeypatch.setattr(ChosenPathJoin, "_compare", compare_spy)
    groups = ChosenPathJoin(block_shingles=3_000, block_documents=20).groups(
        frame(spark, rows)
    )
    assert to_multiset(groups.collect()) == to_multiset(
        brute_force_near_duplicates(rows)
    )
    assert sum(assignment_counts) < 8 * len(rows)


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_every_similar_pair_shares_a_prefix_entry(spark, percent):
    rng = random.Random(percent)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(14), vocabulary=12)))
        for doc_id in range(300)
    ]
    prefixes = {doc_id: set() for doc_id, _ in rows}
    for entry in crowds.prefix_entries(
        frame(spark, rows), width=1, percent=percent
    ).collect():
        prefixes[entry.doc_id].add(entry.shingle)
    pairs = combinations(
        [(doc_id, shingle_set(text, width=1)) for doc_id, text in rows if text], 2
    )
    similar_pairs = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in pairs
        if 100 * len(left & right) >= percent * len(left | right)
    ]
    assert similar_pairs and all(
        prefixes[left_id] & prefixes[right_id] for left_id, right_id in similar_pairs
    )


def test_merges_heavily_overlapping_nodes_but_not_chains(spark):
    dense_cluster = [
        (node, doc_id) for node in range(20) for doc_id in range(20) if doc_id != node
    ]
    chain = [(node, doc_id) for node in range(100, 200) for doc_id in (node, node + 1)]
    members = spark.createDataFrame(dense_cluster + chain, "node BIGINT, doc_id BIGINT")
    merged_df = crowds.merge_overlapping(
        members.selectExpr("*", "1L AS weight", "doc_id AS component"), block_weight=5
    )
    assert to_multiset(
        merged_df.where("doc_id >= 100").select("node", "doc_id").collect()
    ) == to_multiset(chain)
    assert [
        node["count"]
        for node in merged_df.where("doc_id < 100").groupBy("node").count().collect()
    ] == [20]


def test_deduplicate_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (4, "same text"),
        (4, "same text"),
        (4, "other"),
        (6, "SAME\ttext"),
        (7, None),
        (8, ""),
    ]
    rows.append((None, "same text"))
    docs = frame(spark, rows, clashing=True)
    deduplicated_df = ChosenPathJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        docs.collect()[i] for i in (0, 2, 4, 5, 6)
    )


def test_heavily_duplicated_row_is_compared_once():
    words = generate_words(random.Random(1), 50)
    tile_rows = [{"tile": 1, "doc_id": 7, "text": " ".join(words)}] * 50_000
    tile_rows.append({"tile": 1, "doc_id": 8, "text": " ".join(words[1:])})
    (edge,) = chosen_paths.link_tiles(
        pa.Table.from_pylist(tile_rows), width=5, percent=75
    ).to_pylist()
    assert set(edge.values()) == {7, 8}


def test_empty_input_returns_no_rows(spark):
    assert ChosenPathJoin().groups(frame(spark, [])).collect() == []


@pytest.mark.parametrize("depth, recall", [(3, 0.9), (12, 0.9), (12, 0.99)])
def test_trees_reach_target_recall_at_similarity_threshold(depth, recall):
    rng, num_pairs = random.Random(depth), 1_500
    texts = [
        " ".join(words[:count])
        for words in (generate_words(rng, 84) for _ in range(num_pairs))
        for count in (64, 84)
    ]
    roots = odd_constants(
        chosen_paths.trees_for_recall(recall, 0.75, depth), seed=1
    ).view(np.int64)
    tokens = chosen_paths.signatures(pa.array(texts), width=5, seed=0).field("tokens")
    batch = pa.record_batch(
        {"row": np.arange(len(texts)), "tokens": tokens, "nodes": [roots] * len(texts)}
    )
    node_assignments = pa.Table.from_batches(chosen_paths.descend([batch], 0.75, depth))
    collisions = (
        node_assignments.group_by("node")
        .aggregate([("row", "min"), ("row", "max")])
        .to_pandas()
        .query("row_min < row_max")
    )
    assert (
        collisions["row_min"].nunique() / num_pairs
        >= recall - 3 * (recall * (1 - recall) / num_pairs) ** 0.5
    )
