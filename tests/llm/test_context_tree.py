"""Test the distributed context tree model against a sequential, bit-by-bit reference implementation."""

import math
import random
import string
from collections import Counter, defaultdict

import pytest

from claimweave.llm import context_tree
from tests.llm.corpus import awkward, frame, lower, split_on_whitespace

END = b"\xff"


class SequentialTree:
    """Textbook context tree weighting: each node stores bit counts and the log odds of its estimate vs. its children's."""

    def __init__(self, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_odds = defaultdict(float)

    def code(self, text, learn):
        data = END * self.depth + lower(text).encode() + END
        log_prob = 0.0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for bit_index, bit in enumerate(map(int, bits)):
                weighted_prob = None
                for depth in range(self.depth, -1, -1):
                    node = bits[:bit_index], data[pos - depth : pos]
                    node_prob = (self.counts[node][bit] + 0.5) / (
                        sum(self.counts[node]) + 1
                    )
                    child_prob = weighted_prob or node_prob
                    weight = 0.5 + 0.5 * math.tanh(self.log_odds[node] / 2)
                    weighted_prob = weight * node_prob + (1 - weight) * child_prob
                    if learn:
                        self.counts[node][bit] += 1
                        self.log_odds[node] += math.log(node_prob / child_prob)
                log_prob += math.log10(weighted_prob)
        return log_prob


def unigram_scores(train_texts, text):
    counts = Counter(
        token
        for train_text in train_texts
        for token in [*split_on_whitespace(lower(train_text)), END]
    )
    tokens = [*split_on_whitespace(lower(text)), END]
    score = sum(
        math.log10((counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
        for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), score


@pytest.mark.parametrize("depth", [2, 3, 4, 6])
def test_matches_sequential_reference(spark, depth):
    rng = random.Random(depth)
    words = ["The", "thé", "then", "an", "and", "hand", "日本", "\n"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(40)]
    train_texts = [*texts[:30], None, texts[0]]
    eval_texts = [*texts[25:], None, "", "never seen \x00 before"]
    tree = SequentialTree(depth)
    for text in train_texts:
        tree.code(text, learn=True)
    model = context_tree.train(
        frame(spark, list(enumerate(train_texts))), depth, shard_bytes=400
    )
    rows = (
        model.score(frame(spark, list(enumerate(eval_texts))), shard_bytes=200)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [tree.code(text, learn=False) for text in eval_texts], rel=1e-9
    )
    for row, text in zip(rows, eval_texts):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            unigram_scores(train_texts, text)
        )
        assert row.bits_per_byte == pytest.approx(
            -row.score / math.log10(2) / (len((text or "").encode()) + 1)
        )


@pytest.mark.parametrize("depth", [4, 6])
def test_skewed_context_is_split_across_tasks(spark, tight_limits, depth):
    rng = random.Random(depth)
    alphabet = string.ascii_lowercase + string.digits + string.punctuation
    texts = [
        "".join(rng.choices(alphabet, k=depth - 2)) + "th" + rng.choice(alphabet)
        for _ in range(300)
    ]
    model = context_tree.train(
        frame(spark, list(enumerate(texts[:250]))), depth, shard_bytes=100
    )
    skewed_df = model.counts.where(
        f"shiftright(key, {8 * (depth - 2)}) & 65535 = {int.from_bytes(b'th', 'little')}"
    )
    group_sizes = [
        row["count"]
        for row in context_tree._group_by_subtree(skewed_df, depth, model.groups)
        .count()
        .collect()
    ]
    assert sum(group_sizes) >= 250 and max(group_sizes) < 80

    tree = SequentialTree(depth)
    for text in texts[:250]:
        tree.code(text, learn=True)
    rows = (
        model.score(frame(spark, list(enumerate(texts[200:]))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [tree.code(text, False) for text in texts[200:]], rel=1e-9
    )


def test_scores_edge_case_rows_without_truncation(spark):
    docs = frame(spark, awkward(), clashing=True)
    rows = context_tree.train(docs).score(docs).collect()
    expected_sizes = Counter(
        (doc_id, len((text or "").encode()) + 1, len(split_on_whitespace(text)) + 1)
        for doc_id, text in awkward()
    )
    assert (
        Counter((row.doc_id, row.n_bytes, row.n_known) for row in rows)
        == expected_sizes
    )
    assert all(-math.inf < row.score < 0 for row in rows)
    assert next(row.bits_per_byte for row in rows if row.doc_id == 7) < 0.01


def test_empty_tables(spark):
    model = context_tree.train(frame(spark, []))
    (row,) = model.score(frame(spark, [(1, "two words")])).collect()
    assert (row.bits_per_byte, row.n_known, row.base_score) == pytest.approx((8, 0, 0))
    assert model.score(frame(spark, [])).collect() == []
