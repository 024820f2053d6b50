"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each decision has a tree of contexts (the 0 to ``depth``
preceding bytes), and each node has a Krichevsky-Trofimov estimate based on its counts. A node mixes
that estimate with its child's according to their likelihoods on the training text, which averages
over all prunings of the tree. The weights depend only on counts, so training is a single aggregation.

A *gram* is a byte and its context packed into one integer, with the byte in the highest position and the
oldest context byte in the lowest. Counts stay in a distributed table. Contexts that differ only in their
oldest byte form a *subtree*, which is weighted within one task and has at most 65,536 grams regardless of
corpus size and depth. The levels above the subtrees are also distributed tables, and only the 65,536
nodes at depth 1 are collected to the driver.

A baseline word unigram model is trained in the same pass. Words are identified by a 63-bit hash,
stored as a negative key alongside the grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, shiftright

from claimweave.llm.arrays import (
    binary_column,
    binary_values,
    lengths_to_bounds,
    distinct,
    factorize,
    index_in,
    mix64,
    segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from claimweave.llm.batches import chunk_slices, rechunk_batches
from claimweave.llm.shards import (
    Shards,
    bucket_of,
    group_round_robin,
    group_count,
    apply_per_bucket,
    pack_messages,
    message_schema,
    unpack_messages,
)
from claimweave.llm.words import (
    PAD_BYTE,
    NOT_SPACE,
    Words,
    sliding_uint64_view,
    text_bytes,
)
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import Stage, stage
from claimweave.session import eager_shuffle_cleanup

SHARD_BYTES = 8 << 20
SMOOTHING = 0.1

_CHUNK_BYTES = 1 << 20
_MAX_BUFFERED_KEYS = 1 << 20
_MIN_DEPTH = 2
_WORD_FLAG = np.uint64(1 << 63)
_NODES_SCHEMA = "node BIGINT, zeros DOUBLE, ones DOUBLE, weighted DOUBLE"
_SCORES_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, bits DOUBLE, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE"


class NodeStats(NamedTuple):
    """Per-node counts of zeros and ones, and the log probability assigned to them by the node's children."""

    zeros: np.ndarray
    ones: np.ndarray
    children: np.ndarray

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's weighted log probability and the mixture weight of its own estimate."""
        log_kt = _log_kt_estimate(self.zeros, self.ones)
        log_total = np.logaddexp(log_kt, self.children)
        return log_total - math.log(2), np.exp(log_kt - log_total)

    def estimate(self, node_indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Return the Krichevsky-Trofimov probability of each bit at the corresponding node."""
        zeros = self.zeros[node_indices]
        ones = self.ones[node_indices]
        return (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)


class CorpusTotals(NamedTuple):
    """Training corpus counts. Tokens are the words plus one end token per document."""

    documents: int
    tokens: int
    different_tokens: int


@dataclass(frozen=True)
class ContextTreeModel:
    """A model backed by materialized ``counts`` (``key``, ``count``), with subtrees split across ``groups`` groups.

    ``levels`` holds the weighted nodes above the subtrees, from the deepest level up to depth 2.
    ``top`` holds the nodes at depth 1, indexed by ``decision << 8 | latest byte``.
    """

    depth: int
    counts: DataFrame
    groups: int
    levels: list[Stage]
    top: NodeStats
    totals: CorpusTotals

    def score(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
        """Score rows (``doc_id``, ``text``) without updating the model.

        Returns one row per input row, with ``doc_id`` and:

        * ``n_bytes`` (including the end marker), ``bits_per_byte``, and ``score``: the text's log10 probability
        * ``n_tokens`` (words plus one end token), ``n_known`` (tokens seen in training), and ``base_score``:
          their log10 unigram probability, with additive smoothing of 0.1

        Null or empty text is scored as just its end marker. Duplicate rows and rows with a null id are scored
        normally, and text is never truncated. Other columns are ignored, and empty input gives an empty result.
        """
        depth, top_nodes = self.depth, self.top
        shards = Shards(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text"), shard_bytes
        )
        buckets = shards.count
        entry_schema = message_schema("key", "value")
        requests = shards.apply(
            partial(_request_keys, depth=depth, buckets=buckets), message_schema("key")
        )

        requested_grams_df = apply_per_bucket(
            requests, buckets, _requested_grams, "key BIGINT"
        ).withColumn("count", lit(0))
        num_groups = max(self.groups, buckets)
        subtrees = _group_by_subtree(
            self.counts.unionByName(requested_grams_df), depth, num_groups
        )
        code_lengths_df = subtrees.cogroup(
            group_round_robin(self._blends(subtrees), "trees", num_groups)
        ).applyInArrow(
            lambda grams, coeffs: _pack_entries(
                *_code_lengths(grams, coeffs, depth, top_nodes), buckets
            ),
            entry_schema,
        )
        word_counts_df = self.counts.where("key < 0").mapInArrow(
            partial(_pack_word_entries, buckets=buckets), entry_schema
        )
        responses = group_round_robin(requests, "address", buckets).cogroup(
            group_round_robin(code_lengths_df.union(word_counts_df), "address", buckets)
        )
        responses = responses.applyInArrow(
            _lookup_requested_keys, message_schema("value")
        )

        score_shard = partial(
            _score_shard, depth=depth, buckets=buckets, totals=self.totals
        )
        scores_df = shards.receive(responses, score_shard, _SCORES_SCHEMA)
        return scores_df.selectExpr(
            "doc_id",
            "n_bytes",
            "bits / n_bytes AS bits_per_byte",
            "-bits * log10(2) AS score",
            *scores_df.columns[3:],
        )

    def _blends(self, subtrees: GroupedData) -> DataFrame:
        """Compute the mixing coefficients that ``levels`` apply to a probability from each subtree ``root``.

        A probability ``p`` becomes ``zero + rest * p`` for a 0 bit and ``one + rest * p`` for a 1 bit.
        Probabilities are uniform below a node unseen in training, so skipping that node has no effect.
        """
        depth = self.depth
        roots_df = subtrees.applyInArrow(
            lambda grams: _root_keys(grams, depth), "trees INT, root BIGINT"
        )
        coeffs_df = roots_df.selectExpr("*", "0D AS zero", "0D AS one", "1D AS rest")
        for levels_up, level in enumerate(self.levels, 1):
            joined_df = lookup_join(
                coeffs_df.withColumn("node", shiftright("root", 8 * levels_up)),
                level,
                "node",
                "left",
            )
            coeffs_df = joined_df.fillna(0).selectExpr(
                *roots_df.columns,
                "zero + share * ((zeros + 0.5D) / (zeros + ones + 1) - zero) AS zero",
                "one + share * ((ones + 0.5D) / (zeros + ones + 1) - one) AS one",
                "rest * (1 - share) AS rest",
            )
        return coeffs_df


def train(
    docs: DataFrame, depth: int = 4, shard_bytes: int = SHARD_BYTES
) -> ContextTreeModel:
    """Train on the ``text`` column, lowercasing A-Z and using contexts of up to ``depth`` bytes (2 to 6).

    Duplicate rows are each counted, and null text is treated as empty. A model trained on empty input
    assigns eight bits to every byte.
    """
    if not _MIN_DEPTH <= depth <= 6:
        raise ValueError(
            f"depth must be from 2 to 6, so that a gram fits one number, not {depth}"
        )
    texts = docs.select("text")
    buckets = group_count(texts, shard_bytes)
    with eager_shuffle_cleanup(docs.sparkSession):
        partial_counts_df = texts.mapInArrow(
            partial(_count_partition_keys, depth=depth, buckets=buckets),
            message_schema("key", "count"),
        )
        counts = stage(
            apply_per_bucket(
                partial_counts_df, buckets, _merge_counts, "key BIGINT, count BIGINT"
            ),
            documents=f"coalesce(sum(IF(shiftright(key, {8 * depth}) = {PAD_BYTE}, count, 0)), 0)",
            words="coalesce(sum(IF(key < 0, count, 0)), 0)",
            different_words="count_if(key < 0)",
        )
        nodes_df = _group_by_subtree(counts.frame, depth, buckets).applyInArrow(
            lambda grams: _subtree_roots(grams, depth), _NODES_SCHEMA
        )
        levels = []
        for _ in range(_root_depth(depth) - _MIN_DEPTH):
            levels.append(
                stage(
                    _aggregate_to_parents(nodes_df).mapInArrow(
                        _weigh_level, f"{_NODES_SCHEMA}, share DOUBLE"
                    )
                )
            )
            nodes_df = levels[-1].frame
    node_keys, *sums = _aggregate_to_parents(nodes_df).toArrow().columns
    top_nodes = NodeStats(
        *(
            np.bincount(node_keys.to_numpy(), column.to_numpy(), 1 << 16)
            for column in sums
        )
    )
    num_docs, num_words, vocab_size = (
        counts.metrics[name] for name in ("documents", "words", "different_words")
    )
    totals = CorpusTotals(num_docs, num_words + num_docs, vocab_size + (num_docs > 0))
    return ContextTreeModel(depth, counts.frame, buckets, levels, top_nodes, totals)


class _FactorizedKeys:
    """Dictionary-encoded gram keys followed by word keys: ``which`` indexes the distinct keys in ``different``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, depth: int):
        data, bounds = text_bytes(texts, lower=True)
        words = Words(data, bounds, NOT_SPACE)
        # Padding before a text is its initial context, and the first pad byte after it is its end marker.
        padded = np.insert(
            np.frombuffer(data, np.uint8), np.repeat(bounds, depth), PAD_BYTE
        )
        is_valid_gram = np.ones(len(padded) - depth, bool)
        is_valid_gram[
            concat_ranges(
                bounds[1:] + depth * np.arange(len(texts)) + 1,
                np.full(len(texts), depth - 1),
            )
        ] = False
        grams = sliding_uint64_view(padded.tobytes())[: len(is_valid_gram)] & np.uint64(
            (1 << 8 * depth + 8) - 1
        )
        self.different, self.which = factorize(
            np.concatenate([grams[is_valid_gram], words.hashes | _WORD_FLAG])
        )
        self.gram_counts = np.diff(bounds) + 1
        self.word_counts = words.counts


def _key_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return bucket_of(mix64(keys), buckets)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct_keys, codes = factorize(keys)
    return distinct_keys, np.bincount(codes, counts).astype(np.int64)


def _count_partition_keys(
    batches: Iterator[pa.RecordBatch], depth: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count the keys in a partition, flushing partial counts whenever the buffer is full."""
    buffer: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> list[pa.RecordBatch]:
        keys, counts = _sum_by_key(*map(np.concatenate, zip(*buffer)))
        buffer.clear()
        return pack_messages(
            _key_buckets(keys, buckets), 0, key=keys, count=counts
        ).to_batches()

    for chunk in rechunk_batches(batches, _CHUNK_BYTES):
        chunk_keys = _FactorizedKeys(chunk["text"], depth)
        buffer.append((chunk_keys.different, np.bincount(chunk_keys.which)))
        if sum(len(keys) for keys, _ in buffer) > _MAX_BUFFERED_KEYS:
            yield from flush()
    if buffer:
        yield from flush()


def _merge_counts(bucket: int, parcels: pa.Table) -> pa.Table:
    keys, counts = _sum_by_key(
        unpack_messages(parcels, "key", np.int64),
        unpack_messages(parcels, "count", np.int64),
    )
    return pa.table({"key": keys, "count": counts})


def _root_depth(depth: int) -> int:
    """Return the number of most recent bytes shared by all contexts in a subtree."""
    return max(depth - 1, _MIN_DEPTH)


def _group_by_subtree(counts: DataFrame, depth: int, num_groups: int) -> GroupedData:
    """Hash-partition the grams so that each subtree falls entirely within one group."""
    root_depth = _root_depth(depth)
    root_context = (
        f"shiftright(key, {8 * (depth - root_depth)}) & {256**root_depth - 1}"
    )
    grams_df = counts.where("key >= 0").selectExpr(
        "*", f"int(pmod(xxhash64({root_context}), {num_groups})) AS trees"
    )
    return group_round_robin(grams_df, "trees", num_groups)


def _aggregate_to_parents(nodes_df: DataFrame) -> DataFrame:
    """Aggregate nodes by parent, returning the parent key followed by the fields of :class:`NodeStats`."""
    return nodes_df.groupBy(shiftright("node", 8).alias("node")).sum(
        "zeros", "ones", "weighted"
    )


def _weigh_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = NodeStats(*(column.to_numpy() for column in batch.columns[1:]))
        log_probs, mix_weights = nodes.weigh()
        yield pa.record_batch(
            {
                "node": batch["node"],
                "zeros": nodes.zeros,
                "ones": nodes.ones,
                "weighted": log_probs,
                "share": mix_weights,
            }
        )


def _node_keys(grams: np.ndarray, depth: int, bit_index: int) -> np.ndarray:
    """Return each gram's node key for ``bit_index``: a leading 1, the byte's preceding bits, then the context."""
    byte = grams >> 8 * depth
    context = grams & (1 << 8 * depth) - 1
    return (byte | 256) >> 8 - bit_index << 8 * depth | context


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct_values, codes = factorize(values)
    return np.array([math.lgamma(value) for value in distinct_values.tolist()])[codes]


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with these counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


class _BitDecision:
    """One of the eight bit decisions for a batch of grams, weighted from the leaves up to the subtree roots.

    Per gram: the bit value (``bits``), its probability under the subtree (``chances``) and the root index (``at``).
    Per root: the key (``keys``), statistics (``nodes``) and weighted log probability (``weighted``).
    """

    def __init__(
        self, grams: np.ndarray, counts: np.ndarray, depth: int, bit_index: int
    ):
        self.bits = grams >> 8 * depth + 7 - bit_index & 1
        self.keys, self.at = np.unique(
            _node_keys(grams, depth, bit_index), return_inverse=True
        )
        zeros = np.bincount(self.at, counts * (1 - self.bits))
        ones = np.bincount(self.at, counts * self.bits)
        self.weighted = _log_kt_estimate(zeros, ones)
        self.nodes = NodeStats(zeros, ones, self.weighted)
        self.chances = self.nodes.estimate(self.at, self.bits)
        if depth > _root_depth(depth):
            self._climb()

    def _climb(self) -> None:
        is_first_child = run_start_mask(self.keys >> 8)
        parent_indices = np.cumsum(is_first_child) - 1
        self.keys, self.at = self.keys[is_first_child] >> 8, parent_indices[self.at]
        self.nodes = NodeStats(
            *(
                np.bincount(parent_indices, stat)
                for stat in (self.nodes.zeros, self.nodes.ones, self.weighted)
            )
        )
        self.weighted, mix_weights = self.nodes.weigh()
        self.chances += mix_weights[self.at] * (
            self.nodes.estimate(self.at, self.bits) - self.chances
        )


def _subtree_roots(grams: pa.Table, depth: int) -> pa.Table:
    """Return the bit counts and weighted log probability of each subtree root."""
    tables = []
    for bit_index in range(8):
        decision = _BitDecision(
            grams["key"].to_numpy(), grams["count"].to_numpy(), depth, bit_index
        )
        zeros, ones, _ = decision.nodes
        tables.append(
            pa.table(
                {
                    "node": decision.keys,
                    "zeros": zeros,
                    "ones": ones,
                    "weighted": decision.weighted,
                }
            )
        )
    return pa.concat_tables(tables)


def _root_keys(grams: pa.Table, depth: int) -> pa.Table:
    """Return the distinct subtree root keys used by the bit decisions of a group's grams."""
    root_depth = _root_depth(depth)
    truncated_grams = distinct(grams["key"].to_numpy() >> 8 * (depth - root_depth))
    root_keys = distinct(
        np.concatenate(
            [
                _node_keys(truncated_grams, root_depth, bit_index)
                for bit_index in range(8)
            ]
        )
    )
    return pa.table(
        {"trees": pa.repeat(grams["trees"][0], len(root_keys)), "root": root_keys}
    )


def _code_lengths(
    grams: pa.Table, coeffs: pa.Table, depth: int, top_nodes: NodeStats
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct grams and the code length, in bits, of each gram's byte given its context."""
    keys, counts = _sum_by_key(grams["key"].to_numpy(), grams["count"].to_numpy())
    top_log_probs, top_mix_weights = top_nodes.weigh()
    tree_roots = NodeStats(
        *(
            stat.reshape(256, 256).sum(axis=1)
            for stat in (top_nodes.zeros, top_nodes.ones, top_log_probs)
        )
    )
    context_bits = 8 * _root_depth(depth)
    levels = (top_nodes, top_mix_weights, context_bits - 8), (
        tree_roots,
        tree_roots.weigh()[1],
        context_bits,
    )
    root_keys, zero_terms, one_terms, subtree_weights = (
        column.to_numpy()
        for column in coeffs.drop_columns("trees").sort_by("root").columns
    )
    code_lengths = np.zeros(len(keys))
    for bit_index in range(8):
        decision = _BitDecision(keys, counts, depth, bit_index)
        coeff_indices = np.searchsorted(root_keys, decision.keys)[decision.at]
        probs = (
            np.where(decision.bits, one_terms[coeff_indices], zero_terms[coeff_indices])
            + subtree_weights[coeff_indices] * decision.chances
        )
        for nodes, mix_weights, shift in levels:
            node_indices = decision.keys[decision.at] >> shift
            probs += mix_weights[node_indices] * (
                nodes.estimate(node_indices, decision.bits) - probs
            )
        code_lengths -= np.log2(probs)
    return keys, code_lengths


def _shard_keys(docs: pa.Table, depth: int) -> tuple[list[_FactorizedKeys], np.ndarray]:
    """Return the factorized keys of each chunk in a shard, and the shard's distinct keys in ascending order."""
    chunks = [
        _FactorizedKeys(docs["text"][row_slice], depth)
        for row_slice in chunk_slices(docs["text"], _CHUNK_BYTES)
    ]
    return chunks, distinct(np.concatenate([chunk.different for chunk in chunks]))


def _request_keys(shard: int, docs: pa.Table, depth: int, buckets: int) -> pa.Table:
    _, keys = _shard_keys(docs, depth)
    return pack_messages(_key_buckets(keys, buckets), shard, key=keys)


def _requested_grams(bucket: int, requests: pa.Table) -> pa.Table:
    keys = unpack_messages(requests, "key", np.int64)
    return pa.table({"key": distinct(keys[keys >= 0])})


def _pack_entries(keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    return pack_messages(
        _key_buckets(keys.view(np.uint64), buckets),
        0,
        key=keys,
        value=values.astype(np.float64),
    )


def _pack_word_entries(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _pack_entries(
            batch["key"].to_numpy(), batch["count"].to_numpy(), buckets
        ).to_batches()


def _lookup_requested_keys(requests: pa.Table, entries: pa.Table) -> pa.Table:
    """Respond to each request's sender with the values for its keys, using 0 for unknown keys."""
    keys, bounds = binary_values(requests["key"], np.uint64)
    values = np.append(unpack_messages(entries, "value", np.float64), 0.0)[
        index_in(keys, unpack_messages(entries, "key", np.uint64))
    ]
    routing_columns = {"address": requests["sender"], "sender": requests["address"]}
    return pa.table(routing_columns | {"value": binary_column(values, bounds)})


def _score_shard(
    shard: int,
    docs: pa.Table,
    answers: pa.Table,
    depth: int,
    buckets: int,
    totals: CorpusTotals,
) -> pa.Table:
    chunks, keys = _shard_keys(docs, depth)
    values = np.empty(len(keys))
    values[np.argsort(_key_buckets(keys, buckets), kind="stable")] = unpack_messages(
        answers.sort_by("sender"), "value", np.float64
    )
    smoothed_total = totals.tokens + SMOOTHING * (totals.different_tokens + 1)
    end_token_score = math.log10((totals.documents + SMOOTHING) / smoothed_total)

    def score_chunk(chunk: _FactorizedKeys) -> pa.Table:
        gram_bounds = lengths_to_bounds(chunk.gram_counts)
        code_lengths, unigram_counts = np.split(
            values[np.searchsorted(keys, chunk.different)][chunk.which],
            gram_bounds[-1:],
        )
        word_scores = np.log10((unigram_counts + SMOOTHING) / smoothed_total)
        return pa.table(
            {
                "n_bytes": chunk.gram_counts,
                "bits": np.add.reduceat(code_lengths, gram_bounds[:-1]),
                "n_tokens": chunk.word_counts + 1,
                "n_known": segment_sums(
                    unigram_counts > 0, lengths_to_bounds(chunk.word_counts)
                )
                + (totals.documents > 0),
                "base_score": np.bincount(
                    segment_ids(chunk.word_counts), word_scores, len(chunk.word_counts)
                )
                + end_token_score,
            }
        )

    return pa.concat_tables(map(score_chunk, chunks)).add_column(
        0, "doc_id", docs["doc_id"]
    )
