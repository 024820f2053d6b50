"""Benchmark decontamination with suffix arrays over the training text (Lee et al., 2022).

Documents are grouped into shards of a few megabytes. Each shard has its own suffix array, in which the suffixes of all
benchmark items are looked up by binary search. A suffix is skipped if the hash of its first window does not occur in
the shard. The benchmark is broadcast in blocks of bounded size to avoid shuffling the corpus.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, flatten, nvl2, sha2, struct

from claimweave.llm.arrays import (
    lengths_to_bounds,
    distinct,
    factorize,
    index_in,
    list_column,
    segment_at,
    segment_ids,
    concat_ranges,
    struct_column,
)
from claimweave.llm.batches import (
    rechunk_batches,
    make_text_udf,
    unused_column_name,
    with_struct_fields,
)
from claimweave.llm.suffix_array import BREAK, Matches, SuffixArray
from claimweave.llm.words import ALPHANUMERIC, Words, window_hashes
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import stage, union_all

WINDOW = 13
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 4 << 20

# Benchmark bytes searched per pass over the corpus. Each task holds about 2.5 times this much in memory.
PASS_BYTES = 128 << 20

# Number of low bits dropped from a window's tag (its 32-bit hash) to index a shard's membership prefilter.
_FILTER_SHIFT = 8

_MATCHES_SCHEMA = "n_words BIGINT, matches ARRAY<STRUCT<start: BIGINT, length: BIGINT>>, item_ids ARRAY<STRING>"

# Counts the words covered by a sorted array of possibly overlapping matches.
_MATCHED_WORD_COUNT = """aggregate(
    matches,
    named_struct('words', 0L, 'reach', 0L),
    (seen, match) -> named_struct(
        'words', seen.words + greatest(match.start + match.length - greatest(match.start, seen.reach), 0),
        'reach', greatest(match.start + match.length, seen.reach))
).words"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Annotate each row with the exact word overlap between its ``text`` and benchmark items (``item_id``, ``text``).

    A match must span at least ``window`` words or an entire item. Adds these columns:

    * ``n_words`` and ``n_hit``: the word count and the number of words covered by a match
    * ``matches``: the ``start`` and ``length``, in words, of each maximal match; ``longest_match``: the maximum length
    * ``item_ids``: the distinct matched item ids, as sorted strings
    * ``contaminated``: whether matches cover at least one word and at least ``min_percent`` of all words

    Null or empty texts have no words and are clean, as are all documents if the benchmark has no words.
    Duplicate documents get identical results. Duplicate items count once, and an item with a null id produces
    matches but is omitted from ``item_ids``. The benchmark is broadcast in blocks of about ``block_bytes``, and the
    documents are scanned once per ``pass_bytes`` of it. Documents and items are never truncated. Existing columns
    are preserved unless they have one of the names above. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")

    def add_matches(rows: DataFrame, blocks: list[Broadcast]) -> DataFrame:
        search_udf = make_text_udf(
            partial(_search_shard, blocks=blocks, window=window),
            _MATCHES_SCHEMA,
            SHARD_BYTES,
        )
        return with_struct_fields(rows, search_udf("text"))

    def find_matches_by_digest(blocks: list[Broadcast]) -> DataFrame:
        hits = add_matches(docs.select("text"), blocks).where("size(matches) > 0")
        return _materialize_pass(
            hits.selectExpr(
                "sha2(text, 256) AS digest", "matches", "item_ids"
            ).distinct(),
            blocks,
        )

    passes = _broadcast_passes(benchmark, window, block_bytes, pass_bytes)
    annotated = add_matches(docs, next(passes))
    extra_matches = list(map(find_matches_by_digest, passes))
    if extra_matches:
        annotated = _merge_matches(annotated, union_all(extra_matches))
    return annotated.withColumns(
        {
            "item_ids": expr("array_sort(array_distinct(array_compact(item_ids)))"),
            "n_hit": expr(_MATCHED_WORD_COUNT),
            "longest_match": expr("coalesce(array_max(matches.length), 0)"),
        }
    ).withColumn(
        "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    wrapped = docs.select(struct("*").alias("row"), "text")
    return (
        find_contamination(wrapped, benchmark, **options)
        .where("NOT contaminated")
        .select("row.*")
    )


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Find each item's longest run of words in any document (``doc_id``, ``text``), with no minimum length.

    Returns ``item_id`` (as a string), ``length``, and the location: ``doc_id``, ``doc_start`` and
    ``item_start``, in words. Ties go to the lowest location. Items that share no word with the corpus
    and documents with a null id are excluded.
    """
    rows = docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    schema = "item_id STRING, length BIGINT, doc_id BIGINT, doc_start BIGINT, item_start BIGINT"
    per_shard = union_all(
        _materialize_pass(
            rows.mapInArrow(partial(_longest_in_shards, blocks=blocks), schema), blocks
        )
        for blocks in _broadcast_passes(benchmark, WINDOW, block_bytes, pass_bytes)
    )
    best = per_shard.groupBy("item_id").agg(
        expr("min(struct(-length AS rank, doc_id, doc_start, item_start)) AS b")
    )
    return best.selectExpr(
        "item_id", "-b.rank AS length", "b.doc_id", "b.doc_start", "b.item_start"
    )


class _BenchmarkItems(NamedTuple):
    """Benchmark items encoded as word hashes. Item ``i`` starts at ``bounds[i]`` and is zero-terminated."""

    ids: pa.Array
    hashes: np.ndarray
    bounds: np.ndarray

    def shortest_matches(self, window: int) -> np.ndarray:
        """Return the minimum qualifying match length for each suffix."""
        min_lengths = np.full(len(self.hashes), window)
        min_lengths[self.bounds[:-1]] = np.minimum(np.diff(self.bounds) - 1, window)
        return min_lengths


class _BenchmarkBlock:
    """A block of benchmark ``items``, with the positions of their full-length windows sorted by tag."""

    def __init__(self, rows: pa.Table, window: int):
        words = Words.of(rows["text"], ALPHANUMERIC, lower=True)
        hashes = np.insert(words.hashes, words.bounds[1:], 0)
        bounds = lengths_to_bounds(words.counts + 1)
        self.items = _BenchmarkItems(rows["item_id"].combine_chunks(), hashes, bounds)
        positions = concat_ranges(bounds[:-1], words.window_counts(window))
        tags = _window_tags(hashes, window)[positions]
        order = np.argsort(tags)
        self._tags = tags[order]
        self._places = positions[order].astype(np.uint32)
        self._short_items = bounds[:-1][words.counts < window]

    def in_question(self, shard: _Shard) -> tuple[_BenchmarkItems, np.ndarray]:
        """Return the items that may match the shard and a boolean mask of their candidate suffixes."""
        candidates = np.append(
            self._places[shard.among_windows(self._tags)], self._short_items
        )
        ids, hashes, bounds = self.items
        selected = distinct(segment_at(bounds, candidates))
        positions = concat_ranges(bounds[selected], np.diff(bounds)[selected])
        return (
            _BenchmarkItems(
                ids.take(selected),
                hashes[positions],
                lengths_to_bounds(np.diff(bounds)[selected]),
            ),
            index_in(positions, candidates) >= 0,
        )


class _Shard:
    """Documents concatenated into one symbol sequence with a suffix array. Document ``i`` starts at ``bounds[i]``."""

    def __init__(self, texts: pa.Array, window: int):
        words = Words.of(texts, ALPHANUMERIC, lower=True)
        self._vocabulary, codes = factorize(words.hashes)
        self.bounds = lengths_to_bounds(words.counts + 1)
        self.index = SuffixArray(np.insert(codes + 1, words.bounds[1:], BREAK))
        self._tags = np.sort(_window_tags(words.hashes, window))
        self._sieve = np.zeros(1 << 32 - _FILTER_SHIFT, bool)
        self._sieve[self._tags >> _FILTER_SHIFT] = True

    def spell(self, items: _BenchmarkItems) -> np.ndarray:
        """Encode items with this shard's vocabulary. Out-of-vocabulary words map to ``BREAK``."""
        return index_in(items.hashes, self._vocabulary) + 1

    def among_windows(self, tags: np.ndarray) -> np.ndarray:
        """Return the indices of the sorted ``tags`` that also occur in this shard."""
        candidates = np.flatnonzero(self._sieve[tags >> _FILTER_SHIFT])
        insertion_points = np.searchsorted(self._tags[:-1], tags[candidates])
        return candidates[self._tags[insertion_points] == tags[candidates]]


def _window_tags(hashes: np.ndarray, window: int) -> np.ndarray:
    return window_hashes(hashes, window).astype(np.uint32)


def _broadcast_passes(
    benchmark: DataFrame, window: int, block_bytes: int, pass_bytes: int
) -> Iterator[list[Broadcast]]:
    """Collect and broadcast benchmark blocks one at a time, yielding one or more batches of up to ``pass_bytes``."""
    staged = stage(
        benchmark.selectExpr("string(item_id) AS item_id", "text").distinct()
    )
    num_blocks = staged.size // block_bytes + 1
    bucketed = staged.frame.selectExpr(
        "*", f"pmod(xxhash64(item_id, text), {num_blocks}) AS block"
    )
    for block_ids in batched(range(num_blocks), max(pass_bytes // block_bytes, 1)):
        blocks = (
            _BenchmarkBlock(bucketed.where(f"block = {block_id}").toArrow(), window)
            for block_id in block_ids
        )
        yield [benchmark.sparkSession.sparkContext.broadcast(block) for block in blocks]


def _materialize_pass(results: DataFrame, blocks: list[Broadcast]) -> DataFrame:
    """Materialize the results of one pass over the corpus, then destroy its broadcasts to free memory."""
    materialized = stage(results).frame
    for block in blocks:
        block.destroy()
    return materialized


def _search_shard(texts: pa.Array, blocks: list[Broadcast], window: int) -> pa.Array:
    shard = _Shard(texts, window)
    index, bounds = shard.index, shard.bounds
    parts, candidate_masks = zip(*(block.value.in_question(shard) for block in blocks))
    items = _BenchmarkItems(
        pa.concat_arrays([part.ids for part in parts]),
        np.concatenate([part.hashes for part in parts]),
        lengths_to_bounds(np.concatenate([np.diff(part.bounds) for part in parts])),
    )
    min_lengths = items.shortest_matches(window)
    match_lengths = np.zeros(bounds[-1], np.int64)
    pair_chunks = [np.empty(0, np.int64)]
    for matches in index.search(
        shard.spell(items),
        np.flatnonzero(np.concatenate(candidate_masks)),
        thorough=window,
    ):
        matches = matches.among(min_lengths[matches.suffixes] <= matches.length)
        unique = matches.among(np.unique(matches.low, return_index=True)[1])
        match_lengths[index.positions(unique)] = matches.length
        windows = matches.among(min_lengths[matches.suffixes] == matches.length)
        if len(windows.suffixes):
            pair_chunks.append(_doc_item_pairs(index, bounds, items, windows))

    starts = np.flatnonzero(match_lengths)
    max_ends = np.maximum.accumulate(starts + match_lengths[starts])
    starts = starts[np.diff(max_ends, prepend=0) > 0]
    spans = struct_column(
        start=starts - bounds[segment_at(bounds, starts)], length=match_lengths[starts]
    )
    pairs = distinct(np.concatenate(pair_chunks))
    return struct_column(
        n_words=np.diff(bounds) - 1,
        matches=list_column(spans, np.searchsorted(starts, bounds)),
        item_ids=list_column(
            items.ids.take(pairs & 0xFFFFFFFF),
            np.searchsorted(pairs >> 32, range(len(bounds))),
        ),
    )


def _doc_item_pairs(
    index: SuffixArray, bounds: np.ndarray, items: _BenchmarkItems, windows: Matches
) -> np.ndarray:
    """Return packed ``document << 32 | item`` pairs for the documents that contain each window.

    A window repeated within an item or a document is paired only once.
    """
    _, first_indices, inverse = np.unique(
        windows.low, return_index=True, return_inverse=True
    )
    unique = windows.among(first_indices)
    window_docs = distinct(
        segment_ids(unique.high - unique.low) << 32
        | segment_at(bounds, index.positions(unique))
    )
    window_items = distinct(inverse << 32 | segment_at(items.bounds, windows.suffixes))
    doc_bounds = np.searchsorted(window_docs >> 32, range(len(first_indices) + 1))
    counts = np.diff(doc_bounds)[window_items >> 32]
    docs = (
        window_docs[concat_ranges(doc_bounds[window_items >> 32], counts)] & 0xFFFFFFFF
    )
    return docs << 32 | np.repeat(window_items & 0xFFFFFFFF, counts)


def _longest_in_shards(
    batches: Iterator[pa.RecordBatch], blocks: list[Broadcast]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's longest match across all shards of a partition."""
    best_by_block = [np.empty((0, 5), np.int64)] * len(blocks)
    for docs in rechunk_batches(batches, SHARD_BYTES):
        docs = docs.sort_by("doc_id")
        shard = _Shard(docs["text"], WINDOW)
        for i, block in enumerate(blocks):
            best = np.vstack(
                [
                    best_by_block[i],
                    _locate_matches(
                        shard, docs["doc_id"].to_numpy(), block.value.items
                    ),
                ]
            )
            best = best[np.lexsort(best.T[::-1])]
            best_by_block[i] = best[np.unique(best[:, 0], return_index=True)[1]]
    for block, best in zip(blocks, best_by_block):
        item_indices, neg_lengths, *location = best.T.copy()
        names = ["item_id", "length", "doc_id", "doc_start", "item_start"]
        yield pa.record_batch(
            [block.value.items.ids.take(item_indices), -neg_lengths, *location], names
        )


def _locate_matches(
    shard: _Shard, doc_ids: np.ndarray, items: _BenchmarkItems
) -> np.ndarray:
    """Return each matching suffix's item index, and the negated length and first location of its longest match."""
    index, bounds = shard.index, shard.bounds
    lengths, starts = np.zeros((2, len(items.hashes)), np.int64)
    for matches in index.search(
        shard.spell(items), np.arange(len(items.hashes)), thorough=WINDOW
    ):
        _, first_indices, inverse = np.unique(
            matches.low, return_index=True, return_inverse=True
        )
        unique = matches.among(first_indices)
        min_starts = np.minimum.reduceat(
            index.positions(unique), lengths_to_bounds(unique.high - unique.low)[:-1]
        )
        lengths[matches.suffixes], starts[matches.suffixes] = (
            matches.length,
            min_starts[inverse],
        )
    suffixes = np.flatnonzero(lengths)
    item_indices = segment_at(items.bounds, suffixes)
    doc_indices = segment_at(bounds, starts[suffixes])
    location = (
        doc_ids[doc_indices],
        starts[suffixes] - bounds[doc_indices],
        suffixes - items.bounds[item_indices],
    )
    return np.column_stack([item_indices, -lengths[suffixes], *location])


def _merge_matches(annotated: DataFrame, extra_matches: DataFrame) -> DataFrame:
    """Merge in the matches from later passes, joining on the text digest."""
    extra = unused_column_name(annotated)
    join_key = f"{extra}_key"
    by_digest = extra_matches.groupBy(col("digest").alias(join_key)).agg(
        struct(
            *(
                flatten(collect_list(name)).alias(name)
                for name in ("matches", "item_ids")
            )
        ).alias(extra)
    )
    joined = lookup_join(
        annotated.withColumn(join_key, sha2("text", 256)),
        stage(by_digest),
        join_key,
        "left",
    )
    merged = joined.withColumns(
        {
            name: expr(f"coalesce(array_union({name}, {extra}.{name}), {name})")
            for name in ("matches", "item_ids")
        }
    )
    is_contained = "other != own AND other.start <= own.start AND other.start + other.length >= own.start + own.length"
    maximal = expr(
        f"sort_array(filter(matches, own -> NOT exists(matches, other -> {is_contained})))"
    )
    return merged.withColumn("matches", nvl2(col(extra), maximal, col("matches"))).drop(
        join_key, extra
    )
