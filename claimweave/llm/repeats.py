"""Remove passages that already appear in an earlier document, using fixed-block anchors.

When a document is split into non-overlapping blocks of half the ``window`` length, every sequence of
``window`` words contains at least one complete block. It is therefore sufficient to:

1. index those blocks and probe the index with a block-length rolling window at every word;
2. extend each hit left and right to the full windows that contain it, and compare those;
3. merge the windows that also appear in an earlier document into maximal repeated spans.

Hits are never compared pairwise. A passage shared by a million documents costs one record per
shard, and only its earliest document is tracked.

Windows are compared by a 64-bit hash within a bucket chosen by an independent hash. Bucket size stays
constant as the corpus grows, so the false positive probability per window stays below 1 in 10**13.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from claimweave.functions.sql import identifier
from claimweave.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_column,
    lengths_to_bounds,
    factorize,
    index_in,
    list_column,
    mix64,
    segment_at,
    concat_ranges,
    run_start_mask,
    segment_sums,
    struct_column,
)
from claimweave.llm.shards import (
    Shards,
    bucket_of,
    apply_per_bucket,
    pack_messages,
    message_schema,
    unpack_messages,
    unpack_with_senders,
)
from claimweave.llm.words import Words, window_hashes

SHARD_BYTES = 4 << 20

# An anchor's two lowest bits are flags: whether it is an aligned block, and whether it recurs within its shard.
_IS_BLOCK, _RECURS, _FLAG_BITS = 1, 2, 2

_RESULT_SCHEMA = (
    "text STRING, n_words BIGINT, n_removed BIGINT, "
    "repeats ARRAY<STRUCT<start: BIGINT, length: BIGINT, first_doc_id: BIGINT>>"
)


def remove_repeats(
    docs: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also appears in a row with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Matching uses the original
    input, not the deduplicated text, and repeats within a document are allowed. Whitespace after a removed
    word is also removed; everything else is preserved byte for byte. Other columns are kept, and these are added:

    * ``n_words`` (before removal) and ``n_removed``
    * ``repeats``: the ``start`` and ``length``, in words, of each maximal removed span, and the
      ``first_doc_id`` that contains its first window

    Null text stays null and counts as zero words. Rows with the same id are not deduplicated against each
    other, so duplicate rows get identical results. Rows with a null id are unchanged and do not affect other
    rows. Texts are searched in full regardless of length, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = {
        f"column_{i}": name
        for i, name in enumerate(docs.columns)
        if name.lower() not in result_schema.names
    }
    input_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "text",
        *(f"{identifier(name)} AS {alias}" for alias, name in passthrough.items()),
    )
    shards = Shards(input_df, shard_bytes)
    options = {"window": window, "buckets": shards.count}

    anchors = shards.apply(partial(_emit_anchors, **options), message_schema("anchor"))
    hits = apply_per_bucket(
        anchors, shards.count, _probe_blocks, message_schema("anchor")
    )
    extensions = shards.receive(
        hits, partial(_extend_hits, **options), message_schema("hash", "doc_id")
    )
    confirmed = apply_per_bucket(
        extensions, shards.count, _compare_extensions, message_schema("hash", "doc_id")
    )
    output_schema = StructType(
        [*(input_df.schema[alias] for alias in passthrough), *result_schema]
    )
    deduped = shards.receive(
        confirmed, partial(_cut_repeats, window=window), output_schema
    )

    restored = deduped.select(
        *(col(alias).alias(name) for alias, name in passthrough.items()),
        *result_schema.names,
    )
    input_columns = [
        name for name in docs.columns if name.lower() not in result_schema.names[1:]
    ]
    return restored.select(*map(identifier, input_columns), *result_schema.names[1:])


def _block_length(window: int) -> int:
    return (window + 1) // 2


def _window_starts(
    docs: pa.Table, words: Words, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and per-document counts of ``width``-word windows, skipping null ids."""
    counts = words.window_counts(width) * docs["doc_id"].is_valid().to_numpy()
    return concat_ranges(words.bounds[:-1], counts), counts


def _doc_ids_at(docs: pa.Table, words: Words, positions: np.ndarray) -> np.ndarray:
    return docs["doc_id"].fill_null(0).to_numpy()[segment_at(words.bounds, positions)]


def _emit_anchors(shard: int, docs: pa.Table, window: int, buckets: int) -> pa.Table:
    """Emit each distinct block-length rolling window as a 30-bit fingerprint with two flag bits.

    A fingerprint collision only adds a false hit, which is rejected after extension.
    """
    words = Words.of(docs["text"])
    block_len = _block_length(window)
    starts, counts = _window_starts(docs, words, block_len)
    keys = window_hashes(words.hashes, block_len)[starts] >> _FLAG_BITS << _FLAG_BITS
    keys |= concat_ranges(0, counts) % block_len == 0
    keys.sort()
    # Deduplicate by keeping the last key for each window, since aligned blocks sort after the others.
    is_first = run_start_mask(keys >> _FLAG_BITS)
    keys[~is_first] |= _RECURS
    keys = keys[np.roll(is_first, -1)]
    return pack_messages(bucket_of(keys, buckets), shard, anchor=keys.astype(np.uint32))


def _probe_blocks(bucket: int, parcels: pa.Table) -> pa.Table:
    """Send back to each shard its anchors that match a block occurring more than once."""
    anchors, shards = unpack_with_senders(parcels, "anchor", np.uint32)
    block_index = anchors[anchors & _IS_BLOCK > 0] >> _FLAG_BITS
    block_ids = index_in(anchors >> _FLAG_BITS, block_index)
    matched = np.flatnonzero(block_ids >= 0)
    occurrences = np.bincount(block_ids[matched], 1 + (anchors[matched] & _RECURS > 0))
    hits = matched[occurrences[block_ids[matched]] > 1]
    return pack_messages(shards[hits], bucket, anchor=anchors[hits] >> _FLAG_BITS)


def _extend_hits(
    shard: int, docs: pa.Table, hits: pa.Table, window: int, buckets: int
) -> pa.Table:
    """Extend hits to full windows and emit each window with its minimum and maximum doc id in this shard."""
    words = Words.of(docs["text"])
    block_len = _block_length(window)
    anchors = window_hashes(words.hashes, block_len)
    cumulative_hits = lengths_to_bounds(
        index_in(
            anchors.astype(np.uint32) >> _FLAG_BITS,
            unpack_messages(hits, "anchor", np.uint32),
        )
        >= 0
    )
    starts, _ = _window_starts(docs, words, window)
    starts = starts[
        cumulative_hits[starts + window - block_len + 1] > cumulative_hits[starts]
    ]

    hashes, codes = factorize(window_hashes(words.hashes, window)[starts])
    addresses = np.empty(len(hashes), np.int32)
    addresses[codes] = bucket_of(
        mix64(anchors[starts] * GOLDEN_RATIO_64 + anchors[starts + window - block_len]),
        buckets,
    )
    doc_ids = _doc_ids_at(docs, words, starts)
    min_ids = _min_by_group(doc_ids, codes, len(hashes))
    max_ids = ~_min_by_group(~doc_ids, codes, len(hashes))
    indices = np.append(np.arange(len(hashes)), np.flatnonzero(min_ids != max_ids))
    return pack_messages(
        addresses[indices],
        shard,
        hash=hashes[indices],
        doc_id=np.append(min_ids, max_ids[min_ids != max_ids]),
    )


def _compare_extensions(bucket: int, parcels: pa.Table) -> pa.Table:
    """Send each window's earliest doc id to the shards that contain the window in a later document."""
    hashes, shards = unpack_with_senders(parcels, "hash", np.uint64)
    doc_ids = unpack_messages(parcels, "doc_id", np.int64)
    unique_hashes, codes = factorize(hashes)
    min_ids = _min_by_group(doc_ids, codes, len(unique_hashes))[codes]
    is_duplicate = doc_ids > min_ids
    return pack_messages(
        shards[is_duplicate],
        bucket,
        hash=hashes[is_duplicate],
        doc_id=min_ids[is_duplicate],
    )


def _cut_repeats(
    shard: int, docs: pa.Table, confirmed: pa.Table, window: int
) -> pa.Table:
    words = Words.of(docs["text"])
    starts, _ = _window_starts(docs, words, window)
    matches = index_in(
        window_hashes(words.hashes, window)[starts],
        unpack_messages(confirmed, "hash", np.uint64),
    )
    starts = starts[matches >= 0]
    source_ids = unpack_messages(confirmed, "doc_id", np.int64)[matches[matches >= 0]]
    is_duplicate = _doc_ids_at(docs, words, starts) > source_ids
    starts = starts[is_duplicate]
    source_ids = source_ids[is_duplicate]

    is_span_start = run_start_mask(segment_at(words.bounds, starts))
    is_span_start[1:] |= np.diff(starts) > window
    first = starts[is_span_start]
    stop = starts[np.roll(is_span_start, -1)] + window
    doc_idx = segment_at(words.bounds, first)
    bounds = np.searchsorted(first, words.bounds)
    repeats = struct_column(
        start=first - words.bounds[doc_idx],
        length=stop - first,
        first_doc_id=source_ids[is_span_start],
    )

    passthrough = docs.drop_columns(["doc_id", "text", "shard"])
    return pa.table(
        dict(zip(passthrough.column_names, passthrough.columns))
        | {
            "text": pc.if_else(
                docs["text"].is_valid(), _remove_word_spans(words, first, stop), None
            ),
            "n_words": words.counts,
            "n_removed": segment_sums(stop - first, bounds),
            "repeats": list_column(repeats, bounds),
        }
    )


def _remove_word_spans(words: Words, first: np.ndarray, stop: np.ndarray) -> pa.Array:
    """Return the texts with the word spans ``[first, stop)`` and their trailing whitespace removed."""
    text_ends = words.byte_bounds[segment_at(words.bounds, first) + 1]
    gap_starts = words.starts[first]
    gap_ends = np.minimum(np.append(words.starts, len(words.data))[stop], text_ends)
    kept_ranges = zip([0, *gap_ends.tolist()], [*gap_starts.tolist(), len(words.data)])
    kept_bytes = np.frombuffer(
        b"".join(words.data[start:end] for start, end in kept_ranges), np.uint8
    )
    cumulative_removed = lengths_to_bounds(gap_ends - gap_starts)[
        np.searchsorted(first, words.bounds)
    ]
    return binary_column(kept_bytes, words.byte_bounds - cumulative_removed).view(
        pa.string()
    )


def _min_by_group(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    minimums = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums
