"""Compute 64-bit hashes of the words, word n-grams and shingle sets in a text column.

All operations are vectorised over the UTF-8 bytes of a batch of texts, with no per-word Python objects.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from claimweave.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_values,
    lengths_to_bounds,
    mix64,
    odd_constants,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

# Byte classes: lookup tables marking which byte values can be part of a word.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 0x7F or bytes([value]).isalnum() for value in range(256))

# Never occurs in UTF-8, so it is safe as padding and as a text boundary marker.
PAD_BYTE = 0xFF

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_bytes(
    texts: pa.Array | pa.ChunkedArray, lower: bool = False
) -> tuple[bytes, np.ndarray]:
    """Return the concatenated text bytes and their bounds. ``lower`` lowercases ASCII letters only."""
    values, bounds = binary_values(texts, np.uint8)
    return values.tobytes().lower() if lower else values.tobytes(), bounds


def byte_class_mask(data: bytes, byte_class: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(byte_class), bool)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


class Words:
    """The words in a batch of texts, defined as maximal runs of bytes in one byte class.

    Word ``i`` is ``data[starts[i]:stops[i]]``; text ``t`` has the words ``bounds[t]:bounds[t + 1]``.
    ``cuts`` lists additional byte offsets that force a word boundary.
    """

    def __init__(
        self,
        data: bytes,
        byte_bounds: np.ndarray,
        byte_class: bytes,
        cuts: np.ndarray | None = None,
    ):
        is_word_byte = byte_class_mask(data, byte_class)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
        continues_word[byte_bounds] = False
        if cuts is not None:
            continues_word[cuts] = False
        self.data, self.byte_bounds = data, byte_bounds
        self.starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self.stops = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, byte_bounds)
        self.counts = np.diff(self.bounds)
        self.hashes = hash_slices(data, self.starts, self.stops - self.starts)

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        byte_class: bytes = NOT_SPACE,
        lower: bool = False,
    ) -> Words:
        return cls(*text_bytes(texts, lower), byte_class)

    def window_counts(self, width: int) -> np.ndarray:
        """Count the sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text bounds. A text with 1 to ``width`` words yields one shingle."""
        padded_bounds = lengths_to_bounds(self.counts + width)
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[concat_ranges(padded_bounds[:-1], self.counts)] = self.hashes
        counts = np.maximum(self.window_counts(width), self.counts > 0)
        return window_hashes(padded, width)[
            concat_ranges(padded_bounds[:-1], counts)
        ], lengths_to_bounds(counts)


def hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each non-empty slice of ``data`` in 8-byte blocks."""
    blocks = sliding_uint64_view(data)
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_slices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_slices] - 1) >> 3
    slice_ids = np.repeat(long_slices, extra_block_counts)
    offsets = 8 * concat_ranges(1, extra_block_counts)
    tail_blocks = blocks[starts[slice_ids] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[slice_ids] - offsets, mode="clip"
    )
    np.add.at(
        hashes,
        slice_ids,
        mix64(tail_blocks - offsets.view(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position."""
    total = np.zeros(len(hashes), np.uint64)
    for shift, factor in enumerate(odd_constants(width)[: len(hashes)]):
        total[: len(hashes) - shift] += hashes[shift:] * factor
    return mix64(total)


def deduplicate_segments(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each segment in place and return its distinct values, along with the new bounds."""
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_first = run_start_mask(values)
    is_first[bounds[bounds < len(values)]] = True
    return values[is_first], lengths_to_bounds(segment_sums(is_first, bounds))
