"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024, "Dataset Decomposition").

Each document is split into sequences according to the binary representation of its length.
Sequences of equal length form a bucket, so a batch drawn from one bucket needs no padding and never
attends across documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from claimweave.llm.arrays import binary_column, lengths_to_bounds, segment_ids
from claimweave.llm.batches import rechunk_batches, with_group_offsets
from claimweave.llm.tokens import Vocabulary
from claimweave.operators.stages import stage

_PIECES_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, bucket INT, place BIGINT, ids BINARY"


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int = 2048
) -> DataFrame:
    """Tokenise (``doc_id``, ``text``) rows and split them into sequences whose lengths are powers of two.

    Returns one row per sequence: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``bucket`` (log2 of the length), ``sequence_id`` and ``ids`` (little-endian
    unsigned 32-bit). Sequence ids are contiguous from 0, ordered by bucket and then by input order.
    Tokens are materialised once and never shuffled.

    Every document ends with the vocabulary's end token, so a null or empty text gives one sequence of
    length 1, and a long text gives as many ``max_length`` sequences as it fills. Duplicate rows and rows
    with a null id are packed like any other. Other columns are ignored, and empty input gives empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    max_exponent = max_length.bit_length() - 1

    def split_into_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(max_exponent + 1, np.int64)
        for chunk in rechunk_batches(batches):
            token_ids, doc_bounds = vocabulary.encode(chunk["text"])
            doc_indices, buckets = decompose(np.diff(doc_bounds), max_exponent)
            sequence_bounds = lengths_to_bounds(1 << buckets)
            running_counts = bucket_counts + np.cumsum(
                buckets[:, None] == np.arange(max_exponent + 1), axis=0
            )
            bucket_counts = running_counts[-1]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": sequence_bounds[:-1] - doc_bounds[doc_indices],
                    "length": 1 << buckets,
                    "doc_tokens": np.diff(doc_bounds)[doc_indices],
                    "bucket": buckets.astype(np.int32),
                    "place": running_counts[np.arange(len(buckets)), buckets] - 1,
                    "ids": binary_column(token_ids.astype("<u4"), sequence_bounds),
                }
            )

    sequences = docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        split_into_sequences, _PIECES_SCHEMA
    )
    staged = stage(sequences.withColumn("part", spark_partition_id())).frame
    return with_group_offsets(staged, ["bucket", "part"], "1").selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "bucket",
        "group_start + place AS sequence_id",
        "ids",
    )


def decompose(lengths: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Decompose each length into a sum of powers of two up to ``2 ** top``, largest first.

    Returns each term's index into ``lengths`` and its exponent.
    """
    exponents = np.arange(top, -1, -1)
    term_counts = lengths[:, None] >> exponents
    term_counts[:, 1:] &= 1
    length_indices, exponent_indices = np.divmod(
        segment_ids(term_counts.ravel()), top + 1
    )
    return length_indices, exponents[exponent_indices]
