"""Threshold-scaled document sketches (Broder, 1997; Irber et al., 2022, "FracMinHash").

A sketch is the sorted array of all shingle hashes in the lowest ``1 / scale`` of the hash range.
Shingle sampling is independent of the document, so sketches grow with text length, merge by union,
and can estimate both containment (such as a paragraph in a book) and similarity between texts.

A short text may have no hash below the threshold, so a *fingerprint* pairs the sketch with a digest of all
shingles. The digest distinguishes such texts and is not used in any estimate.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
)

from claimweave.llm.arrays import (
    lengths_to_bounds,
    list_column,
    segment_sums,
    struct_column,
)
from claimweave.llm.batches import make_text_udf
from claimweave.llm.words import Words, deduplicate_segments
from claimweave.operators.joins import lookup_join

SCALE = 8

_FINGERPRINT_SCHEMA = "sketch ARRAY<BIGINT>, digest BIGINT"


def fingerprint(text: Column | str, scale: int = SCALE, width: int = 5) -> Column:
    """Compute the ``sketch`` and ``digest`` of all ``width``-word shingles in a text, after lowercasing A-Z.

    A text with fewer words is a single shingle. A text that is null or has no words gets an empty sketch and digest 0.
    """
    if min(scale, width) < 1:
        raise ValueError("scale and width must be positive")
    return make_text_udf(
        partial(_compute_fingerprints, highest=_max_hash(scale), width=width),
        _FINGERPRINT_SCHEMA,
    )(text)


def sketch(text: Column | str, scale: int = SCALE, width: int = 5) -> Column:
    """Return the sketch field of a text's :func:`fingerprint`."""
    return fingerprint(text, scale, width)["sketch"]


def with_sketches(docs: DataFrame, scale: int = SCALE, width: int = 5) -> DataFrame:
    """Add a ``sketch`` column with the :func:`sketch` of each ``text``.

    Identical texts, including duplicate rows, get identical sketches. Sketch size grows with the text and is not capped.
    An existing ``sketch`` column is replaced and other columns are kept. Empty input produces empty output.
    """
    return docs.withColumn("sketch", sketch("text", scale, width))


def downsample_sketch(sketch_col: Column | str, scale: int) -> Column:
    """Downsample a sketch to the one the same text would have at a larger scale."""
    return F.filter(sketch_col, lambda value: value <= _max_hash(scale))


def merge(left: Column | str, right: Column | str) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return sort_array(array_union(left, right))


def resemblance(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles; null if both sketches are empty."""
    n_shared = size(array_intersect(left, right))
    return try_divide(n_shared, size(left) + size(right) - n_shared)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the :func:`resemblance` of two fingerprints. If null, use 1 for matching digests and 0 otherwise."""
    digests_match = (left["digest"] == right["digest"]).cast("double")
    return coalesce(resemblance(left["sketch"], right["sketch"]), digests_match)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of the query's shingles found in the reference; null if the query sketch is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def containment_in_collection(queries: DataFrame, collection: DataFrame) -> DataFrame:
    """Estimate the :func:`containment` of each row (``doc_id``, ``sketch``) in a collection's merged ``sketch``.

    The merged sketch remains a DataFrame of hashes, so the collection can be any size. Rows with the same
    id are also merged. Returns ``doc_id`` and ``containment``.
    """
    known_hashes = collection.select(
        explode("sketch").alias("hash"), lit(1).alias("known")
    ).distinct()
    query_hashes = queries.select(
        "doc_id", explode_outer("sketch").alias("hash")
    ).distinct()
    fraction = try_divide(count("known"), count("hash"))
    return (
        lookup_join(query_hashes, known_hashes, "hash", "left")
        .groupBy("doc_id")
        .agg(fraction.alias("containment"))
    )


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint as ``<digest>:<sketch>``, using 16 hexadecimal digits per value."""

    def to_hex(value: Column) -> Column:
        return lpad(F.hex(value), 16, "0")

    sketch_hex = array_join(transform(fingerprint_col["sketch"], to_hex), "")
    return lower(concat_ws(":", to_hex(fingerprint_col["digest"]), sketch_hex))


def _max_hash(scale: int) -> int:
    return (1 << 63) // scale - 1


def _compute_fingerprints(texts: pa.Array, highest: int, width: int) -> pa.Array:
    hashes, bounds = Words.of(texts, lower=True).shingles(width)
    hashes = (hashes >> 1).view(np.int64)
    in_sketch = hashes <= highest
    sketches = list_column(
        *deduplicate_segments(
            hashes[in_sketch], lengths_to_bounds(segment_sums(in_sketch, bounds))
        )
    )
    return struct_column(sketch=sketches, digest=segment_sums(hashes, bounds))
