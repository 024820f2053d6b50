"""Nearest neighbours by inner product, cosine or Euclidean distance, as a block matrix join.

Vectors are packed into *blocks*, which are assigned round-robin to *panels* of bounded size. Each task takes one
query panel and one candidate panel, and multiplies their blocks as int8 tiles (:mod:`claimweave.llm.product_tiles`).
The sorted partial results of all panels are then combined by a heap merge with bounded fan-in.

Vectors are never collected to the driver, and partitioning does not depend on values, so duplicates cause no skew.
The cost is the number of queries times the number of candidates. Query panels are processed sequentially, so that
the shuffle files never hold more than one copy of the candidates.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence, sqrt
from pyspark.sql.types import FloatType

from claimweave.llm.arrays import (
    binary_column,
    binary_values,
    lengths_to_bounds,
    concat_ranges,
    run_start_mask,
)
from claimweave.llm.product_tiles import QuantizedBlock, DistanceTopKHeaps, TopKHeaps
from claimweave.llm.shards import group_round_robin
from claimweave.llm.vectors import to_matrices_by_width
from claimweave.operators.stages import Stage, stage, union_all
from claimweave.session import (
    core_count,
    eager_shuffle_cleanup,
    shuffle_partition_count,
)

MEASURES = ("inner_product", "cosine", "distance")

PANEL_BYTES = 32 << 20

# Tile dimensions, chosen so that a tile roughly fits in the CPU cache.
QUERY_ROWS, CANDIDATE_ROWS = 128, 1_024

# Number of panels whose partial results are merged in one step.
FAN_IN = 128

_BLOCK_BYTES = 256 << 10
_PARTIAL_RESULTS_SCHEMA = "block BIGINT, panel INT, query_ids BINARY, counts BINARY, minus_scores BINARY, ids BINARY"
_NEIGHBOURS_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"

Ranking = list[tuple[float, int]]


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    skip_own: bool = True,
    panel_bytes: int = PANEL_BYTES,
    measure: str = "inner_product",
) -> DataFrame:
    """Find the ``k`` nearest candidates for each query. Both inputs have ``vec_id`` and ``embedding`` columns.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the ``measure`` of the original vectors in
    double precision. Nearest means the largest "inner_product" or "cosine", or the smallest Euclidean "distance".
    The search is exact. Ties go to the smaller id, and a query with fewer than ``k`` candidates gets all of them.
    With ``skip_own``, candidates that have the query's id are excluded.

    A row is skipped if its id is null, or if its vector is null, empty or zero, contains a null or non-finite
    element, or would overflow when squared. Vectors are never truncated, and are compared only with those of the
    same dimension. Duplicate rows count as separate queries and candidates. Other columns are ignored, and empty
    input gives empty output.
    """
    if min(k, panel_bytes) < 1:
        raise ValueError("k and panel_bytes must be positive")
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, not {measure!r}")
    spark = queries.sparkSession
    all_float32 = all(
        df.schema["embedding"].dataType.elementType == FloatType()
        for df in (queries, candidates)
    )
    stored_as = np.float32 if all_float32 and measure != "cosine" else np.float64
    query_stage = _build_blocks(queries, QUERY_ROWS, stored_as, measure)
    candidate_stage = _build_blocks(candidates, CANDIDATE_ROWS, stored_as, measure)
    make_heaps = partial(
        DistanceTopKHeaps if measure == "distance" else TopKHeaps,
        k=k,
        skip_own=skip_own,
    )
    n_passes = query_stage.size // panel_bytes + 1
    n_panels = max(core_count(spark), candidate_stage.size // panel_bytes + 1)

    def search(
        key: tuple[pa.Scalar], query_blocks: pa.Table, candidate_blocks: pa.Table
    ) -> pa.Table:
        return _search_panel(
            key[0].as_py(), query_blocks, candidate_blocks, stored_as, k, make_heaps
        )

    def run_pass(pass_index: int) -> DataFrame:
        query_df = query_stage.frame.where(f"place % {n_passes} = {pass_index}")
        query_df = query_df.withColumn(
            "panel", explode(sequence(lit(0), lit(n_panels - 1)))
        )
        candidate_df = candidate_stage.frame.withColumn(
            "panel", expr(f"int(place % {n_panels})")
        )
        cogrouped = group_round_robin(query_df, "panel", n_panels).cogroup(
            group_round_robin(candidate_df, "panel", n_panels)
        )
        return _merge_panels(
            cogrouped.applyInArrow(search, _PARTIAL_RESULTS_SCHEMA), n_panels, k
        )

    with eager_shuffle_cleanup(spark):
        staged_results = [
            stage(run_pass(pass_index)).frame for pass_index in range(n_passes - 1)
        ]
    neighbours = union_all([*staged_results, run_pass(n_passes - 1)])
    return (
        neighbours.withColumn("score", sqrt(F.abs("score")))
        if measure == "distance"
        else neighbours
    )


def _build_blocks(rows: DataFrame, most: int, stored_as: type, measure: str) -> Stage:
    """Pack valid vectors into numbered blocks of up to ``most`` rows; ``place`` is consecutive within a partition."""
    vectors = rows.where("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )
    pack = partial(_pack_blocks, most=most, stored_as=stored_as, measure=measure)
    packed = vectors.mapInArrow(pack, "width INT, ids BINARY, vectors BINARY")
    numbered = packed.selectExpr("*", "monotonically_increasing_id() AS block")
    return stage(
        numbered.selectExpr("*", f"(block DIV {2**33}) + block % {2**33} AS place")
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], most: int, stored_as: type, measure: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in to_matrices_by_width(batch["embedding"]):
            is_valid, vectors = _prepare_vectors(matrix, measure)
            count, width = vectors.shape
            rows_per_block = min(
                most, -(-_BLOCK_BYTES // (width * np.dtype(stored_as).itemsize))
            )
            bounds = np.append(np.arange(0, count, rows_per_block), count)
            yield pa.record_batch(
                {
                    "width": np.full(len(bounds) - 1, width, np.int32),
                    "ids": binary_column(
                        batch["vec_id"].to_numpy()[rows[is_valid]], bounds
                    ),
                    "vectors": binary_column(vectors.astype(stored_as), bounds * width),
                }
            )


def _prepare_vectors(matrix: np.ndarray, measure: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and the valid vectors, normalised to unit length if the measure is cosine."""
    # Leave headroom: a squared distance plus its error bound can be several times a squared norm.
    max_squared_norm = np.finfo(np.float64).max / (16 if measure == "distance" else 1)
    is_valid = matrix.any(axis=1) & (
        np.einsum("ij,ij->i", matrix, matrix) <= max_squared_norm
    )
    vectors = matrix[is_valid]
    if measure == "cosine":
        # Scale by the largest magnitude first so that tiny values do not underflow when squared.
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return is_valid, vectors


def _unpack_blocks(
    blocks: pa.Table, width: int, stored_as: type
) -> tuple[np.ndarray, np.ndarray]:
    vectors = binary_values(blocks["vectors"], stored_as)[0]
    return binary_values(blocks["ids"], np.int64)[0], vectors.reshape(-1, width)


def _search_panel(
    panel: int,
    queries: pa.Table,
    candidates: pa.Table,
    stored_as: type,
    k: int,
    make_heaps: Callable[[QuantizedBlock], TopKHeaps],
) -> pa.Table:
    """Search one candidate panel and return a row of partial results per query block."""
    results = [_encode_rankings(0, panel, np.empty(0, np.int64), [])[:0]]
    for width in queries["width"].unique().to_pylist():
        ids, vectors = _unpack_blocks(
            candidates.filter(pc.field("width") == width), width, stored_as
        )
        eligible_rows = _prune_duplicate_vectors(ids, vectors, k)
        tiles = [
            eligible_rows[start : start + CANDIDATE_ROWS]
            for start in range(0, len(eligible_rows), CANDIDATE_ROWS)
        ]
        candidate_blocks = [QuantizedBlock(ids[rows], vectors[rows]) for rows in tiles]
        query_blocks = queries.filter(pc.field("width") == width)
        for i, block_id in enumerate(query_blocks["block"].to_pylist()):
            query_block = QuantizedBlock(
                *_unpack_blocks(query_blocks[i : i + 1], width, stored_as)
            )
            heaps = make_heaps(query_block)
            for candidate_block in candidate_blocks:
                heaps.offer(candidate_block)
            results.append(
                _encode_rankings(block_id, panel, query_block.ids, heaps.ranked())
            )
    return pa.concat_tables(results)


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices eligible for the top ``k``. Identical vectors tie, so keep their k + 1 lowest ids."""
    group_ids = (
        binary_column(vectors, np.arange(len(ids) + 1) * vectors.shape[1])
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort((ids, group_ids))
    is_group_start = run_start_mask(group_ids[order])
    dense_ranks = np.cumsum(is_group_start | run_start_mask(ids[order]))
    return order[dense_ranks - np.maximum.accumulate(dense_ranks * is_group_start) <= k]


def _encode_rankings(
    block: int, panel: int, query_ids: np.ndarray, rankings: list[Ranking]
) -> pa.Table:
    entries = [entry for ranking in rankings for entry in ranking]
    arrays = {
        "query_ids": query_ids,
        "counts": np.array([len(ranking) for ranking in rankings], np.int64),
        "minus_scores": np.array([neg_score for neg_score, _ in entries], np.float64),
        "ids": np.array([vec_id for _, vec_id in entries], np.int64),
    }
    key_columns = {
        "block": pa.array([block], pa.int64()),
        "panel": pa.array([panel], pa.int32()),
    }
    return pa.table(
        key_columns
        | {
            name: pa.array([values.tobytes()], pa.binary())
            for name, values in arrays.items()
        }
    )


def _merge_panels(results: DataFrame, n_panels: int, k: int) -> DataFrame:
    """Merge each block's partial results, :data:`FAN_IN` panels at a time, into one ranking per query."""
    while True:
        n_partitions = max(n_panels, shuffle_partition_count(results.sparkSession))
        n_panels = -(-n_panels // FAN_IN)
        rekeyed = results.withColumn("panel", expr(f"int(panel DIV {FAN_IN})"))
        groups = rekeyed.repartition(n_partitions, "block", "panel").groupBy(
            "block", "panel"
        )
        if n_panels == 1:
            return groups.applyInArrow(
                lambda group: _explode_rankings(_merge_rankings(group, k)),
                _NEIGHBOURS_SCHEMA,
            )
        results = groups.applyInArrow(
            lambda group: _merge_rankings(group, k), _PARTIAL_RESULTS_SCHEMA
        )


def _merge_rankings(results: pa.Table, k: int) -> pa.Table:
    query_ids = binary_values(results["query_ids"][:1], np.int64)[0]
    neg_scores, ids, counts = _decode_rankings(results)
    entries = list(zip(neg_scores.tolist(), ids.tolist()))
    rankings = [
        entries[start:stop]
        for start, stop in pairwise(lengths_to_bounds(counts).tolist())
    ]
    top_k = [
        list(islice(heapq.merge(*rankings[query :: len(query_ids)]), k))
        for query in range(len(query_ids))
    ]
    return _encode_rankings(
        results["block"][0].as_py(), results["panel"][0].as_py(), query_ids, top_k
    )


def _explode_rankings(results: pa.Table) -> pa.Table:
    neg_scores, ids, counts = _decode_rankings(results)
    query_ids = np.repeat(binary_values(results["query_ids"], np.int64)[0], counts)
    ranks = concat_ranges(1, counts).astype(np.int32)
    return pa.table(
        {"query_id": query_ids, "rank": ranks, "vec_id": ids, "score": -neg_scores}
    )


def _decode_rankings(results: pa.Table) -> tuple[np.ndarray, ...]:
    dtypes = {"minus_scores": np.float64, "ids": np.int64, "counts": np.int64}
    return tuple(
        binary_values(results[name], dtype)[0] for name, dtype in dtypes.items()
    )
