"""Test that the block matrix k-NN join exactly matches a brute-force search on synthetic vectors."""

import math
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit

from claimweave.llm import neighbours
from claimweave.llm.neighbours import nearest_neighbours
from claimweave.llm.product_tiles import (
    QuantizedBlock,
    DistanceTopKHeaps,
    TopKHeaps,
    bounds,
)
from tests.llm.corpus import to_multiset


def vectors(spark, rows, element_type="FLOAT"):
    df = spark.createDataFrame(rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>")
    return df.withColumns(
        dict.fromkeys(
            ("block", "panel", "place", "score", "rank", "query_id"), lit("mine")
        )
    )


def to_float32_lists(matrix):
    return matrix.astype(np.float32).tolist()


def brute_force_knn(queries, candidates, k, skip_own=True):
    def filter_valid_rows(rows):
        complete_rows = [
            row for row in rows if row[0] is not None and row[1] and None not in row[1]
        ]
        return [
            row
            for row in complete_rows
            if any(row[1]) and math.isfinite(sum(x * x for x in row[1]))
        ]

    for query_id, query in filter_valid_rows(queries):
        scored = [
            (
                -list(accumulate((a * b for a, b in zip(query, vector)), initial=0.0))[
                    -1
                ],
                vec_id,
            )
            for vec_id, vector in filter_valid_rows(candidates)
            if len(vector) == len(query) and not (skip_own and vec_id == query_id)
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize("width", [1, 3, 64, 1_500])
def test_exact_dot_products_are_within_quantization_error_bounds(width):
    rng = np.random.default_rng(width)
    left, right = (
        rng.standard_cauchy((50, width)) * 10.0 ** rng.integers(-30, 30, (50, 1))
        for _ in "ab"
    )
    left[0], right[0] = 1, -1
    blocks = QuantizedBlock(np.arange(50), left), QuantizedBlock(np.arange(50), right)
    estimates, errors = bounds(*blocks)
    assert blocks[0].codes.dtype == np.int8
    assert (abs(left @ right.T - estimates) <= errors).all()


@pytest.mark.parametrize("spread", [1, 1e-4], ids=["scattered", "near copies"])
def test_prunes_most_pairs_without_losing_neighbours(spread):
    rng = np.random.default_rng(0)
    matrix = (
        rng.standard_normal(64) * (spread < 1)
        + spread * rng.standard_normal((20_000, 64))
    ).astype("f4")
    heaps = TopKHeaps(QuantizedBlock(np.arange(100), matrix[:100]), 20, skip_own=False)
    for ids in np.split(np.arange(20_000), 20):
        heaps.offer(QuantizedBlock(ids, matrix[ids]))
    dot_products = matrix[:100].astype(float) @ matrix.astype(float).T
    assert [[vec_id for _, vec_id in top_k] for top_k in heaps.ranked()] == np.argsort(
        -dot_products
    )[:, :20].tolist()
    assert heaps.rescored < 0.01 * dot_products.size


@pytest.mark.parametrize(
    "panel_bytes",
    [neighbours.PANEL_BYTES, 4_000],
    ids=["one turn", "turns and merge levels"],
)
def test_matches_brute_force_with_ties_and_heavily_duplicated_vector(
    spark, monkeypatch, panel_bytes
):
    monkeypatch.setattr(neighbours, "FAN_IN", 3)
    monkeypatch.setattr(neighbours, "CANDIDATE_ROWS", 50)
    rng = np.random.default_rng(1)
    matrix = np.vstack(
        [
            rng.standard_normal((400, 8)),
            rng.integers(-2, 3, (200, 8)),
            np.full((300, 8), 0.7),
        ]
    )
    rows = list(zip(rng.permutation(900).tolist(), to_float32_lists(matrix)))
    queries = rows[::9]
    result_df = nearest_neighbours(
        vectors(spark, queries), vectors(spark, rows), k=7, panel_bytes=panel_bytes
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_knn(queries, rows, 7)
    )


@pytest.mark.parametrize("skip_own", [True, False])
def test_edge_case_rows(spark, skip_own):
    high_dim_vectors = np.random.default_rng(2).standard_normal((3, 70_000)).tolist()
    rows = [
        (1, None),
        (2, []),
        (3, [0.0, -0.0]),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [math.inf, 1.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (7, [1e200, 1.0]),
        (8, [1e-200, 2e-200]),
        (9, [1e100, -1e100]),
        (10, [5.0]),
    ]
    rows += (
        [(-(2**63), [1.0, 2.0])] * 4
        + [(vec_id, [1.0, 2.0]) for vec_id in (11, 12, 13, 2**63 - 1)]
        + [(11, [-3.0, 1.5])]
    )
    rows += enumerate(high_dim_vectors, 20)
    df = vectors(spark, rows, "DOUBLE")
    result_df = nearest_neighbours(df, df.coalesce(1), k=3, skip_own=skip_own)
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_knn(rows, rows, 3, skip_own)
    )


@pytest.mark.parametrize(
    "queries, candidates",
    [([], []), ([], [(1, [1.0])]), ([(1, [1.0])], []), [[(1, [1.0])]] * 2],
)
def test_returns_no_rows_without_queries_or_candidates(spark, queries, candidates):
    assert (
        nearest_neighbours(
            vectors(spark, queries), vectors(spark, candidates)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "offset, spread", [(0, 1), (1e6, 1), (1, 1e-12), (0, 1e-160), (0, 1e150)]
)
def test_distance_top_k_is_exact_for_shifted_and_scaled_vectors(offset, spread):
    matrix = offset + spread * np.random.default_rng(3).standard_normal((3_000, 16))
    heaps = DistanceTopKHeaps(
        QuantizedBlock(np.arange(20), matrix[:20]), 5, skip_own=False
    )
    for ids in np.split(np.arange(3_000), 3):
        heaps.offer(QuantizedBlock(ids, matrix[ids]))
    squared_distances = np.square(matrix[:20, None] - matrix).cumsum(axis=2)[..., -1]
    assert heaps.ranked() == [
        sorted(zip(row, range(3_000)))[:5] for row in squared_distances.tolist()
    ]
    assert spread < 1 or heaps.rescored < 0.05 * squared_distances.size


@pytest.mark.parametrize("measure", ["cosine", "distance"])
def test_cosine_and_euclidean_measures_match_brute_force(spark, measure):
    def compute_distance(left, right):
        if measure == "distance":
            return math.dist(left, right)
        return -math.sumprod(left, right) / math.hypot(*left) / math.hypot(*right)

    rng = np.random.default_rng(4)
    matrix = rng.standard_normal((200, 8)) * rng.lognormal(size=(200, 1))
    rows = list(
        enumerate(to_float32_lists(np.vstack([matrix, np.tile(matrix[0], (100, 1))])))
    )
    invalid_rows = [
        (300, None),
        (301, []),
        (302, [0.0] * 8),
        (303, [math.nan] * 8),
        (304, [0.0]),
        (None, rows[1][1]),
    ]
    queries = vectors(spark, rows[::7] + invalid_rows)
    candidates = vectors(spark, rows + invalid_rows)
    actual = sorted(
        nearest_neighbours(queries, candidates, k=6, measure=measure).collect()
    )
    expected = [
        (query_id, rank, vec_id, distance if measure == "distance" else -distance)
        for query_id, query in rows[::7]
        for rank, (distance, vec_id) in enumerate(
            sorted((compute_distance(query, x), i) for i, x in rows if i != query_id)[
                :6
            ],
            1,
        )
    ]
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def test_rejects_unknown_measure(spark):
    with pytest.raises(ValueError, match="measure"):
        nearest_neighbours(vectors(spark, []), vectors(spark, []), measure="hamming")
