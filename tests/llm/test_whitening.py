"""Validate whitening against LAPACK eigenvectors of the directly computed covariance. All vectors are synthetic."""

import math
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import lit

from claimweave.llm import whitening
from claimweave.llm.eigen import leading_eigenpairs, tridiagonalise


def make_matrix_with_spectrum(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).standard_normal((len(eigenvalues),) * 2)
    )[0]
    return basis * eigenvalues @ basis.T


def make_wilkinson_matrix(n):
    """Return the Wilkinson matrix of order 2n + 1, whose largest eigenvalues come in nearly equal pairs."""
    return (
        np.diag(abs(np.arange(-n, n + 1.0)))
        + np.eye(2 * n + 1, k=1)
        + np.eye(2 * n + 1, k=-1)
    )


MATRICES = {
    "one entry": np.array([[3.0]]),
    "two by two": np.array([[0.0, 1.0], [1.0, 0.0]]),
    "zero": np.zeros((4, 4)),
    "identity": np.eye(40),
    "diagonal": np.diag([2.0, 7.0, 2.0, 0.0, 7.0, 7.0]),
    "rank one": np.ones((50, 50)),
    "spread out": make_matrix_with_spectrum(np.linspace(-3, 90, 64)),
    "ties": make_matrix_with_spectrum(np.repeat([5.0, 2.0, 1.0], 15)),
    "near ties": make_matrix_with_spectrum(1 + 1e-14 * np.arange(50)),
    "graded": make_matrix_with_spectrum(10.0 ** -np.arange(20)),
    "paired": make_wilkinson_matrix(15),
    "paired thrice": np.kron(np.eye(3), make_wilkinson_matrix(10)),
    "huge": 1e200 * make_matrix_with_spectrum(np.arange(9.0)),
    "tiny": 1e-200 * make_matrix_with_spectrum(np.arange(9.0)),
}


def vectors(spark, embeddings):
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )
    return df.withColumns(
        dict.fromkeys(("whitened", "part", "count", "width"), lit("mine"))
    )


@pytest.mark.parametrize("name", MATRICES)
def test_leading_eigenpairs(name):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    tolerance = 1e-12 * abs(expected).max()
    assert abs(eigenvalues - expected[:32]).max() <= tolerance
    assert abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() <= 1e-12


@pytest.mark.parametrize("width", [1, 2, 31, 32, 33, 34, 100])
@pytest.mark.parametrize("block", [7, 100])
def test_householder_reflections_preserve_eigenvalues_across_panels(width, block):
    """Include block-diagonal matrices, where some columns need no Householder reflection."""
    entries = np.random.default_rng(width).normal(size=(width, width))
    block_ids = np.arange(width) // block
    matrix = (entries + entries.T) * (block_ids[:, None] == block_ids)
    (diagonal, off_diagonal), _ = tridiagonalise(matrix)
    tridiagonal = (
        np.diag(diagonal) + np.diag(off_diagonal, -1) + np.diag(off_diagonal, 1)
    )
    assert np.linalg.eigvalsh(tridiagonal) == pytest.approx(
        np.linalg.eigvalsh(matrix), abs=1e-12
    )


def test_sturm_sequence_counts_eigenvalues_below_threshold():
    tridiagonal, _ = tridiagonalise(
        make_matrix_with_spectrum(np.array([1.0, 2, 2, 2, 5, 9]))
    )
    assert tridiagonal.count_below(np.array([0, 1.5, 2.5, 8, 10])).tolist() == [
        0,
        1,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize(
    "merge_bytes",
    [whitening.MERGE_BYTES, 0],
    ids=["merged at once", "merged in a tree"],
)
def test_matches_reference_whitening_with_large_offset(spark, monkeypatch, merge_bytes):
    monkeypatch.setattr(whitening, "MERGE_BYTES", merge_bytes)
    rng = np.random.default_rng(0)
    samples = np.rint(
        rng.standard_normal((600, 12)) @ rng.standard_normal((12, 12)) * 8
    )
    samples[:200] = samples[0]
    df = vectors(spark, (samples + 1e9).tolist()).repartitionByRange(7, "vec_id")
    model = whitening.fit(df, components=5)
    actual = np.array(
        [row.whitened for row in model.transform(df).orderBy("vec_id").collect()]
    )

    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(samples.T, bias=True))
    )
    expected = (
        (samples - samples.mean(axis=0))
        @ eigenvectors[:, :5]
        / np.sqrt(eigenvalues[:5])
    )
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-6
    )
    assert (actual[:200] == actual[0]).all()
    assert model.explained == pytest.approx(eigenvalues[:5] / eigenvalues.sum())
    assert model.identity_error(df) < 1e-7 and model.identity_error(
        df.where("vec_id < 200")
    ) == pytest.approx(1)


def test_skips_invalid_vectors_and_drops_zero_variance_components(spark):
    valid = [[1.0, 1.0, 4.0], [1.0, -1.0, 4.0], [-1.0, 1.0, 4.0], [-1.0, -1.0, 4.0]] * 2
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None, 2.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
        [1.0] * 200_000,
    ]
    df = vectors(spark, valid + invalid)
    model = whitening.fit(df)
    actual = model.transform(df).collect()
    assert (model.moments.count, model.variances.tolist()) == (8, pytest.approx([1, 1]))
    assert [math.hypot(*row.whitened) for row in actual[:8]] == pytest.approx(
        [math.sqrt(2)] * 8
    )
    assert [(row.whitened, row.part) for row in actual[8:]] == [(None, "mine")] * len(
        invalid
    )
    assert model.identity_error(df) < 1e-12


@pytest.mark.parametrize(
    "rows",
    [[], [None], [[1.0, 2.0]], [[0.1, 0.7]] * 50],
    ids=["none", "null", "one", "copies"],
)
def test_zero_variance_input_yields_no_components(spark, rows):
    df = vectors(spark, rows)
    model = whitening.fit(df)
    assert [row.whitened for row in model.transform(df).collect()] == [
        row and [] for row in rows
    ]
    assert (len(model.explained), model.identity_error(df)) == (0, 0)


def test_incremental_update_of_saved_model_matches_full_fit(spark, tmp_path):
    rng = np.random.default_rng(5)
    initial_batch = (1e6 + rng.standard_normal((150, 6)) * np.arange(1, 7)).tolist()
    new_batch = (1e6 + 9 + rng.standard_normal((80, 6))).tolist()
    model = whitening.fit(vectors(spark, initial_batch), 4)
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded_model = whitening.Whitening.load(spark, path)
    np.testing.assert_equal(astuple(loaded_model), astuple(model))

    updated_model = loaded_model.updated(
        vectors(spark, [*new_batch, None, [1.0], [math.nan] * 6]), 4
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov(initial_batch + new_batch, rowvar=False, bias=True)
    )
    assert updated_model.moments.count == 230
    assert updated_model.variances == pytest.approx(eigenvalues[:1:-1], rel=1e-8)
    assert abs(updated_model.components.T @ eigenvectors[:, :1:-1]) == pytest.approx(
        np.eye(4), abs=1e-8
    )


def test_empty_model_can_be_saved_and_updated(spark, tmp_path):
    path = str(tmp_path / "model")
    whitening.fit(vectors(spark, [])).save(spark, path)
    model = whitening.Whitening.load(spark, path).updated(
        vectors(spark, [[0.0, 1.0], [4.0, 1.0]])
    )
    assert model.variances == pytest.approx([4])
