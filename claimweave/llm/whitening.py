"""PCA whitening: project embeddings onto their leading principal components and scale to unit variance.

Each task centres its vectors before multiplying them, so a large common offset does not lose precision. Per-task
moments are merged by tree aggregation (Chan, Golub and LeVeque, 1979). Only the covariance matrix is decomposed
on the driver (:mod:`claimweave.llm.eigen`), and only the projection is broadcast. Both scale with the
vector width, not the row count.

A model stores its moments, so it can be saved and updated incrementally without rereading earlier vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, desc, expr, spark_partition_id

from claimweave.llm.arrays import lengths_to_bounds
from claimweave.llm.eigen import leading_eigenpairs
from claimweave.llm.shards import group_round_robin
from claimweave.llm.vectors import to_matrix
from claimweave.operators.stages import stage

# A task or the driver merges at most this many bytes of moments, or two matrices if they are larger.
MERGE_BYTES = 16 << 20

# A variance below this fraction of the largest, or a standard deviation below this fraction of the mean, is rounding noise.
_NOISE_SHARE = 1e-11

_MOMENTS_SCHEMA = "count BIGINT, sums BINARY, scatter BINARY"
_MODEL_SCHEMA = """dimension INT, vectors BIGINT, total DOUBLE, scatter ARRAY<DOUBLE>, components ARRAY<DOUBLE>,
    variances ARRAY<DOUBLE>"""


@dataclass(frozen=True)
class Moments:
    """The ``count``, per-dimension ``sums`` and ``scatter`` matrix (summed centred outer products) of a set of vectors."""

    count: int
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        sums = matrix.sum(axis=0)
        centred = _centre_matrix(matrix, len(matrix), sums)
        return cls(len(matrix), sums, centred.T @ centred)

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance matrix (normalised by ``count``)."""
        return self.scatter / max(self.count, 1)

    def merge(self, other: Moments) -> Moments:
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        mean_delta = self.sums / self.count - other.sums / other.count
        between_scatter = np.outer(mean_delta, mean_delta) * (
            self.count * other.count / count
        )
        return Moments(
            count,
            self.sums + other.sums,
            self.scatter + other.scatter + between_scatter,
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted model: input ``moments``, principal ``components`` as columns, and their descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, stats: Moments, components: int) -> Whitening:
        """Build a model from moments, keeping at most ``components`` principal components."""
        if components < 1:
            raise ValueError("components must be positive")
        variances, eigenvectors = leading_eigenpairs(stats.covariance, components)
        max_abs_mean = np.abs(stats.sums).max(initial=0) / max(stats.count, 1)
        above_noise = (
            variances
            > _NOISE_SHARE * variances.max(initial=0)
            + (_NOISE_SHARE * max_abs_mean) ** 2
        )
        return cls(stats, variances[above_noise], eigenvectors[:, above_noise])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a model written by :meth:`save`. The round trip is bit-exact."""
        rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
        if not rows:
            return cls.of(_merge_moments([], 0), 1)
        _, counts, sums, scatter, components, variances = map(np.array, zip(*rows))
        return cls(Moments(int(counts[0]), sums, scatter), variances[0], components)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet, one row per dimension. The path must not already exist."""
        stats = self.moments
        variances = self.variances.tolist()
        per_dimension = zip(
            stats.sums.tolist(), stats.scatter.tolist(), self.components.tolist()
        )
        rows = [
            (dimension, stats.count, *values, variances)
            for dimension, values in enumerate(per_dimension)
        ]
        spark.createDataFrame(rows, _MODEL_SCHEMA).write.parquet(path)

    def updated(self, rows: DataFrame, components: int = 32) -> Whitening:
        """Refit incrementally, reading only ``rows``. Equivalent to :func:`fit` on all vectors at this model's width."""
        if not self.moments.count:
            return fit(rows, components, len(self.moments.sums) or None)
        return Whitening.of(
            self.moments.merge(moments(rows, len(self.moments.sums))), components
        )

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``whitened``: each ``embedding`` centred, projected onto the components and scaled to unit variance.

        The result is null for vectors that :func:`fit` would skip. Identical vectors give identical results. An
        existing ``whitened`` column is replaced, other columns are preserved, and empty input gives empty output.
        """
        scaled_components = self.components / np.sqrt(self.variances)
        broadcast_model = rows.sparkSession.sparkContext.broadcast(
            (self.moments.count, self.moments.sums, scaled_components)
        )

        def project(vectors: pa.Array) -> pa.Array:
            count, sums, projection = broadcast_model.value
            valid_indices, matrix = to_matrix(vectors, len(sums))
            is_valid = np.zeros(len(vectors), bool)
            is_valid[valid_indices] = True
            # Unlike BLAS, einsum uses the same summation order regardless of a row's position in the batch.
            whitened = np.einsum(
                "ij,kj->ik",
                _centre_matrix(matrix, count, sums),
                np.ascontiguousarray(projection.T),
            )
            offsets = pa.array(
                lengths_to_bounds(is_valid * projection.shape[1]), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=pa.array(~is_valid)
            )

        return rows.withColumn(
            "whitened",
            arrow_udf(project, "ARRAY<DOUBLE>").asNondeterministic()("embedding"),
        )

    def identity_error(self, rows: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened rows' covariance and the identity matrix."""
        whitened = self.transform(rows.select("embedding")).selectExpr(
            "whitened AS embedding"
        )
        covariance = moments(whitened, len(self.variances)).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def fit(rows: DataFrame, components: int = 32, width: int | None = None) -> Whitening:
    """Fit a whitening model with at most ``components`` principal components on the ``embedding`` column.

    Vectors are skipped if they are null, contain a null or non-finite value, or do not have length ``width``.
    The default width is the most common non-zero length, with ties going to the shortest. Rows are not
    deduplicated. Zero-variance directions are dropped, so fewer than two vectors yield no components.
    Components with tied variances form an arbitrary orthonormal basis of their eigenspace, the same for all rows.
    """
    return Whitening.of(
        moments(rows, _most_common_width(rows) if width is None else width), components
    )


def moments(rows: DataFrame, width: int) -> Moments:
    """Compute the moments of all finite ``embedding`` vectors of length ``width`` in a single pass."""
    per_partition = rows.select("embedding").mapInArrow(
        partial(_partition_moments, width=width), _MOMENTS_SCHEMA
    )
    staged = stage(per_partition.withColumn("part", spark_partition_id()))
    partials = staged.frame
    num_partials = staged.partitions
    fan_in = max(2, MERGE_BYTES // (8 * (width + 1) ** 2))

    def merge_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        return pa.table(
            _moments_to_row(_merge_moments(_moments_from_rows(group, width), width))
            | {"part": pa.array(key, pa.int32())}
        )

    while num_partials > fan_in:
        num_partials = -(-num_partials // fan_in)
        groups = group_round_robin(
            partials.withColumn("part", expr(f"int(part DIV {fan_in})")),
            "part",
            num_partials,
        )
        partials = groups.applyInArrow(merge_group, f"{_MOMENTS_SCHEMA}, part INT")
    return _merge_moments(_moments_from_rows(partials.toArrow(), width), width)


def _most_common_width(rows: DataFrame) -> int:
    width_counts = (
        rows.selectExpr("array_size(embedding) AS width")
        .where("width > 0")
        .groupBy("width")
        .count()
    )
    most_common = width_counts.orderBy(desc("count"), "width").first()
    return most_common.width if most_common else 0


def _centre_matrix(matrix: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Subtract the mean. Dividing last keeps integer values exact until then, even with a large mean."""
    return (count * matrix - sums) / max(count, 1)


def _partition_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        Moments.of(to_matrix(batch["embedding"], width)[1]) for batch in batches
    )
    yield pa.record_batch(_moments_to_row(_merge_moments(batch_moments, width)))


def _merge_moments(parts: Iterable[Moments], width: int) -> Moments:
    return reduce(Moments.merge, parts, Moments.of(np.empty((0, width))))


def _moments_to_row(part: Moments) -> dict[str, list]:
    return {
        "count": [part.count],
        "sums": [part.sums.tobytes()],
        "scatter": [part.scatter.tobytes()],
    }


def _moments_from_rows(rows: pa.Table, width: int) -> Iterator[Moments]:
    """Deserialise moments in ``part`` order, so rounding does not depend on task completion order."""
    for row in rows.sort_by("part").to_pylist():
        yield Moments(
            row["count"],
            np.frombuffer(row["sums"]),
            np.frombuffer(row["scatter"]).reshape(width, width),
        )
