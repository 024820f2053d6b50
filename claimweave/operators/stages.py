"""Materialise intermediate results to shared storage and collect statistics during the write.

Materialising truncates the lineage of iterative jobs in a way that survives executor loss. The statistics
need no second pass, and let the next step choose a join strategy or check for convergence. Upstream
shuffle files are cleaned up after each write, so they do not accumulate on disk over a job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from claimweave import limits
from claimweave.functions.sql import identifier, aliased_columns
from claimweave.session import core_count, eager_shuffle_cleanup, job_settings
from claimweave.sources.workspace import ScratchDirectory, get_app_checkpoint_dir

_VALUE_OVERHEAD = 16
_PARTITION_ID = "spark_partition_id()"


@dataclass(frozen=True)
class Stage:
    """A materialised DataFrame with its row count, size in bytes and source partition count."""

    frame: DataFrame
    rows: int
    size: int
    partitions: int
    metrics: Mapping[str, Any] = field(default_factory=dict)
    folders: tuple[ScratchDirectory, ...] = ()

    @property
    def is_small(self) -> bool:
        """Whether the data is small enough to broadcast."""
        return self.size <= limits.BROADCAST_BYTES

    def select(self, *expressions: str) -> Stage:
        """Project or rename columns, keeping the statistics. The expressions must preserve the row count."""
        return replace(self, frame=self.frame.selectExpr(*expressions))

    def where(self, condition: str) -> Stage:
        """Filter rows, keeping the statistics as upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def multiplied(
        self, transform: Callable[[DataFrame], DataFrame], factor: int
    ) -> Stage:
        """Apply a transformation that multiplies the row count and size by at most ``factor``."""
        return replace(
            self,
            frame=transform(self.frame),
            rows=factor * self.rows,
            size=factor * self.size,
        )

    def release(self) -> None:
        """Delete the files of a table that will not be read again. Spark cleans up checkpoints automatically."""
        for folder in self.folders:
            folder.remove()

    def spread(self) -> DataFrame:
        """Return the DataFrame with at least one partition per core, to parallelise expensive per-row work."""
        cores = core_count(self.frame.sparkSession)
        return self.frame if self.partitions >= cores else self.frame.repartition(cores)


def stage(frame: DataFrame, **metrics: str) -> Stage:
    """Checkpoint a DataFrame. Keyword arguments define extra aggregates to collect in ``Stage.metrics``."""
    get_app_checkpoint_dir(frame.sparkSession)
    observation = Observation()
    with job_settings(frame.sparkSession), eager_shuffle_cleanup(frame.sparkSession):
        checkpointed = frame.observe(
            observation, *_stage_metric_columns(frame, metrics)
        ).checkpoint()
    return _stage_from_metrics(checkpointed, observation.get)


def stage_table(
    frame: DataFrame, replaces: Iterable[Stage] = (), **metrics: str
) -> Stage:
    """Materialise a DataFrame like :func:`stage`, but as a Parquet table.

    A checkpoint inherits the size estimate of its source plan, and in a loop of self-joins the number of
    digits in that estimate grows exponentially. A table resets the estimate to its actual size. The stages
    in ``replaces`` are released after the write.
    """
    spark = frame.sparkSession
    folder = ScratchDirectory(spark)
    observation = Observation()
    with job_settings(spark), eager_shuffle_cleanup(spark):
        frame.observe(
            observation, *_stage_metric_columns(frame, metrics)
        ).write.parquet(folder.path)
    for old_stage in replaces:
        old_stage.release()
    return replace(
        _stage_from_metrics(
            spark.read.schema(frame.schema).parquet(folder.path), observation.get
        ),
        folders=(folder,),
    )


def union_stages(parts: Sequence[Stage]) -> Stage:
    """Union several stages. Their metrics are summed, so they must be counts or sums."""
    totals = {
        name: sum(part.metrics[name] or 0 for part in parts)
        for name in parts[0].metrics
    }
    combined = _stage_from_metrics(union_all(part.frame for part in parts), totals)
    return replace(
        combined, folders=tuple(folder for part in parts for folder in part.folders)
    )


def measure(frame: DataFrame) -> Stage:
    """Compute statistics for a DataFrame that is already materialised."""
    with_partition_id = frame.selectExpr("*", f"{_PARTITION_ID} AS stage_partition")
    return _stage_from_metrics(
        frame,
        with_partition_id.agg(*_stage_metric_columns(frame, {}, "stage_partition"))
        .first()
        .asDict(),
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _stage_metric_columns(
    frame: DataFrame, metrics: Mapping[str, str], partition_expr: str = _PARTITION_ID
) -> list[Column]:
    row_size = " + ".join(
        _value_size(identifier(column.name), column.dataType) for column in frame.schema
    )
    return aliased_columns(
        stage_rows="count(*)",
        stage_size=f"coalesce(sum({row_size}), 0)",
        last_partition=f"max({partition_expr})",
        **metrics,
    )


def _value_size(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_size(f"{expr}.{identifier(subfield.name)}", subfield.dataType)
            for subfield in data_type
        )
    if isinstance(data_type, ArrayType):
        content_size = (
            f" + octet_length(concat_ws('', {expr}))"
            if isinstance(data_type.elementType, StringType)
            else ""
        )
        num_fields = (
            len(data_type.elementType)
            if isinstance(data_type.elementType, StructType)
            else 1
        )
        return f"coalesce({_VALUE_OVERHEAD * num_fields}L * array_size({expr}){content_size}, 0)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{_VALUE_OVERHEAD} + coalesce(octet_length({expr}), 0)"
    return str(_VALUE_OVERHEAD)


def _stage_from_metrics(frame: DataFrame, metrics: Mapping[str, Any]) -> Stage:
    return Stage(
        frame,
        metrics["stage_rows"],
        metrics["stage_size"],
        (metrics["last_partition"] or 0) + 1,
        metrics,
    )
