"""Tables optimised for lookups on a single key column, using Spark's native bucketing.

Filtering on a list of keys reads only the matching buckets. Files are sorted by key, so Parquet statistics skip most
of the remaining data. :func:`claimweave.operators.joins.make_bucket_pruning_filter` builds such a filter from a
DataFrame.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from claimweave import limits
from claimweave.functions.sql import identifier, text
from claimweave.operators.stages import Stage, stage
from claimweave.session import core_count, job_settings
from claimweave.sources.workspace import new_scratch_path

SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_WIDE_FILE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}

_MIN_BUCKETS, _MAX_BUCKETS = 8, 1 << 16
_MAX_BUCKETS_IN_PLACE = 32
_MAX_TASKS = 1 << 20


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout that hashes rows on the ``key`` column into ``buckets`` buckets."""

    key: str
    buckets: int
    gathers: bool = True

    @classmethod
    def fitting(cls, rows: Stage, key: str) -> BucketSpec:
        """Choose a power-of-two bucket count that keeps each bucket within the size limit, assuming no key skew."""
        num_buckets = 1 << (rows.size // limits.BUCKET_BYTES).bit_length()
        return cls(key, min(max(num_buckets, _MIN_BUCKETS), _MAX_BUCKETS))

    def in_place(self) -> BucketSpec:
        """Return a layout for rows too wide to shuffle. Buckets are capped as each task writes a file per bucket."""
        return BucketSpec(
            self.key, min(self.buckets, _MAX_BUCKETS_IN_PLACE), gathers=False
        )

    @property
    def clause(self) -> str:
        """The CREATE TABLE bucketing clause for this layout."""
        return f"CLUSTERED BY ({identifier(self.key)}) SORTED BY ({identifier(self.key)}) INTO {self.buckets} BUCKETS"

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a bucketed writer. With ``gathers``, each bucket is written by one task, or several if skewed."""
        if self.gathers:
            writer = rows.hint("rebalance", self.buckets, self.key).write
        else:
            writer = rows.write.options(**_WIDE_FILE_OPTIONS)
        return (
            writer.format("parquet").bucketBy(self.buckets, self.key).sortBy(self.key)
        )

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write rows to a new folder."""
        with _temporary_external_table(rows.sparkSession) as table_name:
            self.writer(rows).options(path=folder, **SUCCESS_MARKER).saveAsTable(
                table_name
            )

    def read(self, spark: SparkSession, folder: str, schema: str) -> DataFrame:
        """Read a folder that was written with this layout.

        Spark 4.1 plans a union of plain bucketed scans as bucketed but does not execute it that way, so it skips
        a required shuffle. The coalesce hides the bucketing from the union; bucket pruning still applies.
        """
        with _temporary_external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {self.clause} LOCATION {text(folder)}"
            )
            return spark.table(table_name).coalesce(_MAX_TASKS)


def materialise_for_lookups(rows: DataFrame, key: str) -> DataFrame:
    """Materialise an intermediate result in the shared scratch folder, bucketed for repeated lookups on ``key``."""
    staged = stage(rows)
    folder = new_scratch_path(rows.sparkSession, "keyed")
    bucket_spec = BucketSpec.fitting(staged, key)
    bucket_spec.write(staged.frame, folder)
    return bucket_spec.read(rows.sparkSession, folder, rows.schema.toNullable().toDDL())


def materialise_for_joins(rows: Stage, key: str) -> DataFrame:
    """Materialise rows bucketed by join key so repeated joins do not shuffle them. Never union two such results."""
    spark = rows.frame.sparkSession
    folder = new_scratch_path(rows.frame.sparkSession, "keyed")
    bucket_spec = BucketSpec(
        key, max(BucketSpec.fitting(rows, key).buckets, core_count(spark))
    )
    with _temporary_external_table(spark) as table_name:
        with job_settings(spark):
            bucket_spec.writer(rows.frame).options(path=folder).saveAsTable(table_name)
        return spark.table(table_name)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in the catalog. The table is external, so dropping it preserves the files.
    """
    table_name = identifier(
        "spark_catalog", "default", f"claimweave_{uuid.uuid4().hex}"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
