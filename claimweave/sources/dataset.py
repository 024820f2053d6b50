"""Read an insurer's tables from a folder or a catalog schema."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from claimweave.functions.sql import identifier
from claimweave.session import core_count
from claimweave.sources.journal import Journal, is_in_memory_catalog
from claimweave.sources.schemas import SCHEMAS

# Maximum input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 1 << 30

Reader = DataFrameReader | DataStreamReader


class Dataset:
    """Provides access to the tables declared in :data:`~claimweave.sources.schemas.SCHEMAS`."""

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[Reader, str], DataFrame],
        sql_names: dict[str, str],
    ):
        self.spark = spark
        self._load = load
        self._sql_names = sql_names

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | os.PathLike) -> Dataset:
        """Create a dataset that reads each table from the file or directory ``<folder>/<name>.parquet``."""
        root = os.fspath(folder).rstrip("/")

        def load(reader: Reader, name: str) -> DataFrame:
            relative_path = f"{name}.parquet"
            if isinstance(reader, DataStreamReader):
                # The streaming file source rejects a single-file path but accepts a glob that matches it.
                relative_path = f"{{{relative_path}}}"
            return reader.schema(SCHEMAS[name]).parquet(f"{root}/{relative_path}")

        return cls(
            spark,
            load,
            {name: identifier("parquet", f"{root}/{name}.parquet") for name in SCHEMAS},
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, schema: str, catalog: str | None = None
    ) -> Dataset:
        """Create a dataset backed by ``<catalog>.<schema>.<name>`` tables, defaulting to the current catalog."""
        catalog = catalog or spark.catalog.currentCatalog()
        if is_in_memory_catalog(spark, catalog):
            Journal(spark, schema).restore()
        sql_names = {name: identifier(catalog, schema, name) for name in SCHEMAS}
        return cls(spark, lambda reader, name: reader.table(sql_names[name]), sql_names)

    def with_table(self, name: str, df: DataFrame) -> Dataset:
        """Return a copy of the dataset for batch jobs, with one table replaced by ``df``."""
        sql_names = {
            table: sql_name
            for table, sql_name in self._sql_names.items()
            if table != name
        }
        return Dataset(
            self.spark,
            lambda reader, table: df if table == name else self._load(reader, table),
            sql_names,
        )

    def narrowed(
        self, name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> Dataset:
        """Return a copy of the dataset for batch jobs, with one table filtered. The table is loaded lazily."""

        def load(reader: Reader, table: str) -> DataFrame:
            return (
                filter_fn(self._load(reader, table))
                if table == name
                else self._load(reader, table)
            )

        return Dataset(
            self.spark,
            load,
            {
                table: sql_name
                for table, sql_name in self._sql_names.items()
                if table != name
            },
        )

    def sql_name(self, name: str) -> str:
        """Return a table's SQL identifier, creating a temporary view for DataFrames passed to :meth:`with_table`."""
        if name not in self._sql_names:
            self._sql_names[name] = f"claimweave_{uuid.uuid4().hex}"
            self.table(name).createTempView(self._sql_names[name])
        return self._sql_names[name]

    def table(self, name: str) -> DataFrame:
        """Read all rows of a table, including duplicates."""
        return self._load(self.spark.read, name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming DataFrame that picks up files as they arrive."""
        if files_per_batch:
            rate_limit = {"maxFilesPerTrigger": files_per_batch}
        else:
            rate_limit = {
                "maxBytesPerTrigger": BATCH_BYTES_PER_CORE * core_count(self.spark)
            }
        return self._load(self.spark.readStream.options(**rate_limit), name)

    def claims(self, *columns: str) -> DataFrame:
        """Return deduplicated claims, with ``claim_id`` and the given columns.

        Rows with the same claim ID are exact duplicates, so a distinct over the selected columns is enough.
        It partially deduplicates before the shuffle and allows later filters to be pushed down to the scan.
        """
        return self.table("claims").select("claim_id", *columns).distinct()

    def holders(self, *columns: str) -> DataFrame:
        """Return one row per policyholder, with ``policyholder_id`` and the given columns."""
        return self.table("policyholders").selectExpr("policyholder_id", *columns)


Source = str | os.PathLike | Dataset


def open_dataset(spark: SparkSession, source: Source) -> Dataset:
    """Resolve a job's source, either a folder path or an existing dataset, to a :class:`Dataset`."""
    return source if isinstance(source, Dataset) else Dataset.from_folder(spark, source)
