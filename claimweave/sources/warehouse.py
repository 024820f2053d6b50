"""Manage the catalog schema that holds a job's output tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimweave.functions.sql import identifier, text
from claimweave.operators.stages import stage
from claimweave.session import job_settings, run_concurrently
from claimweave.sources.journal import (
    FUNCTION,
    TABLE,
    VIEW,
    Journal,
    is_in_memory_catalog,
)
from claimweave.sources.keyed import BucketSpec
from claimweave.sources.workspace import new_scratch_path


class Warehouse:
    """A catalog schema, created if it does not exist.

    If no schema name is given, a uniquely named schema is created in the shared checkpoint directory,
    so trial runs cannot overwrite existing tables.

    A named schema persists across processes even with Spark's in-memory catalog; see
    :mod:`claimweave.sources.journal`. In that case, each table version is written to its own directory,
    and cleanup of superseded versions is left to a retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str | None = None,
        catalog: str | None = None,
        location: str | None = None,
    ):
        self.spark = spark
        self.schema = schema or f"claimweave_{uuid.uuid4().hex}"
        self.catalog = catalog or spark.catalog.currentCatalog()
        if schema is None:
            location = location or new_scratch_path(spark, "warehouse")
        location_clause = f"LOCATION {text(location)}" if location else ""
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {identifier(self.catalog, self.schema)} {location_clause}"
        )
        self._journal = (
            Journal(spark, schema)
            if schema and is_in_memory_catalog(spark, self.catalog)
            else None
        )
        if self._journal:
            self._journal.restore()

    def name_of(self, table: str) -> str:
        """Return the quoted, fully qualified name of a table, view or function."""
        return identifier(self.catalog, self.schema, table)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name_of(table))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        keyed_by: str | BucketSpec | None = None,
    ) -> DataFrame:
        """Overwrite the table, including its schema, and return its new contents.

        The table can be partitioned or bucketed by a column (see :mod:`claimweave.sources.keyed`), but not both.
        If ``keyed_by`` is a column name, the rows are staged and measured first to choose the bucket spec.
        """
        if partition_by and keyed_by:
            raise ValueError("A table is either partitioned or keyed.")
        with job_settings(self.spark):
            if keyed_by:
                self._write_keyed(table, rows, keyed_by)
            elif self._journal:
                self._write_version(table, rows, partition_by)
            else:
                rows.write.saveAsTable(
                    self.name_of(table), mode="overwrite", partitionBy=partition_by
                )
        return self.read(table)

    def replace_all(self, **tables: DataFrame) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark, lambda table: self.replace(table, tables[table]), tables
        )

    def replace_keyed(self, tables: Mapping[str, tuple[DataFrame, str]]) -> None:
        """Overwrite several tables concurrently, bucketing each by its given key."""
        run_concurrently(
            self.spark,
            lambda name: self.replace(name, tables[name][0], keyed_by=tables[name][1]),
            tables,
        )

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to the table, creating it if needed, and return its contents."""
        if not self.spark.catalog.tableExists(self.name_of(table)):
            return self.replace(table, rows)
        self.spark.sql(
            f"INSERT INTO {self.name_of(table)} BY NAME SELECT * FROM {{rows}}",
            rows=rows,
        )
        return self.read(table)

    def alter(self, table: str, clause: str) -> None:
        """Run ``ALTER TABLE <table> <clause>``."""
        self._define(
            TABLE, table, [f"ALTER TABLE {self.name_of(table)} {clause}"], amends=True
        )

    def define_view(self, view: str, query: str) -> None:
        """Create or replace a view."""
        self._define(
            VIEW, view, [f"CREATE OR REPLACE VIEW {self.name_of(view)} AS {query}"]
        )

    def define_function(self, function: str, definition: str) -> None:
        """Create or replace a SQL function; ``definition`` is the DDL that follows the function name."""
        self._define(
            FUNCTION,
            function,
            [f"CREATE OR REPLACE FUNCTION {self.name_of(function)} {definition}"],
        )

    def _write_version(
        self, table: str, rows: DataFrame, partition_by: str | None
    ) -> None:
        """Write to a new directory, then repoint the table, so an interrupted write leaves the old table intact."""
        name = self.name_of(table)
        path = f"{self._journal.location}/{table}-{uuid.uuid4().hex}"
        rows.write.parquet(path, partitionBy=partition_by)
        create_sql = f"CREATE TABLE {name} ({rows.schema.toDDL()}) USING parquet LOCATION {text(path)}"
        statements = [create_sql]
        if partition_by:
            statements = [
                f"{create_sql} PARTITIONED BY ({identifier(partition_by)})",
                f"REPAIR TABLE {name}",
            ]
        self._define(TABLE, table, [f"DROP TABLE IF EXISTS {name}", *statements])

    def _write_keyed(self, table: str, rows: DataFrame, spec: str | BucketSpec) -> None:
        name = self.name_of(table)
        if isinstance(spec, str):
            staged = stage(rows)
            rows = staged.frame
            spec = BucketSpec.fitting(staged, spec)
        if not self._journal:
            spec.writer(rows).saveAsTable(name, mode="overwrite")
            return
        path = f"{self._journal.location}/{table}-{uuid.uuid4().hex}"
        spec.write(rows, path)
        create_sql = f"CREATE TABLE {name} ({rows.schema.toDDL()}) USING parquet {spec.clause} LOCATION {text(path)}"
        self._define(TABLE, table, [f"DROP TABLE IF EXISTS {name}", create_sql])

    def _define(
        self, kind: str, name: str, statements: list[str], amends: bool = False
    ) -> None:
        for statement in statements:
            self.spark.sql(statement)
        if self._journal:
            self._journal.record(kind, name, statements, amends)
