"""Persist a schema's DDL alongside its data when the session's catalog is not persistent.

Spark's default catalog is in-memory and is lost when the process exits. When it is in use, every DDL statement
for a table, view or function is also written to ``<schema folder>/_definitions``, so a later process can replay
the latest definitions. No metastore server is needed. Only one process may write to a schema at a time.
"""

from __future__ import annotations

import json
import time
import warnings
from itertools import groupby
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from claimweave.functions.sql import identifier, text
from claimweave.sources.workspace import glob_paths, read_text, write_text_atomic

# Catalog object kinds in dependency order: each may reference those before it.
KINDS = TABLE, VIEW, FUNCTION = "table", "view", "function"


def is_in_memory_catalog(spark: SparkSession, catalog: str) -> bool:
    return (
        catalog == "spark_catalog"
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )


class Journal:
    """DDL journal for one schema in the in-memory catalog."""

    def __init__(self, spark: SparkSession, schema: str):
        self._spark, self._schema = spark, schema
        if spark.catalog.databaseExists(identifier(schema)):
            self.location = unquote(
                spark.catalog.getDatabase(identifier(schema)).locationUri
            )
        else:
            self.location = (
                f"{spark.conf.get('spark.sql.warehouse.dir')}/{schema.lower()}.db"
            )

    def record(
        self, kind: str, name: str, statements: list[str], is_alter: bool
    ) -> None:
        """Append DDL statements that either create or replace an object, or alter its latest definition."""
        folder = f"{self.location}/_definitions/{kind}/{quote(name.lower(), safe='')}"
        sequence_number = len(glob_paths(self._spark, f"{folder}/*.json"))
        entry = {"statements": statements, "amends": is_alter, "time": time.time_ns()}
        write_text_atomic(
            self._spark, f"{folder}/{sequence_number:09d}.json", json.dumps(entry)
        )

    def restore(self) -> None:
        """Replay the DDL of recorded objects that are missing from the catalog."""
        missing = []
        paths = glob_paths(self._spark, f"{self.location}/_definitions/*/*/*.json")
        for (kind, name), entry_paths in groupby(
            paths, key=lambda path: path.split("/")[-3:-1]
        ):
            exists = (
                self._spark.catalog.functionExists
                if kind == FUNCTION
                else self._spark.catalog.tableExists
            )
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {identifier(self._schema)} LOCATION {text(self.location)}"
            )
            if not exists(identifier(self._schema, unquote(name))):
                missing.append(
                    (KINDS.index(kind), *self._latest(list(entry_paths)), unquote(name))
                )
        for _, _, statements, name in sorted(missing):
            try:
                for statement in statements:
                    self._spark.sql(statement)
            except AnalysisException as error:
                # A view may reference columns that no longer exist; the rest of the schema is still valid.
                warnings.warn(
                    f"{self._schema}.{name} could not be defined again: {error}",
                    stacklevel=2,
                )

    def _latest(self, paths: list[str]) -> tuple[int, list[str]]:
        """Return the timestamp of an object's latest full definition and all statements from that point on."""
        statements: list[str] = []
        for path in reversed(paths):
            entry = json.loads(read_text(self._spark, path))
            statements = entry["statements"] + statements
            if not entry["amends"]:
                break
        return entry["time"], statements
