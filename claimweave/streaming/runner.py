"""Shared support for streaming jobs: the state directory, output tables and micro-batch execution."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimweave.operators.joins import make_semi_join_filter
from claimweave.session import job_settings
from claimweave.sources.dataset import Source, open_dataset
from claimweave.sources.parts import AppendTable, UpsertTable
from claimweave.sources.workspace import new_scratch_path, scratch_folder

BatchHandler = Callable[[int, DataFrame], object]


def first_arrivals(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null key, no matter how late a duplicate arrives.

    Streaming deduplication has no map-side step before its shuffle, so a heavily duplicated key would
    overload one task. Deduplicating each Arrow batch first avoids that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = (
                batch.column(key)
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            yield batch.take(np.unique(key_codes, return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


class StreamJob:
    """A single run of a streaming job whose offsets, state and tables are stored under ``state_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        state_dir: str | None,
        files_per_batch: int | None,
    ):
        self.spark = spark
        self.data = open_dataset(spark, source)
        self._folder = state_dir or new_scratch_path(spark, "stream")
        self._files_per_batch = files_per_batch

    def arriving(self, table: str) -> DataFrame:
        return self.data.stream(table, self._files_per_batch)

    def new_claims(self, *columns: str, where: str = "true") -> DataFrame:
        """Return the claim stream deduplicated by claim id; the state holds only the ids."""
        return first_arrivals(
            self.arriving("claims").where(where).select("claim_id", *columns),
            "claim_id",
        )

    def append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self._folder}/{name}", schema)

    def upsert_table(
        self, name: str, schema: str, keys: list[str], **options: str
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self._folder}/{name}", schema, keys, **options
        )

    def keep_current(
        self, name: str, aggregates: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate's changed rows into a table and return its contents."""
        table = self.upsert_table(name, aggregates.schema.toDDL(), keys)
        self.drain(aggregates, table.upsert)
        return table.read()

    def keep_derived(
        self,
        name: str,
        aggregates: DataFrame,
        keys: list[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Maintain a table that ``transform`` derives from a streaming aggregate, independently per ``keys[0]``.

        Each batch recomputes and replaces rows only for the values of ``keys[0]`` that it changed.
        """
        group_key = keys[0]
        totals = self.upsert_table(f"{name}_totals", aggregates.schema.toDDL(), keys)
        table = self.upsert_table(
            name, transform(totals.read()).schema.toDDL(), [group_key]
        )

        def refresh_tables(batch_id: int, changes: DataFrame) -> None:
            totals.upsert(batch_id, changes)
            table.upsert(
                batch_id,
                transform(totals.read(make_semi_join_filter(changes, group_key))),
            )

        self.drain(aggregates, refresh_tables)
        return table.read()

    def drain(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Call ``handler`` with the id and rows of each available micro-batch, then stop.

        After a failure, the last batch is replayed with the same id, and tables that already committed it
        skip it. Each batch is materialized first, so its stateful operators run exactly once and the
        handler's joins can use adaptive query execution, which Spark disables inside a stateful query.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_folder(self.spark) as path:
                batch_df.write.parquet(path)
                handler(batch_id, self.spark.read.schema(batch_df.schema).parquet(path))

        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(availableNow=True)
        )
        with job_settings(self.spark):
            writer.option(
                "checkpointLocation", f"{self._folder}/progress"
            ).start().awaitTermination()
