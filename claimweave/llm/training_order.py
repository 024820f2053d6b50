"""Write token shards in training read order.

Documents are concatenated in ``doc_id`` order and split into fixed-length sequences. A keyed
permutation assigns each sequence to a slot, and each range of slots becomes one file of fixed-stride
records. A trainer reads the files sequentially and needs only a slot number to resume::

    <folder>/plan.json                                  the Layout, written first to identify an interrupted run
    <folder>/tokens/<wave>/<attempt>/shard=<n>/part-*   records: little-endian token ids, then id_bytes zero bytes
    <folder>/index/<attempt>/                           Parquet: the location of every piece of every document
    <folder>/layout.json                                the Layout, written last as the completion marker
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import arrow_udf, crc32, expr, spark_partition_id, xxhash64

from claimweave.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    mix64,
    odd_constants,
    segment_ids,
    concat_ranges,
)
from claimweave.llm.attempts import find_successful_attempt, write_attempt
from claimweave.llm.batches import rechunk_batches, with_group_offsets
from claimweave.llm.tokens import Vocabulary
from claimweave.operators.stages import Stage, stage
from claimweave.session import eager_shuffle_cleanup
from claimweave.sources.workspace import glob_paths, read_text, write_text_atomic

_FEISTEL_STEPS = 8
_INDEX_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "sequence_id",
    "offset",
    "slot",
    "shard",
    "byte_offset",
    "ids_crc32",
)


@dataclass(frozen=True)
class Layout:
    """Metadata needed to read a shard folder, plus a ``checksum`` of the tokenised documents."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    id_bytes: int
    pad_id: int
    key: int
    waves: int
    checksum: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def wave_shards(self) -> int:
        return max(1, -(-self.shards // self.waves))

    @property
    def stride(self) -> int:
        """Record size in bytes, including the separator."""
        return (self.sequence_length + 1) * self.id_bytes


def permute(
    values: np.ndarray, size: int, key: int, inverse: bool = False
) -> np.ndarray:
    """Apply a keyed permutation of ``0 .. size - 1`` without a lookup table.

    A Feistel network permutes a domain with an even bit width and fewer than ``4 * size`` values.
    Out-of-range results are permuted again until they are in range (cycle-walking).
    """
    if len(values) and not 0 <= values.min() <= values.max() < size:
        raise ValueError(f"values must lie in 0 .. {size - 1}")
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = odd_constants(_FEISTEL_STEPS, key)
    result = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        result[pending] = right << half_bits | left
        pending = pending[result[pending] >= size]
    return result.astype(np.int64)


def write_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    key: int = 0,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    waves: int = 4,
) -> DataFrame:
    """Tokenise rows (``doc_id``, ``text``) and write them, shuffled by ``key``, to a dedicated ``folder``.

    Returns the index, with one row per piece of a document within a sequence: ``doc_id``, ``start`` (token
    offset in the document), ``length``, ``sequence_id``, ``offset`` (token offset in the sequence),
    ``slot``, ``shard``, ``byte_offset`` in the shard file, and ``ids_crc32`` of the piece's bytes.

    The output depends only on the rows and options, not on the input partitioning. Shards are written
    in ``waves``, so shuffle files hold only one wave's tokens at a time. An interrupted run resumes
    after its last completed wave; reusing the folder with different rows or options raises an error.

    Every document ends with the end token, which also pads the last sequence; a null or empty text yields
    only that token. Null ``doc_id`` values sort first, ties are ordered by text hash, and duplicate
    rows are all written. A text can span any number of sequences.
    Other columns are ignored. Empty input produces a folder with no shards.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError("sequence_length, shard_sequences and waves must be positive")
    spark = docs.sparkSession
    id_bytes = 2 if vocabulary.largest_id < 1 << 16 else 4
    with eager_shuffle_cleanup(spark):
        runs = _token_runs(docs, vocabulary, sequence_length, id_bytes)
        tokens = runs.metrics["tokens"]
        checksum = runs.metrics["checksum"]
        layout = Layout(
            tokens,
            sequence_length,
            shard_sequences,
            id_bytes,
            vocabulary.end_id,
            key,
            waves,
            checksum,
        )
        _write_layout(spark, f"{folder}/plan.json", layout)
        pieces = _assign_pieces_to_slots(runs.frame, layout)
        index = pieces.withColumn("ids_crc32", crc32("ids")).select(*_INDEX_COLUMNS)
        if not find_successful_attempt(spark, f"{folder}/index"):
            write_attempt(index.write.format("parquet"), f"{folder}/index")
        for wave, first_shard in enumerate(range(0, layout.shards, layout.wave_shards)):
            if not find_successful_attempt(spark, f"{folder}/tokens/{wave}"):
                write_attempt(
                    _wave_writer(pieces, layout, first_shard), f"{folder}/tokens/{wave}"
                )
    _write_layout(spark, f"{folder}/layout.json", layout)
    return spark.read.schema(index.schema).parquet(
        find_successful_attempt(spark, f"{folder}/index")
    )


def read_layout(spark: SparkSession, folder: str) -> Layout:
    return Layout(**json.loads(read_text(spark, f"{folder}/layout.json")))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Trainers can call this without Spark."""
    filesystem, root = fs.FileSystem.from_uri(folder)

    def list_paths(path: str, prefix: str = "") -> list[str]:
        entries = filesystem.get_file_info(fs.FileSelector(path))
        return sorted(
            entry.path for entry in entries if entry.base_name.startswith(prefix)
        )

    @cache
    def find_wave_folder(wave: int) -> str:
        return next(
            attempt
            for attempt in list_paths(f"{root}/tokens/{wave}")
            if list_paths(attempt, "_SUCCESS")
        )

    with filesystem.open_input_file(f"{root}/layout.json") as file:
        layout = Layout(**json.loads(file.read()))
    first_shard, records_to_skip = divmod(
        min(first_slot, layout.sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.shards):
        (path,) = list_paths(
            f"{find_wave_folder(shard // layout.wave_shards)}/shard={shard}", "part-"
        )
        with filesystem.open_input_file(path) as file:
            file.seek(records_to_skip * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(
                    record, f"<u{layout.id_bytes}", layout.sequence_length
                )


def _write_layout(spark: SparkSession, location: str, layout: Layout) -> None:
    """Write the layout idempotently, raising if a different one already exists."""
    content = json.dumps(asdict(layout))
    if not glob_paths(spark, location):
        write_text_atomic(spark, location, content)
    elif read_text(spark, location) != content:
        raise FileExistsError(
            f"{location} belongs to shards of other documents or options."
        )


def _token_runs(
    docs: DataFrame, vocabulary: Vocabulary, longest: int, id_bytes: int
) -> Stage:
    """Sort and tokenise documents into bounded-length runs; ``place`` is a run's token offset in its partition."""

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for chunk in rechunk_batches(batches):
            token_ids, bounds = vocabulary.encode(chunk["text"])
            run_counts = -(-np.diff(bounds) // longest)
            doc_index = segment_ids(run_counts)
            start = longest * concat_ranges(0, run_counts)
            length = np.minimum(np.diff(bounds)[doc_index] - start, longest)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_index),
                    "start": start,
                    "length": length,
                    "place": token_offset + bounds[doc_index] + start,
                    "ids": binary_column(
                        token_ids.astype(f"<u{id_bytes}"), lengths_to_bounds(length)
                    ),
                }
            )
            token_offset += len(token_ids)

    runs = (
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        .orderBy("doc_id", xxhash64("text"))
        .mapInArrow(
            split_into_runs,
            "doc_id BIGINT, start BIGINT, length BIGINT, place BIGINT, ids BINARY",
        )
    )
    metrics = {
        "tokens": "coalesce(sum(length), 0)",
        "checksum": "coalesce(sum(hash(doc_id, start, ids)), 0)",
    }
    return stage(runs.withColumn("part", spark_partition_id()), **metrics)


def _assign_pieces_to_slots(runs: DataFrame, layout: Layout) -> DataFrame:
    """Split runs at sequence boundaries and compute each piece's slot, shard and byte offset."""
    seq_len = layout.sequence_length
    id_bytes = layout.id_bytes

    @arrow_udf("BIGINT")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permute(sequence_ids.to_numpy(), layout.sequences, layout.key))

    return (
        with_group_offsets(runs, ["part"], "length")
        .selectExpr("*", "group_start + place AS position")
        .selectExpr(
            "*",
            f"explode(sequence(position DIV {seq_len}, (position + length - 1) DIV {seq_len})) AS sequence_id",
        )
        .selectExpr(
            "*",
            f"greatest(sequence_id * {seq_len} - position, 0) AS head",
            f"least((sequence_id + 1) * {seq_len} - position, length) AS tail",
        )
        .selectExpr(
            "doc_id",
            "start + head AS start",
            "tail - head AS length",
            "sequence_id",
            f"(position + head) % {seq_len} AS offset",
            f"substring(ids, int(head * {id_bytes} + 1), int((tail - head) * {id_bytes})) AS ids",
        )
        .withColumn("slot", assign_slots.asNondeterministic()("sequence_id"))
        .selectExpr(
            "*",
            f"slot DIV {layout.shard_sequences} AS shard",
            f"slot % {layout.shard_sequences} * {layout.stride} + offset * {id_bytes} AS byte_offset",
        )
    )


def _wave_writer(pieces: DataFrame, layout: Layout, first: int) -> DataFrameWriter:
    """Build the writer for the wave starting at shard ``first``, with one shard per task.

    The text writer preserves raw bytes and commits safely on any file system Spark supports,
    even if tasks fail or run twice. It requires a line separator, hence the zeros after each record.
    """
    padding = layout.pad_id.to_bytes(layout.id_bytes, "little").hex()
    num_shards = min(layout.wave_shards, layout.shards - first)
    return (
        pieces.selectExpr(
            "shard", "slot", "offset", "ids", f"int(shard - {first}) AS task"
        )
        .where(f"task BETWEEN 0 AND {num_shards - 1}")
        .repartitionById(num_shards, "task")
        .groupBy("task", "shard", "slot")
        .agg(expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"))
        .sortWithinPartitions("shard", "slot")
        .selectExpr(
            "shard",
            f"string(rpad(ids, {layout.sequence_length * layout.id_bytes}, X'{padding}')) AS value",
        )
        .write.format("text")
        .partitionBy("shard")
        .options(
            maxRecordsPerFile=0, compression="none", lineSep="\0" * layout.id_bytes
        )
    )
