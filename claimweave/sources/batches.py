"""Load a large Parquet input into a catalog table in resumable batches."""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimweave.functions.sql import text
from claimweave.sources.warehouse import Warehouse

BATCH_COLUMN = "load_batch"
PROGRESS_PROPERTY = "claimweave.load_progress"


def load_in_batches(
    rows: DataFrame,
    warehouse: Warehouse,
    table: str,
    batch_rows: int,
    batches_at_once: int,
) -> DataFrame:
    """Overwrite a table with the rows of a Parquet scan, in batches of at most ``batch_rows`` rows.

    Each batch is a contiguous range of input rows and is written to its own table partition.
    Each Spark job appends ``batches_at_once`` batches, reading only their files and avoiding a shuffle.
    Progress is checkpointed in a table property: a call with the same files and batch size resumes an
    interrupted load, and any other call drops the existing table and starts over.
    """
    if min(batch_rows, batches_at_once) < 1:
        raise ValueError("batch_rows and batches_at_once must be at least 1.")
    metadata_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    files = sorted(rows.groupBy(*metadata_cols).count().collect())
    paths = [file.file_path for file in files]
    offsets = list(accumulate((file["count"] for file in files), initial=0))
    batch_count = -(-offsets[-1] // batch_rows)
    load_id = hashlib.sha256(repr((files, batch_rows)).encode()).hexdigest()

    finished_count = _count_finished_batches(warehouse, table, load_id)
    if not finished_count:
        warehouse.replace(
            table, rows.limit(0).withColumn(BATCH_COLUMN, lit(0)), BATCH_COLUMN
        )
    for first_batch in range(finished_count, batch_count, batches_at_once):
        numbers = range(first_batch, min(first_batch + batches_at_once, batch_count))
        _write_batches(
            warehouse,
            table,
            _read_batches(rows, paths, offsets, numbers, batch_rows),
            numbers,
        )
        _record_progress(
            warehouse,
            table,
            f"{load_id}:{numbers.stop}" if numbers.stop < batch_count else "finished",
        )
    return warehouse.read(table).drop(BATCH_COLUMN)


def _read_batches(
    rows: DataFrame,
    paths: list[str],
    offsets: list[int],
    numbers: range,
    batch_rows: int,
) -> DataFrame:
    """Read the given batches from the concatenated input files, where file i starts at row ``offsets[i]``."""
    first_file = bisect_right(offsets, numbers.start * batch_rows) - 1
    file_slice = slice(
        first_file, min(bisect_left(offsets, numbers.stop * batch_rows), len(paths))
    )
    offsets_df = rows.sparkSession.createDataFrame(
        pa.table({"file_path": paths[file_slice], "first_row": offsets[file_slice]})
    )
    return (
        rows.where(col("_metadata.file_path").isin(paths[file_slice]))
        .select("*", "_metadata.file_path", "_metadata.row_index")
        .join(offsets_df, "file_path")
        .selectExpr(
            *rows.columns,
            f"int((first_row + row_index) DIV {batch_rows}) AS {BATCH_COLUMN}",
        )
        .where(f"{BATCH_COLUMN} >= {numbers.start} AND {BATCH_COLUMN} < {numbers.stop}")
    )


def _write_batches(
    warehouse: Warehouse, table: str, batches: DataFrame, numbers: range
) -> None:
    """Write to a new folder, then register its partitions, so partial or duplicate batches are never visible."""
    spark = warehouse.spark
    qualified_name = warehouse.name_of(table)
    location = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name} AS JSON").first()[0]
    )["location"]
    folder = f"{location}/load-{uuid.uuid4().hex}"
    batches.write.partitionBy(BATCH_COLUMN).parquet(folder)
    specs = (f"{BATCH_COLUMN}={number}" for number in numbers)
    partitions = " ".join(
        f"PARTITION ({spec}) LOCATION {text(f'{folder}/{spec}')}" for spec in specs
    )
    warehouse.alter(table, f"ADD IF NOT EXISTS {partitions}")


def _record_progress(warehouse: Warehouse, table: str, progress: str) -> None:
    warehouse.alter(table, f"SET TBLPROPERTIES ('{PROGRESS_PROPERTY}' = '{progress}')")


def _count_finished_batches(warehouse: Warehouse, table: str, load_id: str) -> int:
    qualified_name = warehouse.name_of(table)
    if not warehouse.spark.catalog.tableExists(qualified_name):
        return 0
    properties = dict(
        warehouse.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
    )
    recorded_id, _, finished_count = properties.get(PROGRESS_PROPERTY, "").partition(
        ":"
    )
    return int(finished_count) if recorded_id == load_id else 0
