"""Between DataFrames and the NumPy code in tasks.

Arrow batches are cut by rows, whatever those hold; here they are cut again by bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from claimweave.llm.arrays import lengths_to_bounds, run_start_mask
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import stage

# The working arrays of this much text stay near the processor's cache.
CHUNK_BYTES = 512 << 10


def chunk_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES
) -> list[slice]:
    """Consecutive runs of rows that hold at most ``size`` bytes before their last text."""
    starts = lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(run_start_mask(starts // size)).tolist()
    return [slice(*ends) for ends in pairwise([*cuts, len(texts)])]


def rechunk_batches(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``text`` has about ``size`` bytes."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], size):
            yield batch[rows]


def make_text_udf(
    function: Callable[[pa.Array], pa.Array], returns: str, size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that hands ``function`` about ``size`` bytes of texts at a time."""

    def over_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows]) for rows in chunk_slices(texts, size)]
        )

    over_chunks.__name__ = getattr(function, "func", function).__name__
    # Otherwise a filter on the result is pushed below the projection, and the function runs twice.
    return arrow_udf(over_chunks, returns).asNondeterministic()


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same names."""
    name = unused_column_name(rows)
    packed = rows.withColumn(name, struct)
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def unused_column_name(rows: DataFrame) -> str:
    """A name for a working column that clashes with no column of ``rows``."""
    return "work".ljust(max(map(len, rows.columns)) + 1, "_")


def with_group_offsets(stored: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Add ``group_start``: the total ``size`` of all groups of rows whose ``keys`` are lower.

    The keys name a partition of the stored rows, so there are only a few totals per task to add up.
    """
    order = ", ".join(keys)
    totals = (
        stored.selectExpr(*keys, f"{size} AS size")
        .groupBy(keys)
        .sum("size")
        .toDF(*keys, "size")
    )
    starts = totals.selectExpr(
        *keys, f"sum(size) OVER (ORDER BY {order}) - size AS group_start"
    )
    return lookup_join(stored, stage(starts), keys)
