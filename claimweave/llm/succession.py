"""Pair each document with the next one by id, to compare adjacent documents in a crawl without a global window."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, posexplode

from claimweave.llm.shards import group_count
from claimweave.session import shuffle_partition_count

_TASK_BYTES = 32 << 20
_RANGES_PER_TASK, _MAX_RANGES = 16, 100_000


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` in id order, wrapping around from the last row to the first.

    Ids are split into ranges that each start at an existing id. That boundary row is also replicated to the
    previous range, so the full texts need only one shuffle. Rows with the same id are ordered by text.
    Rows with a null id are excluded from the ordering and get an empty ``next_text``. Null texts become empty
    strings, other columns are dropped, and empty input gives empty output.
    """
    num_tasks = max(
        group_count(docs, _TASK_BYTES), shuffle_partition_count(docs.sparkSession)
    )
    start_ids = _range_start_ids(docs, min(_RANGES_PER_TASK * num_tasks, _MAX_RANGES))

    @arrow_udf("ARRAY<INT>")
    def assign_ranges(ids: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(start_ids, ids.to_numpy(), side="right") - 1
        is_start = start_ids[range_ids] == ids.to_numpy()
        assigned = np.column_stack([range_ids, (range_ids - 1) % len(start_ids)])[
            np.column_stack([np.ones_like(is_start), is_start])
        ]
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(1 + is_start)).astype(np.int32),
            assigned.astype(np.int32),
        )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    return (
        texts.where("doc_id IS NOT NULL")
        .select("*", posexplode(assign_ranges("doc_id")).alias("visitor", "range"))
        .repartitionById(min(num_tasks, _MAX_RANGES), "range")
        .selectExpr(
            "*",
            "lead(text) OVER (PARTITION BY range ORDER BY visitor, doc_id, text) AS next_text",
        )
        .where("visitor = 0")
        .select("doc_id", "text", "next_text")
        .unionByName(texts.where("doc_id IS NULL").withColumn("next_text", lit("")))
    )


def _range_start_ids(docs: DataFrame, num_ranges: int) -> np.ndarray:
    """Return the minimum id of each range. Percentiles are computed as doubles, so they may not be actual ids."""
    quantiles = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))
    ids = docs.where("doc_id IS NOT NULL").selectExpr("bigint(doc_id) AS doc_id")
    split_points = np.array(
        ids.selectExpr(
            f"approx_percentile(doc_id, array({quantiles}), {10 * num_ranges})"
        ).first()[0]
        or []
    )
    range_id_udf = arrow_udf(
        lambda values: pa.array(np.searchsorted(split_points, values.to_numpy())),
        "BIGINT",
    )
    return np.sort(
        ids.groupBy(range_id_udf("doc_id")).min("doc_id").toArrow()[1].to_numpy()
    )
