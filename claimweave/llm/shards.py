"""Shuffle utilities for operators that produce one record per word in the corpus.

Documents are grouped into *shards* of a few megabytes, and keys are hashed into *buckets*. Each shard
pre-aggregates its records by key, so even a hot key costs only one record per shard, and sends each
bucket one *message*: a row of packed arrays. Buckets reply to shards in the same format.

As the shard count grows, each message holds fewer records; in the worst case each record is a row, as in
a plain ``groupBy``. Larger shards improve batching if the executors have enough memory.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from claimweave.llm.arrays import binary_column, binary_values, run_start_mask
from claimweave.session import core_count, shuffle_partition_count

# Maximum number of groups per task, even if the session is configured with few shuffle partitions.
_GROUPS_PER_TASK = 64


class Shards:
    """Rows with ``doc_id`` and ``text``, hash-partitioned into shards of about ``size`` bytes of text.

    The bucket count equals the shard count. All passes in the same query plan reuse one shuffle.
    """

    def __init__(self, docs: DataFrame, size: int):
        self.count = group_count(docs, size)
        self._docs = docs.selectExpr(
            "*", f"int(pmod(xxhash64(doc_id, text), {self.count})) AS shard"
        )

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func(shard, documents)`` for every shard."""
        shards = group_round_robin(self._docs, "shard", self.count)
        return shards.applyInArrow(lambda key, docs: func(key[0].as_py(), docs), schema)

    def receive(
        self, messages: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func(shard, documents, messages)`` for every shard, with the messages addressed to it."""
        cogrouped = group_round_robin(self._docs, "shard", self.count).cogroup(
            group_round_robin(messages, "address", self.count)
        )
        return cogrouped.applyInArrow(
            lambda key, docs, received: func(key[0].as_py(), docs, received), schema
        )


def group_count(docs: DataFrame, size: int) -> int:
    """Return the group count needed for at most about ``size`` bytes of text each, with at least one per core."""
    total_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    return max(core_count(docs.sparkSession), -(-total_bytes // size))


def group_round_robin(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group by ``id_col`` (values below ``n_groups``), partitioning groups round-robin for less skew than hashing."""
    n_partitions = min(
        n_groups,
        max(shuffle_partition_count(df.sparkSession), n_groups // _GROUPS_PER_TASK),
    )
    return df.repartitionById(n_partitions, id_col).groupBy(id_col)


def apply_per_bucket(
    messages: DataFrame,
    n_buckets: int,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func(bucket, messages)`` for each of the ``n_buckets`` buckets that received messages."""
    buckets = group_round_robin(messages, "address", n_buckets)
    return buckets.applyInArrow(
        lambda key, received: func(key[0].as_py(), received), schema
    )


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each hash to a bucket using its upper 32 bits."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int32)


def message_schema(*fields: str) -> str:
    return ", ".join(
        ["address INT", "sender INT", *(f"{field} BINARY" for field in fields)]
    )


def pack_messages(addresses: np.ndarray, sender: int, **fields: np.ndarray) -> pa.Table:
    """Pack records into one message per address, preserving their order within each message."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    addresses = addresses[order]
    starts = np.flatnonzero(run_start_mask(addresses))
    bounds = np.append(starts, len(order))
    headers = {
        "address": addresses[starts].astype(np.int32),
        "sender": np.full(len(starts), sender, np.int32),
    }
    return pa.table(
        headers
        | {
            name: binary_column(values[order], bounds)
            for name, values in fields.items()
        }
    )


def unpack_messages(messages: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Unpack one field of every record in ``messages`` into a flat array."""
    return binary_values(messages[field], dtype)[0]


def unpack_with_senders(
    messages: pa.Table, field: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    values, bounds = binary_values(messages[field], dtype)
    return values, np.repeat(messages["sender"].to_numpy(), np.diff(bounds))
