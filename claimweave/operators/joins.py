"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from claimweave import limits
from claimweave.functions.sql import aliased_columns
from claimweave.operators.stages import Stage, stage, stage_table
from claimweave.session import shuffle_partition_count

_MAX_TASKS = 1 << 20
_MAX_TILES_PER_SIDE = 1 << 16
_TILES_PER_TASK = 32

TILE_COLUMNS = ("left_tile", "right_tile")


def lookup_join(
    rows: DataFrame, table: DataFrame | Stage, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows, whose keys may be hot, to a table that has few rows per key.

    A stage that was measured as small is broadcast. Otherwise both sides are shuffled and adaptive
    execution splits the hot partitions of ``rows``. It does so only if each side comes straight out
    of a shuffle of its own, which an aggregate over the join key does not; the coalesce merges
    nothing, but hides the aggregate's partitioning so that this shuffle is planned.
    """
    if isinstance(table, Stage):
        return rows.join(
            broadcast(table.frame) if table.is_small else table.frame, on, how
        )
    return rows.join(table.coalesce(_MAX_TASKS), on, how)


def semi_join(rows: DataFrame, wanted: Stage, key: str) -> DataFrame:
    """The rows whose key occurs in ``wanted``, where it may be hot as well."""
    keys = wanted.select(key)
    return lookup_join(
        rows, keys if keys.is_small else keys.frame.distinct(), key, "left_semi"
    )


def make_semi_join_filter(
    wanted: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """A filter that keeps the rows whose key occurs in ``wanted``. While the keys are few, it shuffles nothing."""
    keys = stage(wanted.select(key).distinct())
    return lambda rows: lookup_join(rows, keys, key, "left_semi").select(rows.columns)


def make_bucket_pruning_filter(
    wanted: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Like :func:`narrowing`, for a table that is keyed by that column.

    A bounded number of keys is put into the plan as a list, which lets the scan skip all other buckets.
    """
    keys = [
        value
        for (value,) in wanted.select(key)
        .dropna()
        .distinct()
        .take(limits.LOOKUP_KEYS + 1)
    ]
    if len(keys) > limits.LOOKUP_KEYS:
        return make_semi_join_filter(wanted, key)
    listed = col(key).isin(keys) if keys else lit(False)
    return lambda rows: rows.where(listed)


def split_by_group_size(
    rows: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """The rows in small groups, and those in crowded groups (None if no group is crowded)."""
    crowded = stage(
        rows.groupBy(keys).count().where(f"count > {limits.SMALL_GROUP}").select(keys)
    )
    if not crowded.rows:
        return rows, None
    return lookup_join(rows, crowded, keys, "left_anti"), lookup_join(
        rows, crowded, keys, "left_semi"
    )


def skew_join(left: Stage, right: Stage, keys: list[str]) -> DataFrame:
    """A many-to-many equi-join whose output is spread evenly; the sides are aliased ``l`` and ``r``.

    Adaptive execution judges skew by input bytes and misses a key whose few rows multiply into
    many. So either a small side is broadcast to the spread-out other one, or crowded keys are cut
    into tiles that go to different tasks.
    """
    if not (left.is_small or right.is_small):
        return _tiled_join(left.frame, right.frame, keys)
    sent = min(left, right, key=lambda side: side.size)
    other = right if sent is left else left
    streamed = (
        other.spread() if left.rows * right.rows > limits.TILE_ROWS**2 else other.frame
    )
    if sent is left:
        return broadcast(sent.frame).alias("l").join(streamed.alias("r"), keys)
    return streamed.alias("l").join(broadcast(sent.frame).alias("r"), keys)


def assign_tiles(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Both sides with the ``TILE`` columns that cut up crowded keys, and the number of tasks to spread them over.

    Each row takes one tile of its own side and is copied to every tile of the other side.
    """
    crowded = stage_table(
        left.selectExpr(*keys, "true AS is_left")
        .union(right.selectExpr(*keys, "false"))
        .groupBy(keys)
        .agg(
            *aliased_columns(
                left_tiles=f"least(count_if(is_left) DIV {limits.TILE_ROWS} + 1, {_MAX_TILES_PER_SIDE})",
                right_tiles=f"least(count_if(NOT is_left) DIV {limits.TILE_ROWS} + 1, {_MAX_TILES_PER_SIDE})",
            )
        )
        .where("left_tiles > 1 OR right_tiles > 1"),
        tiles="coalesce(sum(left_tiles * right_tiles), 0)",
    )
    tasks = max(
        shuffle_partition_count(left.sparkSession),
        min(crowded.metrics["tiles"] // _TILES_PER_TASK, _MAX_TASKS),
    )

    def tiled(rows: DataFrame, own: str, other: str) -> DataFrame:
        return lookup_join(rows, crowded, keys, "left").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({', '.join(rows.columns)}), coalesce({own}_tiles, 1)) AS {own}_tile",
            f"explode(sequence(0L, coalesce({other}_tiles, 1) - 1)) AS {other}_tile",
        )

    return tiled(left, "left", "right"), tiled(right, "right", "left"), tasks


def _tiled_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    *sides, tasks = assign_tiles(left, right, keys)
    left, right = (
        side.repartition(tasks, *keys, *TILE_COLUMNS).hint("merge") for side in sides
    )
    return (
        left.alias("l")
        .join(right.alias("r"), [*keys, *TILE_COLUMNS])
        .drop(*TILE_COLUMNS)
    )
