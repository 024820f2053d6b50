"""Ranking and row numbering that avoid sending a whole table or a skewed group to a single task."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from claimweave.operators.stages import Stage, stage

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, partition_by: str, order_by: str, limit: int, rank: str | None = None
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in a column named ``rank`` if given.

    Spark pushes a row number limit into each map task before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so skewed groups are truncated early.
    """
    rank_col = rank or "place_in_group"
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS {rank_col}",
    )
    ranked = ranked.where(f"{rank_col} <= {limit}")
    return ranked if rank else ranked.drop(rank_col)


def with_global_row_number(
    df: DataFrame, order_by: list[str | Column], output_col: str
) -> Stage:
    """Add consecutive row numbers starting at 1. The ordering must have no ties.

    After a range sort, rows are numbered within each partition. Only the partition counts, one row each,
    are gathered to compute the partition offsets.
    """
    numbered = stage(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS sort_part",
            f"monotonically_increasing_id() % {1 << _ROW_BITS} AS place_in_part",
        )
    )
    offsets = (
        numbered.frame.groupBy("sort_part")
        .count()
        .selectExpr(
            "sort_part",
            "sum(count) OVER (ORDER BY sort_part) - count + 1 AS part_start",
        )
    )
    joined = numbered.frame.join(broadcast(offsets), "sort_part")
    return replace(
        numbered,
        frame=joined.selectExpr(
            *df.columns, f"part_start + place_in_part AS {output_col}"
        ),
    )
