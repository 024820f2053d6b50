"""Temporal and same-adjuster rule matches, encoded as ranges of a sort order to avoid materialising pairs.

Sorted by adjuster and day, a claim's matches form a single range. Sorted by type, day and amount, they form at most
one range for each of 59 days. Both results have ``claim_id``, a 1-based ``claim_position``, and the ``range_starts``
and ``range_ends`` of the maximal runs of matching positions, including the claim's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, unix_date

from claimweave import limits
from claimweave.functions import rules
from claimweave.functions.sql import day_window, aliased_columns, preceding_rows_window
from claimweave.operators import kernels
from claimweave.operators.joins import lookup_join
from claimweave.operators.ranking import with_global_row_number
from claimweave.operators.slabs import cuts_between, in_slabs, probing
from claimweave.operators.stages import stage
from claimweave.session import core_count

_MAX_DAY_GAP = rules.TEMPORAL_DAYS - 1
_CELL_KEYS = ["claim_type", "day", "claim_amount"]

# Claims are partitioned by type and by periods of this many days. Each partition also holds their candidate matches.
_PERIOD_DAYS = 120
_PERIOD_KEYS = ["claim_type", "period"]
_OVERLAPPING_PERIODS = f"explode(sequence(floor((day - {_MAX_DAY_GAP}) / {_PERIOD_DAYS}), floor((day + {_MAX_DAY_GAP}) / {_PERIOD_DAYS})))"

_TILES_PER_TASK = 8

_RANGES_SCHEMA = "range_starts ARRAY<BIGINT>, range_ends ARRAY<BIGINT>, reached BIGINT"
_RESULT_COLUMNS = (
    "claim_id",
    "claim_position",
    "range_starts",
    "range_ends",
    "reached - 1 AS related_count",
)


def adjuster_ranges(claims: DataFrame) -> DataFrame:
    """Compute same-adjuster ranges for claims that have an adjuster, using one aggregate row per adjuster and day."""
    cell_keys = ["adjuster_id", "claim_date"]
    assigned_claims = claims.where("adjuster_id IS NOT NULL").select(
        *cell_keys, "claim_id"
    )
    numbered = with_global_row_number(
        assigned_claims, assigned_claims.columns, "claim_position"
    ).frame
    window = day_window(
        ["adjuster_id"], rules.PROVIDER_DAYS - 1, rules.PROVIDER_DAYS - 1
    )
    daily_ranges = (
        numbered.groupBy(cell_keys)
        .agg(*aliased_columns(first="min(claim_position)", last="max(claim_position)"))
        .selectExpr(
            *cell_keys, f"min(first) {window} AS first", f"max(last) {window} AS last"
        )
        .selectExpr(
            *cell_keys,
            "array(first) AS range_starts",
            "array(last) AS range_ends",
            "last - first + 1 AS reached",
        )
    )
    return lookup_join(numbered, daily_ranges, cell_keys).selectExpr(*_RESULT_COLUMNS)


def temporal_ranges(claims: DataFrame) -> DataFrame:
    """Compute temporal rule ranges for claims with a finite, positive amount.

    Each type and period is range-partitioned by amount into slabs. Claims with the same lower-bound and upper-bound
    slabs for their tolerance form a tile. A tile's task receives the cells (distinct type, day and amount) of those
    two slabs and computes the ranges for all days at once. Only narrow rows are shuffled: the range arrays, which are
    dozens of times larger, are produced in the final step.
    """
    comparable = claims.where(rules.COMPARABLE_AMOUNT).withColumn(
        "day", unix_date("claim_date")
    )
    numbered = with_global_row_number(
        comparable.select(*_CELL_KEYS, "claim_id"),
        [*_CELL_KEYS, "claim_id"],
        "claim_position",
    ).frame
    cells = stage(
        numbered.groupBy(_CELL_KEYS).agg(
            *aliased_columns(first="min(claim_position)", passed="max(claim_position)")
        )
    ).frame
    points = cells.selectExpr(
        *_CELL_KEYS, "passed", f"{_OVERLAPPING_PERIODS} AS period"
    )
    sample_modulus, samples_per_slab = probing(limits.SWEEP_ROWS)
    samples = points.where(f"pmod(xxhash64(day, claim_amount), {sample_modulus}) = 0")
    boundaries = cuts_between(samples, _PERIOD_KEYS, "claim_amount", samples_per_slab)
    points = in_slabs(points, boundaries, slab="claim_amount")

    low, high = rules.tolerance_bounds("claim_amount")
    queries = numbered.select(
        "*", *aliased_columns(low=low, high=high, period=f"floor(day / {_PERIOD_DAYS})")
    )
    queries = in_slabs(queries, boundaries, low_slab="low", high_slab="high")
    slab_keys = [*_PERIOD_KEYS, "low_slab", "high_slab"]
    salt_counts = stage(
        queries.groupBy(slab_keys).agg(
            *aliased_columns(lots=f"count(*) DIV {limits.SWEEP_ROWS} + 1")
        )
    )
    salted_keys = salt_counts.frame.selectExpr(
        *slab_keys, "explode(sequence(0L, lots - 1)) AS lot"
    )
    tiles = stage(salted_keys.withColumn("tile", monotonically_increasing_id()))
    queries = lookup_join(
        lookup_join(queries, salt_counts, slab_keys).selectExpr(
            "*", "claim_position % lots AS lot"
        ),
        tiles,
        salted_keys.columns,
    )
    unpivot_slabs = "stack(2, low_slab, -1, high_slab, 1) AS (slab, edge)"
    tile_slabs = tiles.multiplied(
        lambda df: df.selectExpr("tile", *_PERIOD_KEYS, unpivot_slabs), 2
    )
    tile_points = lookup_join(
        points.unionByName(_build_carry_in_points(points, cells)),
        tile_slabs,
        [*_PERIOD_KEYS, "slab"],
    )

    schema = f"{numbered.select('claim_id', 'claim_position').schema.toDDL()}, {_RANGES_SCHEMA}"
    return (
        queries.selectExpr(
            "tile", "day", "0 AS edge", "claim_id", "claim_position", "low", "high"
        )
        .unionByName(
            tile_points.select("tile", "day", "edge", "claim_amount", "passed"),
            allowMissingColumns=True,
        )
        .repartition(
            max(core_count(claims.sparkSession), tiles.rows // _TILES_PER_TASK), "tile"
        )
        .groupBy("tile")
        .applyInArrow(
            lambda tile: kernels.find_reachable_ranges(tile, _MAX_DAY_GAP), schema
        )
        .selectExpr(*_RESULT_COLUMNS)
    )


def _build_carry_in_points(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Build a sentinel point per slab and day that sorts below all amounts and carries the offset of earlier slabs."""
    day_offsets = cells.groupBy("claim_type", "day").agg(
        *aliased_columns(opening="min(first) - 1")
    )
    last_positions = stage(
        points.groupBy(*_PERIOD_KEYS, "slab", "day").agg(
            *aliased_columns(passed="max(passed)")
        )
    ).frame
    # Always include the first slab: a tolerance interval can start there even if it is empty.
    slabs = last_positions.selectExpr(
        *_PERIOD_KEYS, "explode(array(0, slab)) AS slab"
    ).distinct()
    prev_position = (
        f"max(passed) {preceding_rows_window('claim_type, period, day', 'slab')}"
    )
    return (
        lookup_join(
            slabs,
            day_offsets.selectExpr("*", f"{_OVERLAPPING_PERIODS} AS period"),
            _PERIOD_KEYS,
        )
        .join(last_positions, [*_PERIOD_KEYS, "slab", "day"], "left")
        .select(
            *_PERIOD_KEYS,
            "slab",
            "day",
            *aliased_columns(
                passed=f"greatest(opening, {prev_position})", claim_amount="-1D"
            ),
        )
    )
