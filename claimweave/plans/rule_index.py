"""Range-encoded index of the directed temporal and same-adjuster relationships between all claims.

The number of pairs grows quadratically with the table. The index stores at most 60 ranges per claim and expands
to exactly those pairs, either for a single claim (reading only a few buckets) or for all claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimweave.functions import rules
from claimweave.functions.sql import aliased_columns, text
from claimweave.operators.joins import make_bucket_pruning_filter
from claimweave.operators.rule_ranges import adjuster_ranges, temporal_ranges
from claimweave.operators.stages import stage, union_all
from claimweave.session import eager_shuffle_cleanup, run_concurrently
from claimweave.sources.dataset import Source, open_dataset
from claimweave.sources.keyed import BucketSpec
from claimweave.sources.warehouse import Warehouse

RANGES, PAGES = "rule_index", "rule_index_pages"

# Each page holds the claim IDs for this many consecutive positions, so expanding a range takes only a few lookups.
PAGE_CLAIMS = 256

# Upper bound on the size in bytes of a claim's ranges, as a multiple of the claim's own size.
_EXPANSION_FACTOR = 12

_RANGE_BUILDERS = {
    rules.PROVIDER_RULE: adjuster_ranges,
    rules.TEMPORAL_RULE: temporal_ranges,
}
_STRENGTH_EXPR = f"map({', '.join(f'{text(rule)}, {rules.RULE_STRENGTHS[rule]}D' for rule in _RANGE_BUILDERS)})[relationship_type]"


def build_rule_index(
    spark: SparkSession, source: Source, output: Warehouse | None = None
) -> DataFrame:
    """Index each claim's matches under the temporal and adjuster rules as ranges of positions.

    Each rule numbers its claims from 1, ordered by adjuster, date and ID, or by type, date, amount and ID.
    Writes the ranges to ``rule_index``, bucketed by claim, and the position-to-claim lookup to
    ``rule_index_pages``. Both tables are overwritten on each build and read by :func:`expand_rule_index`.
    """
    output = output or Warehouse(spark)
    claims = stage(
        open_dataset(spark, source).claims(
            "claim_type", "claim_date", "claim_amount", "adjuster_id"
        )
    )
    bucket_spec = BucketSpec.fitting(
        claims.multiplied(lambda df: df, _EXPANSION_FACTOR), "claim_id"
    ).in_place()

    def build_ranges(rule: str) -> DataFrame:
        return _RANGE_BUILDERS[rule](claims.frame).selectExpr(
            f"{text(rule)} AS relationship_type", "*"
        )

    page_aggs = aliased_columns(
        claim_ids="sort_array(collect_list(struct(claim_position, claim_id))).claim_id"
    )
    with eager_shuffle_cleanup(spark):
        index = output.replace(
            RANGES,
            union_all(run_concurrently(spark, build_ranges, _RANGE_BUILDERS)),
            keyed_by=bucket_spec,
        )
        pages = index.groupBy(
            "relationship_type",
            *aliased_columns(page=f"(claim_position - 1) DIV {PAGE_CLAIMS}"),
        )
        output.replace(PAGES, pages.agg(*page_aggs), keyed_by="page")
    return output.read(RANGES)


def expand_rule_index(
    warehouse: Warehouse, target_claim_id: str | None = None
) -> DataFrame:
    """Return one row per ``claim_id``, related claim and rule, using only the stored index.

    With a target claim, reads only that claim's bucket and the pages its ranges cover. Without one, the
    result contains every pair, but no intermediate row expands to more than one page of pairs.
    """
    index = warehouse.read(RANGES)
    pages = warehouse.read(PAGES)
    if target_claim_id is not None:
        index = index.where(col("claim_id") == target_claim_id)
    pieces = warehouse.spark.sql(_pieces("{index}"), index=index)
    if target_claim_id is not None:
        pages = make_bucket_pruning_filter(pieces, "page")(pages)
    return warehouse.spark.sql(
        _build_pairs_sql("{pieces}", "{pages}"), pieces=pieces, pages=pages
    )


def install_rule_index(warehouse: Warehouse) -> None:
    """Register two SQL table functions in an existing index's schema, available to sessions that ``USE`` it.

    ``indexed_relationships(target_claim_id)`` lists a claim's related claims by reading its bucket and scanning the
    pages once. ``rules_between(from_claim_id, to_claim_id)`` returns the rules linking one claim to another by reading
    their two buckets, without expanding any range. Both persist across index rebuilds and can be called per row with
    ``LATERAL``. A null or unknown claim ID returns no rows, and self-relationships are excluded.
    """
    index = warehouse.name_of(RANGES)
    pieces = _pieces(f"{index} WHERE claim_id = target_claim_id")
    warehouse.define_function(
        "indexed_relationships",
        f"""(target_claim_id STRING)
        RETURNS TABLE (related_claim_id STRING, relationship_type STRING, strength DOUBLE)
        COMMENT 'Every claim that one claim reaches by the temporal rule or its adjuster, as of the last build'
        RETURN SELECT * EXCEPT (claim_id) FROM ({_build_pairs_sql(f"({pieces})", warehouse.name_of(PAGES))})""",
    )
    warehouse.define_function(
        "rules_between",
        f"""(from_claim_id STRING, to_claim_id STRING)
        RETURNS TABLE (relationship_type STRING, strength DOUBLE)
        COMMENT 'Whether one claim reaches another by the temporal rule or its adjuster, as of the last build'
        RETURN SELECT relationship_type, {_STRENGTH_EXPR}
        FROM (SELECT relationship_type, claim_position, range_starts, range_ends
              FROM {index} WHERE claim_id = from_claim_id)
        JOIN (SELECT relationship_type, claim_position AS sought FROM {index} WHERE claim_id = to_claim_id)
        USING (relationship_type)
        WHERE exists(arrays_zip(range_starts, range_ends), run -> sought BETWEEN run.range_starts AND run.range_ends)
          AND sought != claim_position""",
    )


def _pieces(index: str) -> str:
    """Build SQL that splits index ranges by ``page``, with the ``first`` and ``last`` position within each page."""
    return f"""SELECT relationship_type, claim_id, page,
               int(greatest(range_starts - page * {PAGE_CLAIMS}, 1)) AS first,
               int(least(range_ends - page * {PAGE_CLAIMS}, {PAGE_CLAIMS})) AS last
        FROM (SELECT relationship_type, claim_id, inline(arrays_zip(range_starts, range_ends)) FROM {index})
        LATERAL VIEW explode(sequence((range_starts - 1) DIV {PAGE_CLAIMS}, (range_ends - 1) DIV {PAGE_CLAIMS}))
            AS page"""


def _build_pairs_sql(pieces: str, pages: str) -> str:
    return f"""SELECT claim_id, related_claim_id, relationship_type, {_STRENGTH_EXPR} AS strength
        FROM {pieces} JOIN {pages} USING (relationship_type, page)
        LATERAL VIEW explode(slice(claim_ids, first, last - first + 1)) AS related_claim_id
        WHERE claim_id != related_claim_id"""
