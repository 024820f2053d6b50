"""Activity and fraud profiles of adjusters, policyholders and service providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimweave.functions import measures, rules
from claimweave.functions.sql import day_window, aliased_columns
from claimweave.operators.joins import lookup_join
from claimweave.operators.ranking import top_per_group
from claimweave.operators.stages import stage
from claimweave.sources.dataset import Source, open_dataset

# A theta sketch with 2**13 entries is exact up to that cardinality; above it, the standard error is 1.1%.
_SKETCH_BITS = 13


def adjuster_fraud_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return caseload and fraud metrics per adjuster; ``multiple_fraud`` flags two or more fraud claims."""
    dataset = open_dataset(spark, source)
    aggregations = {
        **measures.CASELOAD_METRICS,
        "fraud_policyholders": "count(DISTINCT IF(is_fraud, policyholder_id, NULL))",
    }
    caseloads = (
        dataset.claims("adjuster_id", "policyholder_id", "claim_amount", "is_fraud")
        .groupBy("adjuster_id")
        .agg(*aliased_columns(**aggregations))
    )
    return (
        dataset.table("adjusters")
        .join(caseloads, "adjuster_id", "left")
        .selectExpr(
            "adjuster_id",
            "department",
            "is_siu_member",
            *measures.coalesce_to_zero(
                "total_claims", "fraud_count", "fraud_policyholders", "fraud_amount"
            ),
            "100 * fraud_count / total_claims AS fraud_rate",
            "coalesce(fraud_count >= 2, false) AS multiple_fraud",
        )
    )


def adjuster_fraud_peaks(
    spark: SparkSession, source: Source, days: int = rules.PROVIDER_DAYS
) -> DataFrame:
    """Return the ``days``-day window with the most fraud claims for each adjuster.

    A window must start on the date of a fraud claim and contain at least two. Ties go to the earliest.
    """
    forward_window = day_window(["adjuster_id"], 0, days - 1)
    rolling_totals = (
        open_dataset(spark, source)
        .claims("adjuster_id", "claim_date", "claim_amount", "is_fraud")
        .where("adjuster_id IS NOT NULL")
        .groupBy("adjuster_id", "claim_date")
        .agg(*aliased_columns(**measures.CASELOAD_METRICS))
        .selectExpr(
            "adjuster_id",
            "claim_date AS peak_start",
            *(
                f"sum({name}) {forward_window} AS {name}"
                for name in ("fraud_count", "total_claims", "fraud_amount")
            ),
            "fraud_count > 0 AS starts_with_fraud",
        )
        .where("starts_with_fraud AND fraud_count >= 2")
        .drop("starts_with_fraud")
    )
    return top_per_group(
        rolling_totals, "adjuster_id", "fraud_count DESC, peak_start", 1
    )


def approx_adjuster_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct policyholder count per adjuster, by quarter and overall (period 'all').

    Claims are scanned once; the overall estimate merges the quarterly sketches. Estimates are
    unaffected by duplicate rows or row order.
    """
    id_exprs = {
        "policyholder_count": "policyholder_id",
        "fraud_policyholders": "IF(is_fraud, policyholder_id, NULL)",
    }
    # Prefix every ID because the sketch ignores empty strings.
    sketches = {
        name: f"theta_sketch_agg('p' || {id_expr}, {_SKETCH_BITS})"
        for name, id_expr in id_exprs.items()
    }
    return (
        open_dataset(spark, source)
        .table("claims")
        .dropna(subset=["adjuster_id", "policyholder_id"])
        .groupBy(
            "adjuster_id", *aliased_columns(quarter="trunc(claim_date, 'quarter')")
        )
        .agg(*aliased_columns(**sketches))
        .selectExpr(
            "*",
            "explode(array(concat(year(quarter), '-Q', quarter(quarter)), 'all')) AS period_label",
        )
        .groupBy("adjuster_id", "period_label")
        .agg(
            *aliased_columns(
                **{
                    name: f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS}))"
                    for name in id_exprs
                }
            )
        )
    )


def policyholder_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return claim, fraud and amount totals per policyholder, ranked by claim count; ties share a rank.

    Ranks are computed from a histogram of claim counts to avoid a global sort of the policyholders.
    """
    dataset = open_dataset(spark, source)
    claim_stats = (
        dataset.claims("policyholder_id", "claim_date", "claim_amount", "is_fraud")
        .groupBy("policyholder_id")
        .agg(
            *aliased_columns(
                claim_count=measures.CLAIM_COUNT,
                fraud_count=measures.FRAUD_COUNT,
                total_amount=measures.TOTAL_AMOUNT,
                first_claim_date="min(claim_date)",
                last_claim_date="max(claim_date)",
            )
        )
    )
    totals = measures.coalesce_to_zero("claim_count", "fraud_count", "total_amount")
    activity = stage(
        dataset.holders()
        .join(claim_stats, "policyholder_id", "left")
        .selectExpr("policyholder_id", *totals, "first_claim_date", "last_claim_date")
    ).frame
    ranks = stage(
        activity.groupBy("claim_count")
        .count()
        .selectExpr(
            "claim_count",
            "sum(count) OVER (ORDER BY claim_count DESC) - count + 1 AS activity_rank",
        )
    )
    return lookup_join(activity, ranks, "claim_count").select(
        *activity.columns, "activity_rank"
    )


def provider_fraud_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return fraud and billing metrics per service provider (repair shop, medical provider or attorney)."""
    dataset = open_dataset(spark, source)
    aggregations = {
        "claim_count": measures.CLAIM_COUNT,
        "fraud_count": measures.FRAUD_COUNT,
        "fraud_rate": measures.FRAUD_RATE,
        "billed_total": "sum(billed)",
        "billed_on_fraud": "sum(IF(is_fraud, billed, 0))",
    }
    return (
        dataset.table("claim_services")
        .select("service_id", "claim_id", "provider_id", "billed_amount")
        .distinct()
        .groupBy("provider_id", "claim_id")
        .agg(*aliased_columns(billed="coalesce(sum(billed_amount), 0)"))
        .join(dataset.claims("is_fraud"), "claim_id")
        .groupBy("provider_id")
        .agg(*aliased_columns(**aggregations))
        .join(dataset.table("service_providers"), "provider_id")
        .select("provider_id", "provider_type", *aggregations)
    )


def adjuster_provider_collusion(
    spark: SparkSession, source: Source, min_fraud_count: int = 2
) -> DataFrame:
    """Return adjuster-provider pairs that co-occur on at least ``min_fraud_count`` fraud claims.

    ``lift`` is the pair's co-occurrence count over all claims divided by the count expected by chance.
    """
    dataset = open_dataset(spark, source)
    pair_counts = stage(
        dataset.table("claim_services")
        .select("claim_id", "provider_id")
        .distinct()
        .join(dataset.claims("adjuster_id", "is_fraud"), "claim_id")
        .dropna(subset=["adjuster_id", "provider_id"])
        .groupBy("adjuster_id", "provider_id")
        .agg(
            *aliased_columns(
                claim_count=measures.CLAIM_COUNT, fraud_count=measures.FRAUD_COUNT
            )
        ),
        total="coalesce(sum(claim_count), 0)",
    )
    suspicious_pairs = pair_counts.frame.where(f"fraud_count >= {min_fraud_count}")
    for entity in ("adjuster", "provider"):
        entity_totals = pair_counts.frame.groupBy(f"{entity}_id").agg(
            *aliased_columns(**{f"{entity}_total": "double(sum(claim_count))"})
        )
        suspicious_pairs = lookup_join(suspicious_pairs, entity_totals, f"{entity}_id")
    lift_expr = f"claim_count * {pair_counts.metrics['total']}D / (adjuster_total * provider_total) AS lift"
    return suspicious_pairs.selectExpr(*pair_counts.frame.columns, lift_expr)
