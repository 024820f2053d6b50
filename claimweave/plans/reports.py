"""Aggregate fraud reports: overall totals and breakdowns by claim type, location and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from claimweave.functions import measures
from claimweave.functions.sql import aliased_columns
from claimweave.operators.contacts import with_contact_counts
from claimweave.operators.joins import lookup_join
from claimweave.sources.dataset import Source, open_dataset


def dataset_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single-row summary of dataset size and fraud percentages. Rows are not deduplicated."""
    dataset = open_dataset(spark, source)
    totals = dataset.table("claims").agg(
        *aliased_columns(
            total_claims=measures.CLAIM_COUNT,
            fraudulent_claims=measures.FRAUD_COUNT,
            total_amount=measures.TOTAL_AMOUNT,
            fraud_amount=measures.FRAUD_AMOUNT,
        )
    )
    return spark.sql(
        """
        SELECT (SELECT count(*) FROM {holders}) AS policyholder_count,
               (SELECT count(*) FROM {adjusters}) AS adjuster_count,
               total_claims, fraudulent_claims,
               IF(total_claims > 0, 100 * fraudulent_claims / total_claims, 0) AS fraud_percentage,
               total_amount, fraud_amount,
               IF(total_amount > 0, 100 * fraud_amount / total_amount, 0) AS fraud_amount_percentage
        FROM {totals}
        """,
        holders=dataset.table("policyholders"),
        adjusters=dataset.table("adjusters"),
        totals=totals,
    )


def fraud_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Rank claim types by fraud rate, without normalizing type names or deduplicating rows."""
    fraud_rate_expr = measures.rounded_percentage(
        measures.FRAUD_COUNT, measures.CLAIM_COUNT
    )
    return (
        open_dataset(spark, source)
        .table("claims")
        .groupBy("claim_type")
        .agg(
            *aliased_columns(
                **{**measures.FRAUD_METRICS, "fraud_rate": fraud_rate_expr}
            )
        )
        .orderBy(desc("fraud_rate"), "claim_type")
    )


def fraud_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return fraud metrics by policyholder state and city, with the statewide fraud rate."""
    dataset = open_dataset(spark, source)
    state_window = "OVER (PARTITION BY state)"
    return (
        dataset.claims("policyholder_id", "claim_amount", "is_fraud")
        .join(dataset.holders("state", "city"), "policyholder_id", "left")
        .groupBy("state", "city")
        .agg(
            *aliased_columns(
                **measures.FRAUD_METRICS, fraud_amount=measures.FRAUD_AMOUNT
            )
        )
        .selectExpr(
            "state",
            "city",
            *measures.FRAUD_METRICS,
            f"100 * sum(fraud_count) {state_window} / sum(total_claims) {state_window} AS state_fraud_rate",
            "fraud_amount",
        )
    )


def fraud_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly fraud metrics with the previous calendar month's rate, null if it had no claims."""
    month_window = "OVER (ORDER BY claim_month)"
    return (
        open_dataset(spark, source)
        .claims("claim_date", "claim_amount", "is_fraud")
        .groupBy(*aliased_columns(claim_month="trunc(claim_date, 'month')"))
        .agg(
            *aliased_columns(
                **measures.FRAUD_METRICS, fraud_amount=measures.FRAUD_AMOUNT
            )
        )
        .selectExpr(
            "*",
            f"IF(lag(claim_month) {month_window} = add_months(claim_month, -1), lag(fraud_rate) {month_window}, NULL)"
            " AS previous_fraud_rate",
        )
    )


def fraud_by_timing(spark: SparkSession, source: Source) -> DataFrame:
    """Return fraud metrics bucketed by days from incident to filing and by policy age at filing."""
    dataset = open_dataset(spark, source)
    bucket_columns = aliased_columns(
        delay_band=measures.bucket_days("datediff(claim_date, incident_date)", 30, 60),
        policy_age_band=measures.bucket_days(
            "datediff(claim_date, policy_start_date)", 90, 365
        ),
    )
    return (
        dataset.claims("policyholder_id", "claim_date", "incident_date", "is_fraud")
        .join(dataset.holders("policy_start_date"), "policyholder_id", "left")
        .groupBy(*bucket_columns)
        .agg(*aliased_columns(**measures.FRAUD_METRICS))
    )


def shared_contact_fraud_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraud rate by shared contact type, to validate the assumption behind the network search.

    ``lift`` is each group's fraud rate divided by that of policyholders with no shared contact details.
    """
    dataset = open_dataset(spark, source)
    contact_sharing = with_contact_counts(
        dataset.holders("address", "phone")
    ).selectExpr(
        "policyholder_id",
        "CASE WHEN address_count > 1 AND phone_count > 1 THEN 'both' WHEN address_count > 1 THEN 'address' "
        "WHEN phone_count > 1 THEN 'phone' ELSE 'none' END AS sharing",
    )
    return (
        lookup_join(
            dataset.claims("policyholder_id", "is_fraud"),
            contact_sharing,
            "policyholder_id",
        )
        .groupBy("sharing")
        .agg(*aliased_columns(**measures.FRAUD_METRICS))
        .selectExpr(
            "*",
            "try_divide(fraud_rate, max(IF(sharing = 'none', fraud_rate, NULL)) OVER ()) AS lift",
        )
    )


def approx_amount_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 claim amounts by claim type and fraud label, for setting amount thresholds.

    Each quantile is an observed amount with a relative rank error of at most 1 / ``accuracy`` in its group.
    """
    return (
        open_dataset(spark, source)
        .claims("claim_type", "is_fraud", "claim_amount")
        .where("claim_amount IS NOT NULL")
        .groupBy("claim_type", "is_fraud")
        .agg(
            *aliased_columns(
                claim_count="count(*)",
                p=f"percentile_approx(claim_amount, array(0.5, 0.9, 0.99), {accuracy})",
            )
        )
        .selectExpr(
            "claim_type",
            "is_fraud",
            "claim_count",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )
