"""Streaming jobs that maintain tables from the claim and claim update streams."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from claimweave.functions import measures, rules
from claimweave.functions.sql import day_window, holds, aliased_columns
from claimweave.operators.contacts import by_contact
from claimweave.operators.joins import make_bucket_pruning_filter
from claimweave.operators.screening import FraudHistory
from claimweave.operators.stages import stage
from claimweave.sources.dataset import Source
from claimweave.streaming.runner import StreamJob, first_arrivals

WATCH_STEP_DAYS = 30
VELOCITY_DAYS = 30
VELOCITY_CLAIMS = 3

_SCREENED_SCHEMA = "claim_id STRING, policyholder_id STRING, claim_date DATE, address STRING, phone STRING, contact STRING"
_FLAGS_SCHEMA = "claim_id STRING, fraud_matches BIGINT, linked_policyholders BIGINT, latest_fraud_id STRING"


def stream_claim_ingest(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each incoming claim exactly once, enriched with policyholder and adjuster attributes."""
    job = StreamJob(spark, source, state_dir, files_per_batch)
    holders = job.data.holders("name AS policyholder_name", "city", "state")
    adjusters = job.data.table("adjusters").selectExpr(
        "adjuster_id", "department AS adjuster_department", "is_siu_member"
    )
    fact_columns = ("claim_type", "claim_date", "claim_amount", "is_fraud")

    def enrich_claims(claims: DataFrame) -> DataFrame:
        joined = claims.join(holders, "policyholder_id", "left").join(
            adjusters, "adjuster_id", "left"
        )
        return joined.select(
            "claim_id", *holders.columns, *fact_columns, *adjusters.columns
        )

    claim_stream = job.new_claims("policyholder_id", "adjuster_id", *fact_columns)
    table = job.append_table("claims", enrich_claims(claim_stream).schema.toDDL())
    job.drain(
        claim_stream,
        lambda batch_id, batch_df: table.add(batch_id, enrich_claims(batch_df)),
    )
    return table.read()


def stream_claim_status(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each claim's latest status and fraud label; an older update never overwrites a newer one."""
    job = StreamJob(spark, source, state_dir, files_per_batch)
    status_columns = ("claim_status", "is_fraud", "adjuster_id")
    latest_status = (
        job.arriving("claim_updates")
        .selectExpr(
            "trim(claim_id) AS claim_id", "update_id", "sent_at", *status_columns
        )
        .where("claim_id != ''")
        .transform(first_arrivals, "update_id")
        .groupBy("claim_id")
        .agg(
            *aliased_columns(
                latest=f"max(struct(sent_at, update_id, {', '.join(status_columns)}))",
                update_count="count(*)",
                ever_fraud=holds("bool_or(is_fraud)"),
            )
        )
        .selectExpr(
            "claim_id",
            "latest.update_id AS last_update_id",
            *(f"latest.{column}" for column in status_columns),
            "update_count",
            "ever_fraud",
        )
    )
    return job.keep_current("claim_status", latest_status, ["claim_id"])


def stream_fraud_trend(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate fraud metrics by claim type and week (Monday to Sunday); late claims count in their filing week."""
    job = StreamJob(spark, source, state_dir, files_per_batch)
    weekly = (
        job.new_claims("claim_type", "claim_date", "claim_amount", "is_fraud")
        .groupBy(*aliased_columns(week_start="trunc(claim_date, 'week')"), "claim_type")
        .agg(
            *aliased_columns(
                **measures.FRAUD_METRICS, fraud_amount=measures.FRAUD_AMOUNT
            )
        )
    )
    return job.keep_current("weekly_fraud", weekly, ["week_start", "claim_type"])


def stream_adjuster_watch(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag adjusters with two or more fraud claims in a 90-day window that slides every 30 days."""
    job = StreamJob(spark, source, state_dir, files_per_batch)
    latest_start = (
        f"date_sub(claim_date, pmod(unix_date(claim_date), {WATCH_STEP_DAYS}))"
    )
    window_starts = ", ".join(
        f"date_sub({latest_start}, {offset})"
        for offset in range(0, rules.PROVIDER_DAYS, WATCH_STEP_DAYS)
    )
    flagged_adjusters = (
        job.new_claims(
            "adjuster_id",
            "claim_date",
            "claim_amount",
            "is_fraud",
            where="adjuster_id IS NOT NULL",
        )
        .selectExpr("*", f"explode(array({window_starts})) AS period_start")
        .groupBy("adjuster_id", "period_start")
        .agg(*aliased_columns(**measures.CASELOAD_METRICS))
        .where("fraud_count >= 2")
    )
    return job.keep_current(
        "adjuster_watch", flagged_adjusters, ["adjuster_id", "period_start"]
    )


def stream_holder_velocity(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag policyholders who filed three or more claims within 30 days and report their peak 30-day window.

    The state holds daily totals per policyholder. Each batch recomputes peaks for only the
    affected policyholders, so a late claim updates the result regardless of its date.
    """
    job = StreamJob(spark, source, state_dir, files_per_batch)
    daily = (
        job.new_claims(
            "policyholder_id",
            "claim_date",
            "claim_amount",
            where="policyholder_id IS NOT NULL",
        )
        .groupBy("policyholder_id", "claim_date")
        .agg(
            *aliased_columns(claims=measures.CLAIM_COUNT, amount=measures.TOTAL_AMOUNT)
        )
    )
    return job.keep_derived(
        "holder_velocity",
        daily,
        ["policyholder_id", "claim_date"],
        _compute_peak_velocity,
    )


def _compute_peak_velocity(daily: DataFrame) -> DataFrame:
    rolling_window = day_window(["policyholder_id"], VELOCITY_DAYS - 1, 0)
    rolling_totals = aliased_columns(
        claims=f"sum(claims) {rolling_window}", amount=f"sum(amount) {rolling_window}"
    )
    return (
        daily.select("policyholder_id", "claim_date", *rolling_totals)
        .where(f"claims >= {VELOCITY_CLAIMS}")
        .groupBy("policyholder_id")
        .agg(
            *aliased_columns(
                peak="min(struct(-claims, claim_date, claims, amount))",
                first_flag_date="min(claim_date)",
            )
        )
        .selectExpr(
            "policyholder_id",
            "peak.claims AS peak_claims",
            "peak.claim_date AS peak_date",
            "peak.amount AS peak_amount",
            "first_flag_date",
        )
    )


def stream_claim_screening(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag incoming high-value claims whose policyholder shares a contact with an earlier fraud claim.

    Claims are checked against the full fraud history. When a fraud claim arrives late, previously seen claims
    that share its contacts are rescreened and their flags are upserted. Screened claims and the fraud history
    are bucketed by contact, so a batch reads only the buckets for its own contacts.
    """
    job = StreamJob(spark, source, state_dir, files_per_batch)
    holders = job.data.holders("address", "phone")
    is_high_value = f"claim_amount > {rules.HIGH_VALUE_AMOUNT}"
    screened = job.upsert_table(
        "screened_claims", _SCREENED_SCHEMA, ["claim_id", "contact"], keyed_by="contact"
    )
    flags = job.upsert_table("screening_flags", _FLAGS_SCHEMA, ["claim_id"])

    @cache
    def get_fraud_history() -> FraudHistory:
        """Build the history lazily on the first batch, once the stream has fixed this run's input files."""
        return FraudHistory(
            job.data.claims("policyholder_id", "claim_date", "is_fraud").where(
                "is_fraud"
            ),
            holders,
        )

    def screen_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_claims = stage(
            batch_df.join(
                make_bucket_pruning_filter(batch_df, "policyholder_id")(holders),
                "policyholder_id",
            )
        ).frame
        to_screen = new_claims.where(is_high_value).select(
            "claim_id", "policyholder_id", "claim_date", "address", "phone"
        )
        to_rescreen = screened.read(
            make_bucket_pruning_filter(
                by_contact(new_claims.where("is_fraud")), "contact"
            )
        ).drop("contact")
        flags.upsert(
            batch_id,
            get_fraud_history().screen(
                stage(to_screen.union(to_rescreen).distinct()).frame
            ),
        )
        screened.upsert(batch_id, by_contact(to_screen))

    columns = ("policyholder_id", "claim_date", "claim_amount", "is_fraud")
    job.drain(
        job.new_claims(*columns, where=f"{is_high_value} OR is_fraud"), screen_batch
    )
    return flags.read()
