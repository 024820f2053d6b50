"""Streaming jobs that maintain tables from the alert stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimweave.functions.sql import aliased_columns, preceding_rows_window
from claimweave.operators.joins import make_bucket_pruning_filter, lookup_join
from claimweave.operators.stages import stage
from claimweave.sources.dataset import Source
from claimweave.streaming.runner import StreamJob, first_arrivals

PROMPT_ALERT_DAYS = 30

_DAY_SECONDS = 86_400
_UTC_DAY = f"floor(unix_seconds(raised_at) / {_DAY_SECONDS})"


def stream_alert_cases(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each claim's alerts into cases, starting a new case after a gap of more than 24 hours.

    Alerts from the same UTC day always share a case, so the state holds one aggregate per claim, day and
    source, regardless of a claim's alert volume. A late alert can merge two cases.
    """
    job = StreamJob(spark, source, state_dir, files_per_batch)
    daily = (
        _read_deduplicated_alerts(job)
        .groupBy(
            "claim_id",
            *aliased_columns(
                day=_UTC_DAY, source_key="coalesce('s' || alert_source, '')"
            ),
        )
        .agg(
            *aliased_columns(
                opener="min(struct(raised_at, alert_id))",
                last_alert_at="max(raised_at)",
                alerts="count(*)",
            )
        )
    )
    return job.keep_derived(
        "alert_cases", daily, ["claim_id", "day", "source_key"], _sessionize_alerts
    )


def _sessionize_alerts(daily: DataFrame) -> DataFrame:
    running_window = "OVER (PARTITION BY claim_id ORDER BY opener)"
    previous_alert_at = (
        f"max(last_alert_at) {preceding_rows_window('claim_id', 'opener')}"
    )
    return (
        daily.selectExpr(
            "*",
            f"unix_micros(opener.raised_at) - unix_micros({previous_alert_at}) AS silence",
        )
        .selectExpr(
            "*",
            f"count_if(silence > {_DAY_SECONDS * 10**6}) {running_window} AS case_number",
        )
        .groupBy("claim_id", "case_number")
        .agg(
            *aliased_columns(
                first_alert_id="min(opener).alert_id",
                opened_at="min(opener).raised_at",
                last_alert_at="max(last_alert_at)",
                alert_count="sum(alerts)",
                source_count="count(DISTINCT nullif(source_key, ''))",
            )
        )
        .drop("case_number")
    )


def stream_alert_claim_match(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join alerts raised within 30 days of filing to their claims, regardless of arrival order.

    A stream-stream join would hold all of a claim's alerts in a single task's state. Instead, seen claims
    and pending alerts are stored in tables, so joins against them can split a skewed claim across tasks.
    Both are bucketed by claim, so a batch reads only its claims' buckets and writes only changed rows.
    An alert stops being pending once its claim arrives.
    """
    job = StreamJob(spark, source, state_dir, files_per_batch)
    alerts = _read_deduplicated_alerts(job)
    claims = job.new_claims("policyholder_id", "claim_date", "claim_amount")
    seen_claims = job.upsert_table(
        "seen_claims", claims.schema.toDDL(), ["claim_id"], keyed_by="claim_id"
    )
    pending_alerts = job.upsert_table(
        "waiting_alerts",
        f"{alerts.schema.toDDL()}, waits BOOLEAN",
        ["alert_id"],
        live="waits",
        keyed_by="claim_id",
    )
    matches = job.append_table(
        "prompt_alerts", _match_prompt_alerts(alerts, claims).schema.toDDL()
    )

    def match_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_alerts = batch_df.where("alert_id IS NOT NULL").select(alerts.columns)
        new_claims = batch_df.where("alert_id IS NULL").select(claims.columns)
        seen_claims.upsert(batch_id, new_claims)
        claim_lookup = stage(
            seen_claims.read(make_bucket_pruning_filter(new_alerts, "claim_id"))
        )
        resolved_alerts = stage(
            pending_alerts.read(
                make_bucket_pruning_filter(new_claims, "claim_id")
            ).drop("waits")
        ).frame
        # Write matches before clearing pending alerts, so a failure in between loses no matches on replay.
        matches.add(
            batch_id,
            _match_prompt_alerts(new_alerts, claim_lookup.frame).union(
                _match_prompt_alerts(resolved_alerts, new_claims)
            ),
        )
        unmatched_alerts = lookup_join(
            new_alerts, claim_lookup, "claim_id", "left_anti"
        ).selectExpr("*", "true AS waits")
        pending_alerts.upsert(
            batch_id,
            unmatched_alerts.unionByName(
                resolved_alerts.selectExpr("*", "false AS waits")
            ),
        )

    job.drain(alerts.unionByName(claims, allowMissingColumns=True), match_batch)
    return matches.read()


def _match_prompt_alerts(alerts: DataFrame, claims: DataFrame) -> DataFrame:
    days_after_filing = f"int({_UTC_DAY} - unix_date(claim_date)) AS days_after_filing"
    return (
        alerts.join(claims, "claim_id")
        .selectExpr(
            "alert_id",
            "claim_id",
            "alert_source",
            "policyholder_id",
            "claim_amount",
            days_after_filing,
        )
        .where(f"days_after_filing >= 0 AND days_after_filing < {PROMPT_ALERT_DAYS}")
    )


def _read_deduplicated_alerts(job: StreamJob) -> DataFrame:
    return first_arrivals(
        job.arriving("claim_alerts").where("claim_id IS NOT NULL").drop("received_at"),
        "alert_id",
    )
