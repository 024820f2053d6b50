"""Screen claims for prior fraud by other policyholders who share their contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimweave.functions.sql import aliased_columns
from claimweave.operators.contacts import explode_contact_groups
from claimweave.operators.joins import make_bucket_pruning_filter, lookup_join
from claimweave.operators.ranking import top_per_group
from claimweave.operators.stages import stage
from claimweave.sources.keyed import materialise_for_lookups

_HAS_CONTACT = "address IS NOT NULL OR phone IS NOT NULL"


class FraudHistory:
    """Running fraud totals per contact group (``circle``) and day.

    A group has at most one row per day regardless of its size, so screening a claim costs the same
    for a widely shared placeholder address as for a single household.
    """

    def __init__(self, frauds: DataFrame, holders: DataFrame):
        daily_frauds = stage(
            frauds.groupBy("policyholder_id", *aliased_columns(day="claim_date"))
            .agg(*aliased_columns(frauds="count(*)", fraud_id="min(claim_id)"))
            .selectExpr(
                "*", "day = min(day) OVER (PARTITION BY policyholder_id) AS is_first"
            )
            .join(holders.where(_HAS_CONTACT), "policyholder_id")
        ).frame
        group_frauds = _contact_groups_excluding_self(daily_frauds)
        timeline = _running_totals(group_frauds).join(
            _running_latest(group_frauds), ["circle", "day"]
        )
        self._timeline = materialise_for_lookups(timeline, "circle")

    def screen(self, claims: DataFrame) -> DataFrame:
        """Return the claims linked to prior fraud, with the fraud count, policyholder count and latest fraud ID.

        ``claims`` must include the contact columns.
        """
        claim_groups = _contact_groups_excluding_self(claims.where(_HAS_CONTACT))
        return (
            lookup_join(
                claim_groups,
                make_bucket_pruning_filter(claim_groups, "circle")(self._timeline),
                "circle",
            )
            .where("day < claim_date AND (next_day IS NULL OR claim_date <= next_day)")
            .groupBy("claim_id")
            .agg(
                *aliased_columns(
                    fraud_matches="sum(sign * frauds)",
                    linked_policyholders="sum(sign * fraudsters)",
                    latest_fraud_id="min(IF(latest_filer = policyholder_id, runner_up, latest)).fraud_id",
                )
            )
            .where("fraud_matches > 0")
        )


def _contact_groups_excluding_self(df: DataFrame) -> DataFrame:
    """Explode rows into signed contact groups, plus a negative group that subtracts the policyholder's own rows."""
    return explode_contact_groups(df).union(
        df.selectExpr("*", "concat('h', policyholder_id)", "-1")
    )


def _running_totals(group_frauds: DataFrame) -> DataFrame:
    window = "OVER (PARTITION BY circle ORDER BY day)"
    return (
        group_frauds.groupBy("circle", "day")
        .agg(*aliased_columns(frauds="sum(frauds)", fraudsters="count_if(is_first)"))
        .selectExpr(
            "circle",
            "day",
            f"lead(day) {window} AS next_day",
            f"sum(frauds) {window} AS frauds",
            f"sum(fraudsters) {window} AS fraudsters",
        )
    )


def _running_latest(group_frauds: DataFrame) -> DataFrame:
    """Return each group's ``latest`` fraud as of each day, and the latest by another policyholder (``runner_up``).

    Both are structs that sort by most recent day first, then by lowest claim ID.
    """
    window = "OVER (PARTITION BY circle ORDER BY day, place DESC)"
    filer_changed = f"lag(latest_filer) {window} != latest_filer"
    latest_cols = aliased_columns(
        latest_filer="policyholder_id",
        latest="struct(-unix_date(day) AS age, fraud_id)",
    )
    return (
        top_per_group(group_frauds, "circle, day", "fraud_id", 2, rank="place")
        .select("circle", "day", "place", *latest_cols)
        .selectExpr(
            "*", f"IF({filer_changed}, lag(latest) {window}, NULL) AS displaced"
        )
        .selectExpr("*", f"last(displaced, true) {window} AS runner_up")
        .where("place = 1")
        .drop("place", "displaced")
    )
