"""Generate synthetic policyholders, adjusters and claims at any scale, for demos and load tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimweave.functions.draws import Draws
from claimweave.operators.contacts import SHARES_CONTACT, with_contact_counts
from claimweave.operators.joins import lookup_join
from claimweave.operators.ranking import with_global_row_number
from claimweave.sources.schemas import CLAIM_STATUSES, CLAIM_TYPES, DEPARTMENTS

DEFAULT_SEED = 42
DEFAULT_DAY = date(2026, 1, 1)
DEFAULT_FRAUD_RATE = 0.15
DEFAULT_ADJUSTERS = 50
SIU_RATE = 0.2
ROWS_PER_TASK = 2_000_000

# Dataset size presets, as (policyholder count, claim count).
VOLUMES = {
    "small": (1_000, 5_000),
    "medium": (10_000, 50_000),
    "large": (100_000, 1_000_000),
    "xlarge": (1_000_000, 10_000_000),
}

# Policyholder cities, mapped to their states.
CITY_STATES = {
    "New York": "NY",
    "Los Angeles": "CA",
    "Chicago": "IL",
    "Houston": "TX",
    "Phoenix": "AZ",
    "Philadelphia": "PA",
}


def policyholders(spark: SparkSession, count: int, seed: int, as_of: date) -> DataFrame:
    """Generate policyholders, sampling from 9,900 addresses on one street so that some share an address."""
    rng = Draws(seed)
    phone_parts = [
        rng.integer("area", 100, 999),
        rng.integer("office", 100, 999),
        rng.integer("line", 1000, 9999),
    ]
    return _generate_ids(spark, count).selectExpr(
        f"{_padded_id_expr('PH', 6)} AS policyholder_id",
        "concat('Policyholder_', id) AS name",
        f"{rng.integer('age', 25, 74)} AS age",
        f"concat({rng.integer('house', 100, 9999)}, ' Main St') AS address",
        f"{rng.choice('place', list(CITY_STATES))} AS city",
        f"{rng.choice('place', list(CITY_STATES.values()))} AS state",
        f"string({rng.integer('zip', 10000, 99999)}) AS zip_code",
        f"concat_ws('-', {', '.join(f'string({part})' for part in phone_parts)}) AS phone",
        "concat('policyholder', id, '@example.com') AS email",
        f"date_sub(DATE'{as_of}', {rng.integer('start', 30, 1824)}) AS policy_start_date",
    )


def adjusters(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate adjusters, about 20% of whom belong to the special investigations unit (SIU)."""
    rng = Draws(seed)
    return _generate_ids(spark, count).selectExpr(
        f"{_padded_id_expr('ADJ', 3)} AS adjuster_id",
        "concat('Adjuster_', id) AS name",
        f"{rng.choice('department', DEPARTMENTS)} AS department",
        f"{rng.integer('experience', 1, 19)} AS experience_years",
        f"{rng.uniform('siu')} < {SIU_RATE} AS is_siu_member",
    )


def claims(
    holders: DataFrame,
    adjusters_df: DataFrame,
    count: int,
    fraud_rate: float,
    seed: int,
    as_of: date,
) -> DataFrame:
    """Generate claims distributed uniformly across the given policyholders and adjusters.

    Fraud is twice as likely when the policyholder shares an address or phone. Fraudulent claims also tend
    to have larger amounts and shorter filing delays, so the data contains detectable patterns.
    """
    if not 0 <= fraud_rate <= 1:
        raise ValueError("fraud_rate must lie between 0 and 1.")
    fraud_probabilities = with_contact_counts(holders).selectExpr(
        "policyholder_id", f"{fraud_rate}D * IF({SHARES_CONTACT}, 2, 1) AS fraud_chance"
    )
    indexed_holders = with_global_row_number(
        fraud_probabilities, ["policyholder_id"], "filer"
    )
    indexed_adjusters = with_global_row_number(
        adjusters_df.select("adjuster_id"), ["adjuster_id"], "desk"
    )
    if count and not (indexed_holders.rows and indexed_adjusters.rows):
        raise ValueError("Claims need at least one policyholder and one adjuster.")

    rng = Draws(seed)
    base_claims = _generate_ids(holders.sparkSession, count).selectExpr(
        "id",
        f"{rng.position('filer', indexed_holders.rows)} AS filer",
        f"{rng.position('desk', indexed_adjusters.rows)} AS desk",
        f"{rng.choice('type', CLAIM_TYPES)} AS claim_type",
        f"date_sub(DATE'{as_of}', {rng.integer('filed', 1, 729)}) AS claim_date",
    )
    labelled_claims = lookup_join(
        lookup_join(base_claims, indexed_holders, "filer"), indexed_adjusters, "desk"
    ).selectExpr("*", f"{rng.uniform('fraud')} < fraud_chance AS is_fraud")
    fraud_amount = f"least({rng.lognormal('amount', 9, 1.5)}, 500000)"
    non_fraud_amount = f"least({rng.lognormal('amount', 7, 1.2)}, 100000)"
    delay = (
        f"IF(is_fraud, {rng.integer('delay', 0, 29)}, {rng.integer('delay', 0, 59)})"
    )
    return labelled_claims.selectExpr(
        f"{_padded_id_expr('CLM', 8)} AS claim_id",
        "policyholder_id",
        "claim_type",
        "claim_date",
        f"date_sub(claim_date, {delay}) AS incident_date",
        f"rint(100 * IF(is_fraud, {fraud_amount}, {non_fraud_amount})) / 100 AS claim_amount",
        f"{rng.choice('status', CLAIM_STATUSES)} AS claim_status",
        "concat('Claim description for ', claim_type, ' incident') AS description",
        "is_fraud",
        "adjuster_id",
        f"{rng.integer('processing', 1, 89)} AS processing_days",
    )


def _generate_ids(spark: SparkSession, count: int) -> DataFrame:
    """Return a DataFrame with an ``id`` column ranging from 1 to ``count``."""
    num_partitions = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions)


def _padded_id_expr(prefix: str, digits: int) -> str:
    """Return a SQL expression that prefixes and zero-pads ``id`` without truncating it."""
    return f"concat('{prefix}', repeat('0', {digits} - length(string(id))), id)"
