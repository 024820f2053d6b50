"""Claim aggregates shared across reports. A claim with a null ``is_fraud`` does not count as fraud."""

CLAIM_COUNT = "count(*)"
FRAUD_COUNT = "count_if(is_fraud)"
FRAUD_SHARE = f"{FRAUD_COUNT} / {CLAIM_COUNT}"
FRAUD_RATE = f"100 * {FRAUD_SHARE}"
TOTAL_AMOUNT = "coalesce(sum(claim_amount), 0)"
FRAUD_AMOUNT = "coalesce(sum(IF(is_fraud, claim_amount, NULL)), 0)"

# Metric expressions keyed by output column name.
FRAUD_METRICS = {
    "total_claims": CLAIM_COUNT,
    "fraud_count": FRAUD_COUNT,
    "fraud_rate": FRAUD_RATE,
}
CASELOAD_METRICS = {
    "total_claims": CLAIM_COUNT,
    "fraud_count": FRAUD_COUNT,
    "fraud_amount": FRAUD_AMOUNT,
}

# A network is escalated when more than half of its claims are fraudulent.
IS_MAJORITY_FRAUD = f"{FRAUD_SHARE} > 0.5"

# Per-claim contributions to network totals, all safe to add and subtract. ``priced`` counts non-null
# amounts, to distinguish an all-null total from a total of zero. Infinite amounts are counted
# separately from the finite sum in ``money``, and NaN counts as both +inf and -inf.
EXPOSURE_COLUMNS = {
    "members": "1L",
    "frauds": "IF(is_fraud, 1L, 0L)",
    "priced": "IF(claim_amount IS NULL, 0L, 1L)",
    "money": "IF(abs(claim_amount) < double('inf'), claim_amount, 0D)",
    "endless_gains": "IF(claim_amount >= double('inf'), 1L, 0L)",
    "endless_losses": "IF(-claim_amount >= double('inf'), 1L, 0L)",
}


def sum_with_infinities(finite_sum: str, pos_inf_count: str, neg_inf_count: str) -> str:
    """Combine a finite sum with infinity counts to match a direct floating-point sum of the amounts."""
    return f"{finite_sum} + IF({pos_inf_count} > 0, double('inf'), 0) - IF({neg_inf_count} > 0, double('inf'), 0)"


EXPOSURE_TOTALS = {
    "network_size": "sum(members)",
    "total_network_amount": (
        f"IF(sum(priced) > 0, {sum_with_infinities('sum(money)', 'sum(endless_gains)', 'sum(endless_losses)')}, NULL)"
    ),
    "fraud_count": "sum(frauds)",
}


def rounded_percentage(numerator: str, denominator: str) -> str:
    """Return a percentage rounded half up to two decimals, using integer arithmetic to keep ties exact."""
    return f"((20000 * {numerator} + {denominator}) DIV (2 * {denominator})) / 100"


def wilson_lower_bound(positives: str, total: str, z: float = 1.96) -> str:
    """Return the Wilson lower confidence bound of positives / total, which ranks 1/1 below 9/10."""
    margin = f"{z}D * sqrt({positives} * (1 - {positives} / {total}) + {z * z / 4}D)"
    return f"IF({positives} = 0, 0D, ({positives} + {z * z / 2}D - {margin}) / ({total} + {z * z}D))"


def bucket_days(days: str, *boundaries: int) -> str:
    """Bucket a day count by ``boundaries``, e.g. 'negative', '0-29', ..., '60+', or 'unknown' if null."""
    when_clauses = " ".join(
        f"WHEN {days} < {high} THEN '{low}-{high - 1}'"
        for low, high in zip((0, *boundaries), boundaries)
    )
    return f"CASE WHEN {days} IS NULL THEN 'unknown' WHEN {days} < 0 THEN 'negative' {when_clauses} ELSE '{boundaries[-1]}+' END"


def coalesce_to_zero(*columns: str) -> list[str]:
    """Return expressions that replace nulls with 0, e.g. for unmatched rows of an outer join."""
    return [f"coalesce({column}, 0) AS {column}" for column in columns]
