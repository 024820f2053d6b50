"""The three rules that link two claims, and the thresholds for the network search.

The predicates take the aliases of two claim rows and evaluate to null when a required value is null.
"""

from __future__ import annotations

import sys

# Fraud claims above SUSPICIOUS_AMOUNT are investigated; searches traverse claims above HIGH_VALUE_AMOUNT.
SUSPICIOUS_AMOUNT = 10_000
HIGH_VALUE_AMOUNT = 15_000

# Limits for investigator reports: leads, direct relationships, paths per depth and total paths.
MAX_LEADS = 5
MAX_LISTED_RELATIONSHIPS = 100
MAX_PATHS_PER_DEPTH = 200
MAX_TOTAL_PATHS = 800
PATH_TEXT = "array_join(path, ' -> ') AS path"

# Temporal pattern: same type, under 30 days apart, amounts less than 30% apart.
TEMPORAL_DAYS = 30
AMOUNT_TOLERANCE = 0.3

# Service provider connection: same adjuster or provider, under 90 days apart.
PROVIDER_DAYS = 90

# Rule names in alphabetical order, and the signal strength of each.
POLICYHOLDER_RULE = "policyholder_connection"
PROVIDER_RULE = "service_provider_connection"
TEMPORAL_RULE = "temporal_pattern"
RULE_STRENGTHS = {POLICYHOLDER_RULE: 0.8, PROVIDER_RULE: 0.7, TEMPORAL_RULE: 0.6}

# Claim columns used by the rules, in addition to the policyholder's address and phone.
RULE_COLUMNS = (
    "policyholder_id",
    "claim_type",
    "claim_date",
    "claim_amount",
    "adjuster_id",
)

_MAX_DOUBLE = f"{sys.float_info.max!r}D"

# Only positive, finite amounts can satisfy the relative tolerance.
COMPARABLE_AMOUNT = f"(claim_amount > 0 AND claim_amount <= {_MAX_DOUBLE})"


def same_contact(a: str, b: str) -> str:
    return f"({a}.address = {b}.address OR {a}.phone = {b}.phone)"


def same_adjuster(a: str, b: str) -> str:
    return (
        f"({a}.adjuster_id = {b}.adjuster_id AND {_filed_within(a, b, PROVIDER_DAYS)})"
    )


def temporal_pattern(a: str, b: str, either_way: bool = False) -> str:
    """Return the temporal predicate. Tolerance is relative to a's amount, or to the larger one if ``either_way``."""
    base = (
        f"greatest({a}.claim_amount, {b}.claim_amount)"
        if either_way
        else f"{a}.claim_amount"
    )
    return (
        f"({a}.claim_type = {b}.claim_type AND {_filed_within(a, b, TEMPORAL_DAYS)} "
        f"AND abs({a}.claim_amount - {b}.claim_amount) < {base} * {AMOUNT_TOLERANCE}D)"
    )


def undirected_rule_predicates(a: str, b: str) -> dict[str, str]:
    """Map each rule name to its predicate for an undirected pair of claims."""
    return {
        POLICYHOLDER_RULE: same_contact(a, b),
        PROVIDER_RULE: same_adjuster(a, b),
        TEMPORAL_RULE: temporal_pattern(a, b, either_way=True),
    }


def max_rule_strength() -> str:
    """Return the highest strength among the boolean rule columns that are true, or 0 if none is."""
    return f"greatest({', '.join(f'IF({rule}, {strength}D, 0D)' for rule, strength in RULE_STRENGTHS.items())})"


def within_tolerance(base: str, other: str) -> str:
    return f"abs({base} - {other}) < {base} * {AMOUNT_TOLERANCE}D"


def tolerance_bounds(base: str) -> tuple[str, str]:
    """Return the lowest and highest doubles within tolerance of ``base``.

    The bounds are bit-exact, so a range scan between them agrees with the predicate even
    for amounts exactly on the 30% boundary.
    """

    def inclusive_bound(sign: int) -> str:
        boundary = (
            f"least({base} + {sign} * {base} * {AMOUNT_TOLERANCE}D, {_MAX_DOUBLE})"
        )
        next_inside = f"{boundary} - {sign} * {boundary} * 1.2E-16D"
        return f"IF({within_tolerance(base, boundary)}, {boundary}, {next_inside})"

    return inclusive_bound(-1), inclusive_bound(1)


def inverse_tolerance_bounds(amount: str) -> tuple[str, str]:
    """Return the bit-exact lowest and highest doubles whose tolerance range contains ``amount``."""

    def matching_candidates(divisor: float) -> str:
        boundary = f"least({amount} / {divisor}D, {_MAX_DOUBLE})"
        candidates = f"transform(sequence(-6, 6), k -> {boundary} + {boundary} * {2.0**-53}D * k)"
        return f"filter({candidates}, base -> {within_tolerance('base', amount)})"

    return (
        f"array_min({matching_candidates(1 + AMOUNT_TOLERANCE)})",
        f"array_max({matching_candidates(1 - AMOUNT_TOLERANCE)})",
    )


def _filed_within(a: str, b: str, days: int) -> str:
    """Return a range predicate on b's date, which is pushed down to the scan when a's date is a constant."""
    return f"{b}.claim_date > date_sub({a}.claim_date, {days}) AND {b}.claim_date < date_add({a}.claim_date, {days})"
