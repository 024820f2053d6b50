"""Addresses and phones as join keys.

Exploding each row into one key per contact turns "same address or same phone" into an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimweave.functions.sql import holds, aliased_columns
from claimweave.operators.joins import lookup_join

ADDRESS_KEY = "concat('a', address)"
PHONE_KEY = "concat('p', phone)"
_ADDRESS_PHONE_KEY = "concat('b', length(address), ':', address, phone)"

# Rows l and r that share both contacts match on two join keys; this predicate deduplicates the pair.
IS_FIRST_SHARED_CONTACT = (
    f"(startswith(contact, 'a') OR NOT {holds('l.address = r.address')})"
)

# True if another policyholder has the same address or phone. Requires the columns from with_contact_counts.
SHARES_CONTACT = "(address_count > 1 OR phone_count > 1)"


def by_contact(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per non-null address or phone, with the join key in ``contact``."""
    keyed = rows.selectExpr(
        "*", f"explode(array({ADDRESS_KEY}, {PHONE_KEY})) AS contact"
    )
    return keyed.where("contact IS NOT NULL")


def explode_contact_groups(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per contact group (``circle``), with an inclusion-exclusion ``sign``.

    Matches on either contact equal address matches plus phone matches minus matches on both.
    Summing the signed group totals therefore gives exact totals without a pairwise join.
    """
    keyed = rows.selectExpr(
        "*",
        f"stack(3, {ADDRESS_KEY}, 1, {PHONE_KEY}, 1, {_ADDRESS_PHONE_KEY}, -1) AS (circle, sign)",
    )
    return keyed.where("circle IS NOT NULL")


def with_contact_counts(holders: DataFrame) -> DataFrame:
    """Add ``address_count`` and ``phone_count``: the number of policyholders using each contact, or 0 if it is null."""
    with_counts = holders
    for contact_col in ("address", "phone"):
        shared_counts = (
            holders.groupBy(contact_col)
            .agg(*aliased_columns(users="count(*)"))
            .where("users > 1")
        )
        with_counts = lookup_join(
            with_counts, shared_counts, contact_col, "left"
        ).selectExpr(
            *with_counts.columns,
            f"coalesce(users, IF({contact_col} IS NULL, 0L, 1L)) AS {contact_col}_count",
        )
    return with_counts
