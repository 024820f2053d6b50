"""Equivalent DuckDB queries for :mod:`claimweave.plans.identities`."""

from claimweave.plans.common_sql import (
    AMOUNT,
    CLAIM_CTE,
    COMPONENTS_CTE,
    FRAUD_AMOUNT,
    FRAUD_COUNT,
    NEIGHBOURS_CTE,
)

_RINGS_CTE = f"""WITH RECURSIVE {CLAIM_CTE}, {NEIGHBOURS_CTE}, arc AS (FROM neighbour), {COMPONENTS_CTE},
member AS (SELECT *, lowest AS ring_id FROM policyholders JOIN component ON node = policyholder_id)"""

SHARED_ATTRIBUTE_COUNTS = """
SELECT policyholder_id, count(address) OVER (PARTITION BY address) AS address_count,
       count(phone) OVER (PARTITION BY phone) AS phone_count,
       address_count > 1 OR phone_count > 1 AS has_shared_attributes
FROM policyholders"""

RING_MEMBERS = f"""WITH {CLAIM_CTE}, {NEIGHBOURS_CTE}
SELECT policyholder_id, count(DISTINCT claim_id) AS fraud_count, count(DISTINCT dst) AS linked_policyholders,
       is_fraud_ring_member IS TRUE AS already_flagged
FROM policyholders JOIN claim USING (policyholder_id) JOIN neighbour ON src = policyholder_id
WHERE fraud GROUP BY ALL"""

IDENTITY_RING_EXPOSURE = f"""{_RINGS_CTE}
SELECT ring_id, count(DISTINCT policyholder_id) AS identity_count, count(DISTINCT member.address) AS address_count,
       count(DISTINCT member.phone) AS phone_count, count(claim_id) AS claim_count, {FRAUD_COUNT} AS fraud_count,
       {AMOUNT} AS total_amount, {FRAUD_AMOUNT} AS fraud_exposure
FROM member LEFT JOIN claim USING (policyholder_id) GROUP BY ring_id"""

RING_ADJUSTER_OVERLAP = f"""{_RINGS_CTE},
handled AS (
    SELECT ring_id, adjuster_id, count(DISTINCT policyholder_id) AS policyholder_count, count(*) AS fraud_count,
           {AMOUNT} AS fraud_amount, count(*) / sum(count(*)) OVER (PARTITION BY ring_id) AS ring_share
    FROM member JOIN claim USING (policyholder_id) WHERE fraud GROUP BY ring_id, adjuster_id
)
SELECT handled.*, is_siu_member FROM handled LEFT JOIN adjusters USING (adjuster_id)
WHERE adjuster_id IS NOT NULL AND policyholder_count >= 2"""

EXTENDED_HOLDER_GROUPS = rf"""
WITH RECURSIVE tidy AS (
    SELECT policyholder_id AS id, trim(regexp_replace(lower(address), '[ \t\r\n]+', ' ', 'g'), ' ') AS home,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM policyholders
),
tie (one, two) AS (
    SELECT policyholder_id_1, policyholder_id_2 FROM holder_ties
    WHERE policyholder_id_1 IN (SELECT id FROM tidy) AND policyholder_id_2 IN (SELECT id FROM tidy)
),
arc (src, dst) AS (
    SELECT a.id, b.id FROM tidy a JOIN tidy b USING (home) WHERE home NOT IN ('', 'unknown')
    UNION SELECT a.id, b.id FROM tidy a JOIN tidy b USING (digits) WHERE trim(digits, '0') <> ''
    UNION SELECT one, two FROM tie UNION SELECT two, one FROM tie UNION SELECT id, id FROM tidy
), {COMPONENTS_CTE}
SELECT node AS policyholder_id, lowest AS group_id, count(*) OVER (PARTITION BY lowest) AS group_size FROM component"""
