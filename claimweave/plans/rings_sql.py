"""DuckDB reference queries for the exact results of :mod:`claimweave.plans.rings`."""

from claimweave.plans.common_sql import (
    ADJUSTER_MATCH,
    AMOUNT,
    CLAIM_CTE,
    COMPONENTS_CTE,
    FRAUD_AMOUNT,
    FRAUD_COUNT,
    LINKS_CTE,
    MUTUAL_PATTERN_MATCH,
    NEIGHBOURS_CTE,
)

_RING_MEMBERS_CTE = f"""{COMPONENTS_CTE},
ringed AS (
    SELECT *, lowest AS fraud_ring_id FROM claim JOIN component ON node = claim_id
    QUALIFY bool_or(fraud) OVER (PARTITION BY lowest)
)"""
_RINGS_CTE = f"WITH RECURSIVE {CLAIM_CTE}, {LINKS_CTE}, {_RING_MEMBERS_CTE}"

FRAUD_RINGS = f"""{_RINGS_CTE}
SELECT claim_id, fraud_ring_id, count(*) OVER (PARTITION BY fraud_ring_id) AS ring_size FROM ringed"""

HIGH_RISK_RINGS = f"""{_RINGS_CTE}
SELECT fraud_ring_id, count(*) AS ring_size, {FRAUD_COUNT} AS fraud_count,
       count(DISTINCT policyholder_id) AS policyholder_count, count(DISTINCT adjuster_id) AS adjuster_count,
       {AMOUNT} AS total_amount, {FRAUD_AMOUNT} AS fraud_amount,
       min(claim_date) AS first_claim_date, max(claim_date) AS last_claim_date,
       fraud_count / ring_size AS fraud_share, fraud_share > 0.5 AS high_risk
FROM ringed GROUP BY fraud_ring_id"""

# Defines the ``ringed`` CTE: the member claims of rings inferred from evidence.
EVIDENCE_RINGS = f"""WITH RECURSIVE {CLAIM_CTE}, {NEIGHBOURS_CTE},
close (one, other) AS (
    SELECT * FROM (FROM neighbour UNION SELECT policyholder_id, policyholder_id FROM policyholders
                   UNION SELECT policyholder_id_1, policyholder_id_2 FROM holder_ties
                   UNION SELECT policyholder_id_2, policyholder_id_1 FROM holder_ties)
),
served AS (
    SELECT DISTINCT a.claim_id AS first_id, b.claim_id AS second_id
    FROM claim_services a JOIN claim_services b USING (provider_id) WHERE abs(a.service_date - b.service_date) < 90
),
arc AS (
    SELECT a.claim_id AS src, b.claim_id AS dst
    FROM close JOIN claim a ON a.policyholder_id = one JOIN claim b ON b.policyholder_id = other
    LEFT JOIN served ON first_id = a.claim_id AND second_id = b.claim_id
    WHERE a.claim_id <> b.claim_id AND a.holder_known AND b.holder_known
      AND ({MUTUAL_PATTERN_MATCH} OR {ADJUSTER_MATCH} OR first_id IS NOT NULL)
), {_RING_MEMBERS_CTE}"""

DISCOVER_RINGS_FROM_EVIDENCE = f"""{EVIDENCE_RINGS}
SELECT fraud_ring_id, count(*) AS ring_size, {FRAUD_COUNT} AS fraud_count,
       count(DISTINCT policyholder_id) AS policyholder_count, {AMOUNT} AS total_amount,
       2 * fraud_count > ring_size AS high_risk
FROM ringed GROUP BY fraud_ring_id"""
