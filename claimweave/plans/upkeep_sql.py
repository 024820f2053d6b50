"""DuckDB reference queries for the exact results of :mod:`claimweave.plans.upkeep`; each compares two full builds."""

from claimweave.plans.common_sql import (
    ADJUSTER_MATCH,
    CONTACT_MATCH,
    MUTUAL_PATTERN_MATCH,
)
from claimweave.plans.quality_sql import MERGE_CLAIM_UPDATES
from claimweave.plans.rings_sql import EVIDENCE_RINGS, FRAUD_RINGS

REFRESH_CLAIM_RELATIONSHIPS = f"""
WITH valuable AS (
    SELECT DISTINCT c.*, address, phone
    FROM (SELECT *, 'removed' AS change_type FROM claims
          UNION ALL SELECT * EXCLUDE (last_update_id), 'added' FROM ({MERGE_CLAIM_UPDATES})) c
    LEFT JOIN policyholders USING (policyholder_id) WHERE claim_amount > 15000
), related AS (
    SELECT a.claim_id AS claim_id_1, b.claim_id AS claim_id_2, change_type,
           unnest(list_where(['policyholder_connection', 'service_provider_connection', 'temporal_pattern'],
                             [{CONTACT_MATCH} IS TRUE, {ADJUSTER_MATCH} IS TRUE, {MUTUAL_PATTERN_MATCH} IS TRUE])) AS relationship_type
    FROM valuable a JOIN valuable b USING (change_type) WHERE a.claim_id < b.claim_id
)
SELECT claim_id_1, claim_id_2, relationship_type, min(change_type) AS change_type
FROM related GROUP BY ALL HAVING count(*) = 1"""


def _ring_changes_sql(members_sql: str) -> str:
    return f"""
WITH merged AS ({MERGE_CLAIM_UPDATES})
SELECT claim_id, earlier.fraud_ring_id AS old_ring_id, later.fraud_ring_id AS new_ring_id
FROM ({members_sql}) earlier FULL JOIN (WITH claims AS (FROM merged) FROM ({members_sql})) later USING (claim_id)"""


REFRESH_FRAUD_RINGS = _ring_changes_sql(
    f"{EVIDENCE_RINGS} SELECT claim_id, fraud_ring_id FROM ringed"
)

REFRESH_LINK_RINGS = _ring_changes_sql(FRAUD_RINGS)

FRAUD_RING_EVENTS = f"""
WITH move AS ({REFRESH_FRAUD_RINGS}),
seen (fraud_ring_id, other, names) AS (
    SELECT new_ring_id, old_ring_id, ['appeared', 'grew', 'merged'] FROM move WHERE new_ring_id IS NOT NULL
    UNION ALL
    SELECT old_ring_id, new_ring_id, ['dissolved', 'shrank', 'split'] FROM move WHERE old_ring_id IS NOT NULL
)
SELECT fraud_ring_id, names[least(count(DISTINCT other), 2) + 1] AS event, count(*) AS ring_size,
       count(DISTINCT other) AS other_rings
FROM seen GROUP BY fraud_ring_id, names HAVING other_rings <> 1 OR count(other) < count(*)"""
