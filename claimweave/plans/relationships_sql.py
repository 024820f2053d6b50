"""DuckDB reference queries for :mod:`claimweave.plans.relationships`."""

from claimweave.plans.common_sql import (
    ADJUSTER_MATCH,
    CLAIM_CTE,
    CONTACT_MATCH,
    LINKS_CTE,
    MUTUAL_PATTERN_MATCH,
    NEIGHBOURS_CTE,
    PATTERN_MATCH,
)

_SHARED_CONTACT_FLAGS = "coalesce(a.address = b.address, false) AS same_address, coalesce(a.phone = b.phone, false) AS same_phone"
_STRENGTH_EXPR = f"CASE WHEN {CONTACT_MATCH} THEN 0.8 WHEN {ADJUSTER_MATCH} THEN 0.7 WHEN {MUTUAL_PATTERN_MATCH} THEN 0.6 ELSE 0 END::DOUBLE"
_MATCH_COUNT_COLUMNS = "a.claim_id, count(b.claim_id) AS match_count, count(*) FILTER (b.fraud) AS fraud_match_count"

HOLDER_LINKS = f"""WITH {NEIGHBOURS_CTE}
SELECT src AS policyholder_id, dst AS linked_policyholder_id, {_SHARED_CONTACT_FLAGS}
FROM neighbour JOIN policyholders a ON a.policyholder_id = src JOIN policyholders b ON b.policyholder_id = dst"""

_CLAIM_PAIRS = f"""
SELECT a.claim_id AS claim_id_1, b.claim_id AS claim_id_2,
       a.policyholder_id = b.policyholder_id AS same_policyholder, {_SHARED_CONTACT_FLAGS}
FROM claim a JOIN claim b ON a.claim_id < b.claim_id"""

REL_POLICYHOLDER = f"WITH {CLAIM_CTE} {_CLAIM_PAIRS} AND a.address = b.address UNION {_CLAIM_PAIRS} AND a.phone = b.phone"

REL_PROVIDER = """
WITH service AS (FROM claim_services SEMI JOIN claims USING (claim_id))
SELECT provider_id, a.claim_id AS claim_id_1, b.claim_id AS claim_id_2,
       min(abs(a.service_date - b.service_date))::INT AS min_days_apart
FROM service a JOIN service b USING (provider_id) WHERE a.claim_id < b.claim_id
GROUP BY ALL HAVING min_days_apart < 90"""

BUILD_CLAIM_RELATIONSHIPS = f"""WITH {CLAIM_CTE},
valuable AS (FROM claim WHERE claim_amount > 15000)
SELECT a.claim_id AS claim_id_1, b.claim_id AS claim_id_2,
       list_where(['policyholder_connection', 'service_provider_connection', 'temporal_pattern'],
                  [{CONTACT_MATCH} IS TRUE, {ADJUSTER_MATCH} IS TRUE, {MUTUAL_PATTERN_MATCH} IS TRUE]) AS relationship_types,
       {_STRENGTH_EXPR} AS strength
FROM valuable a JOIN valuable b ON a.claim_id < b.claim_id WHERE strength > 0"""

STORED_LINK_AUDIT = f"""WITH {CLAIM_CTE}, {LINKS_CTE}
SELECT src AS claim_id_1, dst AS claim_id_2, {CONTACT_MATCH} IS TRUE AS policyholder_connection,
       {MUTUAL_PATTERN_MATCH} IS TRUE AS temporal_pattern, {ADJUSTER_MATCH} IS TRUE AS service_provider_connection,
       {_STRENGTH_EXPR} AS strength
FROM link JOIN claim a ON a.claim_id = src JOIN claim b ON b.claim_id = dst"""

TEMPORAL_MATCH_COUNTS = f"""WITH {CLAIM_CTE}
SELECT {_MATCH_COUNT_COLUMNS} FROM claim a LEFT JOIN claim b ON a.claim_id <> b.claim_id AND {PATTERN_MATCH} GROUP BY ALL"""

ADJUSTER_MATCH_COUNTS = f"""WITH {CLAIM_CTE}
SELECT {_MATCH_COUNT_COLUMNS}, min(abs(a.claim_date - b.claim_date)) FILTER (b.fraud)::INT AS days_to_nearest_fraud
FROM claim a LEFT JOIN claim b ON a.claim_id <> b.claim_id AND {ADJUSTER_MATCH} GROUP BY ALL"""

REPEAT_CLAIMS = f"""WITH {CLAIM_CTE}
SELECT b.claim_id, count(*) OVER (PARTITION BY b.claim_id) AS earlier_count, a.claim_id AS earlier_claim_id,
       (b.claim_date - a.claim_date)::INT AS days_apart, (a.incident_date = b.incident_date) IS TRUE AS same_incident
FROM claim a JOIN claim b USING (policyholder_id)
WHERE (a.claim_date, a.claim_id) < (b.claim_date, b.claim_id) AND {PATTERN_MATCH}
QUALIFY row_number() OVER (PARTITION BY b.claim_id ORDER BY a.claim_date DESC, a.claim_id DESC) = 1"""

RISK_SCORE = f"""WITH {CLAIM_CTE}, {NEIGHBOURS_CTE},
near_fraud AS (
    SELECT a.claim_id FROM claim a JOIN claim b ON b.fraud AND a.claim_id <> b.claim_id AND {ADJUSTER_MATCH}
    UNION
    SELECT a.claim_id FROM claim a JOIN claim b ON b.fraud AND a.claim_id <> b.claim_id AND {PATTERN_MATCH}
),
points AS (
    SELECT claim_id, CASE WHEN policyholder_id IN (SELECT src FROM neighbour) THEN 40 ELSE 0 END AS holder_points,
           CASE WHEN claim_id IN (FROM near_fraud) THEN 30 ELSE 0 END AS link_points,
           CASE WHEN claim_amount > 15000 THEN 30 ELSE 0 END AS amount_points
    FROM claim
)
SELECT *, holder_points + link_points + amount_points AS risk_score,
       CASE WHEN risk_score < 30 THEN 'low' WHEN risk_score < 70 THEN 'medium' ELSE 'high' END AS risk_band
FROM points"""
