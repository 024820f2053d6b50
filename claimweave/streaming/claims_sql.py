"""DuckDB reference queries for the final tables produced by :mod:`claimweave.streaming.claims`."""

from claimweave.plans.common_sql import (
    AMOUNT,
    CLAIM_CTE,
    FRAUD_AMOUNT,
    FRAUD_COUNT,
    NEIGHBOURS_CTE,
    FRAUD_RATE,
)

STREAM_CLAIM_INGEST = f"""WITH {CLAIM_CTE}
SELECT claim_id, policyholder_id, p.name AS policyholder_name, city, state, claim_type, claim_date, claim_amount,
       is_fraud, adjuster_id, department AS adjuster_department, is_siu_member
FROM claim LEFT JOIN policyholders p USING (policyholder_id) LEFT JOIN adjusters USING (adjuster_id)"""

STREAM_CLAIM_STATUS = """
WITH change AS (SELECT DISTINCT * REPLACE (trim(claim_id, ' ') AS claim_id) FROM claim_updates)
SELECT claim_id, update_id AS last_update_id, claim_status, is_fraud, adjuster_id,
       count(*) OVER (PARTITION BY claim_id) AS update_count,
       bool_or(is_fraud IS TRUE) OVER (PARTITION BY claim_id) AS ever_fraud
FROM change WHERE claim_id <> ''
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY sent_at DESC, update_id DESC) = 1"""

STREAM_FRAUD_TREND = f"""WITH {CLAIM_CTE}
SELECT date_trunc('week', claim_date)::DATE AS week_start, claim_type, count(*) AS total_claims,
       {FRAUD_COUNT} AS fraud_count, {FRAUD_RATE} AS fraud_rate, {FRAUD_AMOUNT} AS fraud_amount
FROM claim GROUP BY ALL"""

STREAM_ADJUSTER_WATCH = f"""WITH {CLAIM_CTE},
looking_back AS (SELECT *, claim_date - unnest(range(90))::INT AS period_start FROM claim WHERE adjuster_id IS NOT NULL)
SELECT adjuster_id, period_start, count(*) AS total_claims, {FRAUD_COUNT} AS fraud_count, {FRAUD_AMOUNT} AS fraud_amount
FROM looking_back WHERE (period_start - DATE '1970-01-01') % 30 = 0 GROUP BY ALL HAVING fraud_count >= 2"""

STREAM_HOLDER_VELOCITY = f"""WITH {CLAIM_CTE},
busy AS (
    SELECT policyholder_id, count(*) AS peak_claims, peak_date, {AMOUNT} AS peak_amount
    FROM (SELECT DISTINCT policyholder_id, claim_date AS peak_date FROM claim) JOIN claim USING (policyholder_id)
    WHERE peak_date - claim_date BETWEEN 0 AND 29 GROUP BY ALL HAVING peak_claims >= 3
)
SELECT *, min(peak_date) OVER (PARTITION BY policyholder_id) AS first_flag_date FROM busy
QUALIFY row_number() OVER (PARTITION BY policyholder_id ORDER BY peak_claims DESC, peak_date) = 1"""

STREAM_CLAIM_SCREENING = f"""WITH {CLAIM_CTE}, {NEIGHBOURS_CTE}
SELECT a.claim_id, count(*) AS fraud_matches, count(DISTINCT dst) AS linked_policyholders,
       first(b.claim_id ORDER BY b.claim_date DESC, b.claim_id) AS latest_fraud_id
FROM claim a JOIN neighbour ON src = a.policyholder_id JOIN claim b ON b.policyholder_id = dst
WHERE a.claim_amount > 15000 AND b.fraud AND b.claim_date < a.claim_date GROUP BY a.claim_id"""
