"""DuckDB reference queries for :mod:`claimweave.plans.loading`."""

from claimweave.plans.common_sql import AMOUNT

CLAIMS_ENRICHED = """
WITH holder AS (SELECT policyholder_id, name AS policyholder_name, city, state FROM policyholders),
handler AS (SELECT adjuster_id, name AS adjuster_name, department AS adjuster_department, is_siu_member FROM adjusters)
SELECT claim_id, policyholder_id, policyholder_name, city, state, claim_type, claim_date, incident_date, claim_amount,
       claim_status, is_fraud, adjuster_id, adjuster_name, adjuster_department, is_siu_member, processing_days
FROM claims LEFT JOIN holder USING (policyholder_id) LEFT JOIN handler USING (adjuster_id)"""

PREVIEW_CLAIMS = "FROM claims ORDER BY claim_id LIMIT 10"

PUBLISH_DATASET = """
SELECT 'claims' AS object_name, 'table' AS object_kind, count(*) AS row_count, count(DISTINCT claim_id) AS distinct_ids
FROM claims
UNION ALL SELECT 'claims_enriched', 'view', count(*), count(DISTINCT claim_id) FROM claims
UNION ALL SELECT 'policyholders', 'table', count(*), count(DISTINCT policyholder_id) FROM policyholders
UNION ALL SELECT 'adjusters', 'table', count(*), count(DISTINCT adjuster_id) FROM adjusters"""

APPEND_CLAIM_BATCHES = f"""
SELECT date_trunc('month', claim_date)::DATE AS claim_month, count(*) AS row_count,
       count(DISTINCT claim_id) AS claim_count, count(*) FILTER (is_fraud) AS fraud_rows, {AMOUNT} AS total_amount
FROM claims GROUP BY ALL"""
