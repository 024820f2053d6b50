"""DuckDB reference queries for :mod:`claimweave.plans.profiles`."""

from claimweave.plans.common_sql import AMOUNT, CLAIM_CTE, FRAUD_AMOUNT, FRAUD_COUNT

ADJUSTER_FRAUD_PROFILE = f"""WITH {CLAIM_CTE}
SELECT adjuster_id, department, is_siu_member, count(claim_id) AS total_claims, {FRAUD_COUNT} AS fraud_count,
       count(DISTINCT policyholder_id) FILTER (fraud) AS fraud_policyholders, {FRAUD_AMOUNT} AS fraud_amount,
       100 * fraud_count / nullif(total_claims, 0) AS fraud_rate, fraud_count >= 2 AS multiple_fraud
FROM adjusters LEFT JOIN claim USING (adjuster_id) GROUP BY adjuster_id, department, is_siu_member"""

ADJUSTER_FRAUD_PEAKS = f"""WITH {CLAIM_CTE},
opening AS (SELECT DISTINCT adjuster_id, claim_date AS peak_start FROM claim WHERE fraud),
span AS (
    SELECT adjuster_id, peak_start, {FRAUD_COUNT} AS fraud_count, count(*) AS total_claims, {FRAUD_AMOUNT} AS fraud_amount
    FROM opening JOIN claim USING (adjuster_id) WHERE claim_date - peak_start BETWEEN 0 AND 89 GROUP BY ALL
)
FROM span WHERE fraud_count >= 2
QUALIFY row_number() OVER (PARTITION BY adjuster_id ORDER BY fraud_count DESC, peak_start) = 1"""

POLICYHOLDER_ACTIVITY = f"""WITH {CLAIM_CTE}
SELECT policyholder_id, count(claim_id) AS claim_count, {FRAUD_COUNT} AS fraud_count, {AMOUNT} AS total_amount,
       min(claim_date) AS first_claim_date, max(claim_date) AS last_claim_date,
       rank() OVER (ORDER BY count(claim_id) DESC) AS activity_rank
FROM policyholders LEFT JOIN claim USING (policyholder_id) GROUP BY policyholder_id"""

PROVIDER_FRAUD_PROFILE = f"""WITH {CLAIM_CTE}
SELECT provider_id, provider_type, count(DISTINCT claim_id) AS claim_count,
       count(DISTINCT claim_id) FILTER (fraud) AS fraud_count, 100 * fraud_count / claim_count AS fraud_rate,
       coalesce(sum(billed_amount), 0) AS billed_total,
       coalesce(sum(billed_amount) FILTER (fraud), 0) AS billed_on_fraud
FROM (SELECT DISTINCT * FROM claim_services) JOIN claim USING (claim_id) JOIN service_providers USING (provider_id)
GROUP BY provider_id, provider_type"""

ADJUSTER_PROVIDER_COLLUSION = f"""WITH {CLAIM_CTE},
meeting AS (
    SELECT DISTINCT claim_id, adjuster_id, provider_id, fraud FROM claim_services JOIN claim USING (claim_id)
    WHERE adjuster_id IS NOT NULL AND provider_id IS NOT NULL
),
pair AS (SELECT adjuster_id, provider_id, count(*) AS claim_count, {FRAUD_COUNT} AS fraud_count FROM meeting GROUP BY ALL)
SELECT *, claim_count * sum(claim_count) OVER ()
          / sum(claim_count) OVER (PARTITION BY adjuster_id) / sum(claim_count) OVER (PARTITION BY provider_id) AS lift
FROM pair QUALIFY fraud_count >= 2"""
