"""DuckDB reference queries for :mod:`claimweave.plans.reports`."""

from claimweave.plans.common_sql import (
    AMOUNT,
    CLAIM_CTE,
    FRAUD_AMOUNT,
    FRAUD_COUNT,
    FRAUD_RATE,
)

_FRAUD_METRICS = f"count(*) AS total_claims, {FRAUD_COUNT} AS fraud_count, {FRAUD_RATE} AS fraud_rate"
_STORED_ROWS = "(SELECT *, is_fraud AS fraud FROM claims)"

DATASET_SUMMARY = f"""
SELECT (SELECT count(*) FROM policyholders) AS policyholder_count, (SELECT count(*) FROM adjusters) AS adjuster_count,
       count(*) AS total_claims, {FRAUD_COUNT} AS fraudulent_claims,
       CASE WHEN count(*) > 0 THEN {FRAUD_RATE} ELSE 0 END AS fraud_percentage,
       {AMOUNT} AS total_amount, {FRAUD_AMOUNT} AS fraud_amount,
       CASE WHEN total_amount > 0 THEN 100 * fraud_amount / total_amount ELSE 0 END AS fraud_amount_percentage
FROM {_STORED_ROWS}"""

FRAUD_BY_TYPE = f"""
SELECT claim_type, count(*) AS total_claims, {FRAUD_COUNT} AS fraud_count,
       ((100000 * fraud_count // total_claims + 5) // 10) / 100 AS fraud_rate
FROM {_STORED_ROWS} GROUP BY claim_type"""

FRAUD_BY_LOCATION = f"""WITH {CLAIM_CTE}
SELECT state, city, {_FRAUD_METRICS},
       100 * sum({FRAUD_COUNT}) OVER (PARTITION BY state) / sum(count(*)) OVER (PARTITION BY state) AS state_fraud_rate,
       {FRAUD_AMOUNT} AS fraud_amount
FROM claim LEFT JOIN policyholders USING (policyholder_id) GROUP BY state, city"""

FRAUD_TREND = f"""WITH {CLAIM_CTE},
monthly AS (
    SELECT date_trunc('month', claim_date)::DATE AS claim_month, {_FRAUD_METRICS}, {FRAUD_AMOUNT} AS fraud_amount
    FROM claim GROUP BY ALL
)
SELECT a.*, b.fraud_rate AS previous_fraud_rate
FROM monthly a LEFT JOIN monthly b ON b.claim_month + INTERVAL 1 MONTH = a.claim_month"""

FRAUD_BY_TIMING = f"""WITH {CLAIM_CTE},
timed AS (
    SELECT fraud, claim_date - incident_date AS delay, claim_date - policy_start_date AS days
    FROM claim LEFT JOIN policyholders USING (policyholder_id)
)
SELECT CASE WHEN delay >= 60 THEN '60+' WHEN delay >= 30 THEN '30-59' WHEN delay >= 0 THEN '0-29'
            WHEN delay < 0 THEN 'negative' ELSE 'unknown' END AS delay_band,
       CASE WHEN days >= 365 THEN '365+' WHEN days >= 90 THEN '90-364' WHEN days >= 0 THEN '0-89'
            WHEN days < 0 THEN 'negative' ELSE 'unknown' END AS policy_age_band,
       {_FRAUD_METRICS}
FROM timed GROUP BY ALL"""

SHARED_CONTACT_FRAUD_LIFT = f"""WITH {CLAIM_CTE},
shares AS (
    SELECT policyholder_id, count(address) OVER (PARTITION BY address) > 1 AS home,
           count(phone) OVER (PARTITION BY phone) > 1 AS line
    FROM policyholders
),
rates AS (
    SELECT ['none', 'address', 'phone', 'both'][1 + home::INT + 2 * line::INT] AS sharing, {_FRAUD_METRICS}
    FROM claim JOIN shares USING (policyholder_id) GROUP BY ALL
)
SELECT *, fraud_rate / (SELECT nullif(fraud_rate, 0) FROM rates WHERE sharing = 'none') AS lift FROM rates"""
