"""DuckDB reference queries for the final tables produced by :mod:`claimweave.streaming.alerts`."""

STREAM_ALERT_CASES = """
WITH alert AS (
    SELECT *, epoch_us(raised_at) - lag(epoch_us(raised_at)) OVER (PARTITION BY claim_id ORDER BY raised_at, alert_id)
              > 86400000000 AS opens
    FROM (SELECT DISTINCT * FROM claim_alerts WHERE claim_id IS NOT NULL)
),
cased AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY claim_id ORDER BY raised_at, alert_id) AS number FROM alert
)
SELECT claim_id, first(alert_id ORDER BY raised_at, alert_id) AS first_alert_id,
       min(raised_at) AT TIME ZONE 'UTC' AS opened_at, max(raised_at) AT TIME ZONE 'UTC' AS last_alert_at,
       count(*) AS alert_count, count(DISTINCT alert_source) AS source_count
FROM cased GROUP BY claim_id, number"""

STREAM_ALERT_CLAIM_MATCH = """
SELECT DISTINCT alert_id, claim_id, alert_source, policyholder_id, claim_amount,
       ((raised_at AT TIME ZONE 'UTC')::DATE - claim_date)::INT AS days_after_filing
FROM claim_alerts JOIN claims USING (claim_id) WHERE days_after_filing BETWEEN 0 AND 29"""
