"""DuckDB reference queries for :mod:`claimweave.plans.quality`."""


def _parse_date_sql(column: str) -> str:
    matches_date_format = (
        f"regexp_full_match(trim({column}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    )
    return f"CASE WHEN {matches_date_format} AND trim({column}, ' ') >= '0001' THEN try_cast({column} AS DATE) END"


_VALIDATED_CTE = f"""
WITH parsed AS (
    SELECT DISTINCT *, nullif(trim(claim_id, ' '), '') AS id, trim(claim_type, ' ') AS kind,
           {_parse_date_sql("claim_date")} AS filed, {_parse_date_sql("incident_date")} AS happened,
           CASE WHEN regexp_full_match(trim(claim_amount, ' '), '-?[0-9]+([.][0-9]+)?')
                THEN try_cast(claim_amount AS DOUBLE) END AS amount
    FROM claim_updates
),
judged AS (
    SELECT *, CASE WHEN id IS NULL THEN 'no_claim_id'
                   WHEN coalesce(kind, '') NOT IN ('Auto', 'Home', 'Health', 'Property', 'Liability') THEN 'bad_type'
                   WHEN filed IS NULL THEN 'bad_claim_date'
                   WHEN trim(incident_date, ' ') <> '' AND happened IS NULL THEN 'bad_incident_date'
                   WHEN trim(claim_amount, ' ') <> '' AND amount IS NULL THEN 'bad_amount'
                   ELSE 'valid' END AS verdict
    FROM parsed
)"""

CLAIM_QUALITY_AUDIT = """
WITH tested AS (
    SELECT claim_id, stored_rows,
           stored_rows > 1 AS repeated_row,
           c.policyholder_id IS NULL AS missing_policyholder,
           c.adjuster_id IS NULL AS missing_adjuster,
           c.policyholder_id IS DISTINCT FROM p.policyholder_id AS unknown_policyholder,
           c.adjuster_id IS DISTINCT FROM a.adjuster_id AS unknown_adjuster,
           claim_amount IS NULL OR NOT isfinite(claim_amount) OR claim_amount <= 0 AS bad_amount,
           incident_date > claim_date AS incident_after_claim,
           claim_date < policy_start_date AS before_policy_start
    FROM (SELECT *, count(*) AS stored_rows FROM claims GROUP BY ALL) c
    LEFT JOIN policyholders p USING (policyholder_id) LEFT JOIN adjusters a USING (adjuster_id)
)
SELECT claim_id, issue, stored_rows
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (claim_id, stored_rows)) INTO NAME issue VALUE holds) WHERE holds"""

VALIDATE_CLAIM_UPDATES = f"""{_VALIDATED_CTE}
SELECT update_id, id AS claim_id, filed AS claim_date, happened AS incident_date, amount AS claim_amount, verdict
FROM judged"""

MERGE_CLAIM_UPDATES = f"""{_VALIDATED_CTE},
winner AS (
    FROM judged WHERE verdict = 'valid'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, update_id DESC) = 1
)
SELECT DISTINCT *, NULL::BIGINT AS last_update_id FROM claims WHERE claim_id NOT IN (SELECT id FROM winner)
UNION ALL
SELECT id, policyholder_id, kind, filed, happened, amount, claim_status, description, is_fraud, adjuster_id,
       processing_days, update_id
FROM winner"""
