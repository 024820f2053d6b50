"""DuckDB reference queries that reproduce the exact results of :mod:`claimweave.plans.rule_index`."""

from claimweave.plans.common_sql import ADJUSTER_MATCH, CLAIM_CTE, PATTERN_MATCH

_RELATED_CLAIMS_CTE = f"""WITH {CLAIM_CTE},
handled AS (
    SELECT *, row_number() OVER (ORDER BY adjuster_id, claim_date, claim_id) AS place
    FROM claim WHERE adjuster_id IS NOT NULL
), priced AS (
    SELECT *, row_number() OVER (ORDER BY claim_type, claim_date, claim_amount, claim_id) AS place
    FROM claim WHERE claim_amount > 0 AND isfinite(claim_amount)
), reached (relationship_type, strength, claim_id, claim_position, related_claim_id, other) AS (
    SELECT 'service_provider_connection', 0.7::DOUBLE, a.claim_id, a.place, b.claim_id, b.place
    FROM handled a JOIN handled b ON {ADJUSTER_MATCH}
    UNION ALL
    SELECT 'temporal_pattern', 0.6::DOUBLE, a.claim_id, a.place, b.claim_id, b.place
    FROM priced a JOIN priced b ON {PATTERN_MATCH}
)"""

BUILD_RULE_INDEX = f"""{_RELATED_CLAIMS_CTE},
run AS (
    SELECT relationship_type, claim_id, claim_position, min(other) AS lowest, max(other) AS highest
    FROM (SELECT *, other - row_number() OVER (PARTITION BY relationship_type, claim_id ORDER BY other) AS gaps
          FROM reached)
    GROUP BY relationship_type, claim_id, claim_position, gaps
)
SELECT relationship_type, claim_id, claim_position, list(lowest ORDER BY lowest) AS range_starts,
       list(highest ORDER BY lowest) AS range_ends, (sum(highest - lowest + 1) - 1)::BIGINT AS related_count
FROM run GROUP BY ALL"""

EXPAND_RULE_INDEX = f"""{_RELATED_CLAIMS_CTE}
SELECT claim_id, related_claim_id, relationship_type, strength FROM reached WHERE claim_id <> related_claim_id"""
