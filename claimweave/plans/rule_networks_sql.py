"""DuckDB reference queries that reproduce the exact results of :mod:`claimweave.plans.rule_networks`."""

from claimweave.plans.common_sql import (
    ADJUSTER_MATCH,
    CLAIM_CTE,
    FRAUD_COUNT,
    LEADS_CTE,
    PATTERN_MATCH,
)

_RULE_EDGES_SQL = " UNION ".join(
    f"SELECT a.claim_id, b.claim_id FROM member a JOIN member b ON {condition}"
    for condition in (
        "a.claim_id = b.claim_id",
        "a.address = b.address",
        "a.phone = b.phone",
        PATTERN_MATCH,
        ADJUSTER_MATCH,
    )
)

# All edges that match a rule, plus a self-loop for each claim.
RULE_EDGES_CTE = (
    f"member AS (FROM claim WHERE holder_known), step (src, dst) AS ({_RULE_EDGES_SQL})"
)

ONDEMAND_NETWORK_OF_CLAIM = f"""WITH RECURSIVE {CLAIM_CTE}, {LEADS_CTE}, {RULE_EDGES_CTE},
reached (claim_id, depth) AS (
    SELECT claim_id, 0 FROM target UNION SELECT dst, depth + 1 FROM reached JOIN step ON src = claim_id WHERE depth < 5
)
SELECT claim_id, min(depth) AS depth FROM reached GROUP BY claim_id"""

ONDEMAND_DIRECT_NETWORKS = f"""WITH {CLAIM_CTE}, {RULE_EDGES_CTE}
SELECT src AS root_claim_id, count(*) AS network_size, sum(claim_amount) AS total_network_amount,
       {FRAUD_COUNT} AS fraud_count
FROM step JOIN claim ON claim_id = dst WHERE src IN (SELECT claim_id FROM claim WHERE fraud)
GROUP BY src HAVING network_size > 1"""
