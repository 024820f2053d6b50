"""DuckDB reference queries for the exact results of :mod:`claimweave.plans.link_networks`."""

from claimweave.plans.common_sql import CLAIM_CTE, FRAUD_COUNT, LEADS_CTE, LINKS_CTE

_GRAPH_CTE = f"WITH RECURSIVE {CLAIM_CTE}, {LEADS_CTE}, {LINKS_CTE}"


def build_paths_cte(roots_sql: str, max_depth: int, edges_sql: str = "arc") -> str:
    """Build the ``ending`` CTE: one row per cycle-free path, with the columns of its last claim."""
    return f"""{_GRAPH_CTE},
walk (ids) AS (
    SELECT [claim_id] FROM {roots_sql}
    UNION ALL
    SELECT list_append(ids, dst) FROM walk JOIN {edges_sql} ON src = ids[-1]
    WHERE len(ids) <= {max_depth} AND NOT list_contains(ids, dst)
),
ending AS (SELECT *, ids[1] AS root, (len(ids) - 1)::INT AS depth FROM walk JOIN claim ON claim_id = ids[-1])"""


def build_members_cte(roots_sql: str, max_depth: int) -> str:
    """Build the ``member`` CTE: one row per root and reachable claim, at its minimum depth."""
    return f"""{_GRAPH_CTE},
trip (root, claim_id, depth) AS (
    SELECT claim_id, claim_id, 0 FROM {roots_sql}
    UNION
    SELECT root, dst, depth + 1 FROM trip JOIN arc ON src = claim_id WHERE depth < {max_depth}
),
member AS (FROM (SELECT root, claim_id, min(depth) AS depth FROM trip GROUP BY ALL) JOIN claim USING (claim_id))"""


FRAUD_NETWORK_BFS = f"""{build_paths_cte("target", 3)}
SELECT claim_id, policyholder_id, claim_amount, is_fraud, depth, array_to_string(ids, ' -> ') AS path,
       root AS root_claim_id
FROM ending"""

DISCOVER_FRAUD_NETWORKS = f"""{build_paths_cte("claim WHERE fraud", 5)}
SELECT root AS root_claim_id, count(DISTINCT claim_id) AS network_size, sum(claim_amount) AS total_network_amount,
       {FRAUD_COUNT} AS fraud_count, max(depth) AS max_depth, list_sort(list(DISTINCT claim_id)) AS network_claims
FROM ending GROUP BY root HAVING network_size >= 2"""

_CHAIN_STARTS = "claim WHERE claim_amount > 50000 OR claim_id IN (SELECT src FROM arc GROUP BY src HAVING count(*) > 3)"
_CHAIN_STEPS = """(
    SELECT src, dst FROM arc JOIN claim a ON a.claim_id = src JOIN claim b ON b.claim_id = dst
    WHERE b.claim_amount > 30000 OR abs(a.claim_date - b.claim_date) < 90
)"""

SUSPICIOUS_CHAINS = f"""{build_paths_cte(_CHAIN_STARTS, 4, _CHAIN_STEPS)}
SELECT root AS chain_start, count(DISTINCT claim_id) AS chain_size, sum(claim_amount) AS total_chain_amount,
       max(depth) AS max_chain_length, list_sort(list(DISTINCT claim_id)) AS chain_claims
FROM ending GROUP BY root HAVING chain_size >= 3"""

POLICYHOLDER_CONNECTIONS = """
SELECT DISTINCT a.policyholder_id AS ph1, b.policyholder_id AS ph2, 1 AS connection_strength
FROM claim_relationships JOIN claims a ON a.claim_id = claim_id_1 JOIN claims b ON b.claim_id = claim_id_2
WHERE ph1 <> ph2"""

POLICYHOLDER_NETWORK = f"""
WITH RECURSIVE connection AS ({POLICYHOLDER_CONNECTIONS}),
trip (root, tip, hops) AS (
    SELECT policyholder_id, policyholder_id, 0 FROM policyholders WHERE is_fraud_ring_member
    UNION
    SELECT root, ph2, hops + 1 FROM trip JOIN connection ON ph1 = tip WHERE hops < 3
)
SELECT root AS root_policyholder, count(DISTINCT tip) AS network_size, list_sort(list(DISTINCT tip)) AS network_members
FROM trip GROUP BY root HAVING network_size > 1"""

FRAUD_NETWORK_NODES = f"""{build_members_cte("claim WHERE fraud", 5)}
SELECT root AS root_claim_id, claim_id, depth FROM member"""

FRAUD_NETWORK_EXPOSURE = f"""{build_members_cte("claim WHERE fraud", 10)}
SELECT root AS root_claim_id, count(*) AS network_size, sum(claim_amount) AS total_network_amount,
       {FRAUD_COUNT} AS fraud_count, max(depth) AS max_depth
FROM member GROUP BY root HAVING network_size >= 3"""

_OPEN_CLAIMS = "claim WHERE NOT fraud AND claim_status IN ('Pending', 'Under Review') AND claim_amount > 15000"

INVESTIGATION_QUEUE = f"""{build_members_cte(_OPEN_CLAIMS, 3)},
near AS (
    SELECT root AS claim_id, min(depth) AS fraud_distance, count(*) AS nearby_fraud
    FROM member WHERE fraud GROUP BY root
)
SELECT claim_id, claim_amount, fraud_distance, nearby_fraud,
       row_number() OVER (ORDER BY fraud_distance, claim_amount DESC, claim_id) AS queue_position
FROM near JOIN claim USING (claim_id)"""
