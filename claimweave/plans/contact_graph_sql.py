"""DuckDB reference queries for the exact results of :mod:`claimweave.plans.contact_graph`, using claim pairs."""

from claimweave.plans.common_sql import AMOUNT, CLAIM_CTE, FRAUD_COUNT


def contact_networks(max_depth: int, follow_condition: str) -> str:
    """Return a WITH clause defining ``network``: each ``root`` with its members and their shortest distance.

    The traversal only follows claims that satisfy ``follow_condition``.
    """
    return f"""WITH RECURSIVE {CLAIM_CTE},
matched (src, dst, contact) AS (
    SELECT a.claim_id, b.claim_id, 'address' FROM claim a JOIN claim b USING (address) WHERE a.claim_id <> b.claim_id
    UNION ALL
    SELECT a.claim_id, b.claim_id, 'phone' FROM claim a JOIN claim b USING (phone) WHERE a.claim_id <> b.claim_id
),
step AS (SELECT DISTINCT src, dst FROM matched JOIN claim ON claim_id = dst WHERE {follow_condition}),
reached (root, claim_id, depth) AS (
    SELECT claim_id, claim_id, 0 FROM claim
    UNION
    SELECT root, dst, depth + 1 FROM reached JOIN step ON src = claim_id WHERE depth < {max_depth}
),
network AS (FROM (SELECT root, claim_id, min(depth) AS depth FROM reached GROUP BY ALL) JOIN claim USING (claim_id))"""


def contact_network_sizes(max_depth: int, follow_condition: str) -> str:
    return f"""{contact_networks(max_depth, follow_condition)},
direct AS (
    SELECT claim_id, count(*) FILTER (contact = 'address') AS address_matches,
           count(*) FILTER (contact = 'phone') AS phone_matches, count(DISTINCT dst) AS related_count
    FROM claim LEFT JOIN matched ON src = claim_id GROUP BY claim_id
),
sized AS (
    SELECT root AS claim_id, count(*) AS network_size, {FRAUD_COUNT} AS fraud_count, {AMOUNT} AS total_network_amount,
           max(depth) AS max_depth
    FROM network GROUP BY root
)
FROM direct JOIN sized USING (claim_id)"""


BUILD_CONTACT_GRAPH = contact_network_sizes(3, "claim_amount > 15000")
