"""Equivalent DuckDB queries for :mod:`claimweave.plans.investigation`."""

from claimweave.plans.common_sql import (
    ADJUSTER_MATCH,
    AMOUNT,
    CLAIM_CTE,
    CONTACT_MATCH,
    FRAUD_COUNT,
    LEADS_CTE,
    NEIGHBOURS_CTE,
    PATTERN_MATCH,
    FRAUD_RATE,
)


def build_network_cte(start_relation: str, max_depth: int = 3) -> str:
    level_ctes = "".join(f""",
level_{depth} AS (
    SELECT b.*, a.root, {depth} AS depth, list_append(a.ids, b.claim_id) AS ids
    FROM level_{depth - 1} a JOIN neighbour ON src = a.policyholder_id JOIN claim b ON b.policyholder_id = dst
    WHERE b.claim_amount > 15000 AND NOT list_contains(a.ids, b.claim_id)
    QUALIFY row_number() OVER (PARTITION BY a.root ORDER BY b.claim_amount DESC, b.claim_id, a.ids) <= 200
)""" for depth in range(1, max_depth + 1))
    return f"""WITH {CLAIM_CTE}, {LEADS_CTE}, {NEIGHBOURS_CTE},
level_0 AS (SELECT *, claim_id AS root, 0 AS depth, [claim_id] AS ids FROM {start_relation}){level_ctes},
network AS ({" UNION ALL ".join(f"FROM level_{depth}" for depth in range(max_depth + 1))})"""


_NETWORK_CTE = build_network_cte("target")
_COLOR_EXPR = "CASE WHEN fraud THEN '#ff4444' ELSE '#4477ff' END"

_LABELLED_CTE = f"""WITH {CLAIM_CTE}, {LEADS_CTE},
labelled AS (
    SELECT b.claim_id AS related_claim_id, b.claim_amount, b.is_fraud, b.claim_type,
           CASE WHEN a.address = b.address THEN 'Same Address' WHEN a.phone = b.phone THEN 'Same Phone'
                WHEN {PATTERN_MATCH} THEN 'Temporal Pattern' WHEN {ADJUSTER_MATCH} THEN 'Same Adjuster' END AS relationship_type
    FROM target a JOIN claim b ON a.claim_id <> b.claim_id
    WHERE a.holder_known AND b.holder_known AND relationship_type IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (ORDER BY relationship_type, related_claim_id) <= 100 AS listed FROM labelled)"""

SUSPICIOUS_CLAIMS = f"""WITH {CLAIM_CTE}, {LEADS_CTE}
SELECT claim_id, policyholder_id, claim_type, claim_amount, claim_date, is_fraud FROM leads"""

DISCOVER_FRAUD_NETWORK = f"""{_NETWORK_CTE}
SELECT claim_id, policyholder_id, claim_amount, is_fraud, claim_type, claim_date, depth,
       array_to_string(ids, ' -> ') AS path
FROM network"""

DISCOVER_NETWORK_OPEN = f"""WITH RECURSIVE {CLAIM_CTE}, {LEADS_CTE},
walk AS (
    SELECT *, [claim_id] AS ids FROM target
    UNION ALL
    SELECT b.*, list_append(a.ids, b.claim_id) FROM walk a JOIN claim b ON {CONTACT_MATCH}
    WHERE len(a.ids) <= 3 AND b.claim_amount > 15000 AND NOT list_contains(a.ids, b.claim_id)
)
SELECT claim_id, policyholder_id, claim_amount, is_fraud, (len(ids) - 1)::INT AS depth,
       array_to_string(ids, ' -> ') AS path
FROM walk"""

CLAIM_RELATIONSHIPS_LABELLED = (
    f"{_LABELLED_CTE} SELECT * EXCLUDE (listed) FROM ranked WHERE listed"
)

CLAIM_RELATIONSHIPS_TYPED = f"""WITH {CLAIM_CTE}, {LEADS_CTE},
tested AS (
    SELECT b.claim_id AS related_claim_id,
           unnest(['policyholder_connection', 'temporal_pattern', 'service_provider_connection']) AS relationship_type,
           unnest([0.8, 0.6, 0.7])::DOUBLE AS strength,
           unnest([{CONTACT_MATCH}, {PATTERN_MATCH}, {ADJUSTER_MATCH}]) AS holds
    FROM target a JOIN claim b ON a.claim_id <> b.claim_id WHERE a.holder_known
)
SELECT * EXCLUDE (holds) FROM tested WHERE holds"""

RELATIONSHIP_SUMMARY = f"""{_LABELLED_CTE}
SELECT relationship_type, count(*) FILTER (listed) AS listed_count, count(*) AS total_count FROM ranked GROUP BY ALL"""

NETWORK_STATS_BY_DEPTH = f"""{_NETWORK_CTE}
SELECT depth, count(*) AS claim_count, sum(claim_amount) AS total_amount, {FRAUD_COUNT} AS fraud_count,
       count(DISTINCT claim_id) AS distinct_claims
FROM network GROUP BY depth"""

GRAPH_NODES = f"""{_NETWORK_CTE},
node AS (FROM network QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY depth) = 1)
SELECT claim_id, depth, left(claim_id, 10) AS label, {_COLOR_EXPR} AS color,
       least(50, greatest(15, claim_amount / 1000)) AS size,
       concat_ws(chr(10),
           printf('%s (%s)', claim_id, claim_type),
           printf('$%s, %s',
               CASE WHEN isnan(claim_amount) THEN 'NaN' WHEN isinf(claim_amount) THEN 'Infinity'
                    ELSE printf('%,.2f', claim_amount) END,
               CASE is_fraud WHEN true THEN 'fraud' WHEN false THEN 'not fraud' ELSE 'undecided' END),
           printf('Depth %d, filed by %s', depth, coalesce(policyholder_id, 'nobody on record'))) AS title
FROM node"""

PATH_EDGES = f"""{_NETWORK_CTE}
SELECT ids[step] AS src_claim_id, ids[step + 1] AS dst_claim_id, count(*) AS path_count, min(step)::INT AS first_depth
FROM (SELECT ids, unnest(range(1, len(ids))) AS step FROM network) GROUP BY ALL"""

ENTITY_NODES = f"""{_NETWORK_CTE}
SELECT 'claim' AS kind, claim_id AS node_id, left(claim_id, 8) AS label, 'dot' AS shape, {_COLOR_EXPR} AS color,
       least(60, greatest(20, claim_amount / 800)) AS size
FROM network
UNION
SELECT 'policyholder', policyholder_id, 'PH-' || right(policyholder_id, 4), 'square', '#ff9933', 35
FROM network WHERE policyholder_id IS NOT NULL
UNION
SELECT 'adjuster', adjuster_id, 'ADJ-' || right(adjuster_id, 3), 'triangle', '#44dd44', 45
FROM network JOIN adjusters USING (adjuster_id)"""

ENTITY_EDGES = f"""{_NETWORK_CTE}
SELECT claim_id, 'processed_by' AS edge_type, adjuster_id AS entity_id, true AS dashed,
       name AS adjuster_name, department
FROM network JOIN adjusters USING (adjuster_id)
UNION
SELECT claim_id, 'filed_by', policyholder_id, false, NULL, NULL FROM network WHERE policyholder_id IS NOT NULL"""

NETWORK_METRICS = f"""{_NETWORK_CTE.replace("WITH", "WITH RECURSIVE", 1)},
node AS (SELECT DISTINCT root, claim_id, claim_amount, fraud FROM network),
step (tail, head) AS (
    SELECT ids[-2], ids[-1] FROM network WHERE depth > 0 UNION SELECT ids[-1], ids[-2] FROM network WHERE depth > 0
),
trip (origin, tip, hops) AS (
    SELECT claim_id, claim_id, 0 FROM node
    UNION
    SELECT origin, head, hops + 1 FROM trip JOIN step ON tail = tip WHERE hops < 6
)
SELECT root AS root_claim_id, count(*) AS node_count, (SELECT count(*) // 2 FROM step) AS edge_count,
       (SELECT count(*) FROM step) / count(*) AS average_degree,
       (SELECT max(hops) FROM (SELECT min(hops) AS hops FROM trip GROUP BY origin, tip)) AS diameter,
       sum(claim_amount) AS total_amount, {FRAUD_COUNT} AS fraud_count
FROM node GROUP BY root"""

NETWORK_TOTALS = f"""{_NETWORK_CTE}
SELECT root AS target_claim_id, count(*) AS path_count, sum(claim_amount) AS total_amount, {FRAUD_COUNT} AS fraud_count,
       {FRAUD_RATE} AS fraud_pct, fraud_pct > 50 AS escalate, count(DISTINCT claim_id) AS claim_count,
       count(DISTINCT policyholder_id) AS policyholder_count, count(DISTINCT adjusters.adjuster_id) AS adjuster_count,
       claim_count + policyholder_count + adjuster_count AS entity_count
FROM network LEFT JOIN adjusters USING (adjuster_id) GROUP BY root"""

INVESTIGATE_TOP_CLAIM = NETWORK_TOTALS

TRIAGE_ALERTS = f"""{build_network_cte("claim SEMI JOIN claim_alerts USING (claim_id)")}
SELECT root AS claim_id, (SELECT count(DISTINCT alert_id) FROM claim_alerts a WHERE a.claim_id = root) AS alert_count,
       count(*) AS path_count, {FRAUD_COUNT} AS fraud_count, {AMOUNT} AS total_amount,
       fraud_count / path_count AS fraud_rate, fraud_rate > 0.5 AS escalate
FROM network GROUP BY root"""
