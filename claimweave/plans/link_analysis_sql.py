"""Equivalent DuckDB queries for :mod:`claimweave.plans.link_analysis`."""

from claimweave.plans.common_sql import CLAIM_CTE, LINKS_CTE

_GRAPH_CTE = f"WITH RECURSIVE {CLAIM_CTE}, {LINKS_CTE}, node AS (SELECT src AS claim_id, count(*) AS degree FROM arc GROUP BY src)"

CLAIM_DEGREE = f"""{_GRAPH_CTE}
SELECT a.claim_id, count(dst) AS degree, count(*) FILTER (b.fraud) AS fraud_neighbours
FROM claim a LEFT JOIN arc ON src = a.claim_id LEFT JOIN claim b ON b.claim_id = dst GROUP BY ALL"""

CLAIM_TRIANGLES = f"""{_GRAPH_CTE},
known AS (SELECT claim_id FROM claim WHERE fraud),
corner AS (
    SELECT a.src AS claim_id, a.src IN (FROM known) AND a.dst IN (FROM known) AND b.dst IN (FROM known) AS all_fraud
    FROM arc a JOIN arc b ON a.src = b.src JOIN link ON link.src = a.dst AND link.dst = b.dst
)
SELECT claim_id, degree, count(all_fraud) AS triangle_count, count(*) FILTER (all_fraud) AS fraud_triangles,
       2 * triangle_count / (degree * (degree - 1)) AS clustering
FROM node LEFT JOIN corner USING (claim_id) WHERE degree >= 2 GROUP BY claim_id, degree"""

_PAGERANK_PASS_CTES = "".join(f""",
pass_{iteration} AS (
    SELECT b.claim_id, b.degree, 0.15 * b.score + 0.85 * sum(a.score / a.degree) AS score
    FROM pass_{iteration - 1} a JOIN arc ON src = a.claim_id JOIN pass_0 b ON b.claim_id = dst
    GROUP BY b.claim_id, b.degree, b.score
)""" for iteration in range(1, 11))

FRAUD_PROPAGATION_RANK = f"""{_GRAPH_CTE},
pass_0 AS (SELECT claim_id, degree, fraud::DOUBLE AS score FROM node JOIN claim USING (claim_id)){_PAGERANK_PASS_CTES}
SELECT claim_id, score FROM pass_10"""

ROUTE_TO_NEAREST_FRAUD = f"""{_GRAPH_CTE},
route (claim_id, nearest_fraud_id, distance, next_claim_id) USING KEY (claim_id) AS (
    SELECT claim_id, claim_id, 0, NULL::VARCHAR FROM claim WHERE fraud
    UNION ALL
    SELECT dst, min(nearest_fraud_id), min(distance) + 1, first(src ORDER BY nearest_fraud_id, src)
    FROM route JOIN arc ON src = claim_id WHERE dst NOT IN (SELECT claim_id FROM recurring.route) GROUP BY dst
)
FROM route WHERE distance > 0"""
