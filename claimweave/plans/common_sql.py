"""DuckDB CTEs and expressions shared by the reference queries."""

# Deduplicated claims with their policyholder's contacts; a null is_fraud counts as not fraud.
CLAIM_CTE = """
claim AS (
    SELECT c.*, coalesce(c.is_fraud, false) AS fraud, p.address, p.phone,
           p.policyholder_id IS NOT NULL AS holder_known
    FROM (SELECT DISTINCT * FROM claims) c LEFT JOIN policyholders p USING (policyholder_id)
)"""

LEADS_CTE = """
leads AS (SELECT * FROM claim WHERE fraud AND claim_amount > 10000 ORDER BY claim_amount DESC, claim_id LIMIT 5),
target AS (SELECT * FROM leads ORDER BY claim_amount DESC, claim_id LIMIT 1)"""

LINKS_CTE = """
link AS (
    SELECT DISTINCT least(claim_id_1, claim_id_2) AS src, greatest(claim_id_1, claim_id_2) AS dst
    FROM claim_relationships
    WHERE claim_id_1 <> claim_id_2
      AND claim_id_1 IN (SELECT claim_id FROM claims) AND claim_id_2 IN (SELECT claim_id FROM claims)
),
arc AS (SELECT src, dst FROM link UNION ALL SELECT dst, src FROM link)"""

# Connected components: labels each node of ``arc`` with the minimum node id in its component.
COMPONENTS_CTE = """
connected (node, other) AS (
    SELECT src, src FROM arc GROUP BY src HAVING src <= min(dst)
    UNION
    SELECT dst, other FROM connected JOIN arc ON src = node WHERE other < dst
),
component AS (SELECT node, min(other) AS lowest FROM connected GROUP BY node)"""

# Ordered pairs of distinct policyholders who share an address or phone.
NEIGHBOURS_CTE = """
neighbour (src, dst) AS (
    SELECT a.policyholder_id, b.policyholder_id FROM policyholders a JOIN policyholders b USING (address)
    WHERE a.policyholder_id <> b.policyholder_id
    UNION
    SELECT a.policyholder_id, b.policyholder_id FROM policyholders a JOIN policyholders b USING (phone)
    WHERE a.policyholder_id <> b.policyholder_id
)"""

# Match predicates for a pair of claims aliased as a and b.
CONTACT_MATCH = "(a.address = b.address OR a.phone = b.phone)"
ADJUSTER_MATCH = (
    "(a.adjuster_id = b.adjuster_id AND abs(a.claim_date - b.claim_date) < 90)"
)
_TYPE_AND_DATE_MATCH = (
    "a.claim_type = b.claim_type AND abs(a.claim_date - b.claim_date) < 30"
)
PATTERN_MATCH = f"({_TYPE_AND_DATE_MATCH} AND abs(a.claim_amount - b.claim_amount) < a.claim_amount * 0.3)"
MUTUAL_PATTERN_MATCH = f"({_TYPE_AND_DATE_MATCH} AND abs(a.claim_amount - b.claim_amount) < greatest(a.claim_amount, b.claim_amount) * 0.3)"

FRAUD_COUNT = "count(*) FILTER (fraud)"
FRAUD_RATE = f"100 * {FRAUD_COUNT} / count(*)"
AMOUNT = "coalesce(sum(claim_amount), 0)"
FRAUD_AMOUNT = "coalesce(sum(claim_amount) FILTER (fraud), 0)"
