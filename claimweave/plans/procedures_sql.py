"""DuckDB reference queries for the exact results of :mod:`claimweave.plans.procedures`."""

from claimweave.plans.common_sql import CONTACT_MATCH
from claimweave.plans.investigation_sql import build_network_cte
from claimweave.plans.link_networks_sql import build_paths_cte

SQL_CHAINED_CALLS = f"""{build_paths_cte("leads", 3)}
SELECT root AS claim_id, count(*) AS path_count, count(DISTINCT ending.claim_id) AS network_size,
       (SELECT count(*) FROM leads a JOIN claim b ON a.claim_id <> b.claim_id AND {CONTACT_MATCH} WHERE a.claim_id = root)
           AS policyholder_connections
FROM ending GROUP BY root"""

DEPLOY_SQL_ROUTINES = f"""{build_network_cte("leads", 10)}
SELECT root AS start_claim_id, claim_id, policyholder_id, claim_amount, is_fraud, claim_type, claim_date, depth,
       array_to_string(ids, ' -> ') AS path
FROM network QUALIFY row_number() OVER (PARTITION BY root ORDER BY depth, claim_amount DESC, claim_id, ids) <= 800"""
