"""DuckDB reference query for the final table produced by :mod:`claimweave.streaming.links`."""

from claimweave.plans.common_sql import COMPONENTS_CTE, LINKS_CTE

STREAM_RING_UPKEEP = f"""WITH RECURSIVE {LINKS_CTE}, {COMPONENTS_CTE},
sighting AS (
    SELECT unnest([src, dst]) AS node, recorded_at
    FROM claim_relationships JOIN arc ON src = claim_id_1 AND dst = claim_id_2
)
SELECT node AS claim_id, lowest AS cluster_id, count(*) OVER (PARTITION BY lowest) AS cluster_size,
       min(recorded_at) AT TIME ZONE 'UTC' AS first_linked_at
FROM component JOIN sighting USING (node) GROUP BY node, lowest"""
