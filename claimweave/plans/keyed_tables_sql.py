"""Equivalent DuckDB queries for the exact results of :mod:`claimweave.plans.keyed_tables`."""

from claimweave.plans.common_sql import LINKS_CTE

PUBLISH_KEYED_TABLES = f"WITH {LINKS_CTE}, claim_arcs AS (FROM arc) " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, coalesce(sum(n), 0)::BIGINT AS row_count,
               count({key}) AS key_count, coalesce(max(n) FILTER ({key} IS NOT NULL), 0) AS most_rows_per_key
        FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key})"""
    for table, key in (
        ("claims", "claim_id"),
        ("policyholders", "policyholder_id"),
        ("claim_relationships", "claim_id_1"),
        ("claim_arcs", "src"),
    )
)
