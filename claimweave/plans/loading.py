"""Generate a dataset, load it into the catalog and preview it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimweave.functions import measures
from claimweave.functions.sql import aliased_columns
from claimweave.operators.stages import union_all
from claimweave.session import core_count
from claimweave.sources import synthetic
from claimweave.sources.batches import load_in_batches
from claimweave.sources.dataset import Dataset, Source, open_dataset
from claimweave.sources.warehouse import Warehouse

ENRICHED_VIEW = "claims_enriched"

_ID_COLUMNS = {
    "policyholders": "policyholder_id",
    "claims": "claim_id",
    "adjusters": "adjuster_id",
}

_ENRICHED_SQL = """
    SELECT claim_id, policyholder_id, holder.name AS policyholder_name, city, state,
           claim_type, claim_date, incident_date, claim_amount, claim_status, is_fraud,
           adjuster_id, adjuster.name AS adjuster_name, department AS adjuster_department,
           is_siu_member, processing_days
    FROM {claims}
    LEFT JOIN {policyholders} AS holder USING (policyholder_id)
    LEFT JOIN {adjusters} AS adjuster USING (adjuster_id)
"""


def claims_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Return every raw claim row with its policyholder and adjuster attributes, null where unmatched.

    Also registers the temporary view ``claims_enriched`` for SQL users.
    """
    dataset = open_dataset(spark, source)
    spark.sql(
        _ENRICHED_SQL, **{table: dataset.table(table) for table in _ID_COLUMNS}
    ).createOrReplaceTempView(ENRICHED_VIEW)
    return spark.table(ENRICHED_VIEW)


def preview_claims(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the first ``count`` claim rows ordered by ID, as a preview of the loaded data."""
    return open_dataset(spark, source).table("claims").orderBy("claim_id").limit(count)


def publish_dataset(
    spark: SparkSession,
    source: Source,
    catalog: str | None = None,
    schema: str | None = None,
    overwrite: bool = True,
) -> DataFrame:
    """Copy policyholders, claims and adjusters into a catalog schema and define the enriched view.

    If ``overwrite`` is false, policyholders and adjusters are appended; claims are always overwritten.
    Returns the row count and distinct ID count of each table and the view, read back from the catalog.
    """
    dataset = open_dataset(spark, source)
    warehouse = Warehouse(spark, schema, catalog)
    tables = {table: dataset.table(table) for table in _ID_COLUMNS}
    if not overwrite:
        for table in ("policyholders", "adjusters"):
            warehouse.append(table, tables.pop(table))
    warehouse.replace_all(**tables)
    _define_views(warehouse)
    catalog_objects = [
        (table, "table", id_column) for table, id_column in _ID_COLUMNS.items()
    ] + [(ENRICHED_VIEW, "view", "claim_id")]
    return union_all(
        warehouse.read(name).selectExpr(
            f"'{name}' AS object_name",
            f"'{kind}' AS object_kind",
            "count(*) AS row_count",
            f"count(DISTINCT {id_column}) AS distinct_ids",
        )
        for name, kind, id_column in catalog_objects
    )


def _define_views(warehouse: Warehouse) -> None:
    qualified_names = {table: warehouse.name_of(table) for table in _ID_COLUMNS}
    warehouse.define_view(ENRICHED_VIEW, _ENRICHED_SQL.format(**qualified_names))
    warehouse.define_view(
        "claims_preview",
        f"SELECT * FROM {qualified_names['claims']} ORDER BY claim_id LIMIT 10",
    )


def append_claim_batches(
    spark: SparkSession,
    source: Source,
    batch_size: int = 1_000_000,
    max_concurrent_batches: int | None = None,
    output: Warehouse | None = None,
) -> DataFrame:
    """Load the ``claims`` table in resumable batches and return monthly totals for reconciliation.

    ``max_concurrent_batches`` defaults to the number of cores in the cluster.
    """
    claims = open_dataset(spark, source).table("claims")
    aggregations = aliased_columns(
        row_count="count(*)",
        claim_count="count(DISTINCT claim_id)",
        fraud_rows=measures.FRAUD_COUNT,
        total_amount=measures.TOTAL_AMOUNT,
    )
    concurrency = max_concurrent_batches or core_count(spark)
    loaded_claims = load_in_batches(
        claims, output or Warehouse(spark), "claims", batch_size, concurrency
    )
    return loaded_claims.groupBy(
        *aliased_columns(claim_month="trunc(claim_date, 'month')")
    ).agg(*aggregations)


def generate_policyholders(
    spark: SparkSession,
    source: Source,
    count: int | None = None,
    adjusters: int = synthetic.DEFAULT_ADJUSTERS,
    seed: int = synthetic.DEFAULT_SEED,
    as_of: date = synthetic.DEFAULT_DAY,
    output: Warehouse | None = None,
) -> DataFrame:
    """Write synthetic ``policyholders`` (by default, as many as in the source) and ``adjusters``."""
    if count is None:
        count = open_dataset(spark, source).table("policyholders").count()
    output = output or Warehouse(spark)
    output.replace_all(
        policyholders=synthetic.policyholders(spark, count, seed, as_of),
        adjusters=synthetic.adjusters(spark, adjusters, seed),
    )
    return output.read("policyholders")


def generate_claims(
    spark: SparkSession,
    source: Source,
    count: int | None = None,
    fraud_rate: float = synthetic.DEFAULT_FRAUD_RATE,
    seed: int = synthetic.DEFAULT_SEED,
    as_of: date = synthetic.DEFAULT_DAY,
    output: Warehouse | None = None,
) -> DataFrame:
    """Write synthetic ``claims`` for the source's policyholders and adjusters.

    ``count`` defaults to five times the number of policyholders.
    """
    dataset = open_dataset(spark, source)
    holders = dataset.holders("address", "phone")
    if count is None:
        count = 5 * holders.count()
    claims = synthetic.claims(
        holders, dataset.table("adjusters"), count, fraud_rate, seed, as_of
    )
    return (output or Warehouse(spark)).replace("claims", claims)


def generate_dataset(
    output: Warehouse,
    volume: str | tuple[int, int] = "small",
    fraud_rate: float = synthetic.DEFAULT_FRAUD_RATE,
    adjusters: int = synthetic.DEFAULT_ADJUSTERS,
    seed: int = synthetic.DEFAULT_SEED,
    as_of: date = synthetic.DEFAULT_DAY,
) -> Dataset:
    """Populate a schema with a synthetic dataset.

    ``volume`` is a preset name or a (policyholder count, claim count) tuple.
    """
    holder_count, claim_count = (
        synthetic.VOLUMES[volume] if isinstance(volume, str) else volume
    )
    dataset = Dataset.from_catalog(output.spark, output.schema, output.catalog)
    generate_policyholders(
        output.spark, dataset, holder_count, adjusters, seed, as_of, output
    )
    generate_claims(output.spark, dataset, claim_count, fraud_rate, seed, as_of, output)
    _define_views(output)
    return dataset
