"""Test synthetic data generation, publishing and resumable batch loads."""

import math
import re
import subprocess
import sys
from collections import Counter
from datetime import date
from pathlib import Path
from statistics import fmean, stdev

import pytest

from claimweave import Warehouse, cli
from claimweave.plans import (
    link_networks_sql,
    loading,
    loading_sql,
)
from claimweave.plans.link_networks import fraud_network_nodes
from claimweave.sources import batches, synthetic
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, runs

AS_OF = date(2026, 1, 1)

# Publishes a dataset, then simulates a crash partway through a batch load.
PREVIOUS_RUN_SCRIPT = """
import os, sys
from claimweave import Warehouse, build_session
from claimweave.plans import loading
from claimweave.sources import batches

def record_and_die(*arguments, record=batches._record_progress):
    record(*arguments)
    os._exit(0)

source, warehouse = sys.argv[1:]
spark = build_session("local[1]", {"spark.sql.warehouse.dir": warehouse})
loading.publish_dataset(spark, source, schema="published")
Warehouse(spark, "published").define_function("answer", "() RETURNS INT RETURN 42")
batches._record_progress = record_and_die
loading.append_claim_batches(spark, source, 4, 1, Warehouse(spark, "loaded"))
"""


def assert_proportion(flags: list[bool], expected: float) -> None:
    assert fmean(flags) == pytest.approx(
        expected, abs=4 * math.sqrt(expected * (1 - expected) / len(flags))
    )


@runs(loading.generate_policyholders, "medium")
def test_generated_policyholders_have_expected_formats_and_distributions(outcome):
    assert len(outcome.rows) == len(outcome.input("FROM policyholders"))
    for i, row in enumerate(sorted(outcome.rows), 1):
        assert (row.policyholder_id, row.name) == (f"PH{i:06d}", f"Policyholder_{i}")
        assert row.email == f"policyholder{i}@example.com"
        assert synthetic.CITY_STATES[row.city] == row.state
        assert re.fullmatch(r"[1-9]\d{2,3} Main St", row.address)
        assert re.fullmatch(r"[1-9]\d{4}", row.zip_code) and re.fullmatch(
            r"\d{3}-\d{3}-\d{4}", row.phone
        )
        assert 30 <= (AS_OF - row.policy_start_date).days <= 1824
    assert {row.age for row in outcome.rows} == set(range(25, 75))
    for city in synthetic.CITY_STATES:
        assert_proportion([row.city == city for row in outcome.rows], 1 / 6)


@runs(loading.generate_claims, "medium")
def test_generated_fraud_rate_doubles_for_shared_contacts(outcome):
    shares_contact = dict(outcome.input("""
        SELECT policyholder_id,
               count(address) OVER (PARTITION BY address) > 1 OR count(phone) OVER (PARTITION BY phone) > 1
        FROM policyholders"""))
    assert sorted(row.claim_id for row in outcome.rows) == [
        f"CLM{n + 1:08d}" for n in range(5 * len(shares_contact))
    ]
    assert all(
        None not in row and 1 <= (AS_OF - row.claim_date).days <= 729
        for row in outcome.rows
    )
    assert {(row.adjuster_id,) for row in outcome.rows} == set(
        outcome.input("SELECT adjuster_id FROM adjusters")
    )
    assert_proportion(
        [shares_contact[row.policyholder_id] for row in outcome.rows],
        fmean(shares_contact.values()),
    )
    for is_shared, rate in ((False, 0.15), (True, 0.3)):
        assert_proportion(
            [
                row.is_fraud
                for row in outcome.rows
                if shares_contact[row.policyholder_id] == is_shared
            ],
            rate,
        )
    for is_fraud, mean, sigma, max_amount, delay_limit in (
        (True, 9, 1.5, 500_000, 30),
        (False, 7, 1.2, 100_000, 60),
    ):
        rows = [row for row in outcome.rows if row.is_fraud == is_fraud]
        log_amounts = [math.log(row.claim_amount) for row in rows]
        assert (fmean(log_amounts), stdev(log_amounts)) == pytest.approx(
            (mean, sigma), abs=0.12
        )
        assert max(row.claim_amount for row in rows) <= max_amount
        assert {(row.claim_date - row.incident_date).days for row in rows} == set(
            range(delay_limit)
        )


def test_generated_rows_depend_on_seed_but_not_partitioning(spark, monkeypatch):
    def generate_rows(seed: int) -> list[tuple]:
        output = Warehouse(spark)
        loading.generate_dataset(output, (300, 900), seed=seed)
        return sorted(collect_rows(output.read("claims_enriched")))

    baseline = generate_rows(42)
    monkeypatch.setattr(synthetic, "ROWS_PER_TASK", 70)
    assert len(baseline) == 900 and generate_rows(42) == baseline != generate_rows(43)


def test_twenty_percent_of_generated_adjusters_are_siu_members(spark):
    adjusters = synthetic.adjusters(spark, 1200, 42).collect()
    assert (adjusters[0].adjuster_id, adjusters[-1].adjuster_id) == (
        "ADJ001",
        "ADJ1200",
    )
    assert_proportion([adjuster.is_siu_member for adjuster in adjusters], 0.2)


def test_publish_overwrites_table_schema_and_append_mode_still_replaces_claims(
    spark, folders
):
    target = Warehouse(spark)
    target.replace("claims", spark.range(5))
    published_df = loading.publish_dataset(
        spark, folders["example"], schema=target.schema
    )
    assert_matches_sql(published_df, folders["example"], loading_sql.PUBLISH_DATASET)
    assert_matches_sql(
        target.read("claims_preview"), folders["example"], loading_sql.PREVIEW_CLAIMS
    )
    appended_df = loading.publish_dataset(
        spark, folders["example"], schema=target.schema, overwrite=False
    )
    row_counts = {row.object_name: row.row_count for row in appended_df.collect()}
    assert (
        row_counts["policyholders"],
        row_counts["adjusters"],
        row_counts["claims"],
    ) == (14, 4, 10)


@pytest.mark.parametrize("failing_step", ["_write_batches", "_record_progress"])
@pytest.mark.parametrize(("at_once", "sizes"), [(1, [4, 4, 2]), (2, [2, 2, 2, 2, 2])])
def test_batch_load_resumes_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch, failing_step, at_once, sizes
):
    claims = samples.build_boundary_example()["claims"]
    for rows in (claims[:1], claims[1:8], [], claims[8:]):
        samples.append_parquet_file(tmp_path, "claims", rows)
    output = Warehouse(spark)
    output.replace("claims", spark.range(5))
    original_step = getattr(batches, failing_step)
    calls = []

    def fail_on_second_call(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        original_step(*args)

    monkeypatch.setattr(batches, failing_step, fail_on_second_call)
    with pytest.raises(InterruptedError):
        loading.append_claim_batches(spark, tmp_path, sizes[0], at_once, output)
    loading.append_claim_batches(spark, tmp_path, sizes[0], at_once, output)
    assert len(calls) == 4
    assert Counter(row.load_batch for row in output.read("claims").collect()) == dict(
        enumerate(sizes)
    )
    assert_matches_sql(
        output.read("claims").drop("load_batch"), tmp_path, "FROM claims"
    )


def test_schemas_persist_across_processes(spark, folders, monkeypatch, capsys):
    source = folders["example"]
    command = [
        sys.executable,
        "-c",
        PREVIOUS_RUN_SCRIPT,
        source,
        spark.conf.get("spark.sql.warehouse.dir"),
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)

    cli.main(["suspicious_claims", "--schema", "published", "count=1"])
    assert "C6" in capsys.readouterr().out
    assert (
        spark.sql(
            "SELECT published.answer() + count(*) FROM published.claims_enriched"
        ).first()[0]
        == 52
    )
    published_df = loading.publish_dataset(spark, source, schema="published")
    assert_matches_sql(published_df, source, loading_sql.PUBLISH_DATASET)
    appended_df = loading.publish_dataset(
        spark, source, schema="published", overwrite=False
    )
    assert appended_df.where("object_name = 'policyholders'").first().row_count == 14

    original_write = batches._write_batches
    written_ids = []
    monkeypatch.setattr(
        batches,
        "_write_batches",
        lambda *args: written_ids.extend(args[-1]) or original_write(*args),
    )
    loading.append_claim_batches(
        spark, source, 4, 1, output := Warehouse(spark, "loaded")
    )
    assert written_ids == [1, 2]
    assert_matches_sql(output.read("claims").drop("load_batch"), source, "FROM claims")


def test_membership_table_reuses_completed_depths_on_resume(spark, folders, tmp_path):
    fraud_network_nodes(spark, folders["awkward"], max_depth=2, table_dir=str(tmp_path))
    completed_paths = set(tmp_path.iterdir())
    resumed_df = fraud_network_nodes(spark, folders["awkward"], table_dir=str(tmp_path))
    assert len(completed_paths) == len(set(tmp_path.iterdir()) - completed_paths) == 3
    assert_matches_sql(
        resumed_df, folders["awkward"], link_networks_sql.FRAUD_NETWORK_NODES
    )


def test_cli_passes_options_and_writes_result(spark, folders, capsys):
    output = Warehouse(spark)
    cli.main(
        [
            "suspicious_claims",
            "--data",
            folders["example"],
            "--output",
            output.schema,
            "count=2",
        ]
    )
    assert "C6" in capsys.readouterr().out
    assert_same_rows(
        output.read("suspicious_claims_result").select("claim_id"), [("C6",), ("C4",)]
    )
    with pytest.raises(SystemExit):
        cli.main(["suspicious_claims", "--data", folders["example"], "depth=2"])
