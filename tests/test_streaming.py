"""Streaming jobs produce the same tables regardless of batching, arrival order and failures."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from claimweave.streaming import (
    alerts,
    alerts_sql,
    claims,
    claims_sql,
    links,
    links_sql,
)
from tests import samples
from tests.compare import assert_matches_sql

# Maps each job to its streaming source tables and the reference SQL for its output.
STREAMS = {
    claims.stream_claim_ingest: (["claims"], claims_sql.STREAM_CLAIM_INGEST),
    claims.stream_claim_status: (["claim_updates"], claims_sql.STREAM_CLAIM_STATUS),
    claims.stream_fraud_trend: (["claims"], claims_sql.STREAM_FRAUD_TREND),
    claims.stream_adjuster_watch: (["claims"], claims_sql.STREAM_ADJUSTER_WATCH),
    claims.stream_holder_velocity: (["claims"], claims_sql.STREAM_HOLDER_VELOCITY),
    claims.stream_claim_screening: (["claims"], claims_sql.STREAM_CLAIM_SCREENING),
    alerts.stream_alert_cases: (["claim_alerts"], alerts_sql.STREAM_ALERT_CASES),
    alerts.stream_alert_claim_match: (
        ["claim_alerts", "claims"],
        alerts_sql.STREAM_ALERT_CLAIM_MATCH,
    ),
    links.stream_ring_upkeep: (["claim_relationships"], links_sql.STREAM_RING_UPKEEP),
}


def run_stop_and_resume(spark, job, folder):
    """Process a third of the rows, simulate a crash before the batch commits, then restart with the rest."""
    source_tables, reference_sql = STREAMS[job]
    input_dir = folder / "input"
    state_dir = folder / "state"
    tables = samples.awkward()
    split_sizes = {name: len(tables[name]) // 3 for name in source_tables}
    samples.write_tables(
        input_dir,
        tables | {name: tables[name][:size] for name, size in split_sizes.items()},
    )
    assert_matches_sql(
        job(spark, input_dir, str(state_dir), files_per_batch=1),
        input_dir,
        reference_sql,
    )

    for commit_file in (state_dir / "progress" / "commits").iterdir():
        commit_file.unlink()
    for name, size in split_sizes.items():
        samples.append_parquet_file(input_dir, name, tables[name][2 * size :])
        samples.append_parquet_file(input_dir, name, tables[name][size - 10 : 2 * size])
    assert_matches_sql(
        job(spark, input_dir, str(state_dir), files_per_batch=1),
        input_dir,
        reference_sql,
    )


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory):
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "resumed" in item.fixturenames
    ]
    work_dirs = {job: tmp_path_factory.mktemp("stream") for job in selected_jobs}
    with ThreadPoolExecutor(len(work_dirs)) as pool:
        return {
            job: pool.submit(run_stop_and_resume, spark, job, work_dir)
            for job, work_dir in work_dirs.items()
        }


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_crash_without_data_loss_or_duplicates(resumed, job):
    resumed[job].result()
