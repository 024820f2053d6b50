"""Shared fixtures for the Spark session, test datasets and concurrently computed job results."""

from __future__ import annotations

import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from claimweave import build_session, limits
from tests import samples
from tests.compare import JobResult

# Thresholds low enough for a few hundred rows to exercise every code path designed for billions.
TIGHT_LIMITS = {
    "BROADCAST_BYTES": 0,
    "WALK_BROADCAST_BYTES": 0,
    "TILE_ROWS": 25,
    "SMALL_GROUP": 6,
    "TASK_EDGES": 12,
    "TASK_BITMAPS": 5,
    "HUB_DEGREE": 8,
    "SLAB_ROWS": 100,
    "SWEEP_ROWS": 40,
    "BUCKET_BYTES": 20_000,
    "LOOKUP_KEYS": 3,
    "LARGE_TABLE_ROWS": 10,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "8g",
        # Thousands of tiny queries do not benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


class ScenarioDirectories(dict):
    """Map scenarios to input directories. Tests on the larger datasets are skipped if ``TEST_DATA_DIR`` is unset."""

    def __missing__(self, scenario: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        return str(
            Path(
                os.environ["TEST_DATA_DIR"],
                {"small": "sf0.001", "medium": "sf0.01"}[scenario],
            )
        )


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> ScenarioDirectories:
    """Scenario "tight" is the awkward data under :data:`TIGHT_LIMITS`, and "tight endless" likewise."""
    datasets = dict(
        awkward=samples.awkward(),
        endless=samples.endless(),
        example=samples.build_boundary_example(),
        empty={},
    )
    paths = {
        name: samples.write_tables(tmp_path_factory.mktemp(name), tables)
        for name, tables in datasets.items()
    }
    return ScenarioDirectories(
        paths | {"tight": paths["awkward"], "tight endless": paths["endless"]}
    )


def _apply_tight_limits(patch: pytest.MonkeyPatch) -> None:
    for name, value in TIGHT_LIMITS.items():
        patch.setattr(limits, name, value)


@pytest.fixture
def tight_limits(monkeypatch):
    _apply_tight_limits(monkeypatch)


@pytest.fixture(scope="session")
def scenario_runs(request, spark, folders):
    """Return a cached function that concurrently runs all jobs the selected tests need for a scenario."""
    jobs_by_scenario = defaultdict(dict)
    for item in request.session.items:
        if "outcome" in item.fixturenames:
            jobs_by_scenario[item.callspec.params["scenario"]][
                item.callspec.params["job"]
            ] = None

    @cache
    def run_scenario(scenario: str) -> dict:
        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(8) as pool:
            if scenario.startswith("tight"):
                _apply_tight_limits(patch)
            return {
                job: pool.submit(JobResult.of, job, spark, folders[scenario])
                for job in jobs_by_scenario[scenario]
            }

    return run_scenario


@pytest.fixture
def outcome(scenario_runs, scenario, job) -> JobResult:
    """Return a job's result for a scenario. The test must be parametrized with :func:`tests.compare.runs`."""
    return scenario_runs(scenario)[job].result()
