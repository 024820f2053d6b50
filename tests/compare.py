"""Compare a Spark result with rows from DuckDB or plain Python, ignoring row order."""

from __future__ import annotations

import math
from collections import namedtuple
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from claimweave.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class JobResult:
    """The collected output of a job run on a directory of input tables."""

    folder: str
    columns: list[str]
    rows: list[tuple]

    @classmethod
    def of(
        cls, job: Callable[..., DataFrame], spark: SparkSession, data_dir: str
    ) -> JobResult:
        df = job(spark, data_dir)
        record_type = namedtuple("Record", df.columns)
        return cls(
            data_dir, df.columns, [record_type(*row) for row in collect_rows(df)]
        )

    def input(self, statement: str) -> list[tuple]:
        """Run a DuckDB query on the job's input tables and return its rows."""
        return query(self.folder, statement)[1]


def runs(jobs: Callable | Iterable[Callable], *scenarios: str):
    """Parametrize a test so the ``outcome`` fixture provides each job's result in each scenario."""
    cases = [
        (scenario, job)
        for scenario in scenarios
        for job in ([jobs] if callable(jobs) else jobs)
    ]
    return pytest.mark.parametrize(
        ("scenario", "job"), cases, ids=lambda value: getattr(value, "__name__", value)
    )


def query(data_dir: str | Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect(config={"memory_limit": "6GB"}) as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps as naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance to allow for summation order."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, statement: str) -> None:
    columns, rows = query(data_dir, statement)
    assert df.columns == columns
    assert_same_rows(df, rows)


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return type(ours) is type(theirs) and ours == theirs
