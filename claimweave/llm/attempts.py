"""Resumable writes, so that a restarted job can reuse completed output.

Each attempt writes to a new subdirectory and is valid only if it has Spark's success marker. Nothing is
overwritten or deleted, and partial output from a failed attempt never mixes with committed files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrameWriter, SparkSession

from claimweave.sources.keyed import SUCCESS_MARKER
from claimweave.sources.workspace import glob_paths


def write_attempt(writer: DataFrameWriter, output_dir: str) -> str:
    """Write to a new subdirectory and return its path."""
    attempt_dir = f"{output_dir}/{uuid.uuid4().hex}"
    writer.options(**SUCCESS_MARKER).save(attempt_dir)
    return attempt_dir


def find_successful_attempt(spark: SparkSession, output_dir: str) -> str | None:
    """Return the path of a successful attempt, or None if there is none."""
    markers = glob_paths(spark, f"{output_dir}/*/_SUCCESS")
    return f"{output_dir}/{markers[0].split('/')[-2]}" if markers else None
