"""Test helper for measuring the shuffle write size of Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def shuffle_meter(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Measure shuffle bytes written by jobs started in the block. ``bytes`` is set only after the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    metrics.bytes = sum(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in tracked_stage_ids
    )
