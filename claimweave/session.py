"""SparkSession setup, default job configuration and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Use RocksDB because streaming state retains every ID seen and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("claimweave").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Spark regenerates the plan description after every stage, even if it is never viewed.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults without overriding values already set on the session."""
    _set_missing_configs(spark, _defaults(spark))
    return spark


def job_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the runtime defaults, for use with externally created sessions."""
    return temporary_settings(spark, _defaults(spark))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings without overriding values already set on the session."""
    applied_keys = _set_missing_configs(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that deletes shuffle files after each action instead of at garbage collection."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or a default based on the core count."""
    cores = core_count(spark)
    return int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        or (cores if is_local(spark) else max(200, 4 * cores))
    )


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Collection[T]
) -> list[R]:
    """Run a few independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    wrap_target = inheritable_thread_target(spark)
    with job_settings(spark), ThreadPoolExecutor(len(items)) as pool:
        return [
            future.result()
            for future in [pool.submit(wrap_target(action), item) for item in items]
        ]


def _defaults(spark: SparkSession) -> dict[str, str]:
    return RUNTIME_DEFAULTS | {
        _SHUFFLE_PARTITIONS_KEY: str(shuffle_partition_count(spark))
    }


def _set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
