"""Manage the shared checkpoint directory, where intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from claimweave.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder that lasts as long as the
    process. A cluster must name one, since no machine's own disk is visible to the others.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir()
        if current_dir and (
            not configured_dir
            or _normalize_path(configured_dir) in _normalize_path(current_dir)
        ):
            return current_dir
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or _get_process_temp_dir())
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchDirectory:
    """A unique ``path`` in the shared checkpoint directory; the only kind of directory this library deletes."""

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark, "scratch")
        self._filesystem, self._made = _get_filesystem_and_path(spark, self.path)

    def remove(self) -> None:
        self._filesystem.delete(self._made, True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared checkpoint directory and delete it on exit."""
    scratch_dir = ScratchDirectory(spark)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob, using the file system that the pattern refers to."""
    filesystem, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def write_text_atomic(spark: SparkSession, location: str, content: str) -> None:
    """Atomically create a small text file."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with closing(filesystem.create(temp_path)) as stream:
        stream.write(content.encode())
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)


def read_text(spark: SparkSession, location: str) -> str:
    filesystem, path = _get_filesystem_and_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _normalize_path(location: str) -> str:
    return posixpath.normpath(urlparse(location).path or "/")


def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="claimweave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
