"""File-system metadata operations through Hadoop's FileSystem, so that paths on HDFS, object
stores and local disks behave alike. Only metadata moves through the Spark driver here."""

from __future__ import annotations

import tempfile
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


class TableLockedError(RuntimeError):
    """Another writer holds the table."""


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Names of the entries of ``path`` matching a glob ``pattern``, sorted."""
    p, fs = _path(spark, path.rstrip("/") + "/" + pattern)
    statuses = fs.globStatus(p)
    if statuses is None:
        return []
    return sorted(str(s.getPath().getName()) for s in statuses)


def total_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Sum of the sizes of the given files."""
    total = 0
    for path in paths:
        p, fs = _path(spark, path)
        total += int(fs.getFileStatus(p).getLen())
    return total


def qualified(spark: SparkSession, path: str) -> str:
    p, fs = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def delete_created(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller created in this run."""
    p, fs = _path(spark, path)
    fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    s, fs = _path(spark, src)
    d, _ = _path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


@contextmanager
def exclusive(spark: SparkSession, lock: str, wait_seconds: float = 0.0, poll_seconds: float = 5.0):
    """Hold the lock file ``lock`` for the duration of a write: one writer at a time.

    Creating the file is atomic on Hadoop file systems, so a second writer never interleaves
    with the first: it waits up to ``wait_seconds`` for the lock, then fails.
    """
    p, fs = _path(spark, lock)
    fs.mkdirs(p.getParent())
    deadline = time.monotonic() + wait_seconds
    while not fs.createNewFile(p):
        if time.monotonic() >= deadline:
            raise TableLockedError(f"another job is writing (lock file {lock} exists)")
        time.sleep(poll_seconds)
    try:
        yield
    finally:
        fs.delete(p, False)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staged results and scratch tables go there. When the setting is missing and Spark runs in
    local mode, a fresh temporary folder is set; on a cluster a missing setting is an error,
    because a machine-local folder is not visible to every executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cabmetrics-ckpt-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
