"""Session helpers: the shared work folder and temporary session settings."""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there so that every executor can
    read them and a lost executor does not take them along.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh location under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/windvane/{label}-{uuid.uuid4().hex[:12]}"


def run_namespace(spark: SparkSession, label: str) -> str:
    """Create a fresh catalog database for one run, stored under the shared folder."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = f"{shared_dir(spark)}/windvane/catalog/{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def open_namespace(spark: SparkSession, name: str | None, label: str) -> str:
    """The named catalog database, created if missing; without a name a fresh one for this run."""
    if name is None:
        return run_namespace(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a runtime SQL setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
