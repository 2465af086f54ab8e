"""Session settings and the shared folder that jobs write their tables and checkpoints to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "perilscope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder.config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set to shared storage.  A local session without one gets a fresh
    local folder, which is only visible to that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="perilscope-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A new folder for one run's tables, under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "perilscope", *parts, uuid.uuid4().hex)


def kept_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the checkpoint folder that every run over ``source`` uses for ``name``."""
    return os.path.join(checkpoint_root(spark), "perilscope", name, hashlib.sha1(source.encode()).hexdigest()[:12])


def materialize(df, label: str = "stage"):
    """Compute an intermediate table once, write it as Parquet under the checkpoint folder and
    read it back, so later plans that use it several times neither recompute it nor carry its
    lineage.  The written copy survives lost executors."""
    path = run_folder(df.sparkSession, "stages", label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
