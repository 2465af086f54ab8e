"""Streaming reads of landed Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_glob(path: str) -> str:
    """A glob that matches ``path`` itself: the file stream source accepts folders and globs but
    not a single file, so a one-file table is read through a glob of its own name."""
    if any(ch in path for ch in "*?[{"):
        return path
    stem = path.rstrip("/")
    return stem[:-1] + "[" + stem[-1] + "]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet folder (or one file) oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, not in the executors' heap.

    A query that goes on from a checkpoint keeps the store it began with.
    """
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
