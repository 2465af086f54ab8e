"""Current version of every disaster record: newest ``last_update`` per event number wins.

The winner per key is the maximum of a struct that leads with ``last_update`` and carries the whole
row, so late rows, re-delivered copies and merging the same rows again change nothing.  A merge
writes its updates beside what the table already holds and rewrites nothing: the old rows stay
readable throughout, and a merge that was stopped half-way is repeated under its own name.  Readers
take the newest version over all merges.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MERGE = "_merge"


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (ties: the greatest row)."""
    others = [c for c in df.columns if c not in (key, version)]
    return (df.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_row"))
            .select(key, "_row.*").select(*df.columns))


def read_current(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                 key: str = "dis_no", version: str = "last_update") -> DataFrame:
    """The current row of every key in the table at ``path``."""
    current = latest_per_key(spark.read.parquet(path).drop(MERGE), key, version)
    return current.select(*columns) if columns else current


def stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """All rows of all merges in the table at ``path``, or None if there is no such table yet."""
    try:
        return spark.read.schema(StructType([*schema, StructField(MERGE, StringType())])).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_latest(updates: DataFrame, path: str, name: str, key: str = "dis_no",
                 version: str = "last_update") -> None:
    """Upsert ``updates`` into the table at ``path``: new keys are inserted, a key is replaced only
    by a row with a newer version.  Repeating a merge under the same ``name`` replaces only itself.

    Updates that other merges hold in an equal or newer version aren't stored again; if none are left,
    nothing is written.
    """
    latest = latest_per_key(updates, key, version)
    folder = os.path.join(path, f"{MERGE}={name}")
    known = stored_rows(updates.sparkSession, path, latest.schema)
    if known is None:
        latest.write.mode("overwrite").parquet(folder)
        return
    stored = known.where(F.col(MERGE) != name).groupBy(key).agg(F.max(version).alias("_known"))
    newer = latest.join(stored, key, "left").where(F.col("_known").isNull() | (F.col(version) > F.col("_known"))).select(*latest.columns).persist()
    if not newer.isEmpty():
        newer.write.mode("overwrite").parquet(folder)
    newer.unpersist()


def compact(spark: SparkSession, path: str, new_path: str, key: str = "dis_no",
            version: str = "last_update") -> None:
    """Write the current rows as a new table of one merge; the old one is left as it is."""
    merge_latest(spark.read.parquet(path).drop(MERGE), new_path, "compacted", key, version)
