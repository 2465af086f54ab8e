"""Column profiles of the raw export: schema, non-null and null counts, descriptive statistics,
distinct values, previews and approximate distinct counts.

Each profile is one or two aggregations over the rows; per-column results are produced with
``unpivot`` instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perilscope.config import MedianSettings
from perilscope.functions.timefmt import utc_text
from perilscope.operators.quantiles import exact_quantiles
from perilscope.schemas import type_name

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType,
                 T.DecimalType)


def _column_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(position, column, data_type) of a DataFrame's schema; one row per column."""
    rows = [(i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column string, data_type string")


def _per_column(df: DataFrame, aggs: dict, value_name: str) -> DataFrame:
    """One aggregation row unpivoted into (column, value)."""
    wide = df.agg(*[expr.alias(name) for name, expr in aggs.items()])
    return wide.unpivot([], list(aggs), "column", value_name)


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, declared type and non-null count."""
    spark = df.sparkSession
    counts = _per_column(df, {c: F.count(F.col(c)) for c in df.columns}, "non_null")
    # one row per column on both sides
    return (_column_table(spark, df).join(F.broadcast(counts), "column")
            .select("position", "column", "data_type", F.col("non_null").cast("long"))
            .orderBy("position"))


def profile_nulls(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Null count per (stage, column) for each named stage."""
    out = None
    for stage, df in stages:
        nulls = _per_column(df, {c: F.count_if(F.col(c).isNull()) for c in df.columns}, "nulls")
        part = nulls.select(F.lit(stage).alias("stage"), "column", F.col("nulls").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, compared exactly; null is a value of its own."""
    return df.select(column).distinct()


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n sort, not a full sort)."""
    return df.orderBy(*order).limit(n)


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog++, relative error ``rsd``).

    Values are compared as text (exact for text, integers and the shortest round-trip form of
    doubles); one sketch per column is built in a grouped aggregation over the unpivoted rows.
    """
    names = df.columns
    long = df.select(*[F.col(c).cast("string").alias(c) for c in names]).unpivot(
        [], names, "column", "_value")
    found = long.groupBy("column").agg(F.approx_count_distinct("_value", rsd).alias("_d"))
    return (_column_names(df.sparkSession, names).join(found, "column", "left")
            .select("column", F.coalesce(F.col("_d"), F.lit(0)).cast("double")
                    .alias("approx_distinct")))


def _as_text(df: DataFrame, field: T.StructField):
    spark = df.sparkSession
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return utc_text(c, spark, "yyyy-MM-dd HH:mm:ss")
    if isinstance(field.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_summary(df: DataFrame, settings: MedianSettings = MedianSettings()) -> DataFrame:
    """Descriptive statistics per column.

    Numeric columns: count, mean, sample std (null below 2 values), min, exact quartiles with
    linear interpolation at p (n - 1), max.  Other columns, as text: count, distinct values, the
    most frequent value (ties to the smallest by code point) and its count.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    text = [f for f in df.schema.fields if f.name not in numeric]
    parts = []
    if numeric:
        moments = df.agg(*[F.struct(F.count(c).cast("long").alias("count"),
                                    F.avg(c).cast("double").alias("mean"),
                                    F.stddev_samp(c).cast("double").alias("std"),
                                    F.min(c).cast("double").alias("min"),
                                    F.max(c).cast("double").alias("max")).alias(c)
                           for c in numeric])
        moments = moments.unpivot([], numeric, "column", "_m").select("column", "_m.*")
        long = df.select(*[F.col(c).cast("double").alias(c) for c in numeric]).unpivot(
            [], numeric, "column", "_value")
        q = exact_quantiles(long, ["column"], "_value", (0.25, 0.5, 0.75), settings)
        quartiles = q.groupBy("column").agg(
            *[F.max(F.when(F.col("_i") == i, F.col("quantile"))).alias(name)
              for i, name in enumerate(("q25", "q50", "q75"))])
        parts.append(moments.join(quartiles, "column", "left").select(
            "column", "count", F.lit(None).cast("long").alias("unique"),
            F.lit(None).cast("string").alias("top"), F.lit(None).cast("long").alias("freq"),
            "mean", "std", "min", "q25", "q50", "q75", "max"))
    if text:
        names = [f.name for f in text]
        long = df.select(*[_as_text(df, f).alias(f.name) for f in text]).unpivot(
            [], names, "column", "_value")
        counts = (long.where(F.col("_value").isNotNull())
                  .groupBy("column", "_value").agg(F.count(F.lit(1)).alias("_c")))
        per_col = counts.groupBy("column").agg(
            F.sum("_c").cast("long").alias("count"),
            F.count(F.lit(1)).cast("long").alias("unique"),
            F.max("_c").alias("freq"))
        top = (counts.join(F.broadcast(per_col.select("column", "freq")), "column")
               .where(F.col("_c") == F.col("freq"))
               .groupBy("column").agg(F.min("_value").alias("top")))
        all_text = _column_names(df.sparkSession, names)
        stats = (all_text.join(per_col, "column", "left").join(top, "column", "left")
                 .select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                         F.when(F.col("count") > 0, F.col("unique")).alias("unique"),
                         "top", F.col("freq").cast("long").alias("freq"),
                         *[F.lit(None).cast("double").alias(n)
                           for n in ("mean", "std", "min", "q25", "q50", "q75", "max")]))
        parts.append(stats)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _column_names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "column string")
