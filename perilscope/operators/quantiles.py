"""Exact quantiles and medians without gathering a large group into one task.

Spark's exact ``percentile``/``median`` keeps every distinct value of a group in one aggregation
buffer, so one hot group (or a whole-column median) lands in a single task.  Here the work is
split in two distributed passes:

1. A partial-aggregated sketch (``percentile_approx``) per group brackets each wanted rank with a
   value range [lo, hi] that, by the sketch's rank-error bound, contains it.  Groups with no more
   values than the sketch's accuracy use their full [min, max] range.
2. One aggregation counts, per group, the values below ``lo`` and each distinct value inside the
   bracket.  Only the bracket's distinct values (a small, bounded share of the group) are ranked
   with a window to pick the order statistics, which are then interpolated linearly.

Both passes shuffle only aggregated rows.  The group table is broadcast to the value rows; its
size is the number of groups times the number of probabilities, which callers keep small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilscope.config import MedianSettings


def exact_quantiles(values: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float] = (0.5,),
                    settings: MedianSettings = MedianSettings()) -> DataFrame:
    """Exact quantiles of ``value_col`` per group, linear interpolation at p * (n - 1).

    Returns ``group_cols + [_i, _p, _n, quantile]`` with one row per group that has at least one
    non-null value and per requested probability (``_i`` is its position in ``probs``).  The
    median (p = 0.5) is the mean of the two middle values.
    """
    g = list(group_cols)
    v = F.col(value_col)
    data = values.select(*g, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / settings.accuracy
    brackets: list[float] = []
    for p in probs:
        brackets += [max(0.0, p - margin), min(1.0, p + margin)]

    stats = data.groupBy(*g).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", brackets, settings.accuracy).alias("_approx"))

    small = F.col("_n") <= F.lit(settings.accuracy)
    pos = F.col("_p") * (F.col("_n") - 1)
    targets = (stats
               .select(*g, "_n", "_min", "_max", "_approx",
                       F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "_p"))
               .select(*g, "_i", "_p", "_n",
                       F.when(small, F.col("_min"))
                        .otherwise(F.element_at("_approx", F.col("_i") * 2 + 1)).alias("_lo"),
                       F.when(small, F.col("_max"))
                        .otherwise(F.element_at("_approx", F.col("_i") * 2 + 2)).alias("_hi"),
                       F.floor(pos).cast("long").alias("_r1"),
                       F.ceil(pos).cast("long").alias("_r2"),
                       (pos - F.floor(pos)).alias("_frac")))

    band = (F.when(F.col("_v") < F.col("_lo"), F.lit(-1))
            .when(F.col("_v") > F.col("_hi"), F.lit(1)).otherwise(F.lit(0)))
    rank_cols = ["_i", "_p", "_n", "_r1", "_r2", "_frac"]
    counts = (data.join(F.broadcast(targets.drop("_min", "_max")), g)
              .groupBy(*g, *rank_cols, band.alias("_band"),
                       F.when(band == 0, F.col("_v")).alias("_x"))
              .agg(F.count(F.lit(1)).alias("_c")))

    # Cumulative counts in value order: the single "below" row first, then the bracket's
    # distinct values, then the single "above" row.
    running = Window.partitionBy(*g, "_i").orderBy("_band", "_x").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    located = (counts.withColumn("_end", F.sum("_c").over(running))
               .withColumn("_start", F.col("_end") - F.col("_c")))

    def holds(rank: str):
        return ((F.col("_band") == 0) & (F.col("_start") <= F.col(rank))
                & (F.col(rank) < F.col("_end")))

    out = located.groupBy(*g, *rank_cols).agg(
        F.max(F.when(holds("_r1"), F.col("_x"))).alias("_v1"),
        F.max(F.when(holds("_r2"), F.col("_x"))).alias("_v2"))

    lower, upper = F.col("_v1"), F.col("_v2")
    value = (F.when(F.col("_p") == 0.5, (lower + upper) / 2)
             .otherwise(lower + F.col("_frac") * (upper - lower)))
    checked = F.when(lower.isNull() | upper.isNull(),
                     F.raise_error(F.lit("exact quantile: rank bracket missed")).cast("double")
                     ).otherwise(value)
    return out.select(*g, "_i", "_p", "_n", checked.alias("quantile"))


def exact_medians(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  settings: MedianSettings = MedianSettings()) -> DataFrame:
    """Exact median of each of ``columns`` per ``keys`` group, one wide row per group.

    Groups whose values are all null for a column get null; groups with no rows are absent.
    With no keys the result is a single row of whole-column medians.
    """
    keys = list(keys)
    measures = [F.col(c).cast("double").alias(c) for c in columns]
    long = df.select(*keys, *measures).unpivot(keys, list(columns), "_measure", "_value")
    q = exact_quantiles(long, keys + ["_measure"], "_value", (0.5,), settings)
    aggs = [F.max(F.when(F.col("_measure") == c, F.col("quantile"))).alias(c) for c in columns]
    if keys:
        return q.groupBy(*keys).agg(*aggs)
    return q.agg(*aggs)
