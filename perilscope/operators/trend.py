"""Whether hazards become more frequent: a Poisson trend of yearly event counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilscope.config import PAIR

#: Yearly growth rates searched, and halvings of that range (enough for double precision).
MAX_RATE = 60.0
HALVINGS = 80


def _mean_place(rate: Column, years: Column) -> Column:
    """Mean of 0 .. years - 1 when place t has the weight e^(rate t)."""
    top = F.greatest(rate * (years - 1), F.lit(0.0))
    sums = F.aggregate(
        F.sequence(F.lit(0), years - 1), F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wt")),
        lambda s, t: F.struct((s["w"] + F.exp(rate * t - top)).alias("w"), (s["wt"] + t * F.exp(rate * t - top)).alias("wt")))
    return sums["wt"] / sums["w"]


def growth_rate(mean_place: Column, years: Column) -> Column:
    """The most likely b of counts with means e^(a + b t), t from 0 to years - 1.

    At the maximum the fitted mean place of an event equals the observed one, and the fitted one
    rises with b, so halving the range finds it.
    """
    def halve(s: Column, _: Column) -> Column:
        middle = (s["low"] + s["high"]) / 2
        below = _mean_place(middle, years) < mean_place
        return F.struct(F.when(below, middle).otherwise(s["low"]).alias("low"),
                        F.when(below, s["high"]).otherwise(middle).alias("high"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)),
                       F.struct(F.lit(-MAX_RATE).alias("low"), F.lit(MAX_RATE).alias("high")), halve,
                       lambda s: (s["low"] + s["high"]) / 2)


def hazard_frequency_trend(events: DataFrame) -> DataFrame:
    """Per (state, hazard): yearly growth factor of its events and the events expected next year.

    All pairs share the years from the first to the last event of any pair.  Events without a start
    year are left out; a pair with events in one year only has no fit and gets nulls.
    """
    per_year = events.where(F.col("start_year").isNotNull()).groupBy(*PAIR, "start_year").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_year.groupBy(*PAIR).agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("active_years"), F.sum(F.col("n") * F.col("start_year")).alias("year_sum"),
        F.min("start_year").alias("first_year"), F.max("start_year").alias("last_year"))
    everywhere = Window.partitionBy()  # one row per pair
    pairs = pairs.withColumns({"first_year": F.min("first_year").over(everywhere), "last_year": F.max("last_year").over(everywhere)})
    years = F.col("last_year") - F.col("first_year") + 1
    mean_place = F.col("year_sum") / F.col("events") - F.col("first_year")
    fitted = pairs.withColumn("_rate", F.when(F.col("active_years") > 1, growth_rate(mean_place, years)))
    weights = F.aggregate(F.sequence(F.lit(1), years), F.lit(0.0), lambda total, back: total + F.exp(-F.col("_rate") * back))
    return (fitted.withColumn("expected_events", F.col("events") / weights)
            .select(*PAIR, "events", F.exp("_rate").alias("yearly_factor"), (F.col("last_year") + 1).cast("int").alias("forecast_year"),
                    "expected_events", (-F.expm1(-F.col("expected_events"))).alias("probability")))
