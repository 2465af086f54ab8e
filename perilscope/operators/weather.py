"""State weather: each tracked state's forecast summary at a run time, with fallback values and
anomalies against the state's seasonal normals.

The state's request at ``as_of`` is its city's request with the latest ``requested_at`` (ties to
the largest ``fetch_id``) among rows landed by ``as_of``.  Choosing it needs only the small
request columns; the 13 KB bodies are parsed afterwards for the chosen requests alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilscope.config import RunSchedule, WeatherSettings
from perilscope.functions.numeric import clip
from perilscope.functions.timefmt import instant
from perilscope.operators.forecast import summarize_request

WEATHER_COLUMNS = ("state", "city", "fetch_id", "is_fallback", "avg_temp", "total_rain_24h",
                   "avg_wind", "rain_anomaly", "temp_anomaly", "wind_anomaly")

ANOMALIES = (
    ("rain_anomaly", "total_rain_24h", "normal_rain_mm", "rain_range_mm"),
    ("temp_anomaly", "avg_temp", "normal_temp_c", "temp_range_c"),
    ("wind_anomaly", "avg_wind", "normal_wind_ms", "wind_range_ms"),
)


def weather_anomaly(df: DataFrame) -> DataFrame:
    """(observed - normal) / range, clipped to [0, 1], for rain, temperature and wind."""
    return df.withColumns({
        out: clip(F.try_divide(F.col(obs) - F.col(normal), F.col(rng)), 0.0, 1.0)
        for out, obs, normal, rng in ANOMALIES})


def _chosen_summaries(payloads: DataFrame, chosen: DataFrame,
                      settings: WeatherSettings) -> DataFrame:
    """Parse only the chosen requests' bodies.  ``chosen`` holds one fetch_id per state and run, so
    the ids, bounded by states times runs, become a filter of the payload scan."""
    ids = [r.fetch_id for r in chosen.select("fetch_id").where(F.col("fetch_id").isNotNull()).distinct().collect()]
    picked = payloads.where(F.col("fetch_id").isin(ids))
    return (summarize_request(picked, settings)
            .groupBy("fetch_id")
            .agg(F.any_value(F.struct("usable", "avg_temp", "total_rain_24h", "avg_wind"))
                 .alias("_w"))
            .select("fetch_id", "_w.*"))


def with_fallback(df: DataFrame, settings: WeatherSettings) -> DataFrame:
    usable = F.coalesce(F.col("usable"), F.lit(False))
    return df.withColumns({
        "is_fallback": ~usable,
        "avg_temp": F.when(usable, F.col("avg_temp")).otherwise(F.lit(settings.fallback_temp)),
        "total_rain_24h": F.when(usable, F.col("total_rain_24h"))
                           .otherwise(F.lit(settings.fallback_rain)),
        "avg_wind": F.when(usable, F.col("avg_wind")).otherwise(F.lit(settings.fallback_wind)),
    })


def complete_climate(climate: DataFrame, states: Sequence[str]) -> DataFrame:
    """The climate table, which fails to be read if one of ``states`` has no row in it."""
    wanted = climate.sparkSession.createDataFrame([(s,) for s in states], "state string")
    known = climate.withColumn("_known", F.lit(True)).join(F.broadcast(wanted), "state", "full")
    missing = F.raise_error(F.concat(F.lit("no climate row for "), F.col("state"))).cast("string")
    return known.withColumn("city", F.when(F.col("_known"), F.col("city")).otherwise(missing)).select(*climate.columns)


def state_weather(payloads: DataFrame, climate: DataFrame, as_of: datetime,
                  settings: WeatherSettings = WeatherSettings(), states: Sequence[str] = ()) -> DataFrame:
    """One row per climate row: its city's request at ``as_of`` summarized, or fallback values.

    One of ``states`` without a climate row is an error.
    """
    climate = complete_climate(climate, states) if states else climate
    cities = climate.select("city").distinct()
    latest = (payloads.where(F.col("landed_at") <= instant(as_of))
              .join(F.broadcast(cities), "city", "left_semi")
              .groupBy("city")
              .agg(F.max(F.struct("requested_at", "fetch_id")).alias("_m"))
              .select("city", F.col("_m.fetch_id").alias("fetch_id")))
    picked = climate.join(latest, "city", "left")
    summaries = _chosen_summaries(payloads, picked, settings)
    df = picked.join(summaries, "fetch_id", "left")
    df = weather_anomaly(with_fallback(df, settings))
    return df.select(*WEATHER_COLUMNS)


def run_times(spark, schedule: RunSchedule = RunSchedule()) -> DataFrame:
    """The scheduled run instants as a one-column table (``as_of``) with their index ``run``."""
    step = int(schedule.step.total_seconds())
    count = int((schedule.end - schedule.start).total_seconds() // step) + 1
    start = int(schedule.start.timestamp())
    return spark.range(count).select(
        F.col("id").alias("run"),
        F.timestamp_seconds(F.lit(start) + F.col("id") * step).alias("as_of"))


def state_weather_history(payloads: DataFrame, climate: DataFrame,
                          schedule: RunSchedule = RunSchedule(),
                          settings: WeatherSettings = WeatherSettings()) -> DataFrame:
    """The state weather table at every scheduled run.

    Each request is assigned to the first run at or after its landing; the latest request per
    city and run is a partial aggregation, and a running maximum over the (city, run) table —
    bounded by cities times runs — carries it forward to later runs.
    """
    spark = payloads.sparkSession
    step = int(schedule.step.total_seconds())
    start = int(schedule.start.timestamp())
    count = int((schedule.end - schedule.start).total_seconds() // step) + 1
    landed = F.unix_micros(F.col("landed_at"))
    first_run = F.greatest(
        F.lit(0).cast("long"),
        F.ceil((landed - F.lit(start * 1_000_000)) / F.lit(step * 1_000_000)).cast("long"))
    cities = climate.select("city").distinct()
    arrivals = (payloads.join(F.broadcast(cities), "city", "left_semi")
                .withColumn("run", first_run)
                .where(F.col("run") < count)
                .groupBy("city", "run")
                .agg(F.max(F.struct("requested_at", "fetch_id")).alias("_m")))
    grid = climate.select("state", "city", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                F.lit(count - 1).cast("long"))
                                                     ).alias("run"))
    carried = Window.partitionBy("state").orderBy("run").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    picked = (grid.join(arrivals, ["city", "run"], "left")
              .withColumn("_m", F.max("_m").over(carried))
              .select("state", "city", "run", F.col("_m.fetch_id").alias("fetch_id")))
    summaries = _chosen_summaries(payloads, picked, settings)
    df = (picked.join(summaries, "fetch_id", "left")
          .join(climate, ["state", "city"], "left")
          .join(F.broadcast(run_times(spark, schedule)), "run"))
    df = weather_anomaly(with_fallback(df, settings))
    return df.select("as_of", *WEATHER_COLUMNS)


def state_anomaly_history(forecasts: DataFrame, climate: DataFrame) -> DataFrame:
    """Anomalies per tracked state from every usable forecast of its city (no fallbacks)."""
    df = forecasts.join(F.broadcast(climate), "city")
    df = weather_anomaly(df)
    return df.select("state", "fetch_id", "requested_at", "avg_temp", "total_rain_24h",
                     "avg_wind", "rain_anomaly", "temp_anomaly", "wind_anomaly")
