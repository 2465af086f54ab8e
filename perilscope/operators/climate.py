"""Monthly climate normals from station observations, and how well forecasts matched what came."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.functions.timefmt import as_utc, utc_date
from perilscope.operators.forecast import forecast_slots
from perilscope.schemas import MEASURE_DECIMAL

#: Each measure with its reading, its normal and its range.
MEASURES = (
    ("rain", "rain_mm", "normal_rain_mm", "rain_range_mm"),
    ("temp", "temp_c", "normal_temp_c", "temp_range_c"),
    ("wind", "wind_ms", "normal_wind_ms", "wind_range_ms"),
)
SLOTS_A_DAY = 8


def daily_readings(observations: DataFrame, climate: DataFrame) -> DataFrame:
    """Per tracked city and day, the mean reading of its stations; a row delivered twice counts once."""
    return (observations.join(F.broadcast(climate.select("city").distinct()), "city", "left_semi")
            .dropDuplicates(["station_id", "obs_date"])
            .groupBy("city", "obs_date")
            .agg(*[F.avg(F.when(~F.isnan(reading), F.col(reading))).alias(reading) for _, reading, _, _ in MEASURES]))


def monthly_climate_normals(observations: DataFrame, climate: DataFrame) -> DataFrame:
    """One row per state and calendar month, with the columns of ``climate``.

    A normal is the mean of the month's daily values over all years.  A range is the mean yearly
    peak minus that normal, over years with a value in all twelve months.
    """
    per_month = (daily_readings(observations, climate)
                 .groupBy("city", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
                 .agg(*[f(reading).alias(f"{name}_{reading}") for _, reading, _, _ in MEASURES
                        for name, f in (("sum", F.sum), ("count", F.count), ("max", F.max))]))
    normals = per_month.groupBy("city", "month").agg(*[
        F.try_divide(F.sum(f"sum_{reading}"), F.sum(f"count_{reading}")).alias(normal) for _, reading, normal, _ in MEASURES])
    peaks = per_month.groupBy("city", "year").agg(*[
        F.when(F.count_if(F.col(f"count_{reading}") > 0) == 12, F.max(f"max_{reading}")).alias(reading)
        for _, reading, _, _ in MEASURES]).groupBy("city").agg(*[F.avg(reading).alias(reading) for _, reading, _, _ in MEASURES])
    months = climate.select("state", "city", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return (months.join(normals, ["city", "month"], "left").join(peaks, "city", "left")
            .select("state", "city", "month", *[normal for _, _, normal, _ in MEASURES],
                    *[(F.col(reading) - F.col(normal)).alias(spread) for _, reading, normal, spread in MEASURES]))


def climate_at(normals: DataFrame, as_of: datetime) -> DataFrame:
    """The normals of the month of ``as_of`` (UTC), in the form of the ``state_climate`` table."""
    return normals.where(F.col("month") == as_utc(as_of).month).drop("month")


def forecast_days(payloads: DataFrame, climate: DataFrame) -> DataFrame:
    """Each request's UTC days with all eight slots complete, for tracked cities: mean temperature and
    wind, total rain.  Sums are exact, so equal forecasts have equal values in any order of slots."""
    spark = payloads.sparkSession
    cities = F.broadcast(climate.select("city").distinct())
    slots = forecast_slots(payloads.join(cities, "city", "left_semi"))
    total = {name: F.sum(F.col(name).cast(MEASURE_DECIMAL)).cast("double") for name in ("rain_3h", "temp", "wind_speed")}
    return (slots.groupBy("fetch_id", utc_date(F.col("slot_time"), spark).alias("obs_date"))
            .agg(F.any_value("city").alias("city"), F.any_value("requested_at").alias("requested_at"),
                 F.count(F.lit(1)).alias("slots"), F.count_if(F.col("temp").isNotNull() & F.col("wind_speed").isNotNull()).alias("complete"),
                 total["rain_3h"].alias("rain"), (total["temp"] / SLOTS_A_DAY).alias("temp"), (total["wind_speed"] / SLOTS_A_DAY).alias("wind"))
            .where((F.col("slots") == SLOTS_A_DAY) & (F.col("complete") == SLOTS_A_DAY))
            .drop("slots", "complete"))


def forecast_skill(payloads: DataFrame, observations: DataFrame, climate: DataFrame) -> DataFrame:
    """Forecast error against observed weather per tracked city, days ahead and measure.

    A forecast day is a request's UTC day with all eight slots complete.  ``skill`` is the share of
    the squared error of the month's normal that the forecast avoids; null where that error is 0.
    """
    spark = payloads.sparkSession
    days = (forecast_days(payloads, climate)
            .withColumn("lead_days", F.date_diff("obs_date", utc_date(F.col("requested_at"), spark)))
            .withColumn("month", F.month("obs_date")))
    normals = monthly_climate_normals(observations, climate).dropDuplicates(["city", "month"]).drop("state")
    compared = (days.join(daily_readings(observations, climate), ["city", "obs_date"])
                .join(F.broadcast(normals), ["city", "month"])
                .select("city", "lead_days", F.inline(F.array(*[
                    F.struct(F.lit(name).alias("measure"), (F.col(name) - F.col(reading)).alias("error"),
                             (F.col(normal) - F.col(reading)).alias("normal_error"))
                    for name, reading, normal, _ in MEASURES])))
                .where("error is not null"))
    squared = F.avg(F.col("error") * F.col("error"))
    normal_squared = F.avg(F.col("normal_error") * F.col("normal_error"))
    return compared.groupBy("city", "lead_days", "measure").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(squared).alias("rmse"), (1 - F.try_divide(squared, normal_squared)).alias("skill"))
