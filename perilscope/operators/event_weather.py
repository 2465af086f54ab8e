"""What the weather did in the days before each disaster, beside what is normal then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.operators.climate import MEASURES, daily_readings, monthly_climate_normals


def weather_before(observations: DataFrame, climate: DataFrame, days: int = 14) -> DataFrame:
    """Per state and date, the readings of the ``days`` days before that date, summed up.

    Every daily reading is counted for the dates that follow it, so the table has one row per state and
    date, however many events there are.
    """
    normals = monthly_climate_normals(observations, climate).select("state", "city", "month", *[normal for _, _, normal, _ in MEASURES])
    daily = daily_readings(observations, climate).withColumn("month", F.month("obs_date"))
    dates = F.explode(F.sequence(F.date_add("obs_date", 1), F.date_add("obs_date", days)))
    sums = [f(column).alias(f"{name}_{measure}") for measure, reading, normal, _ in MEASURES
            for name, f, column in (("days", F.count, reading), ("sum", F.sum, reading), ("peak", F.max, reading),
                                    ("normal", F.sum, F.when(F.col(reading).isNotNull(), F.col(normal))))]
    return daily.join(F.broadcast(normals), ["city", "month"]).withColumn("date", dates).groupBy("state", "date").agg(*sums)


def event_weather(events: DataFrame, observations: DataFrame, climate: DataFrame, days: int = 14) -> DataFrame:
    """One row per event (dis_no, state, disaster_type, start_date) and measure.

    ``days`` counts the days with a reading; ``mean_value``, ``peak_value`` and ``normal`` are over those
    days and null without any.
    """
    before = weather_before(observations, climate, days).withColumnRenamed("date", "start_date")

    def figures(measure: str):
        n = F.coalesce(f"days_{measure}", F.lit(0))
        return F.struct(F.lit(measure).alias("measure"), n.alias("days"), F.try_divide(f"sum_{measure}", n).alias("mean_value"),
                        F.col(f"peak_{measure}").alias("peak_value"), F.try_divide(f"normal_{measure}", n).alias("normal"))

    return (events.join(before, ["state", "start_date"], "left")
            .select("dis_no", "state", "disaster_type", "start_date", F.inline(F.array(*[figures(m) for m, _, _, _ in MEASURES]))))
