"""Correct forecasts by what earlier ones turned into: quantile mapping per city and measure."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.functions.timefmt import utc_date
from perilscope.operators.climate import MEASURES, daily_readings, forecast_days
from perilscope.session import materialize

#: What a correction depends on.
LESSON = ("city", "measure", "request_date", "raw_value")


def mapped_values(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """The corrected value for each request date and forecast value of one city and measure.

    ``rows`` (request_date, forecast_date, raw_value, observed, n) count equal forecasts.  Both
    distributions grow day by day, by the forecasts for days before the request's.
    """
    raws, raw_at = np.unique(rows["raw_value"].to_numpy(), return_inverse=True)
    readings, reading_at = np.unique(rows["observed"].to_numpy(float), return_inverse=True)  # a missing one sorts last
    day, n = pd.to_datetime(rows["forecast_date"]).to_numpy(), rows["n"].to_numpy()
    known = np.flatnonzero(rows["observed"].notna())
    known = known[np.argsort(day[known], kind="stable")]
    raw_counts, reading_counts = np.zeros(len(raws), np.int64), np.zeros(len(readings), np.int64)
    mapped, seen = rows["raw_value"].to_numpy(float).copy(), 0
    for date, asked in sorted(rows.groupby(pd.to_datetime(rows["request_date"])).indices.items()):
        past = int(np.searchsorted(day[known], np.datetime64(date)))
        new, seen = known[seen:past], past
        np.add.at(raw_counts, raw_at[new], n[new])
        np.add.at(reading_counts, reading_at[new], n[new])
        if raw_counts.sum() >= least:
            rank = np.maximum(np.cumsum(raw_counts)[raw_at[asked]], 1)
            mapped[asked] = readings[np.searchsorted(np.cumsum(reading_counts), rank)]
    return rows[list(LESSON)].assign(calibrated=mapped).drop_duplicates(list(LESSON))


def calibrated_forecasts(payloads: DataFrame, observations: DataFrame, climate: DataFrame, least: int = 30) -> DataFrame:
    """Each forecast day's value per measure beside its correction and the reading that came.

    A value becomes the reading of the same rank among earlier forecast days of its city: those with a
    reading and a date before the request's.  With fewer than ``least`` of them it stays as it is.
    Equal forecasts are counted before a city's are put in order, so that step handles one row
    per pair of days and forecast value, however many requests there were.
    """
    spark = payloads.sparkSession
    days = (forecast_days(payloads, climate)
            .join(daily_readings(observations, climate), ["city", "obs_date"], "left")
            .select("fetch_id", F.col("obs_date").alias("forecast_date"), "city", "requested_at",
                    utc_date(F.col("requested_at"), spark).alias("request_date"),
                    F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("raw_value"), F.col(reading).alias("observed"))
                                       for name, reading, _, _ in MEASURES]))))
    days = materialize(days, "forecast_days")
    alike = days.groupBy(*LESSON, "forecast_date", "observed").agg(F.count(F.lit(1)).alias("n"))
    mapped = alike.groupBy("city", "measure").applyInPandas(
        lambda rows: mapped_values(rows, least), "city string, measure string, request_date date, raw_value double, calibrated double")
    return days.join(mapped, list(LESSON)).select(
        "fetch_id", "forecast_date", "measure", "city", "requested_at", "raw_value", "calibrated", "observed")


def calibration_errors(calibrated: DataFrame) -> DataFrame:
    """Per city and measure: the mean absolute error of the forecasts as they came and as corrected."""
    return calibrated.where("observed is not null").groupBy("city", "measure").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(F.col("raw_value") - F.col("observed"))).alias("raw_error"),
        F.avg(F.abs(F.col("calibrated") - F.col("observed"))).alias("calibrated_error"))
