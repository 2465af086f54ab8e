"""The published budget kept current as forecast requests land."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.config import BudgetModel, WeatherSettings
from perilscope.operators.forecast import summarize_request
from perilscope.operators.risk import budget_model, budget_report
from perilscope.operators.weather import WEATHER_COLUMNS, with_fallback, weather_anomaly
from perilscope.schemas import FORECAST_PAYLOADS
from perilscope.sources.catalog import publish_table
from perilscope.streaming.sources import read_stream


def start_live_budget_stream(spark: SparkSession, source: str, baseline: DataFrame,
                             climate: DataFrame, checkpoint: str, table: str = "dynamic_budget",
                             max_files_per_trigger: int | None = None,
                             model: BudgetModel = BudgetModel(),
                             weather: WeatherSettings = WeatherSettings(),
                             available_now: bool = True):
    """After each micro-batch, replace ``table`` with the budget report at as_of = the latest
    landing seen so far.

    Per city the stream keeps the request with the latest requested_at (ties: largest fetch_id)
    among all landed rows, usable or not, with its 24-hour summary — exactly the request the
    batch report would pick at that as_of — and the city's latest landing; the state has one
    row per city.  ``baseline`` is the event side
    (pair table), computed once and materialized by the caller.
    """
    rows = read_stream(spark, source, FORECAST_PAYLOADS, max_files_per_trigger)
    cities = climate.select("city", F.lit(True).alias("_tracked")).distinct()
    # Every landed row moves as_of forward; only tracked cities' bodies need parsing.
    marked = (rows.join(F.broadcast(cities), "city", "left")
              .withColumn("payload", F.when(F.col("_tracked"), F.col("payload"))))
    values = ["usable", "avg_temp", "total_rain_24h", "avg_wind"]
    state = (summarize_request(marked.drop("_tracked"), weather).groupBy("city")
             .agg(F.max(F.struct("requested_at", "fetch_id", *values)).alias("_m"),
                  F.max("landed_at").alias("_landed")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        micros = batch.agg(F.unix_micros(F.max("_landed"))).first()[0]
        if micros is None:
            return
        as_of = datetime.fromtimestamp(micros / 1_000_000, tz=timezone.utc)
        latest = batch.select("city", F.col("_m.fetch_id").alias("fetch_id"),
                              *[F.col(f"_m.{c}").alias(c) for c in values])
        w = climate.join(latest, "city", "left")
        w = weather_anomaly(with_fallback(w, weather)).select(*WEATHER_COLUMNS)
        report = budget_report(spark, budget_model(baseline, w, model), as_of, model)
        publish_table(report, table)

    writer = (state.writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint).outputMode("complete"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
