"""The dynamic budget: history (budget profile) plus landed forecasts at a run time give
occurrence probability, weather severity, annual loss, reserve budget, priority and tier."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.config import (BUDGET_PROFILE, DEFAULT_AS_OF, BudgetModel, MedianSettings, RunSchedule,
                               WeatherSettings)
from perilscope.functions.timefmt import instant
from perilscope.operators.baseline import observed_span
from perilscope.operators.clean import select_events
from perilscope.operators.forecast import forecast_24h
from perilscope.operators.reports import high_priority_risks, state_budget_summary
from perilscope.operators.risk import (MODEL_COLUMNS, budget_model, budget_report,
                                       budget_report_history, occurrence_probability,
                                       report_order,
                                       risk_tier_summary)
from perilscope.operators.weather import (state_anomaly_history, state_weather,
                                         state_weather_history)
from perilscope.plans.history import budget_history_events
from perilscope.session import materialize
from perilscope.sources.catalog import create_view, publish_table
from perilscope.sources.files import write_ranked_csv


def budget_baseline(raw: DataFrame, settings: MedianSettings = MedianSettings()) -> DataFrame:
    """Per pair of the budget profile: counts, medians, frequency and year span."""
    return budget_history_events(raw, settings).baseline()


def hazard_probability(raw: DataFrame) -> DataFrame:
    """Counts and years alone decide the probability, so no measure is imputed."""
    return occurrence_probability(observed_span(select_events(raw, BUDGET_PROFILE)))


def model_detail(raw: DataFrame, payloads: DataFrame, climate: DataFrame, as_of: datetime,
                 model: BudgetModel = BudgetModel(), weather: WeatherSettings = WeatherSettings(),
                 settings: MedianSettings = MedianSettings()) -> DataFrame:
    w = state_weather(payloads, climate, as_of, weather)
    return budget_model(budget_baseline(raw, settings), w, model).select(*MODEL_COLUMNS)


def weather_sensitivity(raw: DataFrame, payloads: DataFrame, climate: DataFrame, as_of: datetime,
                        model: BudgetModel = BudgetModel(),
                        weather: WeatherSettings = WeatherSettings(),
                        settings: MedianSettings = MedianSettings()) -> DataFrame:
    """Per pair: the recommended budget under the state weather at ``as_of`` beside the budget
    the history alone gives (every anomaly 0, so weather severity 0), and the share of the
    budget that the weather term adds (null when the budget is 0 or null).

    The pair table and the state weather are computed once and written, so both model runs
    read them instead of re-cleaning the events and re-parsing forecasts; everything after them
    is per pair or per state.
    """
    baseline = materialize(budget_baseline(raw, settings), "budget_baseline")
    current = materialize(state_weather(payloads, climate, as_of, weather), "state_weather")
    calm = current.withColumns({c: F.lit(0.0) for c in
                                ("rain_anomaly", "temp_anomaly", "wind_anomaly")})
    with_weather = budget_model(baseline, current, model).select(
        "state", "disaster_type", "weather_severity", "recommended_budget")
    without = budget_model(baseline, calm, model).select(
        "state", "disaster_type", F.col("recommended_budget").alias("budget_without_weather"))
    return with_weather.join(without, ["state", "disaster_type"]).select(
        "state", "disaster_type", "weather_severity", "recommended_budget",
        "budget_without_weather",
        F.try_divide(F.col("recommended_budget") - F.col("budget_without_weather"),
                     F.when(F.col("recommended_budget") != 0, F.col("recommended_budget")))
        .alias("weather_share"))


def worst_week(raw: DataFrame, payloads: DataFrame, climate: DataFrame, as_of: datetime,
               days: int = 7, model: BudgetModel = BudgetModel(),
               weather: WeatherSettings = WeatherSettings(),
               settings: MedianSettings = MedianSettings()) -> DataFrame:
    """Per pair: the current budget beside a stress budget under the worst weather of the last
    ``days`` days.

    Each state's stress anomalies are, per measure, the largest of its current state weather
    (fallback included) and of every usable forecast of its city requested in the ``days`` days
    up to ``as_of`` and landed by then, so the stress severity is never below the current one.
    Only the window's payloads of tracked cities are parsed; the maxima are a per-state
    aggregation, and the pair table and the current state weather are computed once and written.
    """
    baseline = materialize(budget_baseline(raw, settings), "budget_baseline")
    current = materialize(state_weather(payloads, climate, as_of, weather), "state_weather")
    cities = climate.select("city").distinct()
    window = (payloads.where((F.col("landed_at") <= instant(as_of))
                             & (F.col("requested_at") > instant(as_of - timedelta(days=days))))
              .join(F.broadcast(cities), "city", "left_semi"))
    anomalies = ("rain_anomaly", "temp_anomaly", "wind_anomaly")
    week = (state_anomaly_history(forecast_24h(window, weather), climate)
            .groupBy("state").agg(*[F.max(a).alias(f"_week_{a}") for a in anomalies]))
    stressed = (current.join(week, "state", "left")
                .withColumns({a: F.greatest(F.col(a), F.col(f"_week_{a}")) for a in anomalies})
                .drop(*[f"_week_{a}" for a in anomalies]))
    now = budget_model(baseline, current, model).select(
        "state", "disaster_type", "weather_severity", "recommended_budget")
    worst = budget_model(baseline, stressed, model).select(
        "state", "disaster_type", F.col("weather_severity").alias("worst_week_severity"),
        F.col("recommended_budget").alias("worst_week_budget"))
    return now.join(worst, ["state", "disaster_type"])


def recommendations(spark: SparkSession, raw: DataFrame, payloads: DataFrame, climate: DataFrame,
                    as_of: datetime = DEFAULT_AS_OF, model: BudgetModel = BudgetModel(),
                    weather: WeatherSettings = WeatherSettings(),
                    settings: MedianSettings = MedianSettings()) -> DataFrame:
    detail = model_detail(raw, payloads, climate, as_of, model, weather, settings)
    return budget_report(spark, detail, as_of, model)


def report_history(spark: SparkSession, raw: DataFrame, payloads: DataFrame, climate: DataFrame,
                   schedule: RunSchedule = RunSchedule(), model: BudgetModel = BudgetModel(),
                   weather: WeatherSettings = WeatherSettings(),
                   settings: MedianSettings = MedianSettings()) -> DataFrame:
    """The report replayed at every scheduled run.  The event side is computed once; only the
    state weather (one row per state and run) varies, joined to the pair table per run."""
    baseline = budget_baseline(raw, settings)
    history = state_weather_history(payloads, climate, schedule, weather)
    detail = budget_model(baseline, history, model, carry=("as_of",))
    return budget_report_history(spark, detail, model)


def run_budget(spark: SparkSession, raw: DataFrame, payloads: DataFrame, climate: DataFrame,
               out_dir: str, as_of: datetime = DEFAULT_AS_OF, table: str = "dynamic_budget",
               jdbc_url: str | None = None, jdbc_properties: dict | None = None,
               model: BudgetModel = BudgetModel()) -> dict[str, DataFrame]:
    """One batch run: the ranked CSV report, the published table, the tier summary, the fallback
    flags and the two budget views.  The same inputs and ``as_of`` give the same outputs."""
    report = materialize(recommendations(spark, raw, payloads, climate, as_of, model), "budget_report")
    write_ranked_csv(report, os.path.join(out_dir, "budget_recommendations"), report_order())
    published = publish_table(report, table, jdbc_url, jdbc_properties)
    weather = state_weather(payloads, climate, as_of)
    out = {
        "report": report,
        "published": published,
        "tier_summary": risk_tier_summary(report),
        "fallback_states": weather.where(F.col("is_fallback")).select("state", "city", "fetch_id"),
    }
    if jdbc_url is None:
        out["state_budget_summary"] = create_view(spark, "state_budget_summary")
        out["high_priority_risks"] = create_view(spark, "high_priority_risks")
    else:
        out["state_budget_summary"] = state_budget_summary(published)
        out["high_priority_risks"] = high_priority_risks(published)
    return out


def latest_usable_forecasts(payloads: DataFrame) -> DataFrame:
    """Each city's usable request with the latest requested_at (ties: largest fetch_id)."""
    summary = forecast_24h(payloads)
    cols = [c for c in summary.columns if c not in ("city", "requested_at", "fetch_id")]
    return (summary.groupBy("city")
            .agg(F.max(F.struct("requested_at", "fetch_id", *cols)).alias("_m"))
            .select(F.col("_m.fetch_id").alias("fetch_id"), "city",
                    F.col("_m.requested_at").alias("requested_at"),
                    *[F.col(f"_m.{c}").alias(c) for c in cols]))
