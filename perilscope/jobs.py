"""Named jobs over a data folder holding ``disaster_events``, ``forecast_payloads``,
``state_climate`` and ``weather_observations`` as Parquet.  Each job takes ``(spark, root)`` and returns a DataFrame; jobs
that write (files, catalog tables, streams) write under the session's checkpoint folder.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.config import (BUDGET_PROFILE, DEFAULT_AS_OF, DEFAULT_EXCLUDED_PAIRS, PAIR, TRACKED_STATES,
                               VULNERABILITY_PROFILE, MedianSettings)
from perilscope.functions.dates import existing_day
from perilscope.functions.text import null_na_tokens
from perilscope.operators import audits, calibration, forecast, profile, reports
from perilscope.operators.baseline import hazard_baseline
from perilscope.operators import climate as climates
from perilscope.operators.clean import select_events
from perilscope.operators import development, episodes, extremes, rate_shifts
from perilscope.operators import event_weather as weather_records
from perilscope.operators.risk import (PROBABILITY_COLUMNS, report_order,
                                       risk_tier_summary as tier_summary)
from perilscope.operators import trend
from perilscope.operators.versions import merge_latest, read_current
from perilscope.operators.weather import (state_anomaly_history as anomaly_history,
                                          state_weather as weather_at,
                                          state_weather_history as weather_history)
from perilscope.plans import backtest, budget as budget_plan, exceedance
from perilscope.plans.history import budget_history_events, current_events, vulnerability_history
from perilscope.operators.vulnerability import vulnerability_baseline as score_baseline
from perilscope.operators.vulnerability import vulnerability_scores as project_scores
from perilscope.schemas import RAW_EVENT_COLUMNS
from perilscope.session import kept_folder, materialize, run_folder
from perilscope.sources import tables
from perilscope.sources.catalog import (catalog_name, create_view, publish_table, register_tables,
                                        save_table)
from perilscope.sources.files import read_public_export, read_ranked_csv, write_ranked_csv


# ---------------------------------------------------------------- inputs

def raw_export(spark: SparkSession, root: str) -> DataFrame:
    """The raw export as read from a landed CSV: missing-value tokens are nulls."""
    return null_na_tokens(tables.disaster_events(spark, root))


def _india(spark: SparkSession, root: str) -> DataFrame:
    return raw_export(spark, root).where(F.col("country") == "India")


def _natural(spark: SparkSession, root: str) -> DataFrame:
    return audits.natural_records(raw_export(spark, root))


# ---------------------------------------------------------------- forecasts

def forecast_slots(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_slots(tables.forecast_payloads(spark, root))


def forecast_24h(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_24h(tables.forecast_payloads(spark, root))


def forecast_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_quarantine(tables.forecast_payloads(spark, root))


def forecast_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    return forecast.fetch_health(spark, tables.forecast_payloads(spark, root))


def state_weather(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                  normals: str | None = None) -> DataFrame:
    """With ``normals``, the table that :func:`monthly_climate_normals` saved, anomalies are measured
    against the normals of the run's month."""
    climate = climates.climate_at(spark.table(normals), as_of) if normals else tables.state_climate(spark, root)
    return weather_at(tables.forecast_payloads(spark, root), climate, as_of, states=TRACKED_STATES)


def monthly_climate_normals(spark: SparkSession, root: str, table: str = "monthly_climate_normals") -> DataFrame:
    """Save each state's normals by calendar month as a catalog table and read it back."""
    return save_table(climates.monthly_climate_normals(tables.weather_observations(spark, root),
                                                       tables.state_climate(spark, root)), table)


def forecast_skill(spark: SparkSession, root: str) -> DataFrame:
    return climates.forecast_skill(tables.forecast_payloads(spark, root), tables.weather_observations(spark, root),
                                   tables.state_climate(spark, root))


def calibrated_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return calibration.calibrated_forecasts(tables.forecast_payloads(spark, root), tables.weather_observations(spark, root),
                                            tables.state_climate(spark, root))


def calibration_errors(spark: SparkSession, root: str) -> DataFrame:
    return calibration.calibration_errors(calibrated_forecasts(spark, root))


def state_anomaly_history(spark: SparkSession, root: str) -> DataFrame:
    climate = tables.state_climate(spark, root)
    tracked = tables.forecast_payloads(spark, root).join(F.broadcast(climate.select("city").distinct()), "city", "left_semi")
    return anomaly_history(forecast.forecast_24h(tracked), climate)


def state_weather_history(spark: SparkSession, root: str) -> DataFrame:
    return weather_history(tables.forecast_payloads(spark, root), tables.state_climate(spark, root))


# ---------------------------------------------------------------- profiles

def profile_schema(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_schema(_india(spark, root))


def profile_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_summary(_india(spark, root))


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    natural = _natural(spark, root)
    hazards = natural.where(F.col("disaster_type").isin(*VULNERABILITY_PROFILE.hazards))
    return profile.profile_nulls([("natural", natural), ("hazards", hazards),
                                  ("clean", clean_events(spark, root))])


def distinct_disaster_types(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_values(_natural(spark, root), "disaster_type")


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return profile.preview_rows(_india(spark, root), ["dis_no", "last_update"], n)


def approx_profile_distinct(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_distinct(raw_export(spark, root))


# ---------------------------------------------------------------- audits

def event_state_tags(spark: SparkSession, root: str) -> DataFrame:
    return audits.event_state_tags(_natural(spark, root))


def hazard_spelling_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.hazard_spelling_audit(audits.natural_records(tables.disaster_events(spark, root)))


def multi_state_event_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.multi_state_event_audit(_natural(spark, root))


def unmatched_location_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.unmatched_location_audit(
        audits.natural_records(tables.disaster_events(spark, root)))


def repaired_locations(spark: SparkSession, root: str) -> DataFrame:
    return audits.repaired_locations(audits.natural_records(tables.disaster_events(spark, root)))


def unparsable_measure_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.unparsable_measure_audit(tables.disaster_events(spark, root))


def imputation_audit(spark: SparkSession, root: str) -> DataFrame:
    selected = select_events(tables.disaster_events(spark, root), VULNERABILITY_PROFILE)
    return audits.imputation_audit(selected)


def event_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.event_duplicate_audit(tables.disaster_events(spark, root))


def current_event_versions(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the export into a current-events table (by default the data folder's own) and read the
    table back."""
    path = table or kept_folder(spark, "current_events", root)
    merge_latest(tables.disaster_events(spark, root), path, uuid.uuid4().hex)
    return read_current(spark, path, RAW_EVENT_COLUMNS)


# ---------------------------------------------------------------- current events

def disaster_episodes(spark: SparkSession, root: str) -> DataFrame:
    days = [f"{end}_{part}" for end in ("start", "end") for part in ("year", "month", "day")]
    return episodes.disaster_episodes(current_events(tables.disaster_events(spark, root), *days))


def loss_development(spark: SparkSession, root: str) -> DataFrame:
    raw = tables.disaster_events(spark, root)
    return development.loss_development(current_events(raw, "entry_date"), raw)


def event_weather(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    start = [f"start_{part}" for part in ("year", "month", "day")]
    events = current_events(tables.disaster_events(spark, root), *start).withColumn("start_date", existing_day(*map(F.col, start)))
    return weather_records.event_weather(events.where("start_date is not null"), tables.weather_observations(spark, root),
                                         tables.state_climate(spark, root), days)


def extreme_damages(spark: SparkSession, root: str) -> DataFrame:
    events = current_events(tables.disaster_events(spark, root))
    return extremes.extreme_damages(events.select("state", F.col("total_damage_usd").alias("damage")).where("damage > 0"))


def hazard_rate_shifts(spark: SparkSession, root: str) -> DataFrame:
    return rate_shifts.hazard_rate_shifts(current_events(tables.disaster_events(spark, root), "start_year"))


# ---------------------------------------------------------------- vulnerability

def _selected(spark: SparkSession, root: str, profile=VULNERABILITY_PROFILE) -> DataFrame:
    """The clean events before imputation, for reports that use no measure."""
    return select_events(tables.disaster_events(spark, root), profile)


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    return vulnerability_history(tables.disaster_events(spark, root)).events


def vulnerability_baseline(spark: SparkSession, root: str) -> DataFrame:
    return score_baseline(vulnerability_history(tables.disaster_events(spark, root)).baseline())


def vulnerability_scores(spark: SparkSession, root: str,
                         excluded=DEFAULT_EXCLUDED_PAIRS) -> DataFrame:
    return project_scores(vulnerability_baseline(spark, root), excluded)


def approx_hazard_baseline(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """The baseline's impact columns with approximate (sketch) medians per pair."""
    events = clean_events(spark, root)
    approx = events.groupBy(*PAIR).agg(
        F.percentile_approx("total_damage_usd", 0.5, accuracy).alias("total_damage_usd"),
        F.percentile_approx("total_deaths", 0.5, accuracy).alias("total_deaths"))
    base = hazard_baseline(events, PAIR, approx)
    return base.select(*PAIR, "total_events", "avg_damage",
                       F.col("avg_damage").alias("median_damage"), "avg_deaths", "avg_affected",
                       "avg_events_per_year")


def total_risk_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_risk_by_state(vulnerability_scores(spark, root))


def top_hazard_per_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_hazard_per_state(vulnerability_scores(spark, root))


def percent_of_state_risk(spark: SparkSession, root: str) -> DataFrame:
    return reports.percent_of_state_risk(vulnerability_scores(spark, root))


def vulnerability_class(spark: SparkSession, root: str) -> DataFrame:
    return reports.vulnerability_class(vulnerability_scores(spark, root))


def most_vulnerable(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.most_vulnerable(vulnerability_baseline(spark, root), k)


def least_vulnerable(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.least_vulnerable(vulnerability_baseline(spark, root), k)


def most_frequent_hazards(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_frequent_hazards(vulnerability_baseline(spark, root))


def highest_financial_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.highest_financial_exposure(vulnerability_baseline(spark, root))


def highest_human_impact(spark: SparkSession, root: str) -> DataFrame:
    return reports.highest_human_impact(vulnerability_baseline(spark, root))


def rolling_event_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_event_rows(_selected(spark, root))


def rolling_event_years(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_event_years(_selected(spark, root))


def state_loss_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_loss_trend(clean_events(spark, root))


def hazard_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return reports.hazard_seasonality(_selected(spark, root))


def register_analysis_tables(spark: SparkSession, root: str) -> DataFrame:
    history = vulnerability_history(tables.disaster_events(spark, root))
    baseline = score_baseline(history.baseline())
    return register_tables(spark, {
        "disaster_events_clean": history.events,
        "historical_baseline": baseline,
        "vulnerability_scores": project_scores(baseline, DEFAULT_EXCLUDED_PAIRS),
    })


def _scores_view_input(spark: SparkSession, root: str) -> None:
    save_table(vulnerability_scores(spark, root), "vulnerability_scores")


def view_state_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    _scores_view_input(spark, root)
    return create_view(spark, "state_risk_summary")


def view_top_state_hazard(spark: SparkSession, root: str) -> DataFrame:
    _scores_view_input(spark, root)
    return create_view(spark, "top_state_hazard")


# ---------------------------------------------------------------- budget

def budget_clean_events(spark: SparkSession, root: str) -> DataFrame:
    return budget_history_events(tables.disaster_events(spark, root)).events


def hazard_occurrence_probability(spark: SparkSession, root: str) -> DataFrame:
    return budget_plan.hazard_probability(tables.disaster_events(spark, root)).select(
        *PROBABILITY_COLUMNS)


def hazard_frequency_trend(spark: SparkSession, root: str) -> DataFrame:
    return trend.hazard_frequency_trend(_selected(spark, root, BUDGET_PROFILE))


def budget_backtest(spark: SparkSession, root: str) -> DataFrame:
    return backtest.budget_backtest(tables.disaster_events(spark, root))


def state_loss_exceedance(spark: SparkSession, root: str) -> DataFrame:
    return exceedance.loss_exceedance(budget_clean_events(spark, root))


def budget_model_detail(spark: SparkSession, root: str,
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return budget_plan.model_detail(tables.disaster_events(spark, root),
                                    tables.forecast_payloads(spark, root),
                                    tables.state_climate(spark, root), as_of)


def budget_weather_sensitivity(spark: SparkSession, root: str,
                               as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return budget_plan.weather_sensitivity(tables.disaster_events(spark, root),
                                           tables.forecast_payloads(spark, root),
                                           tables.state_climate(spark, root), as_of)


def worst_week_budget(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                      days: int = 7) -> DataFrame:
    return budget_plan.worst_week(tables.disaster_events(spark, root),
                                  tables.forecast_payloads(spark, root),
                                  tables.state_climate(spark, root), as_of, days)


def budget_recommendations(spark: SparkSession, root: str,
                           as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return budget_plan.recommendations(spark, tables.disaster_events(spark, root),
                                       tables.forecast_payloads(spark, root),
                                       tables.state_climate(spark, root), as_of)


def budget_report_file(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the ranked report as one CSV file, replacing the data folder's last one unless ``path``
    is given, and read it back."""
    report = budget_recommendations(spark, root)
    out = path or kept_folder(spark, "budget_report", root)
    write_ranked_csv(report, out, report_order())
    return read_ranked_csv(spark, out, report.schema)


def publish_budget_table(spark: SparkSession, root: str, table: str = "dynamic_budget",
                         url: str | None = None, properties: dict | None = None) -> DataFrame:
    return publish_table(budget_recommendations(spark, root), table, url, properties)


def risk_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    return tier_summary(budget_recommendations(spark, root))


def view_state_budget_summary(spark: SparkSession, root: str) -> DataFrame:
    publish_budget_table(spark, root)
    return create_view(spark, "state_budget_summary")


def view_high_priority_risks(spark: SparkSession, root: str) -> DataFrame:
    publish_budget_table(spark, root)
    return create_view(spark, "high_priority_risks")


def budget_history(spark: SparkSession, root: str) -> DataFrame:
    return budget_plan.report_history(spark, tables.disaster_events(spark, root),
                                      tables.forecast_payloads(spark, root),
                                      tables.state_climate(spark, root))


def tier_changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    return reports.tier_changes(budget_history(spark, root))


def state_risk_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_risk_overview(vulnerability_scores(spark, root),
                                       budget_recommendations(spark, root))


def budget_vs_vulnerability(spark: SparkSession, root: str) -> DataFrame:
    return reports.budget_vs_vulnerability(vulnerability_scores(spark, root),
                                           budget_recommendations(spark, root))


def cleaning_profile_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.cleaning_profile_comparison(_selected(spark, root),
                                               _selected(spark, root, BUDGET_PROFILE))


# ---------------------------------------------------------------- batch entry points

def _events(spark: SparkSession, root: str | None, export: str | None) -> DataFrame:
    return read_public_export(spark, export) if export else tables.disaster_events(spark, root)


def run_vulnerability(spark: SparkSession, root: str | None, out_dir: str,
                      excluded=DEFAULT_EXCLUDED_PAIRS,
                      settings: MedianSettings = MedianSettings(), export: str | None = None) -> dict[str, str]:
    """Write disaster_events_clean, historical_baseline (index descending) and
    vulnerability_scores as headered CSV under ``out_dir``, replacing earlier outputs.

    With ``export``, a CSV file under the public export's headings, only that file is read."""
    from perilscope.sources.files import write_csv, write_sorted_csv

    history = vulnerability_history(_events(spark, root, export), settings)
    baseline = materialize(score_baseline(history.baseline()), "baseline")
    scores = project_scores(baseline, excluded)
    paths = {name: os.path.join(out_dir, name) for name in
             ("disaster_events_clean", "historical_baseline", "vulnerability_scores")}
    write_csv(history.events, paths["disaster_events_clean"])
    order = [F.col("historical_vulnerability_index").desc_nulls_last(), F.col("state"),
             F.col("disaster_type")]
    write_sorted_csv(baseline, paths["historical_baseline"], order)
    write_sorted_csv(scores, paths["vulnerability_scores"], order)
    return paths


def run_budget(spark: SparkSession, root: str, out_dir: str, as_of: datetime = DEFAULT_AS_OF,
               url: str | None = None, properties: dict | None = None,
               export: str | None = None) -> dict[str, DataFrame]:
    """Write and publish the budget; with ``export`` the events come from that CSV file."""
    return budget_plan.run_budget(spark, _events(spark, root, export),
                                  tables.forecast_payloads(spark, root),
                                  tables.state_climate(spark, root), out_dir, as_of,
                                  jdbc_url=url, jdbc_properties=properties)



# ---------------------------------------------------------------- streams

def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def forecast_24h_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the forecast summary stream over the landed table to completion; read the summary."""
    from perilscope.operators.forecast import SUMMARY_COLUMNS
    from perilscope.streaming.forecasts import read_batch_table, start_forecast_summary_stream

    base = folder or run_folder(spark, "forecast_24h_stream")
    summary = os.path.join(base, "forecast_24h")
    _await(start_forecast_summary_stream(
        spark, tables.table_path(root, "forecast_payloads"), summary,
        os.path.join(base, "forecast_quarantine"), os.path.join(base, "checkpoint")))
    return read_batch_table(spark, summary, SUMMARY_COLUMNS)


def forecast_latest_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the latest-forecast stream over the landed table to completion; read its table."""
    from perilscope.streaming.forecasts import start_latest_forecast_stream

    base = folder or run_folder(spark, "forecast_latest_stream")
    table = os.path.join(base, "latest_forecast")
    _await(start_latest_forecast_stream(spark, tables.table_path(root, "forecast_payloads"),
                                        table, os.path.join(base, "checkpoint")))
    return spark.read.parquet(table)


def forecast_revisions_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the forecast revisions stream over the landed table to completion; read its table."""
    from perilscope.streaming.forecasts import read_revisions, start_forecast_revisions_stream

    base = folder or run_folder(spark, "forecast_revisions_stream")
    table = os.path.join(base, "revisions")
    _await(start_forecast_revisions_stream(spark, tables.table_path(root, "forecast_payloads"), table, os.path.join(base, "checkpoint")))
    return read_revisions(spark, table)


def event_versions_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the current-version upsert stream over the export to completion; read the table."""
    from perilscope.streaming.events import start_event_versions_stream

    base = folder or run_folder(spark, "event_versions_stream")
    table = os.path.join(base, "current_events")
    _await(start_event_versions_stream(spark, tables.table_path(root, "disaster_events"), table,
                                       os.path.join(base, "checkpoint")))
    return read_current(spark, table, RAW_EVENT_COLUMNS)


def live_budget_stream(spark: SparkSession, root: str, folder: str | None = None,
                       table: str = "dynamic_budget") -> DataFrame:
    """Run the live budget stream over the landed forecasts to completion; read the table."""
    from perilscope.streaming.budget import start_live_budget_stream

    base = folder or run_folder(spark, "live_budget_stream")
    baseline = budget_plan.budget_baseline(tables.disaster_events(spark, root)).checkpoint()
    _await(start_live_budget_stream(spark, tables.table_path(root, "forecast_payloads"), baseline,
                                    tables.state_climate(spark, root),
                                    os.path.join(base, "checkpoint"), table))
    return spark.table(catalog_name(spark, table))


def live_vulnerability_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the live vulnerability stream over the export to completion; read the baseline table."""
    from perilscope.streaming.vulnerability import start_live_vulnerability_stream

    base = folder or run_folder(spark, "live_vulnerability_stream")
    _await(start_live_vulnerability_stream(spark, tables.table_path(root, "disaster_events"), os.path.join(base, "events"),
                                           os.path.join(base, "checkpoint")))
    return spark.table(catalog_name(spark, "historical_baseline"))
