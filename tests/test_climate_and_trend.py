"""Climate normals, forecast skill and frequency trends against plain Python over the same tables."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from perilscope import jobs
from perilscope.duckdb_sql import DAILY_READINGS_SQL, MONTHLY_CLIMATE_NORMALS_SQL
from perilscope.operators.calibration import mapped_values
from perilscope.operators.trend import hazard_frequency_trend
from tests.compare import assert_same_rows, duckdb_frame


def test_trend_meets_the_likelihood_equations(spark, sf001):
    got = jobs.hazard_frequency_trend(spark, sf001).toPandas()
    events = jobs.budget_clean_events(spark, sf001).select("state", "disaster_type", "start_year").toPandas().dropna()
    years = np.arange(events.start_year.min(), events.start_year.max() + 1)
    assert len(got) == len(events.groupby(["state", "disaster_type"]))
    for r in got.itertuples():
        own = events[(events.state == r.state) & (events.disaster_type == r.disaster_type)].start_year
        assert (r.events, r.forecast_year) == (len(own), years[-1] + 1)
        if own.nunique() == 1:
            assert pd.isna(r.yearly_factor) and pd.isna(r.expected_events) and pd.isna(r.probability)
            continue
        means = r.expected_events * r.yearly_factor ** (years - float(r.forecast_year))
        assert means.sum() == pytest.approx(len(own), rel=1e-8)
        assert (means * (years - years[0])).sum() == pytest.approx((own - years[0]).sum(), rel=1e-8)
        assert r.probability == pytest.approx(1 - np.exp(-r.expected_events))


def test_trend_of_doubling_counts(spark):
    rows = [("A", "Flood", 2000 + i) for i in range(4) for _ in range(2 ** i)] + [("A", "Storm", 2001)] * 3 + [("B", "Flood", None)]
    got = hazard_frequency_trend(spark.createDataFrame(rows, "state string, disaster_type string, start_year int")).collect()
    flood, storm = sorted(got, key=lambda r: r.disaster_type)
    assert flood.yearly_factor == pytest.approx(2) and flood.expected_events == pytest.approx(16)
    assert (storm.events, storm.forecast_year, storm.yearly_factor, storm.probability) == (3, 2004, None, None)


def test_forecast_skill(spark, sf001):
    slots = jobs.forecast_slots(spark, sf001).toPandas()
    daily = duckdb_frame(sf001, DAILY_READINGS_SQL)
    normals = duckdb_frame(sf001, MONTHLY_CLIMATE_NORMALS_SQL).drop(columns="state")
    slots["obs_date"] = pd.to_datetime(slots.slot_time).dt.normalize()
    days = slots.groupby(["fetch_id", "obs_date"]).agg(
        city=("city", "first"), requested_at=("requested_at", "first"), n=("slot", "size"), temps=("temp", "count"),
        winds=("wind_speed", "count"), temp=("temp", "mean"), rain=("rain_3h", "sum"), wind=("wind_speed", "mean")).reset_index()
    days = days[(days.n == 8) & (days.temps == 8) & (days.winds == 8)]
    days["lead_days"] = (days.obs_date - pd.to_datetime(days.requested_at).dt.normalize()).dt.days
    days["month"] = days.obs_date.dt.month
    daily["obs_date"] = pd.to_datetime(daily.obs_date).astype(days.obs_date.dtype)
    days = days.merge(daily, on=["city", "obs_date"]).merge(normals, on=["city", "month"])
    want = []
    for name, reading in (("rain", "rain_mm"), ("temp", "temp_c"), ("wind", "wind_ms")):
        for (city, lead), g in days.dropna(subset=[reading]).groupby(["city", "lead_days"]):
            error, other = g[name] - g[reading], g[f"normal_{reading}"] - g[reading]
            want.append((city, lead, name, len(g), error.mean(), error.abs().mean(), (error ** 2).mean() ** 0.5,
                         1 - (error ** 2).mean() / (other ** 2).mean()))
    got = jobs.forecast_skill(spark, sf001).toPandas()
    assert len(want) > 18
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns), columns=list(got.columns), rel=1e-7)


def test_calibrated_forecasts(spark, sf001):
    got = jobs.calibrated_forecasts(spark, sf001).toPandas()
    daily = duckdb_frame(sf001, DAILY_READINGS_SQL)
    readings = {(r.city, pd.Timestamp(r.obs_date).date()): r for r in daily.itertuples()}
    columns = {"rain": "rain_mm", "temp": "temp_c", "wind": "wind_ms"}
    corrected = 0
    for _, own in got.groupby(["city", "measure"]):
        own = own.assign(asked=own.requested_at.dt.date)
        known = own.dropna(subset=["observed"])
        for r in own.itertuples():
            reading = getattr(readings.get((r.city, r.forecast_date)), columns[r.measure], None)
            assert (pd.isna(r.observed) and pd.isna(reading)) or r.observed == pytest.approx(reading)
            past = known[known.forecast_date < r.asked]
            rank = max(1, (past.raw_value <= r.raw_value).sum())
            want = r.raw_value if len(past) < 30 else np.sort(past.observed.to_numpy())[rank - 1]
            assert r.calibrated == want
            corrected += len(past) >= 30
    assert corrected > 100 and not got.duplicated(["fetch_id", "forecast_date", "measure"]).any()
    skill = jobs.forecast_skill(spark, sf001).groupBy("measure").sum("forecasts").toPandas()
    assert dict(skill.values) == got.dropna(subset=["observed"]).groupby("measure").size().to_dict()


def test_corrected_forecasts_of_a_biased_city():
    days = pd.date_range("2020-01-01", periods=60).date
    rows = pd.DataFrame({"city": "A", "measure": "temp", "request_date": days, "forecast_date": days, "raw_value": np.arange(60.0) % 10 + 3,
                         "observed": [None if i == 5 else float(i % 10) for i in range(60)], "n": 2})
    got = mapped_values(rows, 30).calibrated.to_numpy()
    assert (got[:16] == rows.raw_value[:16]).all()
    assert got[16:].tolist() == [i % 10 for i in range(16, 60)]


def test_state_weather_against_the_months_normals(spark, sf001):
    normals = {r.state: r for r in jobs.monthly_climate_normals(spark, sf001, "normals_by_month").where("month = 1").collect()}
    weather = jobs.state_weather(spark, sf001, datetime(2026, 1, 20), normals="normals_by_month").collect()
    assert len(weather) == len(normals) == 6
    for r in weather:
        anomaly = (r.avg_temp - normals[r.state].normal_temp_c) / normals[r.state].temp_range_c
        assert r.temp_anomaly == pytest.approx(min(max(anomaly, 0), 1))
