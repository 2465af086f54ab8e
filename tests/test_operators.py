"""Operator edge cases on small frames built here, including odd rows."""

import math
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perilscope.config import (BUDGET_PROFILE, VULNERABILITY_PROFILE, MedianSettings,
                               RunSchedule)
from perilscope.functions.text import normalize_label, parse_number
from perilscope.operators import clean, forecast, reports, risk, vulnerability
from perilscope.operators.baseline import hazard_baseline
from perilscope.operators.forecast import request_summaries
from perilscope.operators.quantiles import exact_medians, exact_quantiles
from perilscope.operators.weather import state_weather, state_weather_history
from perilscope.schemas import FORECAST_PAYLOADS, RAW_EVENTS, STATE_CLIMATE


def raw_rows(spark, rows):
    """Raw export rows from dicts; unspecified fields are null."""
    names = [f.name for f in RAW_EVENTS.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, RAW_EVENTS)


def event(**kw):
    base = {"dis_no": "2000-0001-IND", "country": "India", "disaster_group": "Natural",
            "disaster_type": "Flood", "location": "Assam", "start_year": 2000,
            "last_update": datetime(2020, 1, 1, tzinfo=timezone.utc)}
    base.update(kw)
    return base


def test_hazard_profiles_differ_on_padding(spark):
    raw = raw_rows(spark, [event(disaster_type="\tFlood"), event(disaster_type="Flood"),
                           event(disaster_type="FLOOD ")])
    v = clean.select_events(raw, VULNERABILITY_PROFILE).collect()
    b = clean.select_events(raw, BUDGET_PROFILE).collect()
    assert len(v) == 1
    assert [r.disaster_type for r in b] == ["flood"] * 3


def test_multi_state_location_per_profile(spark):
    raw = raw_rows(spark, [event(location="Assam, Maharashtra"), event(location="Assamese hills"),
                           event(location="Orissa"), event(location=None)])
    v = {r.location: r.state for r in clean.select_events(raw, VULNERABILITY_PROFILE).collect()}
    b = {r.location: r.state for r in clean.select_events(raw, BUDGET_PROFILE).collect()}
    assert v == {"Assam, Maharashtra": "Maharashtra", "Assamese hills": "Assam"}
    assert b == {"Assamese hills": "Assam"}


def test_number_parsing(spark):
    values = ["1,200", "5d", "NaN", "1e3", " 40 ", "12.0", "-7", "١٢", "12 000", "",
              None, ".5", "+3"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(parse_number(F.col("v")).alias("x")).collect()]
    assert got == [None, None, None, 1000.0, 40.0, 12.0, -7.0, None, None, None, None, 0.5, 3.0]


def test_two_pass_median_fill(spark):
    rows = [("a", "Flood", 1.0), ("a", "Flood", None), ("a", "Flood", None),
            ("b", "Flood", 10.0), ("b", "Flood", 20.0), ("c", "Flood", None)]
    df = spark.createDataFrame(rows, "state string, disaster_type string, x double")
    filled, group, national = clean.impute_medians(df, ["x"])
    got = sorted((r.state, r.x) for r in filled.collect())
    # group a fills with 1; the national median after that fill is the median of
    # [1, 1, 1, 10, 20] = 1, not the median of the original values (10)
    assert got == [("a", 1.0), ("a", 1.0), ("a", 1.0), ("b", 10.0), ("b", 20.0), ("c", 1.0)]
    assert national.first().x == 1.0


def test_baseline_years_and_rate(spark):
    rows = [("s", "flood", y, 1.0, 1.0, 1.0) for y in (2000, 2000, 2009, None)]
    df = spark.createDataFrame(rows, "state string, disaster_type string, start_year int, "
                                     "total_damage_usd double, total_deaths double, "
                                     "total_affected double")
    base = risk.occurrence_probability(hazard_baseline(df)).first()
    assert base.total_events == 4
    assert base.avg_events_per_year == 1.5
    assert base.years_observed == 10
    assert base.poisson_lambda == 0.4
    single = risk.occurrence_probability(hazard_baseline(df.limit(1))).first()
    assert single.poisson_prob == pytest.approx(0.6321205588285577, rel=1e-15)


def payloads(spark, rows):
    return spark.createDataFrame(rows, FORECAST_PAYLOADS)


def test_forecast_usability_reasons(spark):
    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    three = ('{"list":[{"dt":1,"main":{"temp":20},"wind":{"speed":1}},'
             '{"dt":2,"main":{"temp":21},"wind":{"speed":2}},'
             '{"dt":3,"main":{"temp":22.5},"wind":{"speed":3}}]}')
    rows = [(1, "X", t, t, None, None), (2, "X", t, t, 429, '{"cod":"429"}'),
            (3, "X", t, t, 200, '{"list":[{"dt":1,'), (4, "X", t, t, 200, '{"list":[]}'),
            (5, "X", t, t, 200, '{"list":[{"dt":1,"main":{"temp":null},"wind":{"speed":1}}]}'),
            (6, "X", t, t, 200, three), (6, "X", t, t, 200, three), (7, "X", t, t, 200, None),
            (8, "X", t, t, 200, '[1, 2]')]
    got = {r.fetch_id: r for r in request_summaries(payloads(spark, rows)).collect()}
    assert {k: v.reason for k, v in got.items()} == {
        1: "timeout", 2: "http_error", 3: "bad_json", 4: "empty_list", 5: "bad_slot",
        6: None, 7: "bad_json", 8: "bad_json"}
    ok = got[6]
    assert (ok.slots_used, ok.avg_temp, ok.total_rain_24h, ok.avg_wind) == (3, 21.17, 0.0, 2.0)


def climate(spark, states=(("Assam", "Guwahati"), ("Rajasthan", "Jaipur"))):
    rows = [(s, c, 2.0, 18.0, 2.5, 50.0, 15.0, 8.0) for s, c in states]
    return spark.createDataFrame(rows, STATE_CLIMATE)


def test_state_weather_falls_back_and_flags(spark):
    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    later = datetime(2026, 2, 1, tzinfo=timezone.utc)
    good = '{"list":[{"dt":1,"main":{"temp":33},"wind":{"speed":10.5},"rain":{"3h":2.5}}]}'
    rows = [(1, "Guwahati", t, t, 200, good),
            # requested later but landed after the run: not seen at the run time
            (2, "Guwahati", later, datetime(2026, 3, 20, tzinfo=timezone.utc), 200, '{"list":[]}'),
            (3, "Jaipur", t, t, 200, '{"list":[]}')]
    w = {r.state: r for r in state_weather(payloads(spark, rows), climate(spark),
                                           datetime(2026, 3, 15, 6, tzinfo=timezone.utc)).collect()}
    assert not w["Assam"].is_fallback and w["Assam"].fetch_id == 1
    assert (w["Assam"].avg_temp, w["Assam"].total_rain_24h, w["Assam"].avg_wind) == (33.0, 2.5, 10.5)
    assert w["Assam"].temp_anomaly == 1.0 and w["Assam"].rain_anomaly == pytest.approx(0.01)
    assert w["Rajasthan"].is_fallback
    assert (w["Rajasthan"].avg_temp, w["Rajasthan"].total_rain_24h) == (28.0, 0.0)


def test_weather_history_carries_latest_forward(spark):
    t0 = datetime(2026, 1, 1, 1, tzinfo=timezone.utc)
    good = '{"list":[{"dt":1,"main":{"temp":20},"wind":{"speed":3}}]}'
    rows = [(1, "Guwahati", t0, t0, 200, good)]
    schedule = RunSchedule(end=datetime(2026, 1, 2, 0, tzinfo=timezone.utc))
    hist = state_weather_history(payloads(spark, rows), climate(spark), schedule).collect()
    assam = sorted((r.as_of, r.fetch_id) for r in hist if r.state == "Assam")
    assert [f for _, f in assam] == [None, 1, 1, 1, 1]


def test_min_max_scores_constant_and_nulls(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", None)], "state string, x double")
    got = {r.state: r.s for r in vulnerability.min_max_scores(df, {"x": "s"}).collect()}
    assert got == {"a": 0.0, "b": 0.0, "c": None}


def budget_rows(spark, rows):
    schema = ("state string, disaster_type string, composite_prob double, "
              "recommended_budget double")
    return spark.createDataFrame(rows, schema)


def test_priority_rounding_and_tiers(spark):
    # scores chosen so that the raw priority is 15.015, which rounds to 15.0 and is Low
    rows = [("a", "flood", 0.7451437147471038, 338923.3281323455),
            ("b", "flood", 0.23869961330312628, 38776.75218109287),
            ("c", "flood", 0.7689774879977549, 2119135.268967357),
            ("d", "flood", None, 10.0)]
    got = {r.state: r for r in risk.risk_tier(risk.priority_score(budget_rows(spark, rows))).collect()}
    assert got["a"].priority_score == 15.0 and got["a"].risk_tier == "Low"
    assert got["c"].risk_tier == "Critical" and got["b"].priority_score == 0.0
    assert got["d"].priority_score is None and got["d"].risk_tier is None
    constant = risk.priority_score(budget_rows(spark, [("a", "f", 0.5, 1.0), ("b", "f", 0.5, 1.0)]))
    assert [r.priority_score for r in constant.collect()] == [None, None]


def test_tier_edges(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 15.0, 15.1, 40.0, 70.0, 70.1, 101.5)],
                               "priority_score double")
    assert [r.risk_tier for r in risk.risk_tier(df).collect()] == [
        "Low", "Low", "Medium", "Medium", "High", "Critical", None]


def test_composite_probability_keeps_null_and_caps(spark):
    df = spark.createDataFrame([(None, 0.5), (0.9, 1.0), (0.5, 0.0)],
                               "poisson_prob double, weather_severity double")
    got = [r.composite_prob for r in risk.composite_probability(df).collect()]
    assert got == [None, 0.98, 0.5]


def test_zero_damage_budget(spark):
    df = spark.createDataFrame([(0.0, 100.0)], "avg_damage double, average_annual_loss double")
    df = risk.loss_scenarios(df)
    r = risk.recommended_budget(df).first()
    assert r.risk_load_factor == 1.0 and r.recommended_budget == 100.0


def test_vulnerability_classes(spark):
    df = spark.createDataFrame([("s", "h", v) for v in (39.99, 40.0, 70.0, None)],
                               "state string, disaster_type string, "
                               "historical_vulnerability_index double")
    got = [r.risks for r in reports.vulnerability_class(df).collect()]
    assert got == ["Low Risk", "Medium Risk", "High Risk", "Low Risk"]


def test_rolling_counts(spark):
    years = (1990, 2000, 2000, 2004)
    df = spark.createDataFrame([("s", "h", y) for y in years],
                               "state string, disaster_type string, start_year int")
    rows = sorted(r.rolling_5yr_events for r in reports.rolling_event_rows(df).collect())
    assert rows == [1, 2, 3, 4]
    by_year = {r.start_year: r.rolling_5yr_events for r in reports.rolling_event_years(df).collect()}
    assert by_year == {1990: 1, 2000: 2, 2004: 3}


def test_rolling_rows_chunks_hot_groups(spark):
    df = spark.range(23).select(F.lit("s").alias("state"), F.lit("h").alias("disaster_type"),
                                (F.col("id") % 3 + 2000).cast("int").alias("start_year"))
    rows = reports.rolling_event_rows(df, chunk=4).collect()
    assert len(rows) == 23
    assert sorted(r.rolling_5yr_events for r in rows) == [1, 2, 3, 4] + [5] * 19


def test_rolling_rows_of_one_hot_pair_are_spread(spark):
    df = spark.range(0, 3_000_000, 1, 6).select(F.lit("s").alias("state"), F.lit("h").alias("disaster_type"), F.lit(2000).alias("start_year"))
    sizes = [r["count"] for r in reports.rolling_event_rows(df).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3_000_000 and max(sizes) < 800_000


def test_forecast_bodies_are_judged_exactly(spark):
    # made-up bodies
    def slot(temp="20.25"):
        return '{"dt": 1, "main": {"temp": %s}, "wind": {"speed": 3}}' % temp

    def body(*slots):
        return '{"cod": "200", "list": [%s]}' % ", ".join(slots)

    bodies = {"text": body(slot('"21.5"')), "trailing": body(slot()) + " x", "second": body(slot()) + ", {}", "ninth": body(*[slot()] * 8, "7"),
              "third": body(slot(), slot(), "7"), "array": "[" + body(slot()) + "]", "nan": body(slot('"NaN"')), "cut": body(slot())[:-3],
              "empty": body(), "good": body(slot(), slot("20.26"))}
    rows = [(i, "c", 200, text) for i, text in enumerate(bodies.values())]
    df = spark.createDataFrame(rows, "fetch_id long, city string, http_status int, payload string")
    got = {list(bodies)[r.fetch_id]: (r.reason, r.avg_temp) for r in forecast.summarize_request(df).collect()}
    assert got == {"text": ("bad_slot", None), "trailing": ("bad_json", None), "second": ("bad_json", None), "ninth": (None, 20.25),
                   "third": ("bad_slot", None), "array": ("bad_json", None), "nan": ("bad_slot", None), "cut": ("bad_json", None),
                   "empty": ("empty_list", None), "good": (None, 20.26)}


def test_top_hazard_ties_and_zero_share(spark):
    rows = [("R", "a", 0.0), ("R", "b", 0.0), ("M", "a", 3.0), ("M", "b", 1.0), ("M", "c", None)]
    df = spark.createDataFrame(rows, "state string, disaster_type string, "
                                     "historical_vulnerability_index double")
    top = sorted((r.state, r.disaster_type) for r in reports.top_hazard_per_state(df).collect())
    assert top == [("M", "a"), ("R", "a"), ("R", "b")]
    share = {(r.state, r.disaster_type): r.percent_of_state_risk
             for r in reports.percent_of_state_risk(df).collect()}
    assert share[("R", "a")] is None and share[("M", "a")] == 75.0 and share[("M", "c")] is None


def test_exclude_pairs_keeps_ranks(spark):
    rows = [("Odisha", "Extreme temperature", 1.0, 2), ("Assam", "Flood", 5.0, 1)]
    df = spark.createDataFrame(rows, "state string, disaster_type string, "
                                     "historical_vulnerability_index double, risk_rank long")
    out = vulnerability.exclude_pairs(df, [("Odisha", "Extreme temperature"), ("X", "Y")])
    assert [(r.state, r.risk_rank) for r in out.collect()] == [("Assam", 1)]


@pytest.mark.parametrize("settings", [MedianSettings(), MedianSettings(accuracy=200)])
def test_exact_quantiles_both_paths(spark, settings):
    rng = np.random.default_rng(7)
    values = {"hot": rng.integers(0, 40, 3000).astype(float),
              "wide": rng.normal(0, 1e6, 1500), "one": np.array([4.0]), "two": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75), settings).collect()
    assert len(got) == 12
    for r in got:
        expected = np.quantile(values[r.g], r._p)
        assert math.isclose(r.quantile, expected, rel_tol=1e-12, abs_tol=1e-9), (r, expected)
    whole = exact_medians(df, [], ["v"], settings).first().v
    assert math.isclose(whole, np.median(np.concatenate(list(values.values()))), rel_tol=1e-12)


def test_header_normalization_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Total Deaths` int, `total deaths` int")
    with pytest.raises(ValueError):
        clean.normalize_column_names(df)
    df = spark.createDataFrame([(1,)], "`Total Damage, Adjusted ('000 US$)` int")
    assert clean.normalize_column_names(df).columns == ["total_damage_adjusted_000_us"]


def test_normalized_label_strips_unicode_space(spark):
    df = spark.createDataFrame([("  Extreme Temperature\n",)], "t string")
    assert df.select(normalize_label(F.col("t"))).first()[0] == "extreme temperature"


def test_budget_model_fails_without_climate_row(spark):
    base = spark.createDataFrame([("Nowhere", "flood", 1, 2000, 2000, 10.0, 1.0, 1.0, 1.0)],
                                 "state string, disaster_type string, total_events long, "
                                 "first_year int, last_year int, avg_damage double, "
                                 "avg_deaths double, avg_affected double, "
                                 "avg_events_per_year double")
    weather = spark.createDataFrame([("Assam", 0.0, 0.0, 0.0)],
                                    "state string, rain_anomaly double, temp_anomaly double, "
                                    "wind_anomaly double")
    with pytest.raises(Exception):
        risk.budget_model(base, weather).collect()


def test_dtype_of_declared_export_schema():
    assert [f.dataType for f in RAW_EVENTS.fields][-2:] == [T.DateType(), T.TimestampType()]


def test_a_state_without_climate_row_is_an_error(spark, sf0001):
    from perilscope.config import DEFAULT_AS_OF, TRACKED_STATES
    from perilscope.operators.weather import state_weather
    from perilscope.sources import tables

    payloads, climate = tables.forecast_payloads(spark, sf0001), tables.state_climate(spark, sf0001)
    assert state_weather(payloads, climate, DEFAULT_AS_OF, states=TRACKED_STATES).count() == climate.count()
    with pytest.raises(Exception, match="no climate row for Assam"):
        state_weather(payloads, climate.where("state != 'Assam'"), DEFAULT_AS_OF, states=TRACKED_STATES).collect()
