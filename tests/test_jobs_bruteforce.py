"""Jobs without a SQL statement, checked against straightforward Python over the same tables."""

import json
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pandas as pd
import pytest

from perilscope import jobs
from perilscope.config import NA_TOKENS, TRACKED_STATES, VULNERABILITY_PROFILE
from tests.compare import assert_same_rows

NUMERAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def frame(df):
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def raw_nulled(root):
    raw = pd.read_parquet(f"{root}/disaster_events.parquet")
    for c in raw.columns:
        if raw[c].dtype == object:
            raw[c] = raw[c].where(~raw[c].isin(NA_TOKENS), None)
    return raw


def payload_rows(root):
    return pd.read_parquet(f"{root}/forecast_payloads.parquet").drop_duplicates("fetch_id")


def summarize(row):
    """Usability, reason and 24-hour values of one landed request, by the documented rule."""
    if row.http_status is None or (isinstance(row.http_status, float) and math.isnan(row.http_status)):
        return "timeout", None
    if int(row.http_status) != 200:
        return "http_error", None
    try:
        body = json.loads(row.payload, parse_float=Decimal, parse_int=Decimal)
    except (TypeError, ValueError):
        return "bad_json", None
    if not isinstance(body, dict) or not isinstance(body.get("list"), list):
        return "bad_json", None
    slots = body["list"]
    if not slots:
        return "empty_list", None
    head = slots[:8]

    def num(s, a, b):
        v = (s.get(a) or {}).get(b) if isinstance(s, dict) else None
        return v if isinstance(v, Decimal) else None

    temps = [num(s, "main", "temp") for s in head]
    winds = [num(s, "wind", "speed") for s in head]
    if any(v is None for v in temps + winds):
        return "bad_slot", None
    rains = [num(s, "rain", "3h") or Decimal(0) for s in head]
    q = Decimal("0.01")
    n = len(head)
    return None, (n, float((sum(temps) / n).quantize(q, ROUND_HALF_EVEN)),
                  float(sum(rains).quantize(q, ROUND_HALF_EVEN)),
                  float((sum(winds) / n).quantize(q, ROUND_HALF_EVEN)))


def test_forecast_slots(spark, sf001):
    out = frame(jobs.forecast_slots(spark, sf001))
    rows = []
    for r in payload_rows(sf001).itertuples():
        if r.http_status != 200:
            continue
        try:
            body = json.loads(r.payload)
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict) or not isinstance(body.get("list"), list):
            continue
        for i, s in enumerate(body["list"]):
            rain = (s.get("rain") or {}).get("3h")
            rows.append((r.fetch_id, i, r.city, (s.get("main") or {}).get("temp"),
                         0.0 if rain is None else rain, (s.get("wind") or {}).get("speed"),
                         pd.Timestamp(s["dt"], unit="s")))
    expected = pd.DataFrame(rows, columns=["fetch_id", "slot", "city", "temp", "rain_3h",
                                           "wind_speed", "slot_time"])
    assert_same_rows(out, expected)


def test_fetch_health(spark, sf001):
    out = frame(jobs.forecast_fetch_health(spark, sf001))
    raw = pd.read_parquet(f"{sf001}/forecast_payloads.parquet")
    once = raw.drop_duplicates("fetch_id").copy()
    once["usable"] = [summarize(r)[0] is None for r in once.itertuples()]
    once["late"] = (once.landed_at - once.requested_at) > pd.Timedelta(hours=1)
    once["request_date"] = once.requested_at.dt.tz_convert("UTC").dt.date
    landed = raw.groupby("fetch_id").size().rename("landed_rows")
    once = once.join(landed, on="fetch_id")
    g = once.groupby(["city", "request_date"])
    expected = pd.DataFrame({
        "requests": g.size(), "usable": g.usable.sum(), "quarantined": g.size() - g.usable.sum(),
        "late": g.late.sum(), "redelivered": g.landed_rows.sum() - g.size()}).reset_index()
    assert_same_rows(out, expected)
    assert (out.usable + out.quarantined == out.requests).all()


def _weather_at(payloads, climate, as_of):
    rows = []
    for c in climate.itertuples():
        cand = payloads[(payloads.city == c.city) & (payloads.landed_at <= as_of)]
        values, fetch = None, None
        if len(cand):
            pick = cand.sort_values(["requested_at", "fetch_id"]).iloc[-1]
            fetch = pick.fetch_id
            _, values = summarize(pick)
        fallback = values is None
        temp, rain, wind = (28.0, 0.0, 5.0) if fallback else values[1:]

        def anomaly(obs, normal, rng):
            return min(max((obs - normal) / rng, 0.0), 1.0)

        rows.append((c.state, c.city, fetch, fallback, temp, rain, wind,
                     anomaly(rain, c.normal_rain_mm, c.rain_range_mm),
                     anomaly(temp, c.normal_temp_c, c.temp_range_c),
                     anomaly(wind, c.normal_wind_ms, c.wind_range_ms)))
    return pd.DataFrame(rows, columns=["state", "city", "fetch_id", "is_fallback", "avg_temp",
                                       "total_rain_24h", "avg_wind", "rain_anomaly",
                                       "temp_anomaly", "wind_anomaly"])


def test_state_weather_history(spark, sf001):
    out = frame(jobs.state_weather_history(spark, sf001))
    assert len(out) == 360 * 6
    payloads = payload_rows(sf001)
    climate = pd.read_parquet(f"{sf001}/state_climate.parquet")
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    for k in (0, 5, 77, 200, 359):
        as_of = pd.Timestamp(start + timedelta(hours=6 * k))
        expected = _weather_at(payloads, climate, as_of)
        got = out[out.as_of == as_of.tz_localize(None)]
        assert_same_rows(got, expected)


def test_budget_history_runs_match_single_runs(spark, sf001):
    history = frame(jobs.budget_history(spark, sf001))
    assert len(history) == 360 * history[["state", "disaster_type"]].drop_duplicates().shape[0]
    for as_of in (datetime(2026, 1, 1, 18, tzinfo=timezone.utc),
                  datetime(2026, 3, 15, 6, tzinfo=timezone.utc)):
        single = frame(jobs.budget_recommendations(spark, sf001, as_of))
        run = history[history.as_of == pd.Timestamp(as_of).tz_localize(None)]
        assert_same_rows(run, single)


def test_tier_changes_follow_history(spark, sf001):
    history = frame(jobs.budget_history(spark, sf001)).sort_values("as_of")
    changes = frame(jobs.tier_changes_between_runs(spark, sf001))
    rows = []
    for (state, hazard), g in history.groupby(["state", "disaster_type"]):
        tiers = list(g.risk_tier)
        times = list(g.as_of)
        for i in range(1, len(tiers)):
            if tiers[i] != tiers[i - 1]:
                rows.append((state, hazard, times[i], tiers[i - 1], tiers[i]))
    expected = pd.DataFrame(rows, columns=["state", "disaster_type", "as_of", "previous_tier",
                                           "risk_tier"])
    assert_same_rows(changes, expected)


def test_profile_summary(spark, sf001):
    out = frame(jobs.profile_summary(spark, sf001)).set_index("column")
    india = raw_nulled(sf001)
    india = india[india.country == "India"]
    for c in ("start_year", "end_day", "cpi"):
        v = india[c].dropna().astype(float)
        r = out.loc[c]
        assert r["count"] == len(v)
        assert math.isclose(r["mean"], v.mean(), rel_tol=1e-9)
        assert math.isclose(r["std"], v.std(ddof=1), rel_tol=1e-9)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert math.isclose(r[name], np.quantile(v, p), rel_tol=1e-12), (c, name)
    for c in ("disaster_type", "location", "dis_no"):
        v = india[c].dropna()
        counts = v.value_counts()
        top = sorted(counts[counts == counts.max()].index)[0]
        r = out.loc[c]
        assert (r["count"], r["unique"], r["top"], r["freq"]) == (len(v), v.nunique(), top,
                                                                 counts.max())
    r = out.loc["last_update"]
    assert len(r["top"]) == 19


def test_profile_schema_and_nulls(spark, sf001):
    schema = frame(jobs.profile_schema(spark, sf001))
    india = raw_nulled(sf001)
    india = india[india.country == "India"]
    assert list(schema.column) == list(india.columns)
    assert list(schema.position) == list(range(1, len(india.columns) + 1))
    assert dict(zip(schema.column, schema.non_null)) == {c: int(india[c].notna().sum())
                                                         for c in india.columns}
    nulls = frame(jobs.profile_nulls(spark, sf001))
    natural = india[india.disaster_group == "Natural"]
    got = nulls[nulls.stage == "natural"].set_index("column").nulls.to_dict()
    assert got == {c: int(natural[c].isna().sum()) for c in natural.columns}
    hazards = natural[natural.disaster_type.isin(VULNERABILITY_PROFILE.hazards)]
    got = nulls[nulls.stage == "hazards"].set_index("column").nulls.to_dict()
    assert got == {c: int(hazards[c].isna().sum()) for c in hazards.columns}
    clean = nulls[nulls.stage == "clean"].set_index("column").nulls
    assert clean[["total_damage_usd", "total_deaths", "total_affected"]].sum() == 0


def matches(location):
    return [] if location is None else [s for s in TRACKED_STATES if s.lower() in location.lower()]


def test_event_state_tags_and_location_audits(spark, sf001):
    tags = frame(jobs.event_state_tags(spark, sf001))
    raw = raw_nulled(sf001)
    nat = raw[(raw.country == "India") & (raw.disaster_group == "Natural")]
    assert len(tags) == len(nat)

    for r in tags.sample(300, random_state=1).itertuples():
        m = matches(r.location)
        assert list(r.matched_states) == m
        first = next((s for s in VULNERABILITY_PROFILE.states if s in m), None)
        assert r.vulnerability_state == first
        assert r.budget_state == (m[0] if len(m) == 1 else None)
    unmatched = frame(jobs.unmatched_location_audit(spark, sf001))
    plain = pd.read_parquet(f"{sf001}/disaster_events.parquet")
    plain = plain[(plain.country == "India") & (plain.disaster_group == "Natural")]
    norm = plain.disaster_type.map(lambda t: t.strip().lower())
    plain = plain[norm.isin(["flood", "storm", "extreme temperature", "earthquake"])]
    none = plain[plain.location.map(lambda x: not matches(x))]
    expected = {}
    for loc in none.location:
        key = "<null>" if loc is None else loc
        expected[key] = expected.get(key, 0) + 1
    got = {("<null>" if r.location is None else r.location): r.rows
           for r in unmatched.itertuples()}
    assert got == expected


def test_multi_state_event_audit(spark, sf001):
    raw = raw_nulled(sf001)
    raw = raw[(raw.country == "India") & (raw.disaster_group == "Natural")].dropna(subset=["disaster_type", "location"])
    raw = raw[raw.disaster_type.map(lambda t: t.strip().lower()).isin(["flood", "storm", "extreme temperature", "earthquake"])]
    expected = []
    for location, n in raw.location.value_counts().items():
        states = matches(location)
        if len(states) > 1:
            expected.append((location, states, n, next((s for s in VULNERABILITY_PROFILE.states if s in states), None)))
    assert expected
    assert_same_rows(frame(jobs.multi_state_event_audit(spark, sf001)),
                     pd.DataFrame(expected, columns=["location", "states", "rows", "vulnerability_state"]))


def test_imputation_audit_balances(spark, sf001):
    audit = frame(jobs.imputation_audit(spark, sf001))
    assert (audit.rows == audit.parsed + audit.group_filled + audit.national_filled).all()
    assert len(audit) == 3 * audit[["state", "disaster_type"]].drop_duplicates().shape[0]
    raw = raw_nulled(sf001)
    raw = raw[(raw.country == "India") & (raw.disaster_group == "Natural") & raw.disaster_type.isin(VULNERABILITY_PROFILE.hazards)]
    state = raw.location.map(lambda x: next((s for s in VULNERABILITY_PROFILE.states if s in matches(x)), None))
    raw = raw.assign(state=state).dropna(subset=["state"])
    pairs = [raw.state, raw.disaster_type]
    for measure, column in (("total_damage_usd", "total_damage_kusd"), ("total_deaths",) * 2, ("total_affected",) * 2):
        values = raw[column].map(lambda v: float(v) if v is not None and NUMERAL.match(v.strip()) else np.nan)
        medians, parsed = values.groupby(pairs).median(), values.groupby(pairs).count()
        national = values.fillna(values.groupby(pairs).transform("median")).median()
        for r in audit[audit.measure == measure].itertuples():
            key = (r.state, r.disaster_type)
            assert r.parsed == parsed[key] and r.national_median == pytest.approx(national)
            assert r.group_median == pytest.approx(medians[key]) if r.parsed else pd.isna(r.group_median)


def test_rolling_event_rows(spark, sf001):
    out = frame(jobs.rolling_event_rows(spark, sf001))
    clean = frame(jobs.clean_events(spark, sf001))
    assert len(out) == len(clean)
    rows = []
    for (state, hazard), g in clean.groupby(["state", "disaster_type"]):
        years = sorted(g.start_year.tolist(), key=lambda y: (not pd.isna(y), 0 if pd.isna(y) else y))
        for i, y in enumerate(years, start=1):
            rows.append((state, hazard, None if pd.isna(y) else int(y), min(i, 5)))
    expected = pd.DataFrame(rows, columns=["state", "disaster_type", "start_year",
                                           "rolling_5yr_events"])
    assert_same_rows(out, expected)


def test_approx_profile_distinct_within_five_percent(spark, sf001):
    out = frame(jobs.approx_profile_distinct(spark, sf001)).set_index("column").approx_distinct
    raw = raw_nulled(sf001)
    for c in raw.columns:
        exact = raw[c].dropna().nunique()
        assert abs(out[c] - exact) <= 0.05 * exact, c


def test_event_versions_and_duplicates(spark, sf001):
    current = frame(jobs.current_event_versions(spark, sf001))
    raw = pd.read_parquet(f"{sf001}/disaster_events.parquet")
    assert len(current) == raw.dis_no.nunique()
    latest = raw.groupby("dis_no").last_update.max()
    got = current.set_index("dis_no").last_update
    assert (pd.to_datetime(got).dt.tz_localize("UTC").sort_index()
            == latest.sort_index()).all()


def test_most_and_least_vulnerable_positions(spark, sf001):
    base = frame(jobs.vulnerability_baseline(spark, sf001))
    most = frame(jobs.most_vulnerable(spark, sf001))
    least = frame(jobs.least_vulnerable(spark, sf001))
    order = base.sort_values(["historical_vulnerability_index", "state", "disaster_type"],
                             ascending=[False, True, True], na_position="last")
    assert list(most.position) == list(range(1, 11))
    assert list(zip(most.state, most.disaster_type)) == list(
        zip(order.state, order.disaster_type))[:10]
    order = base.sort_values(["historical_vulnerability_index", "state", "disaster_type"],
                             ascending=[True, True, True], na_position="last")
    assert list(zip(least.state, least.disaster_type)) == list(
        zip(order.state, order.disaster_type))[:5]


@pytest.mark.parametrize("name", ["state_risk_overview", "budget_vs_vulnerability"])
def test_overviews_cover_both_sides(spark, sf001, name):
    out = frame(getattr(jobs, name)(spark, sf001))
    assert len(out) > 0
    assert out.state.notna().all()


def test_approx_hazard_baseline_within_rank_error(spark, sf001):
    approx = frame(jobs.approx_hazard_baseline(spark, sf001)).set_index(["state", "disaster_type"])
    exact = frame(jobs.vulnerability_baseline(spark, sf001)).set_index(["state", "disaster_type"])
    events = frame(jobs.clean_events(spark, sf001))
    assert sorted(approx.index) == sorted(exact.index)
    for c in ("total_events", "avg_affected", "avg_events_per_year"):
        pd.testing.assert_series_equal(approx[c].sort_index(), exact[c].sort_index(),
                                       check_dtype=False, rtol=1e-9)
    assert (approx.avg_damage.fillna(-1) == approx.median_damage.fillna(-1)).all()
    for (state, hazard), group in events.groupby(["state", "disaster_type"]):
        n = len(group)
        lo = min(max(math.floor(n / 2 - 0.01 * n), 1), n)
        hi = min(max(math.ceil(n / 2 + 1 + 0.01 * n), 1), n)
        for column, measure in (("avg_damage", "total_damage_usd"), ("avg_deaths", "total_deaths")):
            values = np.sort(group[measure].dropna().to_numpy(dtype=float))
            got = approx.loc[(state, hazard), column]
            if len(values) < n:
                continue
            assert values[lo - 1] - 1e-9 <= got <= values[hi - 1] + 1e-9, (state, hazard, column)


def test_budget_weather_sensitivity_against_closed_form(spark, sf001):
    detail = frame(jobs.budget_model_detail(spark, sf001)).set_index(["state", "disaster_type"])
    out = frame(jobs.budget_weather_sensitivity(spark, sf001)).set_index(["state", "disaster_type"])
    assert sorted(out.index) == sorted(detail.index)
    for key, row in out.iterrows():
        d = detail.loc[key]
        assert row.recommended_budget == pytest.approx(d.recommended_budget, rel=1e-9, nan_ok=True)
        assert row.weather_severity == pytest.approx(d.weather_severity, rel=1e-9, nan_ok=True)
        # with no weather term: composite = min(p, 0.98), expected damage = 0.95 d, same risk load
        calm = (min(d.poisson_prob, 0.98) * 0.95 * d.avg_damage * d.avg_events_per_year
                * d.risk_load_factor)
        assert row.budget_without_weather == pytest.approx(calm, rel=1e-9, abs=1e-9, nan_ok=True)
        if d.recommended_budget and not math.isnan(d.recommended_budget):
            share = (d.recommended_budget - calm) / d.recommended_budget
            assert row.weather_share == pytest.approx(share, rel=1e-9, abs=1e-12)
            assert row.weather_share >= -1e-12


@pytest.mark.parametrize("days", [7, 30])
def test_worst_week_budget_against_forecast_history(spark, sf001, days):
    as_of = pd.Timestamp("2026-03-15 06:00")
    detail = frame(jobs.budget_model_detail(spark, sf001)).set_index(["state", "disaster_type"])
    out = frame(jobs.worst_week_budget(spark, sf001, days=days)).set_index(
        ["state", "disaster_type"])
    assert sorted(out.index) == sorted(detail.index)
    current = frame(jobs.state_weather(spark, sf001)).set_index("state")
    history = frame(jobs.state_anomaly_history(spark, sf001))
    landed = pd.read_parquet(f"{sf001}/forecast_payloads.parquet").groupby("fetch_id").landed_at.min()
    landed = landed.dt.tz_convert("UTC").dt.tz_localize(None)
    history["landed_at"] = history.fetch_id.map(landed)
    requested = pd.to_datetime(history.requested_at)
    week = history[(requested > as_of - timedelta(days=days)) & (history.landed_at <= as_of)]
    anomalies = ["rain_anomaly", "temp_anomaly", "wind_anomaly"]
    worst = current[anomalies].copy()
    for state, group in week.groupby("state"):
        for a in anomalies:
            worst.loc[state, a] = max(worst.loc[state, a], group[a].max())
    source = {"flood": "rain_anomaly", "extreme temperature": "temp_anomaly",
              "storm": "wind_anomaly", "cyclone": "wind_anomaly"}
    for (state, hazard), row in out.iterrows():
        d = detail.loc[(state, hazard)]
        assert row.recommended_budget == pytest.approx(d.recommended_budget, rel=1e-9, nan_ok=True)
        s = worst.loc[state, source[hazard]] if hazard in source else 0.0
        assert row.worst_week_severity == pytest.approx(s, rel=1e-9, abs=1e-12)
        assert row.worst_week_severity >= row.weather_severity - 1e-12
        # closed form of the model at severity s (default weights)
        budget = (min(d.poisson_prob * (1 + 0.4 * s), 0.98) * d.avg_damage * (0.95 + 0.85 * s)
                  * d.avg_events_per_year * d.risk_load_factor)
        assert row.worst_week_budget == pytest.approx(budget, rel=1e-9, abs=1e-9, nan_ok=True)
    if days == 30:
        # a month of forecasts holds weather worse than the latest one for some states
        assert (out.worst_week_severity > out.weather_severity + 1e-12).any()
