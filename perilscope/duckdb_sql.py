"""The same results stated as DuckDB SQL over the landed tables (registered as views named
``disaster_events``, ``forecast_payloads`` and ``state_climate``).

These queries are an independent statement of what the main jobs compute; the test suite runs
both and compares them.  They are written for clarity on small data, not for speed.
"""

from __future__ import annotations

from perilscope.config import BUDGET_PROFILE, NA_TOKENS, VULNERABILITY_PROFILE
from perilscope.schemas import RAW_EVENT_FIELDS


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in_list(values) -> str:
    return "(" + ", ".join(_quote(v) for v in values) + ")"


_NA = _in_list(NA_TOKENS)
_STRING_COLUMNS = [n for n, t in RAW_EVENT_FIELDS if t.simpleString() == "string"]

# Unicode white space for RE2: ASCII controls, NEL and every separator (includes no-break space).
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_NUMERAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(expr: str) -> str:
    s = _strip(expr)
    return f"CASE WHEN regexp_full_match({s}, '{_NUMERAL}') THEN TRY_CAST({s} AS DOUBLE) END"


def _first_state(states) -> str:
    arms = " ".join(f"WHEN contains(lower(location), {_quote(s.lower())}) THEN {_quote(s)}"
                    for s in states)
    return f"CASE {arms} END"


def _state_count(states) -> str:
    return " + ".join(f"CASE WHEN contains(lower(location), {_quote(s.lower())}) THEN 1 ELSE 0 END"
                      for s in states)


_RAW_NULLED = ("SELECT " + ", ".join(
    f"CASE WHEN {n} IN {_NA} THEN NULL ELSE {n} END AS {n}" if n in _STRING_COLUMNS else n
    for n, _ in RAW_EVENT_FIELDS) + " FROM disaster_events")

_CLEAN_COLUMNS = [("total_damage_usd" if n == "total_damage_kusd" else n) for n, _ in RAW_EVENT_FIELDS]
_MEASURE_SOURCES = {"total_damage_usd": "total_damage_kusd", "total_deaths": "total_deaths",
                    "total_affected": "total_affected"}


def _clean_sql(profile) -> str:
    if profile.normalize_hazard:
        hazard = f"lower({_strip('disaster_type')})"
        state = (f"CASE WHEN location IS NOT NULL AND ({_state_count(profile.states)}) = 1 "
                 f"THEN {_first_state(profile.states)} END")
    else:
        hazard = "disaster_type"
        state = _first_state(profile.states)
    parsed = ", ".join(f"{_number(src)} AS p_{m}" for m, src in _MEASURE_SOURCES.items())
    medians = ", ".join(f"median(p_{m}) AS g_{m}" for m in _MEASURE_SOURCES)
    firsts = ", ".join(f"coalesce(p_{m}, g_{m}) AS f_{m}" for m in _MEASURE_SOURCES)
    nationals = ", ".join(f"median(f_{m}) AS n_{m}" for m in _MEASURE_SOURCES)
    out = ", ".join(
        f"coalesce(f_{c}, n_{c}) AS {c}" if c in _MEASURE_SOURCES
        else ("hazard AS disaster_type" if c == "disaster_type" else c)
        for c in _CLEAN_COLUMNS)
    return f"""
WITH raw AS ({_RAW_NULLED}),
scoped AS (
    SELECT *, {hazard} AS hazard, {state} AS state, {parsed}
    FROM raw
    WHERE country = {_quote(profile.country)} AND disaster_group = {_quote(profile.disaster_group)}
),
kept AS (SELECT * FROM scoped WHERE hazard IN {_in_list(profile.hazards)} AND state IS NOT NULL),
grp AS (SELECT state, hazard, {medians} FROM kept GROUP BY state, hazard),
first_fill AS (SELECT kept.*, {firsts} FROM kept LEFT JOIN grp USING (state, hazard)),
nat AS (SELECT {nationals} FROM first_fill)
SELECT {out}, state FROM first_fill, nat
"""


# disaster_events_clean: vulnerability profile.
CLEAN_EVENTS_SQL = _clean_sql(VULNERABILITY_PROFILE)

# Clean events of the budget profile.
BUDGET_CLEAN_EVENTS_SQL = _clean_sql(BUDGET_PROFILE)


def _baseline_sql(clean_sql: str) -> str:
    return f"""
WITH clean AS ({clean_sql}),
per_year AS (
    SELECT state, disaster_type, start_year, count(*) AS n
    FROM clean WHERE start_year IS NOT NULL GROUP BY ALL
),
freq AS (SELECT state, disaster_type, avg(n) AS avg_events_per_year FROM per_year GROUP BY ALL)
SELECT c.state, c.disaster_type, count(*) AS total_events,
       median(total_damage_usd) AS avg_damage, median(total_deaths) AS avg_deaths,
       avg(total_affected) AS avg_affected, any_value(f.avg_events_per_year) AS avg_events_per_year,
       min(start_year) AS first_year, max(start_year) AS last_year
FROM clean c LEFT JOIN freq f USING (state, disaster_type)
GROUP BY c.state, c.disaster_type
"""


def _scale(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN max({col}) OVER () = min({col}) OVER () "
            f"THEN 0.0 ELSE ({col} - min({col}) OVER ()) / (max({col}) OVER () - min({col}) OVER ()) END")


# historical_baseline: vulnerability index per (state, hazard).
VULNERABILITY_BASELINE_SQL = f"""
WITH base AS ({_baseline_sql(CLEAN_EVENTS_SQL)}),
scored AS (
    SELECT *, {_scale('avg_damage')} AS damage_score, {_scale('avg_deaths')} AS deaths_score,
           {_scale('avg_affected')} AS affected_score,
           {_scale('avg_events_per_year')} AS frequency_score
    FROM base
),
weighted AS (
    SELECT *, damage_score AS financial_vulnerability,
           0.5 * deaths_score + 0.5 * affected_score AS human_vulnerability
    FROM scored
),
indexed AS (
    SELECT *, 0.6 * financial_vulnerability + 0.4 * human_vulnerability AS base_vulnerability
    FROM weighted
)
SELECT state, disaster_type, total_events, avg_damage, avg_damage AS median_damage, avg_deaths,
       avg_affected, avg_events_per_year, damage_score, deaths_score, affected_score,
       frequency_score, financial_vulnerability, human_vulnerability, base_vulnerability,
       base_vulnerability * frequency_score * 100 AS historical_vulnerability_index,
       CASE WHEN base_vulnerability * frequency_score IS NULL THEN NULL
            ELSE dense_rank() OVER (ORDER BY base_vulnerability * frequency_score * 100 DESC NULLS LAST)
       END AS risk_rank
FROM indexed
"""

# vulnerability_scores: nine columns, the default pair removed after ranking.
VULNERABILITY_SCORES_SQL = f"""
SELECT state, disaster_type, total_events, avg_damage, avg_deaths, avg_affected,
       avg_events_per_year, historical_vulnerability_index, risk_rank
FROM ({VULNERABILITY_BASELINE_SQL}) b
WHERE NOT (state = 'Odisha' AND disaster_type = 'Extreme temperature')
"""

# Occurrence probability per (state, hazard) of the budget profile.
HAZARD_OCCURRENCE_PROBABILITY_SQL = f"""
WITH base AS ({_baseline_sql(BUDGET_CLEAN_EVENTS_SQL)}),
span AS (
    SELECT *, CASE WHEN first_year IS NULL OR last_year IS NULL THEN NULL
                   ELSE greatest(last_year - first_year + 1, 1) END AS years_observed
    FROM base
)
SELECT state, disaster_type, total_events, first_year, last_year, years_observed,
       total_events / years_observed AS poisson_lambda,
       1 - exp(-(total_events / years_observed)) AS poisson_prob
FROM span
"""

# Total historical vulnerability per state.
TOTAL_RISK_BY_STATE_SQL = f"""
SELECT state, sum(historical_vulnerability_index) AS total_state_risk
FROM ({VULNERABILITY_SCORES_SQL}) s GROUP BY state
"""

def _half_even_hundredths(total: str, count: str) -> str:
    """total / count rounded half to even at 2 places, exactly (total has 10 decimals)."""
    n = f"CAST({total} * 10000000000 AS HUGEINT)"
    d = f"(CAST({count} AS HUGEINT) * 100000000)"
    q = f"(abs({n}) // {d})"
    r = f"(abs({n}) % {d})"
    return (f"CAST(sign({n}) * ({q} + CASE WHEN 2 * {r} > {d} THEN 1 "
            f"WHEN 2 * {r} = {d} THEN {q} % 2 ELSE 0 END) AS DOUBLE) / 100")


# Forecast requests once each, with usability, reason and 24-hour values.
_SLOT = "'$.list[' || i || ']"
FORECAST_REQUESTS_SQL = f"""
WITH once AS (
    SELECT * FROM forecast_payloads
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY landed_at) = 1
),
shaped AS (
    SELECT *,
        CASE WHEN http_status = 200 AND payload IS NOT NULL AND json_valid(payload)
                  AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.list') = 'ARRAY'
             THEN CAST(json_array_length(payload, '$.list') AS BIGINT) END AS n
    FROM once
),
slots AS (
    SELECT fetch_id, i,
        json_type(payload, {_SLOT}.main.temp') AS temp_type,
        json_type(payload, {_SLOT}.wind.speed') AS wind_type,
        TRY_CAST(json_extract_string(payload, {_SLOT}.main.temp') AS DECIMAL(30, 10)) AS temp,
        TRY_CAST(json_extract_string(payload, {_SLOT}.wind.speed') AS DECIMAL(30, 10)) AS wind,
        coalesce(TRY_CAST(json_extract_string(payload, {_SLOT}.rain."3h"') AS DECIMAL(30, 10)), 0)
            AS rain
    FROM shaped, range(CAST(least(coalesce(n, 0), 8) AS BIGINT)) AS r(i)
),
agg AS (
    SELECT fetch_id, count(*) AS used,
        bool_and(temp_type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 AND wind_type IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS complete,
        sum(temp) AS temp_sum, sum(wind) AS wind_sum, sum(rain) AS rain_sum
    FROM slots GROUP BY fetch_id
)
SELECT s.fetch_id, s.city, s.requested_at, s.landed_at, s.http_status,
    CASE WHEN s.http_status IS NULL THEN 'timeout'
         WHEN s.http_status <> 200 THEN 'http_error'
         WHEN s.n IS NULL THEN 'bad_json'
         WHEN s.n = 0 THEN 'empty_list'
         WHEN NOT a.complete THEN 'bad_slot' END AS reason,
    CAST(a.used AS INTEGER) AS slots_used,
    {_half_even_hundredths('a.temp_sum', 'a.used')} AS avg_temp,
    {_half_even_hundredths('a.rain_sum', '1')} AS total_rain_24h,
    {_half_even_hundredths('a.wind_sum', 'a.used')} AS avg_wind
FROM shaped s LEFT JOIN agg a USING (fetch_id)
"""

# Usable requests with their 24-hour summary.
FORECAST_24H_SQL = f"""
SELECT fetch_id, city, requested_at, slots_used, avg_temp, total_rain_24h, avg_wind
FROM ({FORECAST_REQUESTS_SQL}) r WHERE reason IS NULL
"""

# Unusable requests with their first reason.
FORECAST_QUARANTINE_SQL = f"""
SELECT fetch_id, city, requested_at, http_status, reason
FROM ({FORECAST_REQUESTS_SQL}) r WHERE reason IS NOT NULL
"""

# State weather at 2026-03-15 06:00 UTC.
STATE_WEATHER_SQL = f"""
WITH req AS ({FORECAST_REQUESTS_SQL}),
pick AS (
    SELECT c.state, c.city, r.*
    FROM state_climate c LEFT JOIN (
        SELECT * FROM req WHERE landed_at <= TIMESTAMPTZ '2026-03-15 06:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY city ORDER BY requested_at DESC, fetch_id DESC) = 1
    ) r USING (city)
),
w AS (
    SELECT p.state, p.city, p.fetch_id, coalesce(p.reason IS NOT NULL OR p.fetch_id IS NULL, true)
           AS is_fallback,
           CASE WHEN p.reason IS NULL AND p.fetch_id IS NOT NULL THEN p.avg_temp ELSE 28.0 END AS avg_temp,
           CASE WHEN p.reason IS NULL AND p.fetch_id IS NOT NULL THEN p.total_rain_24h ELSE 0.0 END
               AS total_rain_24h,
           CASE WHEN p.reason IS NULL AND p.fetch_id IS NOT NULL THEN p.avg_wind ELSE 5.0 END AS avg_wind
    FROM pick p
)
SELECT w.*,
    greatest(least((total_rain_24h - normal_rain_mm) / rain_range_mm, 1.0), 0.0) AS rain_anomaly,
    greatest(least((avg_temp - normal_temp_c) / temp_range_c, 1.0), 0.0) AS temp_anomaly,
    greatest(least((avg_wind - normal_wind_ms) / wind_range_ms, 1.0), 0.0) AS wind_anomaly
FROM w JOIN state_climate USING (state, city)
"""

# Full budget model at 2026-03-15 06:00 UTC.
BUDGET_MODEL_DETAIL_SQL = f"""
WITH prob AS ({HAZARD_OCCURRENCE_PROBABILITY_SQL}),
base AS ({_baseline_sql(BUDGET_CLEAN_EVENTS_SQL)}),
w AS ({STATE_WEATHER_SQL}),
sev AS (
    SELECT p.*, b.avg_damage, b.avg_deaths, b.avg_affected, b.avg_events_per_year,
        CASE p.disaster_type WHEN 'flood' THEN w.rain_anomaly
             WHEN 'extreme temperature' THEN w.temp_anomaly
             WHEN 'storm' THEN w.wind_anomaly WHEN 'cyclone' THEN w.wind_anomaly
             ELSE 0.0 END AS weather_severity
    FROM prob p JOIN base b USING (state, disaster_type) LEFT JOIN w USING (state)
),
model AS (
    SELECT *, least(poisson_prob * (1 + 0.40 * weather_severity), 0.98) AS composite_prob,
        0.5 * avg_damage AS loss_low, 1.0 * avg_damage AS loss_medium, 2.5 * avg_damage AS loss_high
    FROM sev
),
expected AS (
    SELECT *, (0.40 - 0.20 * weather_severity) * loss_low
              + (1 - (0.10 + 0.50 * weather_severity) - (0.40 - 0.20 * weather_severity)) * loss_medium
              + (0.10 + 0.50 * weather_severity) * loss_high AS expected_damage
    FROM model
),
loss AS (
    SELECT *, composite_prob * expected_damage * avg_events_per_year AS average_annual_loss,
        1 + 1.28 * (loss_high - loss_low) / coalesce(2 * nullif(avg_damage, 0), 1) AS risk_load_factor
    FROM expected
)
SELECT state, disaster_type, total_events, avg_damage, avg_deaths, avg_affected,
    avg_events_per_year, first_year, last_year, years_observed, poisson_lambda, poisson_prob,
    weather_severity, composite_prob, loss_low, loss_medium, loss_high, expected_damage,
    average_annual_loss, risk_load_factor, average_annual_loss * risk_load_factor AS recommended_budget
FROM loss
"""

# The budget report at 2026-03-15 06:00 UTC.
BUDGET_RECOMMENDATIONS_SQL = f"""
WITH m AS ({BUDGET_MODEL_DETAIL_SQL}),
raw AS (SELECT *, composite_prob * recommended_budget AS score FROM m),
scaled AS (
    SELECT *, CASE WHEN max(score) OVER () = min(score) OVER () THEN NULL
                   ELSE round_even((score - min(score) OVER ()) / (max(score) OVER () - min(score) OVER ())
                                   * 100 * 10, 0) / 10 END AS priority_score
    FROM raw
)
SELECT state,
    array_to_string(list_transform(string_split(disaster_type, ' '),
                    lambda x: upper(x[1]) || lower(x[2:])), ' ') AS disaster_type,
    poisson_prob, weather_severity, composite_prob, average_annual_loss, recommended_budget,
    priority_score,
    CASE WHEN priority_score > -1 AND priority_score <= 15 THEN 'Low'
         WHEN priority_score > 15 AND priority_score <= 40 THEN 'Medium'
         WHEN priority_score > 40 AND priority_score <= 70 THEN 'High'
         WHEN priority_score > 70 AND priority_score <= 101 THEN 'Critical' END AS risk_tier,
    '2026-03-15 06:00' AS last_updated
FROM scaled
"""

# Event numbers that occur more than once.
EVENT_DUPLICATE_AUDIT_SQL = """
SELECT dis_no, count(*) AS rows, count(DISTINCT last_update) AS versions,
       count(*) - count(DISTINCT last_update) AS copies,
       min(last_update) AS first_update, max(last_update) AS last_update
FROM disaster_events GROUP BY dis_no HAVING count(*) > 1
"""

# Current version per event number.
CURRENT_EVENT_VERSIONS_SQL = """
SELECT * FROM disaster_events
QUALIFY row_number() OVER (PARTITION BY dis_no ORDER BY last_update DESC) = 1
"""

# Present measure texts that are not numbers.
UNPARSABLE_MEASURE_AUDIT_SQL = f"""
WITH long AS (
    SELECT 'total_damage_kusd' AS "column", total_damage_kusd AS value FROM disaster_events
    UNION ALL SELECT 'total_deaths', total_deaths FROM disaster_events
    UNION ALL SELECT 'total_affected', total_affected FROM disaster_events
)
SELECT "column", value, count(*) AS rows FROM long
WHERE value IS NOT NULL AND value NOT IN {_NA}
  AND NOT regexp_full_match({_strip('value')}, '{_NUMERAL}')
GROUP BY ALL
"""

# Each raw hazard spelling among Indian natural records.
HAZARD_SPELLING_AUDIT_SQL = f"""
SELECT disaster_type, lower({_strip('disaster_type')}) AS normalized, count(*) AS rows,
       coalesce(disaster_type IN {_in_list(VULNERABILITY_PROFILE.hazards)}, false)
           AS kept_vulnerability,
       coalesce(lower({_strip('disaster_type')}) IN {_in_list(BUDGET_PROFILE.hazards)}, false)
           AS kept_budget
FROM disaster_events WHERE country = 'India' AND disaster_group = 'Natural'
GROUP BY disaster_type
"""

# Events per pair and active year with the 5-year rolling count.
ROLLING_EVENT_YEARS_SQL = f"""
WITH per_year AS (
    SELECT state, disaster_type, start_year, count(*) AS events_in_year
    FROM ({CLEAN_EVENTS_SQL}) c WHERE start_year IS NOT NULL GROUP BY ALL
)
SELECT state, disaster_type, start_year, events_in_year,
       sum(events_in_year) OVER (PARTITION BY state, disaster_type ORDER BY start_year
                                 RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_5yr_events
FROM per_year
"""

# Per pair: event counts under the two cleaning profiles.
CLEANING_PROFILE_COMPARISON_SQL = f"""
WITH v AS (SELECT state, lower(disaster_type) AS disaster_type, count(*) AS n
           FROM ({CLEAN_EVENTS_SQL}) c GROUP BY ALL),
b AS (SELECT state, lower(disaster_type) AS disaster_type, count(*) AS n
      FROM ({BUDGET_CLEAN_EVENTS_SQL}) c GROUP BY ALL)
SELECT coalesce(v.state, b.state) AS state, coalesce(v.disaster_type, b.disaster_type) AS disaster_type,
       coalesce(v.n, 0) AS vulnerability_events, coalesce(b.n, 0) AS budget_events
FROM v FULL OUTER JOIN b ON v.state = b.state AND v.disaster_type = b.disaster_type
"""

# Per pair and start month: event count, share of the pair's dated events, peak flag.
HAZARD_SEASONALITY_SQL = f"""
WITH per_month AS (
    SELECT state, disaster_type, start_month, count(*) AS events_in_month
    FROM ({CLEAN_EVENTS_SQL}) c WHERE start_month BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT state, disaster_type, start_month, events_in_month,
       events_in_month / sum(events_in_month) OVER (PARTITION BY state, disaster_type) AS month_share,
       events_in_month = max(events_in_month) OVER (PARTITION BY state, disaster_type) AS is_peak_month
FROM per_month
"""

# Each state's pairs tied for the top index (a null index ranks below every number).
TOP_HAZARD_PER_STATE_SQL = f"""
SELECT state, disaster_type, historical_vulnerability_index, hazard_rank
FROM (SELECT *, rank() OVER (PARTITION BY state
                             ORDER BY historical_vulnerability_index DESC NULLS LAST) AS hazard_rank
      FROM ({VULNERABILITY_SCORES_SQL}) s) r
WHERE hazard_rank = 1
"""

# High / Medium / Low Risk by inclusive index thresholds; a null index is Low Risk.
VULNERABILITY_CLASS_SQL = f"""
SELECT state, disaster_type, historical_vulnerability_index,
       CASE WHEN historical_vulnerability_index >= 70 THEN 'High Risk'
            WHEN historical_vulnerability_index >= 40 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risks
FROM ({VULNERABILITY_SCORES_SQL}) s
"""


def _ranked_baseline_sql(order: str, columns: str, k: int | None = None) -> str:
    """Baseline rows numbered 1.. in ``order`` (then state, hazard), optionally the first k."""
    keep = f"QUALIFY position <= {k}" if k is not None else ""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}, state, disaster_type) AS INTEGER) AS position,
       {columns}
FROM ({VULNERABILITY_BASELINE_SQL}) b
{keep}
"""


# The ten most and the five least vulnerable pairs with their whole baseline row.
MOST_VULNERABLE_SQL = _ranked_baseline_sql("historical_vulnerability_index DESC NULLS LAST", "*", 10)
LEAST_VULNERABLE_SQL = _ranked_baseline_sql("historical_vulnerability_index ASC NULLS LAST", "*", 5)

# Every pair ranked by frequency, by median damage and by median deaths.
MOST_FREQUENT_HAZARDS_SQL = _ranked_baseline_sql(
    "avg_events_per_year DESC NULLS LAST", "state, disaster_type, avg_events_per_year")
HIGHEST_FINANCIAL_EXPOSURE_SQL = _ranked_baseline_sql(
    "avg_damage DESC NULLS LAST", "state, disaster_type, avg_damage")
HIGHEST_HUMAN_IMPACT_SQL = _ranked_baseline_sql(
    "avg_deaths DESC NULLS LAST", "state, disaster_type, avg_deaths, avg_affected")

# The budget report per non-null tier.
RISK_TIER_SUMMARY_SQL = f"""
SELECT risk_tier, count(*) AS count, sum(recommended_budget) AS total_recommended_budget,
       avg(composite_prob) AS avg_composite_prob
FROM ({BUDGET_RECOMMENDATIONS_SQL}) b WHERE risk_tier IS NOT NULL GROUP BY risk_tier
"""

# Per state: total recommended budget and mean composite probability.
STATE_BUDGET_SUMMARY_SQL = f"""
SELECT state, sum(recommended_budget) AS total_required_budget,
       avg(composite_prob) AS avg_occurrence_probability
FROM ({BUDGET_RECOMMENDATIONS_SQL}) b GROUP BY state
"""

# Budget rows in tier High or Critical.
HIGH_PRIORITY_RISKS_SQL = f"""
SELECT * FROM ({BUDGET_RECOMMENDATIONS_SQL}) b WHERE risk_tier IN ('High', 'Critical')
"""

# Distinct raw hazard spellings among Indian natural records, compared exactly.
DISTINCT_DISASTER_TYPES_SQL = """
SELECT DISTINCT disaster_type FROM disaster_events
WHERE country = 'India' AND disaster_group = 'Natural'
"""

# Every usable forecast of a tracked city with its state's anomalies.
STATE_ANOMALY_HISTORY_SQL = f"""
SELECT c.state, f.fetch_id, f.requested_at, f.avg_temp, f.total_rain_24h, f.avg_wind,
    greatest(least((f.total_rain_24h - c.normal_rain_mm) / c.rain_range_mm, 1.0), 0.0) AS rain_anomaly,
    greatest(least((f.avg_temp - c.normal_temp_c) / c.temp_range_c, 1.0), 0.0) AS temp_anomaly,
    greatest(least((f.avg_wind - c.normal_wind_ms) / c.wind_range_ms, 1.0), 0.0) AS wind_anomaly
FROM ({FORECAST_24H_SQL}) f JOIN state_climate c USING (city)
"""

# The first five Indian raw records by event number and update time.
PREVIEW_ROWS_SQL = """
SELECT * FROM disaster_events WHERE country = 'India' ORDER BY dis_no, last_update LIMIT 5
"""

# Per pair and start year: impact totals and their sums over the last five calendar years.
STATE_LOSS_TREND_SQL = f"""
WITH per_year AS (
    SELECT state, disaster_type, start_year, count(*) AS events, sum(total_deaths) AS deaths,
           sum(total_affected) AS affected, sum(total_damage_usd) AS damage_usd
    FROM ({CLEAN_EVENTS_SQL}) c WHERE start_year IS NOT NULL GROUP BY ALL
)
SELECT state, disaster_type, start_year, events, deaths, affected, damage_usd,
    sum(events) OVER w AS rolling_5yr_events, sum(deaths) OVER w AS rolling_5yr_deaths,
    sum(affected) OVER w AS rolling_5yr_affected, sum(damage_usd) OVER w AS rolling_5yr_damage_usd
FROM per_year
WINDOW w AS (PARTITION BY state, disaster_type ORDER BY start_year
             RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

# Per state in either table: historical total beside the current budget need.
STATE_RISK_OVERVIEW_SQL = f"""
WITH r AS ({TOTAL_RISK_BY_STATE_SQL}), n AS ({STATE_BUDGET_SUMMARY_SQL})
SELECT coalesce(r.state, n.state) AS state, r.total_state_risk, n.total_required_budget,
       n.avg_occurrence_probability
FROM r FULL OUTER JOIN n ON r.state = n.state
"""

# Per (state, lower-case hazard) in either table: index and rank beside budget, probability, tier.
BUDGET_VS_VULNERABILITY_SQL = f"""
WITH s AS (SELECT state, lower(disaster_type) AS disaster_type, historical_vulnerability_index,
                  risk_rank FROM ({VULNERABILITY_SCORES_SQL}) x),
b AS (SELECT state, lower(disaster_type) AS disaster_type, composite_prob, recommended_budget,
             risk_tier FROM ({BUDGET_RECOMMENDATIONS_SQL}) y)
SELECT coalesce(s.state, b.state) AS state, coalesce(s.disaster_type, b.disaster_type) AS disaster_type,
       s.historical_vulnerability_index, s.risk_rank, b.composite_prob, b.recommended_budget,
       b.risk_tier
FROM s FULL OUTER JOIN b ON s.state = b.state AND s.disaster_type = b.disaster_type
"""

_READINGS = (("rain", "rain_mm"), ("temp", "temp_c"), ("wind", "wind_ms"))

# Per tracked city and day: the mean reading of its stations.
DAILY_READINGS_SQL = f"""
SELECT city, obs_date, {", ".join(f"avg({r}) FILTER (NOT isnan({r})) AS {r}" for _, r in _READINGS)}
FROM (SELECT DISTINCT * FROM weather_observations) o
WHERE city IN (SELECT city FROM state_climate) GROUP BY ALL
"""

# Per state and calendar month: mean daily readings, and the mean yearly peak less that mean.
MONTHLY_CLIMATE_NORMALS_SQL = f"""
WITH daily AS ({DAILY_READINGS_SQL}),
normals AS (
    SELECT city, month(obs_date) AS month, {", ".join(f"avg({r}) AS {r}" for _, r in _READINGS)} FROM daily GROUP BY ALL
),
yearly AS (
    SELECT city, year(obs_date) AS year, {", ".join(
        f"CASE WHEN count(DISTINCT month(obs_date)) FILTER ({r} IS NOT NULL) = 12 THEN max({r}) END AS {r}"
        for _, r in _READINGS)}
    FROM daily GROUP BY ALL
),
peaks AS (SELECT city, {", ".join(f"avg({r}) AS {r}" for _, r in _READINGS)} FROM yearly GROUP BY ALL)
SELECT c.state, c.city, m.month::INT AS month,
    {", ".join(f"n.{r} AS normal_{r}" for _, r in _READINGS)},
    {", ".join(f"p.{r} - n.{r} AS {r.replace('_', '_range_')}" for _, r in _READINGS)}
FROM state_climate c CROSS JOIN range(1, 13) m(month)
LEFT JOIN normals n ON n.city = c.city AND n.month = m.month LEFT JOIN peaks p ON p.city = c.city
"""


def _current_sql(profile) -> str:
    """The profile's events before imputation, counting only each record's newest version."""
    kept = _clean_sql(profile).replace("FROM disaster_events", f"FROM ({CURRENT_EVENT_VERSIONS_SQL})")
    return kept[:kept.index("grp AS (")].rstrip().rstrip(",")


# Episodes: an event opens one unless it starts at most a day after the latest end so far.
DISASTER_EPISODES_SQL = f"""
{_current_sql(BUDGET_PROFILE)},
starts AS (
    SELECT *, TRY_CAST(concat_ws('-', start_year, start_month, 1) AS DATE) AS start_month_1,
           TRY_CAST(concat_ws('-', start_year, start_month, start_day) AS DATE) AS start_date,
           TRY_CAST(concat_ws('-', end_year, end_month, 1) AS DATE) AS end_month_1,
           TRY_CAST(concat_ws('-', end_year, end_month, end_day) AS DATE) AS end_date
    FROM kept
),
days AS (
    SELECT dis_no, state, hazard, p_total_deaths AS deaths, p_total_damage_usd AS damage,
           CASE WHEN start_day IS NULL OR start_date IS NULL THEN start_month_1 ELSE start_date END AS first_day,
           CASE WHEN end_day IS NULL OR end_date IS NULL THEN last_day(end_month_1) ELSE end_date END AS end_day
    FROM starts WHERE start_year IS NOT NULL AND start_month IS NOT NULL AND start_month_1 IS NOT NULL
),
opened AS (
    SELECT *, greatest(first_day, end_day) AS last_day,
           first_day > max(greatest(first_day, end_day)) OVER (
               PARTITION BY state, hazard ORDER BY first_day, dis_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 AS opens
    FROM days
),
numbered AS (
    SELECT *, sum(CASE WHEN opens IS NULL OR opens THEN 1 ELSE 0 END) OVER (PARTITION BY state, hazard ORDER BY first_day, dis_no) AS episode
    FROM opened
)
SELECT min(dis_no) AS episode_id, state, hazard AS disaster_type, min(first_day) AS first_day, max(last_day) AS last_day,
       count(*) AS events, sum(deaths) AS total_deaths, sum(damage) AS total_damage
FROM numbered GROUP BY state, hazard, episode
UNION ALL
SELECT dis_no, state, hazard, NULL, NULL, 1, p_total_deaths, p_total_damage_usd
FROM starts WHERE start_year IS NULL OR start_month IS NULL OR start_month_1 IS NULL
"""

# Per event and measure: the daily values of the 14 days before its start.
EVENT_WEATHER_SQL = f"""
{_current_sql(BUDGET_PROFILE)},
started AS (
    SELECT dis_no, state, hazard, TRY_CAST(concat_ws('-', start_year, start_month, start_day) AS DATE) AS start_date FROM kept
    WHERE start_year IS NOT NULL AND start_month IS NOT NULL AND start_day IS NOT NULL
),
daily AS ({DAILY_READINGS_SQL}),
normals AS ({MONTHLY_CLIMATE_NORMALS_SQL}),
readings AS ({" UNION ALL ".join(
    f"SELECT n.state, d.obs_date, '{name}' AS measure, d.{r} AS reading, n.normal_{r} AS normal "
    f"FROM daily d JOIN normals n ON n.city = d.city AND n.month = month(d.obs_date) WHERE d.{r} IS NOT NULL" for name, r in _READINGS)})
SELECT e.dis_no, e.state, e.hazard AS disaster_type, e.start_date, m.measure, count(r.reading) AS days, avg(r.reading) AS mean_value,
       max(r.reading) AS peak_value, avg(r.normal) AS normal
FROM started e CROSS JOIN (VALUES ('rain'), ('temp'), ('wind')) m(measure)
LEFT JOIN readings r ON r.state = e.state AND r.measure = m.measure AND r.obs_date < e.start_date AND r.obs_date >= e.start_date - 14
WHERE e.start_date IS NOT NULL
GROUP BY ALL
"""

# Damage known at each age of an entry year, every version looked up anew for every year.
LOSS_DEVELOPMENT_SQL = f"""
{_current_sql(BUDGET_PROFILE)},
entered AS (SELECT dis_no, hazard, year(entry_date) AS entry_year FROM kept),
ended AS (SELECT year(max(last_update)) - 1 AS last_year FROM disaster_events),
ages AS (SELECT e.*, a.age FROM entered e, ended, range(0, 200) a(age) WHERE e.entry_year + a.age <= last_year),
numbers AS (SELECT DISTINCT dis_no, last_update, coalesce({_number('total_damage_kusd')}, 0) AS damage FROM disaster_events),
latest AS (
    SELECT a.dis_no, a.hazard, a.entry_year, a.age, coalesce(arg_max(n.damage, n.last_update), 0) AS damage
    FROM ages a LEFT JOIN numbers n ON n.dis_no = a.dis_no AND year(n.last_update) <= a.entry_year + a.age
    GROUP BY ALL
),
known AS (SELECT hazard, entry_year, age, count(*) AS events, sum(damage) AS damage FROM latest GROUP BY ALL),
growth AS (
    SELECT k.hazard, k.age, CASE WHEN sum(k.damage) = 0 THEN 1 ELSE sum(n.damage) / sum(k.damage) END AS growth
    FROM known k JOIN known n ON n.hazard = k.hazard AND n.entry_year = k.entry_year AND n.age = k.age + 1
    GROUP BY ALL
)
SELECT k.hazard AS disaster_type, k.entry_year, k.events, k.damage AS reported_damage, coalesce(product(g.growth), 1) AS growth_factor,
       k.damage * coalesce(product(g.growth), 1) AS expected_damage
FROM known k JOIN ended ON k.entry_year + k.age = last_year LEFT JOIN growth g ON g.hazard = k.hazard AND g.age >= k.age
GROUP BY k.hazard, k.entry_year, k.events, k.damage
"""

QUERIES = {
    "loss_development": LOSS_DEVELOPMENT_SQL,
    "disaster_episodes": DISASTER_EPISODES_SQL,
    "event_weather": EVENT_WEATHER_SQL,
    "monthly_climate_normals": MONTHLY_CLIMATE_NORMALS_SQL,
    "clean_events": CLEAN_EVENTS_SQL,
    "budget_clean_events": BUDGET_CLEAN_EVENTS_SQL,
    "vulnerability_baseline": VULNERABILITY_BASELINE_SQL,
    "vulnerability_scores": VULNERABILITY_SCORES_SQL,
    "hazard_occurrence_probability": HAZARD_OCCURRENCE_PROBABILITY_SQL,
    "total_risk_by_state": TOTAL_RISK_BY_STATE_SQL,
    "forecast_24h": FORECAST_24H_SQL,
    "forecast_quarantine": FORECAST_QUARANTINE_SQL,
    "state_weather": STATE_WEATHER_SQL,
    "budget_model_detail": BUDGET_MODEL_DETAIL_SQL,
    "budget_recommendations": BUDGET_RECOMMENDATIONS_SQL,
    "event_duplicate_audit": EVENT_DUPLICATE_AUDIT_SQL,
    "current_event_versions": CURRENT_EVENT_VERSIONS_SQL,
    "unparsable_measure_audit": UNPARSABLE_MEASURE_AUDIT_SQL,
    "hazard_spelling_audit": HAZARD_SPELLING_AUDIT_SQL,
    "rolling_event_years": ROLLING_EVENT_YEARS_SQL,
    "cleaning_profile_comparison": CLEANING_PROFILE_COMPARISON_SQL,
    "hazard_seasonality": HAZARD_SEASONALITY_SQL,
    "top_hazard_per_state": TOP_HAZARD_PER_STATE_SQL,
    "view_top_state_hazard": TOP_HAZARD_PER_STATE_SQL,
    "vulnerability_class": VULNERABILITY_CLASS_SQL,
    "most_vulnerable": MOST_VULNERABLE_SQL,
    "least_vulnerable": LEAST_VULNERABLE_SQL,
    "most_frequent_hazards": MOST_FREQUENT_HAZARDS_SQL,
    "highest_financial_exposure": HIGHEST_FINANCIAL_EXPOSURE_SQL,
    "highest_human_impact": HIGHEST_HUMAN_IMPACT_SQL,
    "risk_tier_summary": RISK_TIER_SUMMARY_SQL,
    "view_state_budget_summary": STATE_BUDGET_SUMMARY_SQL,
    "view_high_priority_risks": HIGH_PRIORITY_RISKS_SQL,
    "distinct_disaster_types": DISTINCT_DISASTER_TYPES_SQL,
    "state_anomaly_history": STATE_ANOMALY_HISTORY_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "state_loss_trend": STATE_LOSS_TREND_SQL,
    "state_risk_overview": STATE_RISK_OVERVIEW_SQL,
    "budget_vs_vulnerability": BUDGET_VS_VULNERABILITY_SQL,
}
