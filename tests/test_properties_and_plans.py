"""Plan shape and properties that must hold whatever the data: no Python evaluation in any job,
no window without partition keys over event rows, bounded scores and probabilities, imputation
that keeps rows and present values, and results that do not depend on partitioning."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from perilscope import jobs
from perilscope.config import VULNERABILITY_PROFILE
from perilscope.operators.clean import clean_events as clean_profile_events
from perilscope.operators.clean import select_events
from perilscope.sources import tables
from tests.compare import assert_same_rows

BATCH_JOBS = [
    "forecast_slots", "forecast_24h", "forecast_quarantine", "forecast_fetch_health",
    "state_anomaly_history", "state_weather_history", "budget_history",
    "tier_changes_between_runs", "profile_schema", "profile_summary", "profile_nulls",
    "distinct_disaster_types", "preview_rows", "approx_profile_distinct", "event_state_tags",
    "hazard_spelling_audit", "clean_events", "vulnerability_baseline", "vulnerability_scores",
    "budget_clean_events", "hazard_occurrence_probability", "state_weather",
    "budget_model_detail", "budget_recommendations", "multi_state_event_audit",
    "unmatched_location_audit", "unparsable_measure_audit", "imputation_audit",
    "event_duplicate_audit", "current_event_versions", "approx_hazard_baseline",
    "risk_tier_summary", "total_risk_by_state", "top_hazard_per_state", "percent_of_state_risk",
    "vulnerability_class", "most_vulnerable", "least_vulnerable", "most_frequent_hazards",
    "highest_financial_exposure", "highest_human_impact", "rolling_event_rows",
    "rolling_event_years", "state_risk_overview", "budget_vs_vulnerability",
    "cleaning_profile_comparison", "hazard_seasonality", "state_loss_trend",
    "budget_weather_sensitivity", "worst_week_budget",
]

# Jobs whose windows run over event rows (or per-event derivations), not over pair tables.
EVENT_LEVEL_JOBS = [
    "clean_events", "budget_clean_events", "event_state_tags", "current_event_versions",
    "event_duplicate_audit", "rolling_event_rows", "rolling_event_years", "hazard_seasonality",
    "state_loss_trend", "imputation_audit", "unparsable_measure_audit", "profile_summary",
]

PYTHON_NODE = re.compile(r"EvalPython|PythonUDF|InPandas|ArrowPython|PythonMapIn")


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "extended")


def physical_nodes(df):
    """Every node of the physical plan (before adaptive re-planning), subqueries included."""
    stack = [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        yield node
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
        subqueries = node.subqueries()
        stack.extend(subqueries.apply(i) for i in range(subqueries.size()))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not PYTHON_NODE.search(text), name


@pytest.mark.parametrize("name", EVENT_LEVEL_JOBS)
def test_event_windows_are_partitioned(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    windows = [n for n in physical_nodes(df) if n.nodeName() == "Window"]
    assert all(not w.partitionSpec().isEmpty() for w in windows), name


def frame(df):
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def test_scores_and_probabilities_are_bounded(spark, sf001):
    base = frame(jobs.vulnerability_baseline(spark, sf001))
    for c in ("damage_score", "deaths_score", "affected_score", "frequency_score",
              "financial_vulnerability", "human_vulnerability", "base_vulnerability"):
        values = base[c].dropna()
        assert ((values >= 0) & (values <= 1)).all(), c
    index = base.historical_vulnerability_index.dropna()
    assert ((index >= 0) & (index <= 100)).all()
    detail = frame(jobs.budget_model_detail(spark, sf001))
    p = detail.composite_prob.dropna()
    assert ((p >= 0) & (p <= 0.98)).all()
    assert (detail.poisson_prob.dropna() < 1).all()


def test_imputation_keeps_rows_and_present_values(spark, sf001):
    raw = tables.disaster_events(spark, sf001)
    selected = select_events(raw, VULNERABILITY_PROFILE)
    filled = clean_profile_events(raw, VULNERABILITY_PROFILE)
    assert filled.count() == selected.count()
    others = [c for c in selected.columns if c not in VULNERABILITY_PROFILE.measures]
    for measure in VULNERABILITY_PROFILE.measures:
        present = selected.where(F.col(measure).isNotNull()).select(*others, measure)
        assert present.exceptAll(filled.select(*others, measure)).count() == 0, measure


def test_state_shares_add_up_to_one_hundred(spark, sf001):
    shares = frame(jobs.percent_of_state_risk(spark, sf001))
    for state, group in shares.groupby("state"):
        values = group.percent_of_state_risk.dropna()
        if len(values):
            assert abs(values.sum() - 100) <= 0.01 * len(values), state


@pytest.mark.parametrize("name", ["vulnerability_baseline", "budget_recommendations",
                                  "rolling_event_rows", "profile_summary", "state_loss_trend",
                                  "budget_weather_sensitivity"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = frame(getattr(jobs, name)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = frame(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(many, one, columns=list(one.columns))
