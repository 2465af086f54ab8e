"""The budget backtest against the model run separately on each year's earlier events."""

import pytest
from pyspark.sql import functions as F

from perilscope import jobs
from perilscope.config import BUDGET_PROFILE
from perilscope.operators.clean import select_events
from perilscope.operators.risk import WEATHER_FIELDS, budget_model
from perilscope.operators.versions import latest_per_key
from perilscope.plans.budget import budget_baseline
from perilscope.sources import tables


def test_backtest_matches_single_years(spark, sf001):
    got = {(r.test_year, r.state, r.disaster_type): r for r in jobs.budget_backtest(spark, sf001).collect()}
    assert {year for year, _, _ in got} == set(range(2001, 2026))
    current = latest_per_key(tables.disaster_events(spark, sf001), "dis_no", "last_update")
    for year in (2001, 2019):
        baseline = budget_baseline(current.where(F.col("start_year") < year))
        calm = baseline.select("state").distinct().withColumns({name: F.lit(0.0) for name in WEATHER_FIELDS})
        want = {(year, r.state, r.disaster_type): r for r in budget_model(baseline, calm).collect()}
        assert want and set(want) == {k for k, r in got.items() if k[0] == year and r.poisson_prob is not None}
        for key, r in want.items():
            assert got[key].recommended_budget == pytest.approx(r.recommended_budget)
            assert got[key].poisson_prob == pytest.approx(r.poisson_prob)
        damages = {}
        for r in select_events(current.where(F.col("start_year") == year), BUDGET_PROFILE).collect():
            damages.setdefault((year, r.state, r.disaster_type), []).append(r.total_damage_usd)
        for key, r in got.items():
            if key[0] == year:
                own = damages.get(key, [])
                recorded = sum(d for d in own if d is not None)
                assert (r.events, r.unrecorded, r.recorded_damage) == (len(own), own.count(None), pytest.approx(recorded))
                if r.recommended_budget is None:
                    assert r.shortfall is None
                else:
                    assert r.shortfall == pytest.approx(max(recorded - r.recommended_budget, 0))
