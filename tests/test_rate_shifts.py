"""Periods of steady event rate against a search over all ways to cut short series."""

import math
import random
from itertools import combinations

from perilscope import jobs
from perilscope.operators.rate_shifts import best_periods, hazard_rate_shifts
from perilscope.operators.versions import latest_per_key
from perilscope.config import BUDGET_PROFILE
from perilscope.operators.clean import select_events
from perilscope.sources import tables


def score(counts, starts):
    total = 0.0
    for a, b in zip(starts, [*starts[1:], len(counts)]):
        n = sum(counts[a:b])
        total += n * math.log(n / (b - a)) - n if n else 0.0
    return total - math.log(len(counts)) * (len(starts) - 1)


def test_all_cuts_of_short_series():
    rng = random.Random(3)
    for _ in range(150):
        counts = [rng.choice([0, 0, 1, 2, rng.randint(0, 30)]) for _ in range(rng.randint(1, 10))]
        cuts = [[0, *c] for k in range(len(counts)) for c in combinations(range(1, len(counts)), k)]  # fewer periods, then earlier boundaries first
        top = max(score(counts, c) for c in cuts)
        assert best_periods(counts) == next(c for c in cuts if score(counts, c) > top - 1e-9)


def test_job_covers_all_years(spark, sf001):
    current = latest_per_key(tables.disaster_events(spark, sf001), "dis_no", "last_update")
    events = select_events(current, BUDGET_PROFILE).where("start_year is not null").select("state", "disaster_type", "start_year").collect()
    years = range(min(e.start_year for e in events), max(e.start_year for e in events) + 1)
    found = {}
    for r in jobs.hazard_rate_shifts(spark, sf001).collect():
        found.setdefault((r.state, r.disaster_type), []).append(r)
    assert set(found) == {(e.state, e.disaster_type) for e in events}
    for pair, own in found.items():
        own.sort(key=lambda r: r.first_year)
        assert [y for r in own for y in range(r.first_year, r.last_year + 1)] == list(years)
        counts = [sum(e.start_year == y and (e.state, e.disaster_type) == pair for e in events) for y in years]
        assert [r.first_year - years[0] for r in own] == best_periods(counts)
        assert all(r.events == sum(counts[r.first_year - years[0]:r.last_year - years[0] + 1]) and
                   abs(r.yearly_events - r.events / (r.last_year - r.first_year + 1)) < 1e-9 for r in own)


def test_no_events(spark):
    assert hazard_rate_shifts(spark.createDataFrame([], "state string, disaster_type string, start_year int")).count() == 0
