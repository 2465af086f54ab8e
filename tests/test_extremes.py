"""Fitted tails against known parameters, a plain search for the likeliest ones, and plain order statistics."""

import math

import numpy as np
import pytest

from perilscope import jobs
from perilscope.config import BUDGET_PROFILE
from perilscope.operators.clean import select_events
from perilscope.operators.extremes import extreme_damages
from perilscope.operators.versions import latest_per_key
from perilscope.sources import tables


def log_likelihood(x, shape, scale):
    if shape == 0:
        return -len(x) * math.log(scale) - x.sum() / scale
    inside = 1 + shape * x / scale
    return -math.inf if inside.min() <= 0 else -len(x) * math.log(scale) - (1 / shape + 1) * np.log(inside).sum()


def likeliest(x):
    """The largest likelihood over a fine grid of shapes and scales, narrowed three times."""
    low, high, best = (-0.5, math.log(x.mean() * 1e-4)), (8.0, math.log(x.mean() * 1e3)), None
    for _ in range(6):
        grid = [(log_likelihood(x, a, math.exp(b)), a, b) for a in np.linspace(low[0], high[0], 60) for b in np.linspace(low[1], high[1], 60)]
        best = max(grid)
        width = (high[0] - low[0]) / 20, (high[1] - low[1]) / 20
        low, high = (max(-0.5, best[1] - width[0]), best[2] - width[1]), (best[1] + width[0], best[2] + width[1])
    return best[0]


def check(rows, damages):
    assert {r.state for r in rows} == set(damages)
    for r in rows:
        own = np.sort(damages[r.state])
        threshold = own[-(-9 * len(own) // 10) - 1]
        x = own[own > threshold] - threshold
        assert (r.damages, r.median_damage, r.threshold, r.excesses) == (len(own), pytest.approx(np.median(own)), threshold, len(x))
        if not len(x):
            assert (r["shape"], r.scale, r.once_in_100, r.severe_factor) == (None,) * 4
            continue
        assert r["shape"] >= -0.5 and log_likelihood(x, r["shape"], r.scale) >= likeliest(x) - 0.01
        m = max(1, 100 * len(x) / len(own))
        beyond = r.scale * (m ** r["shape"] - 1) / r["shape"] if r["shape"] else r.scale * math.log(m)
        assert r.once_in_100 == pytest.approx(threshold + beyond) and r.severe_factor == pytest.approx(r.once_in_100 / np.median(own))


def test_job_on_whole_tables(spark, sf001, odd):
    for root in (sf001, odd):
        current = latest_per_key(tables.disaster_events(spark, root), "dis_no", "last_update")
        damages = {}
        for r in select_events(current, BUDGET_PROFILE).where("total_damage_usd > 0").collect():
            damages.setdefault(r.state, []).append(r.total_damage_usd)
        check(jobs.extreme_damages(spark, root).collect(), damages)


def test_known_parameters_and_odd_states(spark):
    rng = np.random.default_rng(1)
    damages = {f"shape {s}": (100 + (rng.random(30_000) ** -s - 1) / s).tolist() for s in (-0.3, 0.4, 1.2)}
    damages |= {"one": [5.0], "equal": [3.0] * 30, "two": [1.0] * 18 + [2.0, 9.0], "ten": [float(i) for i in range(1, 11)]}
    frame = spark.createDataFrame([(s, d) for s, own in damages.items() for d in own], "state string, damage double")
    rows = extreme_damages(frame).collect()
    check(rows, damages)
    for r in rows:
        if r.state.startswith("shape"):
            s = float(r.state.split()[1])
            assert r["shape"] == pytest.approx(s, abs=0.12)
            assert r.once_in_100 == pytest.approx(100 + (100 ** s - 1) / s, rel=0.15)
