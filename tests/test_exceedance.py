"""Yearly damages by return period against the exact distribution of small made-up histories."""

import numpy as np
import pytest

from perilscope import jobs
from perilscope.plans.exceedance import exceeded_losses, loss_exceedance

SCHEMA = "state string, disaster_type string, start_year int, total_damage_usd double"


def loss_distribution(pairs, size):
    """P(L = 0 .. size - 1) of (yearly rate, whole-number damages) pairs, by their generating functions."""
    exponent = np.zeros(size, complex)
    for rate, damages in pairs:
        exponent += rate * (np.fft.fft(np.bincount(damages, minlength=size) / len(damages)) - 1)
    return np.fft.ifft(np.exp(exponent)).real


def test_losses_lie_where_the_exact_distribution_allows(spark):
    flood, storm = [10, 10, 10, 50, 400, None], [7, 1000]
    rows = [("A", "flood", 2001 + i % 4, d) for i, d in enumerate(flood)] + [("A", "storm", 1990 + 9 * i, d) for i, d in enumerate(storm)]
    rows += [("A", "earthquake", None, 5000), ("B", "flood", None, 30), ("C", "flood", 2000, 60), ("C", "flood", 2001, 60), ("D", "storm", 2000, None)]
    rows = [(*r[:3], None if r[3] is None else float(r[3])) for r in rows]
    got = loss_exceedance(spark.createDataFrame(rows, SCHEMA)).collect()
    exact = {"A": [(6 / 4, [d or 0 for d in flood]), (2 / 10, storm)], "B": [], "C": [(1.0, [60])], "D": [(1.0, [0])]}
    assert sorted((r.state, r.return_period) for r in got) == [(s, t) for s in "ABCD" for t in (2, 5, 10, 25, 50, 100, 200)]
    for r in got:
        mean = sum(rate * np.mean(damages) for rate, damages in exact[r.state])
        assert r.mean_annual_loss == pytest.approx(mean)
        chance, loss = loss_distribution(exact[r.state], 1 << 15), int(r.annual_loss)
        assert loss == r.annual_loss
        assert chance[:loss + 1].sum() >= 1 - 1.1 / r.return_period - 1e-9 and chance[:loss].sum() <= 1 - 0.9 / r.return_period + 1e-9


@pytest.mark.parametrize("damages, rate", [
    ([60] * 5, 300.0), (list(range(1, 400)) + [30_000], 40.0), ([1, 2, 3, 1_000_000_000], 0.9), ([5, 7], 0.01), ([0, 0, 9], 25.0)])
def test_losses_of_busy_and_uneven_histories(damages, rate):
    periods = (2, 5, 10, 25, 50, 100, 200)
    values, counts = np.unique(damages, return_counts=True)
    got = exceeded_losses(values.astype(float), rate * counts / len(damages), periods)
    far = 1_000_000_000
    small, huge = [d for d in damages if d < far], sum(d == far for d in damages) * rate / len(damages)
    exact = loss_distribution([(rate * len(small) / len(damages), small)], 1 << 20) * np.exp(-huge)
    for period, loss in zip(periods, got):
        assert got == sorted(got)
        if loss < len(exact):
            assert exact[:int(loss) + 1].sum() >= 1 - 1.1 / period - 1e-9 and exact[:int(np.ceil(loss))].sum() <= 1 - 0.9 / period + 1e-9
        else:
            assert loss >= far and exact.sum() < 1 - 0.9 / period


def test_no_events(spark):
    assert loss_exceedance(spark.createDataFrame([], SCHEMA)).count() == 0


def test_means_agree_with_the_rates(spark, sf001):
    got = jobs.state_loss_exceedance(spark, sf001).toPandas()
    rates = jobs.hazard_occurrence_probability(spark, sf001).toPandas().set_index(["state", "disaster_type"]).poisson_lambda
    damages = jobs.budget_clean_events(spark, sf001).toPandas().fillna({"total_damage_usd": 0}).groupby(["state", "disaster_type"]).total_damage_usd.mean()
    means = (rates * damages).groupby("state").sum()
    for state, own in got.groupby("state"):
        assert own.mean_annual_loss.tolist() == pytest.approx([means[state]] * 7)
        assert own.sort_values("return_period").annual_loss.is_monotonic_increasing
    assert set(got.state) == set(means.index)
