"""The yearly damage that a state exceeds once in so many years, from the distribution of yearly sums."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.config import PAIR
from perilscope.operators.baseline import observed_span
from perilscope.operators.risk import poisson_rate
from perilscope.session import materialize

#: Steps between zero and the largest yearly sum that one look at the distribution tells apart.
STEPS = 1 << 18
#: Damages of one state are told apart where they differ by more than one part in this many.
PRECISION = 1 << 14


def yearly_sums(damage: np.ndarray, rate: np.ndarray, step: float) -> tuple[np.ndarray, np.ndarray]:
    """(chance, mean) of the yearly sums near each of ``STEPS`` multiples of ``step``.

    Each damage comes a Poisson-distributed number of times a year.  The transform of the sum is the
    exponential of the damages' own; chances are damped before it, so that sums beyond the last
    step don't come back at the first.  A damage between two steps is shared by both, which keeps
    its mean.  ``mean`` is the mean of the exact sums behind each chance: sums of x have the weight
    of all ways to reach x by one more damage.
    """
    size = 4 * STEPS
    inside = damage / step < STEPS - 1
    place, upper = np.divmod(damage[inside] / step, 1.0)
    place = place.astype(np.int64)
    damping = np.exp(-20.0 / size * np.arange(STEPS))

    def transformed(weights: np.ndarray) -> np.ndarray:
        spread = np.bincount(place, weights * (1 - upper), STEPS) + np.bincount(place + 1, weights * upper, STEPS)
        return np.fft.rfft(spread * damping, size)

    sums = np.exp(transformed(rate[inside]) - rate.sum())
    chance = np.fft.irfft(sums, size)[:STEPS] / damping
    weighted = np.fft.irfft(sums * transformed((rate * damage)[inside]), size)[:STEPS] / damping
    return chance, weighted / np.maximum(chance, 1e-300)


def exceeded_losses(damage: np.ndarray, rate: np.ndarray, return_periods: Sequence[int]) -> list[float]:
    """For each return period T, ascending: the smallest yearly sum that at most one year in T exceeds.

    The first look reaches beyond the largest T; sums that lie close to zero there are looked at
    again in finer steps.
    """
    damage, rate = damage[damage > 0], rate[damage > 0]
    if not len(damage):
        return [0.0] * len(return_periods)
    rare = np.log(100.0 * max(return_periods))  # Bernstein's bound: a larger sum comes less than once in 100 T years
    reach = rate @ damage + np.sqrt(2 * rare * (rate @ damage**2)) + damage.max() * rare / 3
    losses: list[float] = []
    for period in sorted(return_periods, reverse=True):
        while True:
            step = reach / (STEPS - 2)
            chance, mean = yearly_sums(damage, rate, step)
            at = int(np.searchsorted(np.cumsum(chance), 1 - 1 / period))
            nearer = (at + 10 + 5 * rate.sum() ** 0.5) * step  # sums stray from their step by the damages shared
            if nearer > reach / 8 or step * 4096 <= damage.min():
                break
            reach = nearer
        losses.append(round(float(mean[at]), 3) + 0.0)
    return np.maximum.accumulate(losses[::-1]).tolist()


def loss_exceedance(events: DataFrame, return_periods: Sequence[int] = (2, 5, 10, 25, 50, 100, 200)) -> DataFrame:
    """Per state and return period T: the damage that a year exceeds with probability 1 / T, and the mean.

    A pair's events come at its observed yearly rate, with damages drawn from those recorded (null
    is 0); pairs without any start year add nothing.  Spark sums the rates up per damage; damages of
    a state that agree in their first 14 binary digits become one, their mean.  So the rows that
    one state's distribution is computed from have a bound that the number of events doesn't move.
    """
    periods = sorted(return_periods)
    rows = materialize(events.select(*PAIR, "start_year", F.coalesce(F.col("total_damage_usd").cast("double"), F.lit(0.0)).alias("damage")), "damages")
    pairs = poisson_rate(observed_span(rows)).select(*PAIR, (F.col("poisson_lambda") / F.col("total_events")).alias("rate"))
    counts = rows.groupBy(*PAIR, "damage").agg(F.count(F.lit(1)).alias("n"))
    rates = counts.join(F.broadcast(pairs), list(PAIR)).withColumn("rate", F.coalesce(F.col("rate") * F.col("n"), F.lit(0.0)))
    octave = F.floor(F.log2(F.greatest("damage", F.lit(1e-9))))
    digits = F.floor(F.col("damage") / F.pow(F.lit(2.0), octave) * PRECISION)
    mean = F.sum(F.col("rate") * F.col("damage")) / F.sum("rate")
    alike = rates.groupBy("state", octave.alias("octave"), digits.alias("digits")).agg(
        F.sum("rate").alias("rate"), F.sum(F.col("rate") * F.col("damage")).alias("yearly"),
        F.when((F.min("damage") == F.max("damage")) | (F.sum("rate") == 0), F.min("damage")).otherwise(mean).alias("damage"))

    def of_state(batch: pd.DataFrame) -> pd.DataFrame:
        losses = exceeded_losses(batch["damage"].to_numpy(), batch["rate"].to_numpy(), periods)
        return pd.DataFrame({"state": batch["state"].iloc[0], "return_period": periods, "annual_loss": losses,
                             "mean_annual_loss": batch["yearly"].sum()})

    return alike.groupBy("state").applyInPandas(of_state, "state string, return_period int, annual_loss double, mean_annual_loss double")
