"""How bad a single disaster can get: the tail of each state's damages, fitted by maximum likelihood."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.config import MedianSettings
from perilscope.operators.quantiles import exact_quantiles
from perilscope.session import materialize

#: Candidates tried in one pass over the excesses, and passes; each pass searches between two neighbours.
CANDIDATES, PASSES = 40, 7
LEAST_SHAPE = -0.5


def thresholds(damages: DataFrame, percent: int, settings: MedianSettings = MedianSettings()) -> DataFrame:
    """Per state: damages, median_damage and the smallest damage that ``percent`` % of them don't exceed."""
    found = exact_quantiles(damages, ["state"], "damage", (0.5, percent / 100), settings)
    near = found.groupBy("state").agg(F.max(F.when(F.col("_i") == 0, F.col("quantile"))).alias("median_damage"),
                                      F.max(F.when(F.col("_i") == 1, F.col("quantile"))).alias("near"), F.max("_n").alias("damages"))
    # the quantile lies between two neighbouring damages; the threshold is one of them
    damage = F.col("damage")
    sides = damages.join(F.broadcast(near), "state").groupBy("state", "damages", "median_damage").agg(
        F.max(F.when(damage <= F.col("near"), damage)).alias("below"), F.min(F.when(damage >= F.col("near"), damage)).alias("above"),
        F.count_if(damage <= F.col("near")).alias("n_below"))
    enough = 100 * F.col("n_below") >= percent * F.col("damages")
    return sides.select("state", "damages", "median_damage", F.when(enough, F.col("below")).otherwise(F.col("above")).alias("threshold"))


def first_candidates(largest: float) -> np.ndarray:
    """Ratios shape / scale to try first, for excesses with mean 1."""
    falling = -(1 - np.geomspace(1, 1e-6, CANDIDATES // 3 + 1)[1:]) / largest
    return np.sort(np.concatenate([falling, [0.0], np.geomspace(1e-3, 1e6, CANDIDATES - len(falling) - 1)]))


def shapes_and_likelihoods(ratios: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each ratio the likeliest shape and its log-likelihood per excess, from the mean of log(1 + ratio x)."""
    flat = ratios == 0
    shape = np.where(flat, 0.0, np.maximum(logs, LEAST_SHAPE))
    safe, ratio = np.where(flat, 1.0, shape), np.where(flat, 1.0, ratios)
    return shape, np.where(flat, -1.0, -np.log(safe / ratio) - (1 / safe + 1) * logs)


def tail_fits(excesses: DataFrame) -> list[tuple[str, float, float]]:
    """(state, shape, scale) of the generalised Pareto distribution that makes the ``excesses`` (state, excess, n) likeliest.

    With the ratio shape / scale given, the likeliest shape follows from one sum over the excesses.  So
    each pass sums up a row of ratios for all states at once, and the next one looks between the best
    ratio's neighbours.  Only these sums, a few numbers per state, reach the driver.
    """
    spark = excesses.sparkSession
    stats = excesses.groupBy("state").agg(F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("excess")) / F.sum("n")).alias("mean"),
                                          F.max("excess").alias("largest")).collect()
    ratios = {r.state: first_candidates(r.largest / r.mean) for r in stats}
    size, means, best = {r.state: r.n for r in stats}, {r.state: r.mean for r in stats}, {}
    for _ in range(PASSES if stats else 0):
        tried = F.broadcast(spark.createDataFrame([(s, means[s], ratios[s].tolist()) for s in ratios], "state string, mean double, ratios array<double>"))
        x = F.col("excess") / F.col("mean")
        sums = [F.sum(F.col("n") * F.log1p(F.get("ratios", F.lit(i)) * x)) for i in range(CANDIDATES)]
        for state, logs in excesses.join(tried, "state").groupBy("state").agg(F.array(*sums).alias("logs")).collect():
            shape, likelihood = shapes_and_likelihoods(ratios[state], np.array(logs) / size[state])
            i = int(np.argmax(likelihood))
            best[state] = (float(shape[i]), means[state] * float(shape[i] / ratios[state][i] if ratios[state][i] else 1.0))
            ratios[state] = np.linspace(ratios[state][max(i - 1, 0)], ratios[state][min(i + 1, CANDIDATES - 1)], CANDIDATES)
    return [(state, *fit) for state, fit in best.items()]


def extreme_damages(damages: DataFrame, percent: int = 90, return_damages: int = 100) -> DataFrame:
    """Per state of ``damages`` (state, damage), the damage that one in ``return_damages`` exceeds, also beyond the record.

    The excesses over the threshold follow a generalised Pareto distribution.  ``severe_factor`` compares
    that damage with the median one.  The fitted columns are null for a state without an excess.
    """
    damages = materialize(damages, "damages")
    limits = materialize(thresholds(damages, percent), "thresholds")
    excess = F.col("damage") - F.col("threshold")
    excesses = materialize(damages.join(F.broadcast(limits), "state").where(excess > 0).groupBy("state", excess.alias("excess"))
                           .agg(F.count("*").alias("n")), "excesses")
    fits = damages.sparkSession.createDataFrame(tail_fits(excesses), "state string, shape double, scale double")
    counts = excesses.groupBy("state").agg(F.sum("n").alias("excesses"))
    m, shape, scale = F.greatest(F.lit(return_damages) * F.col("excesses") / F.col("damages"), F.lit(1.0)), F.col("shape"), F.col("scale")
    beyond = F.when(shape == 0, scale * F.log(m)).otherwise(scale * F.try_divide(F.pow(m, shape) - 1, shape))
    return (limits.join(counts, "state", "left").join(fits, "state", "left").withColumn("excesses", F.coalesce("excesses", F.lit(0)))
            .withColumn("once_in_100", F.col("threshold") + beyond)
            .select("state", "damages", "median_damage", "threshold", "excesses", "shape", "scale", "once_in_100",
                    (F.col("once_in_100") / F.col("median_damage")).alias("severe_factor")))
