"""Historical vulnerability index: min-max scores, weighted components, index and dense rank.

These operators run on the pair table (one row per state and hazard), whose size is bounded by
the tracked states times hazards, so whole-table windows here touch a handful of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilscope.config import PAIR, VulnerabilityWeights
from perilscope.functions.numeric import min_max_scale

SCORE_COLUMNS = {
    "avg_damage": "damage_score",
    "avg_deaths": "deaths_score",
    "avg_affected": "affected_score",
    "avg_events_per_year": "frequency_score",
}

BASELINE_COLUMNS = (
    "state", "disaster_type", "total_events", "avg_damage", "median_damage", "avg_deaths",
    "avg_affected", "avg_events_per_year", "damage_score", "deaths_score", "affected_score",
    "frequency_score", "financial_vulnerability", "human_vulnerability", "base_vulnerability",
    "historical_vulnerability_index", "risk_rank",
)

SCORE_TABLE_COLUMNS = (
    "state", "disaster_type", "total_events", "avg_damage", "avg_deaths", "avg_affected",
    "avg_events_per_year", "historical_vulnerability_index", "risk_rank",
)


def min_max_scores(pairs: DataFrame, mapping: Mapping[str, str] = SCORE_COLUMNS) -> DataFrame:
    """Scale each column to [0, 1] over all pairs' non-null values (0 when constant)."""
    everything = Window.partitionBy()
    return pairs.withColumns({
        out: min_max_scale(F.col(src), F.min(src).over(everything), F.max(src).over(everything))
        for src, out in mapping.items()})


def vulnerability_components(df: DataFrame,
                             weights: VulnerabilityWeights = VulnerabilityWeights()) -> DataFrame:
    df = df.withColumn("financial_vulnerability", F.col("damage_score"))
    df = df.withColumn("human_vulnerability", F.lit(weights.deaths) * F.col("deaths_score")
                       + F.lit(weights.affected) * F.col("affected_score"))
    return df.withColumn("base_vulnerability",
                         F.lit(weights.financial) * F.col("financial_vulnerability")
                         + F.lit(weights.human) * F.col("human_vulnerability"))


def vulnerability_index(df: DataFrame,
                        weights: VulnerabilityWeights = VulnerabilityWeights()) -> DataFrame:
    return df.withColumn("historical_vulnerability_index",
                         F.col("base_vulnerability") * F.col("frequency_score")
                         * F.lit(weights.scale))


def risk_rank(df: DataFrame, column: str = "historical_vulnerability_index") -> DataFrame:
    """Dense rank by the index, highest first; a null index gets a null rank."""
    order = Window.orderBy(F.col(column).desc_nulls_last())
    return df.withColumn("risk_rank", F.when(F.col(column).isNotNull(),
                                             F.dense_rank().over(order).cast("long")))


def vulnerability_baseline(baseline: DataFrame,
                           weights: VulnerabilityWeights = VulnerabilityWeights()) -> DataFrame:
    """The historical_baseline table from a hazard baseline."""
    df = baseline.withColumn("median_damage", F.col("avg_damage"))
    df = min_max_scores(df)
    df = vulnerability_components(df, weights)
    df = vulnerability_index(df, weights)
    df = risk_rank(df)
    return df.select(*BASELINE_COLUMNS)


def exclude_pairs(scores: DataFrame, pairs: Sequence[tuple[str, str]],
                  keys: Sequence[str] = PAIR) -> DataFrame:
    """Remove the listed pairs (exact match) without re-ranking."""
    if not pairs:
        return scores
    spark = scores.sparkSession
    drop = spark.createDataFrame([tuple(p) for p in pairs], "state string, disaster_type string")
    return scores.join(F.broadcast(drop), list(keys), "left_anti")


def vulnerability_scores(baseline: DataFrame, excluded: Sequence[tuple[str, str]]) -> DataFrame:
    """Publishable nine-column scores with the chosen pairs removed after ranking."""
    return exclude_pairs(baseline.select(*SCORE_TABLE_COLUMNS), excluded)
