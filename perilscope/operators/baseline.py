"""Per (state, hazard) history: event counts, impact medians, yearly frequency and span."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.config import PAIR, MedianSettings
from perilscope.operators.quantiles import exact_medians


def yearly_counts(events: DataFrame, keys: Sequence[str] = PAIR) -> DataFrame:
    """Event count per pair and start year, null years kept as their own row."""
    return events.groupBy(*keys, "start_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_affected").alias("affected_sum"),
        F.count("total_affected").alias("affected_n"))


def observed_span(events: DataFrame, keys: Sequence[str] = PAIR) -> DataFrame:
    """Per pair its event count and first and last start year."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_events"), F.min("start_year").alias("first_year"),
                                     F.max("start_year").alias("last_year"))


def hazard_baseline(events: DataFrame, keys: Sequence[str] = PAIR, medians: DataFrame | None = None,
                    settings: MedianSettings = MedianSettings()) -> DataFrame:
    """Baseline per pair from clean events.

    total_events counts every row (null years too); avg_damage and avg_deaths are medians;
    avg_affected is a mean; avg_events_per_year is the mean count over the pair's years that had
    an event; first_year/last_year bound the non-null start years.  One pass over the events
    builds a (pair, year) table that all of these roll up from; ``medians`` may supply the
    per-pair medians of total_damage_usd and total_deaths when they are already known.
    """
    keys = list(keys)
    per_year = yearly_counts(events, keys)
    known = F.col("start_year").isNotNull()
    summary = per_year.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("total_events"),
        F.try_divide(F.sum("affected_sum"), F.sum("affected_n")).alias("avg_affected"),
        F.avg(F.when(known, F.col("n"))).alias("avg_events_per_year"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"))
    if medians is None:
        medians = exact_medians(events, keys, ["total_damage_usd", "total_deaths"], settings)
    med = medians.select(*keys, F.col("total_damage_usd").alias("avg_damage"),
                         F.col("total_deaths").alias("avg_deaths"))
    # Both sides have one row per pair; the pair count is bounded by states times hazards.
    return summary.join(F.broadcast(med), keys, "left").select(
        *keys, "total_events", "avg_damage", "avg_deaths", "avg_affected", "avg_events_per_year",
        "first_year", "last_year")
