"""Reports over the published pair tables: state totals, top hazards, shares, classes, rankings,
rolling event counts and cross-profile comparisons.

Inputs are pair tables (bounded by states times hazards) except the rolling counts, which read
clean events and reduce them to (pair, year) counts before any window runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilscope.config import (HIGH_PRIORITY_TIERS, PAIR, VULNERABILITY_CLASS_DEFAULT,
                               VULNERABILITY_CLASSES)

INDEX = "historical_vulnerability_index"


def total_risk_by_state(scores: DataFrame) -> DataFrame:
    """Sum of each state's non-null indexes (null when all are null), largest first."""
    return (scores.groupBy("state").agg(F.sum(INDEX).alias("total_state_risk"))
            .orderBy(F.col("total_state_risk").desc_nulls_last(), F.col("state")))


def top_hazard_per_state(scores: DataFrame) -> DataFrame:
    """Each state's pairs tied for the largest index (nulls rank below every number)."""
    order = Window.partitionBy("state").orderBy(F.col(INDEX).desc_nulls_last())
    return (scores.withColumn("hazard_rank", F.rank().over(order).cast("long"))
            .where(F.col("hazard_rank") == 1)
            .select("state", "disaster_type", INDEX, "hazard_rank"))


def percent_of_state_risk(scores: DataFrame) -> DataFrame:
    """Index / state total x 100, rounded half away from zero at 2 places; null on a 0 total."""
    total = F.sum(INDEX).over(Window.partitionBy("state"))
    share = F.when(total == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col(INDEX), total) * F.lit(100.0))
    return scores.select("state", "disaster_type", INDEX,
                         F.round(share, 2).alias("percent_of_state_risk"))


def vulnerability_class(scores: DataFrame) -> DataFrame:
    """High / Medium / Low Risk by inclusive thresholds; a null index is Low Risk."""
    expr: Column | None = None
    for threshold, label in VULNERABILITY_CLASSES:
        cond = F.col(INDEX) >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return scores.select("state", "disaster_type", INDEX,
                         expr.otherwise(F.lit(VULNERABILITY_CLASS_DEFAULT)).alias("risks"))


def ranked(df: DataFrame, order: Sequence[Column], columns: Sequence[str],
           k: int | None = None) -> DataFrame:
    """Rows in ``order`` (ties broken by state and hazard) with a 1-based ``position``.

    With ``k`` only the first k rows are kept (a top-k sort); the position window then runs on
    at most k rows.
    """
    full_order = [*order, F.col("state").asc(), F.col("disaster_type").asc()]
    if k is not None:
        df = df.orderBy(*full_order).limit(k)
    numbered = df.withColumn("position", F.row_number().over(Window.orderBy(*full_order))
                             .cast("int"))
    return numbered.select("position", *columns).orderBy("position")


def most_vulnerable(baseline: DataFrame, k: int = 10) -> DataFrame:
    return ranked(baseline, [F.col(INDEX).desc_nulls_last()], baseline.columns, k)


def least_vulnerable(baseline: DataFrame, k: int = 5) -> DataFrame:
    return ranked(baseline, [F.col(INDEX).asc_nulls_last()], baseline.columns, k)


def most_frequent_hazards(baseline: DataFrame) -> DataFrame:
    return ranked(baseline, [F.col("avg_events_per_year").desc_nulls_last()],
                  ["state", "disaster_type", "avg_events_per_year"])


def highest_financial_exposure(baseline: DataFrame) -> DataFrame:
    return ranked(baseline, [F.col("avg_damage").desc_nulls_last()],
                  ["state", "disaster_type", "avg_damage"])


def highest_human_impact(baseline: DataFrame) -> DataFrame:
    return ranked(baseline, [F.col("avg_deaths").desc_nulls_last()],
                  ["state", "disaster_type", "avg_deaths", "avg_affected"])


def state_budget_summary(budget: DataFrame) -> DataFrame:
    return budget.groupBy("state").agg(
        F.sum("recommended_budget").alias("total_required_budget"),
        F.avg("composite_prob").alias("avg_occurrence_probability"))


def high_priority_risks(budget: DataFrame) -> DataFrame:
    return budget.where(F.col("risk_tier").isin(*HIGH_PRIORITY_TIERS))


def rolling_event_years(events: DataFrame, years: int = 5) -> DataFrame:
    """Per pair and active year: its event count and the count over the last ``years`` years."""
    per_year = (events.where(F.col("start_year").isNotNull())
                .groupBy(*PAIR, "start_year").agg(F.count(F.lit(1)).alias("events_in_year")))
    window = Window.partitionBy(*PAIR).orderBy("start_year").rangeBetween(-(years - 1), 0)
    return per_year.select(*PAIR, "start_year", "events_in_year",
                           F.sum("events_in_year").over(window).cast("long")
                           .alias("rolling_5yr_events"))


def state_loss_trend(events: DataFrame, years: int = 5) -> DataFrame:
    """Per pair and active start year: events, total deaths, people affected and damage (in
    thousands of US$), each beside its sum over the last ``years`` calendar years.

    Measures are the imputed ones of the clean events, so a year's totals include filled values.
    Events without a start year are left out.  The yearly totals are a partial aggregation; the
    rolling sums run over one row per pair and year.
    """
    totals = {"events": F.count(F.lit(1)), "deaths": F.sum("total_deaths"),
              "affected": F.sum("total_affected"), "damage_usd": F.sum("total_damage_usd")}
    per_year = (events.where(F.col("start_year").isNotNull())
                .groupBy(*PAIR, "start_year")
                .agg(*[expr.alias(name) for name, expr in totals.items()]))
    window = Window.partitionBy(*PAIR).orderBy("start_year").rangeBetween(-(years - 1), 0)
    return per_year.select(
        *PAIR, F.col("start_year").cast("int").alias("start_year"),
        *[F.col(name) for name in totals],
        *[F.sum(name).over(window).alias(f"rolling_{years}yr_{name}") for name in totals])


def hazard_seasonality(events: DataFrame) -> DataFrame:
    """Per pair and calendar start month (1-12): its event count, its share of the pair's events
    with a valid start month, and whether it is a peak month of the pair (ties all peak).

    The budget model compares forecasts with one set of seasonal normals for the whole year;
    this table shows in which months each hazard actually strikes each state.  Events without a
    start month, or with one outside 1-12, are left out.  The per-month counts are a partial
    aggregation, so the window runs over at most twelve rows per pair.
    """
    per_month = (events.where(F.col("start_month").between(1, 12))
                 .groupBy(*PAIR, "start_month")
                 .agg(F.count(F.lit(1)).alias("events_in_month")))
    pair = Window.partitionBy(*PAIR)
    return per_month.select(
        *PAIR, F.col("start_month").cast("int").alias("start_month"), "events_in_month",
        (F.col("events_in_month") / F.sum("events_in_month").over(pair)).alias("month_share"),
        (F.col("events_in_month") == F.max("events_in_month").over(pair)).alias("is_peak_month"))


def rolling_event_rows(events: DataFrame, rows: int = 5, chunk: int = 100_000) -> DataFrame:
    """Per clean row, min(position, ``rows``) within its pair ordered by start year, nulls first.

    Rows tied on year are interchangeable, so the output is generated from counts: each
    (pair, year) with c rows and p earlier rows yields values p+1 .. p+c capped at ``rows``.
    The few values below the cap come from a short sequence; the capped remainder is emitted in
    chunks of at most ``chunk`` identical rows dealt evenly over as many partitions as the events
    have, so no task produces a whole hot group.
    """
    per_year = events.groupBy(*PAIR, "start_year").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*PAIR).orderBy(F.col("start_year").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    per_year = per_year.withColumn("_p", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
    cap = rows
    # rows of this (pair, year) whose value is below the cap
    below = F.greatest(F.lit(0), F.least(F.col("_c"), F.lit(cap - 1) - F.col("_p")))
    per_year = per_year.withColumn("_below", below).withColumn("_capped",
                                                              F.col("_c") - F.col("_below"))
    low_rows = (per_year.where(F.col("_below") > 0)
                .select(*PAIR, "start_year",
                        F.explode(F.sequence(F.col("_p") + 1, F.col("_p") + F.col("_below")))
                        .alias("rolling_5yr_events")))
    chunks = (per_year.where(F.col("_capped") > 0)
              .select(*PAIR, "start_year", "_capped",
                      F.explode(F.sequence(F.lit(0).cast("long"),
                                           F.floor((F.col("_capped") - 1) / chunk).cast("long")))
                      .alias("_k"))
              .withColumn("_n", F.least(F.lit(chunk).cast("long"),
                                        F.col("_capped") - F.col("_k") * chunk)))
    # a fixed number: adaptive execution would merge the few chunk rows into one partition
    spread = chunks.repartition(events.rdd.getNumPartitions())
    capped_rows = spread.select(*PAIR, "start_year",
                                F.explode(F.array_repeat(F.lit(cap), F.col("_n").cast("int")))
                                .alias("rolling_5yr_events"))
    out = low_rows.unionByName(capped_rows)
    return out.select(*PAIR, F.col("start_year").cast("int").alias("start_year"),
                      F.col("rolling_5yr_events").cast("long").alias("rolling_5yr_events"))


def lowercase_hazard(df: DataFrame) -> DataFrame:
    return df.withColumn("disaster_type", F.lower(F.col("disaster_type")))


def state_risk_overview(scores: DataFrame, budget: DataFrame) -> DataFrame:
    """One line per state present in either table: historical total beside current need."""
    risk = scores.groupBy("state").agg(F.sum(INDEX).alias("total_state_risk"))
    need = state_budget_summary(budget)
    return risk.join(need, "state", "full_outer").select(
        "state", "total_state_risk", "total_required_budget", "avg_occurrence_probability")


def budget_vs_vulnerability(scores: DataFrame, budget: DataFrame) -> DataFrame:
    """Pairs of either table, hazards matched ignoring case and output lower case."""
    left = lowercase_hazard(scores).select(*PAIR, INDEX, "risk_rank")
    right = lowercase_hazard(budget).select(*PAIR, "composite_prob", "recommended_budget",
                                            "risk_tier")
    return left.join(right, list(PAIR), "full_outer").select(
        *PAIR, INDEX, "risk_rank", "composite_prob", "recommended_budget", "risk_tier")


def cleaning_profile_comparison(vulnerability_events: DataFrame,
                                budget_events: DataFrame) -> DataFrame:
    """Event counts per (state, lower-case hazard) under both cleaning profiles, 0 when absent."""
    v = (lowercase_hazard(vulnerability_events).groupBy(*PAIR)
         .agg(F.count(F.lit(1)).alias("vulnerability_events")))
    b = (lowercase_hazard(budget_events).groupBy(*PAIR)
         .agg(F.count(F.lit(1)).alias("budget_events")))
    return v.join(b, list(PAIR), "full_outer").select(
        *PAIR, F.coalesce("vulnerability_events", F.lit(0)).cast("long").alias("vulnerability_events"),
        F.coalesce("budget_events", F.lit(0)).cast("long").alias("budget_events"))


def tier_changes(history: DataFrame) -> DataFrame:
    """Runs where a pair's tier differs from its previous run's (null is a value of its own)."""
    order = Window.partitionBy(*PAIR).orderBy("as_of")
    df = history.select(*PAIR, "as_of", "risk_tier",
                        F.lag("risk_tier").over(order).alias("previous_tier"),
                        F.row_number().over(order).alias("_n"))
    return (df.where((F.col("_n") > 1) & ~F.col("previous_tier").eqNullSafe(F.col("risk_tier")))
            .select(*PAIR, "as_of", "previous_tier", "risk_tier"))
