"""Test the budget model on the past: what it would have set aside each year, beside the damage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.config import BUDGET_PROFILE, PAIR, BudgetModel, MedianSettings
from perilscope.operators.baseline import hazard_baseline
from perilscope.operators.clean import select_events
from perilscope.operators.quantiles import exact_medians
from perilscope.operators.risk import WEATHER_FIELDS, budget_model
from perilscope.operators.versions import latest_per_key
from perilscope.session import materialize

KEYS = ("test_year", *PAIR)


def earlier_events(events: DataFrame, first: int, last: int) -> DataFrame:
    """Each event once for every test year after its start year, without columns the model ignores."""
    years = F.sequence(F.greatest(F.col("start_year") + 1, F.lit(first)), F.lit(last))
    return (events.where(F.col("start_year") < last)
            .select(*PAIR, "start_year", *BUDGET_PROFILE.measures, F.explode(years).alias("test_year")))


def yearly_baseline(history: DataFrame, settings: MedianSettings = MedianSettings()) -> DataFrame:
    """The hazard baseline of every test year, gaps filled with medians of that year's history alone:
    the pair's, else that of all rows after the first fill."""
    measures = BUDGET_PROFILE.measures
    pair = materialize(exact_medians(history, KEYS, measures, settings), "group_medians")
    known = history.join(F.broadcast(pair.select(*KEYS, *[F.col(m).alias(f"_pair_{m}") for m in measures])), list(KEYS), "left")
    filled = known.withColumns({m: F.coalesce(m, f"_pair_{m}") for m in measures}).select(*history.columns)
    whole = materialize(exact_medians(filled, ["test_year"], measures, settings), "national_medians")
    whole = F.broadcast(whole.select("test_year", *[F.col(m).alias(f"_all_{m}") for m in measures]))
    fills = {m: F.coalesce(m, f"_all_{m}") for m in measures}
    medians = pair.join(whole, "test_year", "left").withColumns(fills)
    events = filled.join(whole, "test_year", "left").withColumns(fills)
    return hazard_baseline(events, KEYS, medians, settings)


def budget_backtest(raw: DataFrame, first: int = 2001, last: int = 2025, model: BudgetModel = BudgetModel(),
                    settings: MedianSettings = MedianSettings()) -> DataFrame:
    """Per test year, state and hazard: the budget from earlier events alone, without weather, and
    the damage recorded that year.

    Revised records count once, by their newest version.  A pair that the history lacks has no
    budget; events without a damage figure are counted in ``unrecorded`` and add nothing.
    """
    current = latest_per_key(raw, "dis_no", "last_update").where(F.col("start_year").isNotNull())
    events = materialize(select_events(current, BUDGET_PROFILE).select(*PAIR, "start_year", *BUDGET_PROFILE.measures), "events")
    baseline = materialize(yearly_baseline(materialize(earlier_events(events, first, last), "history"), settings), "baseline")
    calm = baseline.select("state").distinct().withColumns({name: F.lit(0.0) for name in WEATHER_FIELDS})
    budgets = budget_model(baseline, calm, model, carry=()).select(*KEYS, "poisson_prob", "recommended_budget")
    damage = (events.where(F.col("start_year").between(first, last)).withColumnRenamed("start_year", "test_year")
              .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("total_damage_usd").isNull()).alias("unrecorded"),
                                  F.sum("total_damage_usd").alias("recorded_damage")))
    budget = F.col("recommended_budget")
    return (budgets.join(damage, list(KEYS), "full").fillna(0, ["events", "unrecorded", "recorded_damage"])
            .withColumn("shortfall", F.when(budget.isNotNull(), F.greatest(F.col("recorded_damage") - budget, F.lit(0.0))))
            .select(*KEYS, "poisson_prob", "recommended_budget", "events", "unrecorded", "recorded_damage", "shortfall"))
