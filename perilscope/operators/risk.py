"""Closed-form budget model per (state, hazard): Poisson occurrence, weather-amplified
probability, three loss scenarios, annual loss, risk load, budget, priority score and tier.

All inputs here are pair tables (bounded by tracked states times hazards) joined with the state
weather table (one row per state), so joins are broadcast and whole-table windows are tiny.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilscope.config import BudgetModel
from perilscope.functions.numeric import clip, round_half_even_tenths
from perilscope.functions.timefmt import instant, utc_text

PROBABILITY_COLUMNS = ("state", "disaster_type", "total_events", "first_year", "last_year",
                       "years_observed", "poisson_lambda", "poisson_prob")

MODEL_COLUMNS = (
    "state", "disaster_type", "total_events", "avg_damage", "avg_deaths", "avg_affected",
    "avg_events_per_year", "first_year", "last_year", "years_observed", "poisson_lambda",
    "poisson_prob", "weather_severity", "composite_prob", "loss_low", "loss_medium",
    "loss_high", "expected_damage", "average_annual_loss", "risk_load_factor",
    "recommended_budget",
)

REPORT_COLUMNS = ("state", "disaster_type", "poisson_prob", "weather_severity", "composite_prob",
                  "average_annual_loss", "recommended_budget", "priority_score", "risk_tier",
                  "last_updated")

WEATHER_FIELDS = ("rain_anomaly", "temp_anomaly", "wind_anomaly")


def poisson_rate(baseline: DataFrame) -> DataFrame:
    """years_observed = max(last - first + 1, 1) (null without years); lambda = events / years."""
    span = F.col("last_year") - F.col("first_year") + 1
    years = (F.when(F.col("first_year").isNull() | F.col("last_year").isNull(),
                    F.lit(None).cast("int"))
             .when(span < 1, F.lit(1)).otherwise(span).cast("int"))
    return (baseline.withColumn("years_observed", years)
            .withColumn("poisson_lambda", F.col("total_events") / F.col("years_observed")))


def poisson_probability(df: DataFrame) -> DataFrame:
    """Probability of at least one event next year: 1 - e^(-lambda)."""
    return df.withColumn("poisson_prob", F.lit(1.0) - F.exp(-F.col("poisson_lambda")))


def occurrence_probability(baseline: DataFrame) -> DataFrame:
    return poisson_probability(poisson_rate(baseline))


def weather_severity(df: DataFrame, model: BudgetModel = BudgetModel()) -> DataFrame:
    """The anomaly that drives each hazard (lower-case names), else 0."""
    expr: Column | None = None
    for hazard, source in model.severity_source:
        cond = F.col("disaster_type") == hazard
        expr = F.when(cond, F.col(source)) if expr is None else expr.when(cond, F.col(source))
    return df.withColumn("weather_severity", expr.otherwise(F.lit(0.0)))


def with_state_weather(baseline: DataFrame, weather: DataFrame,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Attach each state's anomalies (and ``carry`` columns, such as a run time, when the weather
    table has several rows per state); a pair whose state has no weather row is an error."""
    w = weather.select(F.col("state").alias("_wstate"), *WEATHER_FIELDS, *carry)
    joined = baseline.join(F.broadcast(w), baseline["state"] == w["_wstate"], "left")
    missing = F.raise_error(F.concat(F.lit("no climate row for state "), F.col("state")))
    return joined.withColumns({
        f: F.when(F.col("_wstate").isNull(), missing.cast("double")).otherwise(F.col(f))
        for f in WEATHER_FIELDS}).drop("_wstate")


def composite_probability(df: DataFrame, model: BudgetModel = BudgetModel()) -> DataFrame:
    raw = F.col("poisson_prob") * (F.lit(1.0) + F.lit(model.alpha) * F.col("weather_severity"))
    return df.withColumn("composite_prob", clip(raw, None, model.probability_cap))


def loss_scenarios(df: DataFrame, model: BudgetModel = BudgetModel()) -> DataFrame:
    low, medium, high = model.loss_multipliers
    d = F.col("avg_damage")
    return df.withColumns({"loss_low": F.lit(low) * d, "loss_medium": F.lit(medium) * d,
                           "loss_high": F.lit(high) * d})


def expected_damage(df: DataFrame, model: BudgetModel = BudgetModel()) -> DataFrame:
    s = F.col("weather_severity")
    w_high = F.lit(model.w_high_base) + F.lit(model.w_high_slope) * s
    w_low = F.lit(model.w_low_base) + F.lit(model.w_low_slope) * s
    w_med = F.lit(1.0) - w_high - w_low
    return df.withColumn("expected_damage", w_low * F.col("loss_low")
                         + w_med * F.col("loss_medium") + w_high * F.col("loss_high"))


def average_annual_loss(df: DataFrame) -> DataFrame:
    return df.withColumn("average_annual_loss", F.col("composite_prob")
                         * F.col("expected_damage") * F.col("avg_events_per_year"))


def recommended_budget(df: DataFrame, model: BudgetModel = BudgetModel()) -> DataFrame:
    """risk_load_factor = 1 + z (high - low) / D with D = 2 d, or 1 when d is 0 or null."""
    denominator = F.coalesce(F.lit(2.0) * F.nullif(F.col("avg_damage"), F.lit(0.0)), F.lit(1.0))
    cv = (F.col("loss_high") - F.col("loss_low")) / denominator
    return (df.withColumn("risk_load_factor", F.lit(1.0) + F.lit(model.z) * cv)
              .withColumn("recommended_budget",
                          F.col("average_annual_loss") * F.col("risk_load_factor")))


def budget_model(baseline: DataFrame, weather: DataFrame, model: BudgetModel = BudgetModel(),
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """The full working table of the model from a hazard baseline and the state weather."""
    df = occurrence_probability(baseline)
    df = with_state_weather(df, weather, carry)
    df = weather_severity(df, model)
    df = composite_probability(df, model)
    df = loss_scenarios(df, model)
    df = expected_damage(df, model)
    df = average_annual_loss(df)
    df = recommended_budget(df, model)
    return df


def priority_score(df: DataFrame, run_keys: tuple[str, ...] = ()) -> DataFrame:
    """Min-max of composite_prob x budget within each run, x 100, rounded to one decimal
    (halves to even); null when the raw score is null or all scores of the run are equal."""
    raw = F.col("composite_prob") * F.col("recommended_budget")
    run = Window.partitionBy(*run_keys)
    df = df.withColumn("_raw", raw)
    low, high = F.min("_raw").over(run), F.max("_raw").over(run)
    scaled = F.when(high == low, F.lit(None).cast("double")).otherwise(
        (F.col("_raw") - low) / (high - low) * F.lit(100.0))
    return df.withColumn("priority_score", round_half_even_tenths(scaled)).drop("_raw")


def risk_tier(df: DataFrame, model: BudgetModel = BudgetModel()) -> DataFrame:
    """Bin the rounded score into (low, high] tiers; outside every tier it is null."""
    p = F.col("priority_score")
    expr: Column | None = None
    for low, high, label in model.tiers:
        cond = (p > F.lit(low)) & (p <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn("risk_tier", expr)


def report_order() -> tuple[Column, ...]:
    """Largest budget first (nulls last), then state and hazard."""
    return (F.col("recommended_budget").desc_nulls_last(), F.col("state").asc(),
            F.col("disaster_type").asc())


def budget_report(spark: SparkSession, model_rows: DataFrame, as_of: datetime,
                  model: BudgetModel = BudgetModel()) -> DataFrame:
    """The ranked budget report: title-cased hazards, run stamp, largest budget first."""
    df = risk_tier(priority_score(model_rows), model)
    df = df.withColumns({
        "disaster_type": F.initcap(F.col("disaster_type")),
        "last_updated": utc_text(instant(as_of), spark, "yyyy-MM-dd HH:mm"),
    })
    return df.select(*REPORT_COLUMNS).orderBy(*report_order())


def budget_report_history(spark: SparkSession, model_rows: DataFrame,
                          model: BudgetModel = BudgetModel()) -> DataFrame:
    """The report at every run: ``model_rows`` carries ``as_of``; scores scale within a run."""
    df = risk_tier(priority_score(model_rows, ("as_of",)), model)
    df = df.withColumns({
        "disaster_type": F.initcap(F.col("disaster_type")),
        "last_updated": utc_text(F.col("as_of"), spark, "yyyy-MM-dd HH:mm"),
    })
    return df.select("as_of", *REPORT_COLUMNS)


def risk_tier_summary(report: DataFrame) -> DataFrame:
    """Per non-null tier: rows, total budget (null when all null), mean composite probability."""
    return (report.where(F.col("risk_tier").isNotNull())
            .groupBy("risk_tier")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("recommended_budget").alias("total_recommended_budget"),
                 F.avg("composite_prob").alias("avg_composite_prob"))
            .orderBy(F.col("total_recommended_budget").desc_nulls_last(), F.col("risk_tier")))
