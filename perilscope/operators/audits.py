"""Data-quality audits of the raw export: state tagging, hazard spellings, unmatched and
multi-state locations, unparsable measures, imputation counts and duplicate records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.config import (BUDGET_PROFILE, MEASURES, PAIR, TRACKED_STATES,
                               VULNERABILITY_PROFILE, MedianSettings)
from perilscope.functions.states import first_state, matched_states, nearly_matched_states, sole_state
from perilscope.functions.text import is_na_token, is_numeral, normalize_label
from perilscope.operators.clean import median_imputation


def natural_records(raw: DataFrame, country: str = "India", group: str = "Natural") -> DataFrame:
    return raw.where((F.col("country") == country) & (F.col("disaster_group") == group))


def event_state_tags(records: DataFrame) -> DataFrame:
    """Which tracked states each location names and the state each cleaning profile assigns."""
    loc = F.col("location")
    return records.select(
        "dis_no", "last_update", "location",
        matched_states(loc, TRACKED_STATES).alias("matched_states"),
        first_state(loc, VULNERABILITY_PROFILE.states).alias("vulnerability_state"),
        sole_state(loc, BUDGET_PROFILE.states).alias("budget_state"))


def budget_hazard(records: DataFrame) -> DataFrame:
    """Records whose normalized hazard is one the budget profile keeps."""
    return records.where(normalize_label(F.col("disaster_type")).isin(*BUDGET_PROFILE.hazards))


def hazard_spelling_audit(records: DataFrame) -> DataFrame:
    """Each exact hazard spelling: normalized form, rows and which profile keeps it."""
    normalized = normalize_label(F.col("disaster_type"))
    return (records.groupBy("disaster_type").agg(F.count(F.lit(1)).alias("rows"))
            .select("disaster_type", normalized.alias("normalized"), "rows",
                    F.coalesce(F.col("disaster_type").isin(*VULNERABILITY_PROFILE.hazards),
                               F.lit(False)).alias("kept_vulnerability"),
                    F.coalesce(normalized.isin(*BUDGET_PROFILE.hazards),
                               F.lit(False)).alias("kept_budget")))


def multi_state_event_audit(records: DataFrame) -> DataFrame:
    """Locations naming two or more tracked states, with rows and the vulnerability state."""
    tags = event_state_tags(budget_hazard(records))
    return (tags.where(F.size("matched_states") >= 2)
            .groupBy("location")
            .agg(F.any_value("matched_states").alias("states"),
                 F.count(F.lit(1)).alias("rows"),
                 F.any_value("vulnerability_state").alias("vulnerability_state")))


def unmatched_location_audit(records: DataFrame) -> DataFrame:
    """Locations (null included) of budget-hazard records that name no tracked state."""
    named = F.size(matched_states(F.col("location"), TRACKED_STATES)) > 0
    return (budget_hazard(records).where(~named | F.col("location").isNull())
            .groupBy("location").agg(F.count(F.lit(1)).alias("rows")))


def repaired_locations(records: DataFrame) -> DataFrame:
    """The locations of :func:`unmatched_location_audit` that name a tracked state under a misspelt or
    former name, one row for each state that they name."""
    states = nearly_matched_states(F.col("location"), TRACKED_STATES)
    return unmatched_location_audit(records).select("location", F.explode(states).alias("state"), "rows")


def unparsable_measure_audit(raw: DataFrame,
                             columns: Sequence[str] = ("total_damage_kusd", "total_deaths",
                                                       "total_affected")) -> DataFrame:
    """Present measure texts that are neither missing-value tokens nor numerals, with counts."""
    long = raw.select(*columns).unpivot([], list(columns), "column", "value")
    v = F.col("value")
    bad = v.isNotNull() & ~is_na_token(v) & ~is_numeral(v)
    return long.where(bad).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def imputation_audit(selected: DataFrame, measures: Sequence[str] = MEASURES,
                     settings: MedianSettings = MedianSettings()) -> DataFrame:
    """Per pair and measure: rows, parsed values, group median and fills from each pass."""
    group, national = median_imputation(selected, measures, PAIR, settings)
    counts = selected.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(f"_p_{c}") for c in measures])
    whole = national.select(F.struct(*measures).alias("_m")).scalar()
    stack = []
    for c in measures:
        stack.append(F.struct(F.lit(c).alias("measure"), F.col(f"_p_{c}").alias("parsed"),
                              F.col(f"_g_{c}").alias("group_median"),
                              whole[c].alias("national_median")))
    gm = group.select(*PAIR, *[F.col(c).alias(f"_g_{c}") for c in measures])
    joined = counts.join(gm, list(PAIR), "left")
    long = joined.select(*PAIR, "rows", F.explode(F.array(*stack)).alias("_m")).select(
        *PAIR, F.col("_m.measure").alias("measure"), F.col("rows").cast("long").alias("rows"),
        F.col("_m.parsed").cast("long").alias("parsed"),
        F.col("_m.group_median").alias("group_median"),
        F.col("_m.national_median").alias("national_median"))
    missing = F.col("rows") - F.col("parsed")
    return long.select(
        *PAIR, "measure", "rows", "parsed", "group_median",
        F.when(F.col("group_median").isNotNull(), missing).otherwise(F.lit(0)).cast("long")
        .alias("group_filled"),
        "national_median",
        F.when(F.col("group_median").isNull() & F.col("national_median").isNotNull(), missing)
        .otherwise(F.lit(0)).cast("long").alias("national_filled"))


def event_duplicate_audit(raw: DataFrame) -> DataFrame:
    """Event numbers occurring more than once: rows, versions, exact copies, update range."""
    return (raw.groupBy("dis_no")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("last_update").alias("versions"),
                 F.min("last_update").alias("first_update"),
                 F.max("last_update").alias("last_update"))
            .where(F.col("rows") > 1)
            .select("dis_no", "rows", "versions",
                    (F.col("rows") - F.col("versions")).alias("copies"),
                    "first_update", "last_update"))
