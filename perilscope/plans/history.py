"""Event-side plans shared by the vulnerability and budget jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.config import (BUDGET_PROFILE, PAIR, VULNERABILITY_PROFILE, CleaningProfile,
                               MedianSettings)
from perilscope.operators.baseline import hazard_baseline
from perilscope.operators.clean import impute_medians, pair_medians, select_events


@dataclass
class CleanHistory:
    """Clean events of one profile with the medians used to fill them."""

    events: DataFrame
    group_medians: DataFrame
    national_medians: DataFrame
    profile: CleaningProfile

    def baseline(self) -> DataFrame:
        """Hazard baseline per pair; medians of the filled values come from the fill itself."""
        medians = pair_medians(self.group_medians, self.national_medians,
                               ["total_damage_usd", "total_deaths"])
        return hazard_baseline(self.events, PAIR, medians)


def clean_history(raw: DataFrame, profile: CleaningProfile,
                  settings: MedianSettings = MedianSettings()) -> CleanHistory:
    selected = select_events(raw, profile)
    filled, group, national = impute_medians(selected, profile.measures, PAIR, settings)
    return CleanHistory(filled, group, national, profile)


def vulnerability_history(raw: DataFrame, settings: MedianSettings = MedianSettings()) -> CleanHistory:
    return clean_history(raw, VULNERABILITY_PROFILE, settings)


def budget_history_events(raw: DataFrame, settings: MedianSettings = MedianSettings()) -> CleanHistory:
    return clean_history(raw, BUDGET_PROFILE, settings)


def current_events(raw: DataFrame, *columns: str, profile: CleaningProfile = BUDGET_PROFILE) -> DataFrame:
    """The newest version of every record, if the profile's filters keep it: dis_no, state, disaster_type,
    the measures as numbers (not imputed) and ``columns``.

    Only event numbers and versions of all records are shuffled; everything else only of the kept ones.
    """
    newest = raw.groupBy("dis_no").agg(F.max("last_update").alias("last_update"))
    kept = select_events(raw, profile).select("dis_no", "last_update", *PAIR, *profile.measures, *columns)
    return kept.join(newest, ["dis_no", "last_update"], "left_semi").dropDuplicates(["dis_no"]).drop("last_update")
