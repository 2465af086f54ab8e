"""Cleaning of raw disaster records: scope filters, hazard matching, state tagging, number
parsing and two-pass median imputation.

All steps are column expressions or aggregations; filters on raw columns come first so that
they reach the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.config import HEADER_RENAMES, PAIR, CleaningProfile, MedianSettings
from perilscope.functions.states import first_state, nearly_matched_states, sole_state, state_count
from perilscope.functions.text import normalize_label, null_na_tokens, parse_number
from perilscope.operators.quantiles import exact_medians
from perilscope.session import materialize


def normalized_column_name(name: str, renames: Mapping[str, str] = HEADER_RENAMES) -> str:
    """Lower case; each non-word character becomes ``_``; runs collapse; outer ``_`` stripped."""
    out = re.sub(r"_+", "_", re.sub(r"\W", "_", name.lower())).strip("_")
    return renames.get(out, out)


def normalize_column_names(df: DataFrame, renames: Mapping[str, str] = HEADER_RENAMES) -> DataFrame:
    """Rename every column to its normalized header; two columns mapping to one name is an error."""
    names = [normalized_column_name(c, renames) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(
                f"header normalization maps both {seen[new]!r} and {original!r} to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def filter_scope(df: DataFrame, country: str, disaster_group: str) -> DataFrame:
    """Keep one country and disaster group, compared exactly."""
    return df.where((F.col("country") == country) & (F.col("disaster_group") == disaster_group))


def filter_hazards_exact(df: DataFrame, hazards: Sequence[str]) -> DataFrame:
    """Keep hazard types spelled exactly as listed (case and white space count)."""
    return df.where(F.col("disaster_type").isin(*hazards))


def filter_hazards_normalized(df: DataFrame, hazards: Sequence[str]) -> DataFrame:
    """Strip and lower-case the hazard type in place, then keep the listed (lower-case) names."""
    wanted = [h.lower() for h in hazards]
    return (df.withColumn("disaster_type", normalize_label(F.col("disaster_type")))
              .where(F.col("disaster_type").isin(*wanted)))


def tag_state(df: DataFrame, states: Sequence[str], single_state_only: bool, repair_names: bool = False) -> DataFrame:
    """Add ``state`` from the location and drop records that get none.

    With ``single_state_only`` the location must name exactly one of ``states``; otherwise the
    first of ``states`` (in list order) that it names wins.  With ``repair_names`` the same holds for the
    misspelt and former names of a location that names no state exactly.
    """
    location = F.col("location")
    state = sole_state(location, states) if single_state_only else first_state(location, states)
    if repair_names:
        near = nearly_matched_states(location, states)
        repaired = F.when((F.size(near) == 1) | F.lit(not single_state_only), F.get(near, F.lit(0)))
        state = F.when(state_count(location, states) == 0, repaired).otherwise(state)
    return df.withColumn("state", state).where(F.col("state").isNotNull())


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the given text columns to doubles in place; unparsable text becomes null."""
    return df.withColumns({c: parse_number(F.col(c)) for c in columns})


def select_events(raw: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Scope, hazard and state filters of a profile, with measures parsed but not imputed.

    The raw-column filters run before missing-value tokens are nulled; no token equals a kept
    country, group, hazard or state name, so the result is the same and the filters can be
    pushed to the scan.
    """
    df = normalize_column_names(raw)
    df = filter_scope(df, profile.country, profile.disaster_group)
    if profile.normalize_hazard:
        df = filter_hazards_normalized(df, profile.hazards)
    else:
        df = filter_hazards_exact(df, profile.hazards)
    df = null_na_tokens(df)
    df = tag_state(df, profile.states, profile.single_state_only, profile.repair_names)
    return coerce_numeric(df, profile.measures)


def median_imputation(events: DataFrame, measures: Sequence[str], keys: Sequence[str] = PAIR,
                      settings: MedianSettings = MedianSettings()) -> tuple[DataFrame, DataFrame]:
    """Medians for the two-pass fill: per ``keys`` group, then over all rows after that fill.

    Returns ``(group_medians, national_medians)``: ``keys + measures`` per group (null where a
    group has no value) and one row of whole-column medians of the group-filled values.
    Both passes read only the narrow (keys, measures) projection, which is written once and
    read back, so the raw rows are scanned once for all of the passes; both small results are
    materialized too, as later plans read them several times.
    """
    keys = list(keys)
    narrow = materialize(events.select(*keys, *measures), "measures")
    group = materialize(exact_medians(narrow, keys, measures, settings), "group_medians")
    gm = group.select(*keys, *[F.col(c).alias(f"_gm_{c}") for c in measures])
    filled = (narrow.join(F.broadcast(gm), keys, "left")
              .select(*keys, *[F.coalesce(F.col(c), F.col(f"_gm_{c}")).alias(c) for c in measures]))
    national = materialize(exact_medians(filled, [], measures, settings), "national_medians")
    return group, national


def impute_medians(events: DataFrame, measures: Sequence[str], keys: Sequence[str] = PAIR,
                   settings: MedianSettings = MedianSettings()
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fill nulls with the group median, then what remains with the column median after that.

    Returns ``(filled_events, group_medians, national_medians)``.  The group table is broadcast:
    it has one row per (state, hazard) pair, bounded by the profile's states times hazards.
    The national medians are one row, read as scalar subqueries.
    """
    keys = list(keys)
    group, national = median_imputation(events, measures, keys, settings)
    gm = group.select(*keys, *[F.col(c).alias(f"_gm_{c}") for c in measures])
    joined = events.join(F.broadcast(gm), keys, "left")
    whole = national.select(F.struct(*measures).alias("_m")).scalar()
    fills = {c: F.coalesce(F.col(c), F.col(f"_gm_{c}"), whole[c]) for c in measures}
    filled = joined.withColumns(fills).select(*events.columns)
    return filled, group, national


def clean_events(raw: DataFrame, profile: CleaningProfile,
                 settings: MedianSettings = MedianSettings()) -> DataFrame:
    """State-tagged, imputed events of a cleaning profile: export columns in order, then state."""
    selected = select_events(raw, profile)
    filled, _, _ = impute_medians(selected, profile.measures, PAIR, settings)
    return filled


def pair_medians(group: DataFrame, national: DataFrame, measures: Sequence[str],
                 keys: Sequence[str] = PAIR) -> DataFrame:
    """Median of each filled measure per group, without another pass over the events.

    Filling a group's nulls with that group's own median leaves its median unchanged, and a
    group with no values is filled entirely with the national median, so the median of the
    filled values is the group median when there is one, else the national median.
    """
    whole = national.select(F.struct(*measures).alias("_m")).scalar()
    return group.select(*keys, *[F.coalesce(F.col(c), whole[c]).alias(c) for c in measures])
