"""Constants and presets for the hazard-risk jobs.

Everything a run can vary lives here as frozen dataclasses, so the same code serves any set of
regions, hazards and model weights.  The two cleaning presets reproduce the two ways the history
is prepared: the vulnerability index (exact hazard names, first-listed state wins) and the budget
model (normalized hazard names, single-state events only).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

# Cell texts that a CSV export uses for "missing"; a text cell equal to one of them is null.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The three impact measures that are parsed to numbers and imputed.
MEASURES = ("total_damage_usd", "total_deaths", "total_affected")

# Export column renamed by the header normalization (money is in thousands of US$).
HEADER_RENAMES = {"total_damage_kusd": "total_damage_usd", "total_damage_000_us": "total_damage_usd"}

PAIR = ("state", "disaster_type")


@dataclass(frozen=True)
class CleaningProfile:
    """How raw records become state-tagged, imputed events.

    states: tracked states in priority order; hazards: the hazard names kept;
    normalize_hazard: strip white space and lower-case the type before matching (and output it so);
    single_state_only: keep only records naming exactly one state, otherwise give the record to the
    first state of ``states`` that its location names;
    repair_names: a location that names no state may name one under a misspelt or former name.
    """

    name: str
    states: tuple[str, ...]
    hazards: tuple[str, ...]
    normalize_hazard: bool
    single_state_only: bool
    country: str = "India"
    disaster_group: str = "Natural"
    measures: tuple[str, ...] = MEASURES
    repair_names: bool = False


VULNERABILITY_PROFILE = CleaningProfile(
    name="vulnerability",
    states=("Maharashtra", "Tamil Nadu", "Odisha", "Assam", "Uttar Pradesh", "Rajasthan"),
    hazards=("Flood", "Storm", "Extreme temperature", "Earthquake"),
    normalize_hazard=False,
    single_state_only=False,
)

BUDGET_PROFILE = CleaningProfile(
    name="budget",
    states=("Assam", "Odisha", "Rajasthan", "Maharashtra", "Tamil Nadu", "Uttar Pradesh"),
    hazards=("flood", "storm", "extreme temperature", "earthquake"),
    normalize_hazard=True,
    single_state_only=True,
)

# Earlier names of tracked states that old records still use.
FORMER_STATE_NAMES = (("Orissa", "Odisha"),)

# Order in which matched state names are listed in the tagging audits.
TRACKED_STATES = BUDGET_PROFILE.states


@dataclass(frozen=True)
class VulnerabilityWeights:
    """Weights of the historical vulnerability index."""

    deaths: float = 0.5
    affected: float = 0.5
    financial: float = 0.6
    human: float = 0.4
    scale: float = 100.0


@dataclass(frozen=True)
class WeatherSettings:
    """24-hour forecast summary and fallback values (temperature °C, rain mm, wind m/s)."""

    horizon_slots: int = 8
    fallback_temp: float = 28.0
    fallback_rain: float = 0.0
    fallback_wind: float = 5.0


@dataclass(frozen=True)
class BudgetModel:
    """Parameters of the closed-form budget model."""

    # hazard (lower case) -> anomaly column that drives its weather severity
    severity_source: tuple[tuple[str, str], ...] = (
        ("flood", "rain_anomaly"),
        ("extreme temperature", "temp_anomaly"),
        ("storm", "wind_anomaly"),
        ("cyclone", "wind_anomaly"),
    )
    alpha: float = 0.40
    probability_cap: float = 0.98
    loss_multipliers: tuple[float, float, float] = (0.5, 1.0, 2.5)
    w_high_base: float = 0.10
    w_high_slope: float = 0.50
    w_low_base: float = 0.40
    w_low_slope: float = -0.20
    z: float = 1.28
    # risk tiers: (lower exclusive, upper inclusive, label)
    tiers: tuple[tuple[float, float, str], ...] = (
        (-1.0, 15.0, "Low"),
        (15.0, 40.0, "Medium"),
        (40.0, 70.0, "High"),
        (70.0, 101.0, "Critical"),
    )


# Default run time of the budget report and the schedule replayed by the history jobs.
DEFAULT_AS_OF = datetime(2026, 3, 15, 6, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class RunSchedule:
    """Scheduled budget runs: every ``step`` from ``start`` to ``end`` inclusive (UTC)."""

    start: datetime = datetime(2026, 1, 1, 0, 0, tzinfo=timezone.utc)
    end: datetime = datetime(2026, 3, 31, 18, 0, tzinfo=timezone.utc)
    step: timedelta = timedelta(hours=6)


# Pairs removed from the published vulnerability scores after ranking.
DEFAULT_EXCLUDED_PAIRS = (("Odisha", "Extreme temperature"),)

# Class thresholds of the vulnerability report (inclusive lower bounds).
VULNERABILITY_CLASSES = ((70.0, "High Risk"), (40.0, "Medium Risk"))
VULNERABILITY_CLASS_DEFAULT = "Low Risk"

# Tiers that count as high priority in the published views.
HIGH_PRIORITY_TIERS = ("High", "Critical")


@dataclass(frozen=True)
class MedianSettings:
    """Exact distributed quantiles: the accuracy of the sketch that brackets them."""

    accuracy: int = 100_000
