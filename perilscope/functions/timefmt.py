"""Rendering instants in UTC whatever the session time zone is."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def utc_wall_clock(col: Column, spark: SparkSession) -> Column:
    """Shift an instant so that session-zone rendering shows its UTC wall-clock time."""
    return F.to_utc_timestamp(col, session_zone(spark))


def utc_text(col: Column, spark: SparkSession, fmt: str) -> Column:
    return F.date_format(utc_wall_clock(col, spark), fmt)


def utc_date(col: Column, spark: SparkSession) -> Column:
    return F.to_date(utc_wall_clock(col, spark))


def as_utc(value: datetime) -> datetime:
    """A timezone-aware UTC datetime (naive values are taken as UTC)."""
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant(value: datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(int(as_utc(value).timestamp() * 1_000_000)))
