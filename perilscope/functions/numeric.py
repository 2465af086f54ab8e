"""Arithmetic helpers that keep nulls null (``least``/``greatest`` would skip them)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(col: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip to [low, high]; a null stays null."""
    out = col
    if high is not None:
        out = F.when(out > F.lit(high), F.lit(high)).otherwise(out)
    if low is not None:
        out = F.when(out < F.lit(low), F.lit(low)).otherwise(out)
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(out)


def round_half_even_tenths(col: Column) -> Column:
    """Ten times the value to the nearest integer, halves to even, over ten."""
    return F.rint(col * F.lit(10.0)) / F.lit(10.0)


def min_max_scale(col: Column, low: Column, high: Column) -> Column:
    """(x - min) / (max - min); 0 when the range is empty; null when x is null."""
    return (F.when(col.isNull(), F.lit(None).cast("double"))
            .when(high == low, F.lit(0.0))
            .otherwise((col - low) / (high - low)))
