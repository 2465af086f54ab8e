"""Years in which a hazard's yearly event rate changed."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.config import PAIR

#: Scores closer than this are equal: the same sums differ a little by the order they are taken in.
EQUAL = 1e-9


def best_periods(counts: Sequence[int]) -> list[int]:
    """Where the periods of steady rate begin, for the number of events in each year.

    A period of y years with n events scores n ln(n / y) - n, each boundary costs ln(all years).  The best
    cut of the first years is built up from those of fewer years.  Equal scores go to fewer periods,
    then to the earlier first differing boundary.
    """
    cost, totals = math.log(len(counts)), [0]
    for n in counts:
        totals.append(totals[-1] + n)
    best: list[tuple[float, list[int]]] = [(0.0, [])]
    for end in range(1, len(counts) + 1):
        chosen = None
        for start in range(end):
            n = totals[end] - totals[start]
            score = best[start][0] + (n * math.log(n / (end - start)) - n if n else 0.0) - (cost if start else 0.0)
            found = (score, [*best[start][1], start])
            if chosen is None or score > chosen[0] + EQUAL or (
                    score > chosen[0] - EQUAL and (len(found[1]), found[1]) < (len(chosen[1]), chosen[1])):
                chosen = found
        best.append(chosen)
    return best[-1][1]


def hazard_rate_shifts(events: DataFrame) -> DataFrame:
    """Per (state, hazard), the periods of steady yearly rate: first_year, last_year, events, yearly_events.

    All pairs share the years from the first to the last event of any pair.  Events without a start year
    are left out.  Events are counted per year first, so a pair's group has one row per year at most.
    """
    per_year = events.where("start_year is not null").groupBy(*PAIR, "start_year").agg(F.count("*").alias("n"))
    span = per_year.agg(F.min("start_year").alias("first"), F.max("start_year").alias("last"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = int(rows["first"][0]), int(rows["last"][0])
        counts = rows.set_index("start_year")["n"].reindex(range(first, last + 1), fill_value=0).tolist()
        starts = best_periods(counts)
        ends = [*starts[1:], len(counts)]
        sums = [sum(counts[a:b]) for a, b in zip(starts, ends)]
        return pd.DataFrame({"state": rows["state"][0], "disaster_type": rows["disaster_type"][0], "first_year": [first + a for a in starts],
                             "last_year": [first + b - 1 for b in ends], "events": sums, "yearly_events": [n / (b - a) for n, a, b in zip(sums, starts, ends)]})

    return per_year.join(F.broadcast(span)).groupBy(*PAIR).applyInPandas(
        cut, "state string, disaster_type string, first_year int, last_year int, events long, yearly_events double")
