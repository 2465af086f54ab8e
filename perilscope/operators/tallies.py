"""The hazard baseline from counts of values, which changed records can be taken out of again.

A tally says how many events (``n``) of a pair have a ``value`` in one column (``column``); an event
without a value counts under null.  Tallies of added and removed events are summed up, so a baseline
follows from them without the events themselves, exact medians included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilscope.config import MEASURES, PAIR
from perilscope.session import materialize

TALLY = (*PAIR, "column", "value")


def event_tallies(events: DataFrame, n: Column) -> DataFrame:
    """One row for each event and column, counting ``n`` (1 to add an event, -1 to remove it)."""
    values = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in (*MEASURES, "start_year")]
    return events.select(*PAIR, F.inline(F.array(*values)), n.cast("long").alias("n"))


def summed(tallies: DataFrame, keys: Sequence[str] = TALLY) -> DataFrame:
    return tallies.groupBy(*keys).agg(F.sum("n").alias("n")).where("n != 0")


def medians(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The exact median of the tallied values per ``keys``; a group is ranked by its distinct values, not its events."""
    known = tallies.where("value is not null")
    last = F.sum("n").over(Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = known.withColumns({"_last": last, "_middle": (F.sum("n").over(Window.partitionBy(*keys)) - 1) / 2})

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_last") - F.col("n") <= rank) & (rank < F.col("_last")), F.col("value")))

    return ranked.groupBy(*keys).agg(((at(F.floor("_middle")) + at(F.ceil("_middle"))) / 2).alias("median"))


def tallied_baseline(tallies: DataFrame) -> DataFrame:
    """Per pair: total_events, avg_damage, avg_deaths (medians), avg_affected (mean) and avg_events_per_year.

    Missing measures count as the pair's median, or as that of all events after this fill where the pair
    has no value.
    """
    years = tallies.where("column = 'start_year'").groupBy(*PAIR).agg(
        F.sum("n").alias("total_events"), F.avg(F.when(F.col("value").isNotNull(), F.col("n"))).alias("avg_events_per_year"))
    measures = tallies.where("column != 'start_year'")
    own = materialize(medians(measures, [*PAIR, "column"]), "medians")
    filled = measures.join(F.broadcast(own), [*PAIR, "column"], "left").withColumn("value", F.coalesce("value", "median"))
    national = medians(summed(filled, ["column", "value"]), ["column"]).withColumnRenamed("median", "national")
    complete = filled.join(F.broadcast(national), "column", "left").withColumn("value", F.coalesce("value", "national"))
    typical = F.coalesce("median", "national")

    def median_of(column: str) -> Column:
        return F.max(F.when(F.col("column") == column, typical))

    affected = F.col("column") == "total_affected"
    mean = F.try_divide(F.sum(F.when(affected, F.col("n") * F.col("value"))), F.sum(F.when(affected & F.col("value").isNotNull(), F.col("n"))))
    return years.join(complete.groupBy(*PAIR).agg(median_of("total_damage_usd").alias("avg_damage"), median_of("total_deaths").alias("avg_deaths"),
                                                  mean.alias("avg_affected")), list(PAIR))
