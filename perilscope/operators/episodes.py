"""Disasters reported in pieces: records of one state and hazard whose days touch are one episode."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilscope.config import PAIR
from perilscope.functions.dates import first_day, last_day


def with_days(events: DataFrame) -> DataFrame:
    """Events with ``first_day`` and ``last_day``.

    Both are null without a start year and month.  An event without an end month, or with an end
    before its start, lasts one day.
    """
    start = first_day(*(F.col(f"start_{part}") for part in ("year", "month", "day")))
    end = last_day(*(F.col(f"end_{part}") for part in ("year", "month", "day")))
    return (events.withColumn("first_day", start)
            .withColumn("last_day", F.when(F.col("first_day").isNotNull(), F.greatest("first_day", end))))


def disaster_episodes(events: DataFrame) -> DataFrame:
    """Merge the events (dis_no, state, disaster_type, their dates and measures) of each pair into episodes.

    Events belong together when their days overlap or follow each other without a free day between,
    directly or through others.  ``episode_id`` is the smallest event number; deaths and damage are null
    where no event has a number.  An event without days is an episode of its own.

    Events are first summed up by pair and first day.  What is then merged in order has one row per day
    at most, so a pair with most of the events takes no longer than another.
    """
    days = with_days(events)
    sums = [F.min("episode_id").alias("episode_id"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
            F.sum("events").alias("events"), F.sum("total_deaths").alias("total_deaths"), F.sum("total_damage").alias("total_damage")]
    single = days.select(*PAIR, F.col("dis_no").alias("episode_id"), "first_day", "last_day", F.lit(1).cast("long").alias("events"), "total_deaths",
                         F.col("total_damage_usd").alias("total_damage"))
    daily = single.where("first_day is not null").groupBy(*PAIR, F.col("first_day").alias("day")).agg(*sums)

    in_order = Window.partitionBy(*PAIR).orderBy("day")
    reached = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("day") > F.date_add(reached, 1), F.lit(True))
    merged = (daily.withColumn("opens", opens.cast("int")).withColumn("episode", F.sum("opens").over(in_order))
              .groupBy(*PAIR, "episode").agg(*sums))
    columns = ["episode_id", *PAIR, "first_day", "last_day", "events", "total_deaths", "total_damage"]
    return merged.select(*columns).unionByName(single.where("first_day is null").select(*columns))
