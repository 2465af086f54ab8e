"""How far the damage of recently entered events will still be revised: development factors by age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilscope.functions.text import parse_number
from perilscope.functions.timefmt import utc_date
from perilscope.session import materialize


def known_by_age(events: DataFrame, versions: DataFrame) -> DataFrame:
    """(disaster_type, entry_year, age, events, known): the damage known ``age`` years after the entry year.

    An event's versions become one change of its damage per year, and the changes are summed up per
    hazard, entry year and age, so what is put in order afterwards is a table of years.
    """
    spark = versions.sparkSession
    updated = F.year(utc_date(F.col("last_update"), spark))
    # versions from before the entry year count as known from its start
    yearly = (versions.join(events.select("dis_no", "disaster_type", "entry_year"), "dis_no")
              .groupBy("dis_no", "disaster_type", "entry_year", F.greatest(updated - F.col("entry_year"), F.lit(0)).alias("age"))
              .agg(F.max(F.struct("last_update", F.coalesce(parse_number(F.col("total_damage_kusd")), F.lit(0.0)).alias("damage")))["damage"].alias("damage")))
    before = F.lag("damage", 1, 0.0).over(Window.partitionBy("dis_no").orderBy("age"))
    changes = (yearly.withColumn("change", F.col("damage") - before)
               .groupBy("disaster_type", "entry_year", "age").agg(F.sum("change").alias("change")))
    last_year = versions.agg(F.year(utc_date(F.max("last_update"), spark)) - 1).first()[0]
    ages = (events.where(F.col("entry_year") <= F.lit(last_year)).groupBy("disaster_type", "entry_year").agg(F.count(F.lit(1)).alias("events"))
            .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(last_year) - F.col("entry_year")))))
    so_far = Window.partitionBy("disaster_type", "entry_year").orderBy("age")
    return (ages.join(changes, ["disaster_type", "entry_year", "age"], "left")
            .withColumn("known", F.sum(F.coalesce("change", F.lit(0.0))).over(so_far)).drop("change"))


def loss_development(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Per hazard and entry year: the damage reported so far and what it is expected to become.

    ``events`` (dis_no, disaster_type, entry_date) are the current records, ``versions`` all of theirs.
    The growth from one age to the next is that of all years old enough to show it; 1 where
    none had any damage.  The year of the newest update isn't over and counts for nothing.
    """
    dated = events.select("dis_no", "disaster_type", F.year("entry_date").alias("entry_year"))
    known = materialize(known_by_age(materialize(dated, "entries"), versions.select("dis_no", "last_update", "total_damage_kusd")), "known_damage")
    by_age = Window.partitionBy("disaster_type", "entry_year").orderBy("age")
    growth = (known.withColumn("next", F.lead("known").over(by_age)).where("next is not null")
              .groupBy("disaster_type", F.col("age").alias("from_age"))
              .agg(F.when(F.sum("known") == 0, 1.0).otherwise(F.try_divide(F.sum("next"), F.sum("known"))).alias("growth")))
    now = (known.groupBy("disaster_type", "entry_year").agg(F.max("age").alias("age"), F.any_value("events").alias("events"),
                                                           F.max_by("known", "age").alias("reported_damage")))
    # a row per hazard and year on either side
    return (now.join(growth.withColumnRenamed("disaster_type", "_type"), (F.col("disaster_type") == F.col("_type")) & (F.col("from_age") >= F.col("age")), "left")
            .groupBy("disaster_type", "entry_year", "events", "reported_damage")
            .agg(F.coalesce(F.product("growth"), F.lit(1.0)).alias("growth_factor"))
            .withColumn("expected_damage", F.col("reported_damage") * F.col("growth_factor")))
