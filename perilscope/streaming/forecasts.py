"""Streaming forecast summaries and each city's latest usable forecast."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.operators.forecast import (QUARANTINE_COLUMNS, SUMMARY_COLUMNS, parsed_requests, split_slots,
                                           summarize_request)
from perilscope.schemas import FORECAST_PAYLOADS
from perilscope.streaming.sources import read_stream, state_on_disk

BATCH = "_batch"


def write_batch_folder(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder; replaying the batch replaces that folder."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"{BATCH}={batch_id}"))


def read_batch_table(spark: SparkSession, table: str, columns) -> DataFrame:
    """All committed micro-batch folders of a table, without the batch column."""
    return spark.read.parquet(table).select(*columns)


def start_forecast_summary_stream(spark: SparkSession, source: str, summary_table: str,
                                  quarantine_table: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None,
                                  available_now: bool = True):
    """Summarize every landed request once: usable ones are appended to ``summary_table``,
    unusable ones with their reason to ``quarantine_table``.

    The stream remembers the id of every request it has seen, so copies are recognised and no
    request is lost however late or out of order it arrives; the state is one key per request, kept on
    the executors' disks.
    """
    rows = read_stream(spark, source, FORECAST_PAYLOADS, max_files_per_trigger)
    summaries = summarize_request(rows).dropDuplicates(["fetch_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch_folder(batch.where(F.col("usable")).select(*SUMMARY_COLUMNS),
                           summary_table, batch_id)
        write_batch_folder(batch.where(~F.col("usable")).select(*QUARANTINE_COLUMNS),
                           quarantine_table, batch_id)
        batch.unpersist()

    writer = (summaries.writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(spark):
        return writer.start()


def start_latest_forecast_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True):
    """Keep each city's usable request with the latest requested_at (ties: largest fetch_id).

    The winner per city is a streaming max over (requested_at, fetch_id, summary), which is
    order-free: a late request never replaces a newer one and a copy changes nothing.  The
    state holds one row per city, and each micro-batch replaces the table with it.
    """
    rows = read_stream(spark, source, FORECAST_PAYLOADS, max_files_per_trigger)
    usable = summarize_request(rows).where(F.col("usable"))
    values = [c for c in SUMMARY_COLUMNS if c not in ("fetch_id", "city", "requested_at")]
    latest = (usable.groupBy("city")
              .agg(F.max(F.struct("requested_at", "fetch_id", *values)).alias("_m")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(F.col("_m.fetch_id").alias("fetch_id"), "city",
                           F.col("_m.requested_at").alias("requested_at"),
                           *[F.col(f"_m.{c}").alias(c) for c in values])
        out.write.mode("overwrite").parquet(table)

    writer = (latest.writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint).outputMode("complete"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


REVISION_COLUMNS = ("fetch_id", "slot", "city", "slot_time", "previous_fetch_id", "lead_hours", "temp_change", "rain_change", "wind_change")


def slot_revisions(slots: DataFrame) -> DataFrame:
    """Each forecast of a city and time beside the one requested before it, from all forecasts known of
    that time (``seen``).  The first has none and gives no row."""
    known = F.array_sort("seen")  # by requested_at, fetch_id and slot
    # of two slots that one request has for the same time, the last counts
    last_of_request = F.filter("known", lambda s, i: ~F.coalesce(F.get("known", i + 1)["fetch_id"] == s["fetch_id"], F.lit(False)))
    beside = F.transform("kept", lambda s, i: F.struct(s.alias("s"), F.get("kept", i - 1).alias("before")))
    rows = (slots.withColumn("known", known).withColumn("kept", last_of_request)
            .select("city", "slot_time", F.inline(beside)).where("before is not null"))
    lead = (F.unix_micros("slot_time") - F.unix_micros("s.requested_at")) / 3_600_000_000
    changes = [(F.col(f"s.{value}") - F.col(f"before.{value}")).alias(name)
               for name, value in (("temp_change", "temp"), ("rain_change", "rain_3h"), ("wind_change", "wind_speed"))]
    return rows.select("s.fetch_id", "s.slot", "city", "slot_time", F.col("before.fetch_id").alias("previous_fetch_id"), lead.alias("lead_hours"), *changes)


def read_revisions(spark: SparkSession, table: str) -> DataFrame:
    """The revisions as of the last micro-batch: a row written again replaces its earlier version."""
    rows = spark.read.parquet(table)
    others = [c for c in REVISION_COLUMNS if c not in ("fetch_id", "slot")]
    newest = rows.groupBy("fetch_id", "slot").agg(F.max(F.struct(BATCH, *others)).alias("_row"))
    return newest.select("fetch_id", "slot", "_row.*").select(*REVISION_COLUMNS)


def start_forecast_revisions_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                    max_files_per_trigger: int | None = None,
                                    available_now: bool = True):
    """Keep a table of how the forecast for each city and time changed from request to request.

    The state holds, per city and time, every forecast seen of it, on the executors' disks.  A
    micro-batch writes the revisions of the times it has news of into a folder of its own, those that a
    late request changes included; :func:`read_revisions` takes the newest version of each.
    """
    rows = read_stream(spark, source, FORECAST_PAYLOADS, max_files_per_trigger)
    slots = split_slots(parsed_requests(rows)).where("slot_time is not null")
    seen = slots.groupBy("city", "slot_time").agg(
        F.collect_set(F.struct("requested_at", "fetch_id", "slot", "temp", "rain_3h", "wind_speed")).alias("seen"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(slot_revisions(batch), table, batch_id)

    writer = (seen.writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint).outputMode("update"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(spark):
        return writer.start()
