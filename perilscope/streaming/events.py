"""The current-version upsert run continuously over a disaster export stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perilscope.operators.versions import merge_latest
from perilscope.schemas import RAW_EVENTS
from perilscope.streaming.sources import read_stream


def start_event_versions_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True):
    """Upsert each micro-batch into the current-events table by ``dis_no``.

    A micro-batch that is replayed after a stop replaces only what it wrote itself.
    """
    rows = read_stream(spark, source, RAW_EVENTS, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table, f"batch{batch_id}")

    writer = (rows.writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
