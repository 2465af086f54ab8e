"""The published vulnerability tables kept current as new and revised event records land."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.config import DEFAULT_EXCLUDED_PAIRS, MEASURES, PAIR, VULNERABILITY_PROFILE
from perilscope.operators.clean import select_events
from perilscope.operators.tallies import event_tallies, summed, tallied_baseline
from perilscope.operators.versions import MERGE, latest_per_key, stored_rows
from perilscope.operators.vulnerability import vulnerability_baseline, vulnerability_scores
from perilscope.schemas import RAW_EVENTS
from perilscope.session import materialize
from perilscope.sources.catalog import save_table
from perilscope.streaming.forecasts import write_batch_folder
from perilscope.streaming.sources import read_stream

KEY = ["dis_no", "last_update"]


def newest_versions(records: DataFrame) -> DataFrame:
    """Each event's newest version as far as the baseline needs it; ``state`` is null if the filters drop it."""
    kept = select_events(records, VULNERABILITY_PROFILE).select(*KEY, *PAIR, *MEASURES, "start_year").dropDuplicates(KEY)
    return latest_per_key(records.select(*KEY), *KEY).join(kept, KEY, "left")


def changed_events(records: DataFrame, versions: str, name: str) -> DataFrame:
    """The events that ``records`` add or renew (``new``), with the version that other merges hold (``old``)."""
    newest = newest_versions(records)
    stored = stored_rows(records.sparkSession, versions, newest.schema)
    new = newest.select("dis_no", F.struct(*newest.columns).alias("new"))
    if stored is None:
        return new.withColumn("old", F.lit(None).cast(newest.schema))
    known = latest_per_key(stored.where(F.col(MERGE) != name).drop(MERGE).join(new.select("dis_no"), "dis_no", "left_semi"), *KEY)
    both = new.join(known.select("dis_no", F.struct(*newest.columns).alias("old")), "dis_no", "left")
    return both.where("old is null or new.last_update > old.last_update")


def start_live_vulnerability_stream(spark: SparkSession, source: str, folder: str, checkpoint: str,
                                    baseline_table: str = "historical_baseline", scores_table: str = "vulnerability_scores",
                                    excluded: Sequence[tuple[str, str]] = DEFAULT_EXCLUDED_PAIRS,
                                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """After each micro-batch, replace the two catalog tables by those over the newest version of every event.

    ``folder`` keeps two tables: the few columns of each event version that a baseline needs, and
    tallies of their values.  A micro-batch looks up the earlier versions of its own events, takes their
    values out of the tallies and adds the new ones.  It writes into folders of its own, so a replayed
    micro-batch replaces what it wrote.
    """
    versions, tallies = os.path.join(folder, "versions"), os.path.join(folder, "tallies")

    def sink(batch: DataFrame, batch_id: int) -> None:
        name = f"batch{batch_id}"
        changed = materialize(changed_events(batch, versions, name), "changed_events")
        changed.select("new.*").write.mode("overwrite").parquet(os.path.join(versions, f"{MERGE}={name}"))
        added = event_tallies(changed.select("new.*").where("state is not null"), F.lit(1))
        removed = event_tallies(changed.select("old.*").where("state is not null"), F.lit(-1))
        write_batch_folder(summed(added.unionByName(removed)), tallies, batch_id)
        current = materialize(summed(spark.read.parquet(tallies)), "tallies")
        baseline = save_table(vulnerability_baseline(tallied_baseline(current)), baseline_table)
        save_table(vulnerability_scores(baseline, excluded), scores_table)

    writer = (read_stream(spark, source, RAW_EVENTS, max_files_per_trigger).writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
