"""The live vulnerability tables against the batch job over the newest version of every event."""

import os
import tempfile

from pyspark.sql import functions as F

from perilscope import jobs
from perilscope.config import DEFAULT_EXCLUDED_PAIRS
from perilscope.operators.versions import latest_per_key
from perilscope.operators.vulnerability import vulnerability_baseline, vulnerability_scores
from perilscope.plans.history import vulnerability_history
from perilscope.sources import tables
from perilscope.streaming.vulnerability import start_live_vulnerability_stream
from tests.compare import assert_same_rows
from tests.test_streams_and_sinks import frame, land, run, split_into_files


def expected(records):
    return vulnerability_baseline(vulnerability_history(latest_per_key(records, "dis_no", "last_update")).baseline())


def test_versions_in_any_order_and_a_restart(spark, sf0001):
    records = tables.disaster_events(spark, sf0001)
    # made-up revisions: some events move to another state or out of the filters, or lose their damage
    turn = F.pmod(F.xxhash64("dis_no"), F.lit(12))
    revised = records.where(turn < 4).withColumns({
        "last_update": F.col("last_update") + F.expr("INTERVAL 9000 DAYS"), "location": F.when(turn == 0, "Assam").when(turn == 1, "nowhere").otherwise(F.col("location")),
        "total_damage_kusd": F.when(turn == 2, "n/a").otherwise(F.col("total_damage_kusd"))})
    records = records.unionByName(revised)
    base = tempfile.mkdtemp(prefix="stream-vulnerability-")
    parts = split_into_files(spark, records, [F.xxhash64("dis_no", "last_update", "location")], 3, os.path.join(base, "staged"))
    source, folder, checkpoint = (os.path.join(base, n) for n in ("src", "kept", "cp"))
    for some in (parts[:1], parts[1:]):
        land(some, source)
        run(start_live_vulnerability_stream(spark, source, folder, checkpoint, "live_baseline", "live_scores", max_files_per_trigger=1))
    want = expected(records)
    assert_same_rows(frame(spark.table("live_baseline")), frame(want))
    assert_same_rows(frame(spark.table("live_scores")), frame(vulnerability_scores(want, DEFAULT_EXCLUDED_PAIRS)))


def test_job_on_whole_tables(spark, odd):
    assert_same_rows(frame(jobs.live_vulnerability_stream(spark, odd)), frame(expected(tables.disaster_events(spark, odd))))
