"""Streams stopped and restarted over a landed table split into files, and sink round trips."""

import glob
import os
import tempfile
import time
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from perilscope import jobs
from perilscope.operators.forecast import QUARANTINE_COLUMNS, SUMMARY_COLUMNS
from perilscope.operators.versions import compact, merge_latest, read_current
from perilscope.plans.budget import budget_baseline, latest_usable_forecasts, recommendations
from perilscope.schemas import RAW_EVENT_COLUMNS, RAW_EVENTS
from perilscope.sources import files, tables
from perilscope.sources.catalog import publish_table, save_table
from perilscope.sources.files import (read_public_export, read_ranked_csv, read_raw_events_csv, write_csv,
                                      write_ranked_csv)
from perilscope.streaming.budget import start_live_budget_stream
from perilscope.streaming.events import start_event_versions_stream
from perilscope.streaming.forecasts import (read_batch_table, start_forecast_summary_stream,
                                            start_latest_forecast_stream)
from tests.compare import assert_same_rows


def frame(df):
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def split_into_files(spark, df, order, parts, folder):
    """Write ``df`` in ``order`` as ``parts`` Parquet files landing one after another."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:03d}")
        (ranked.where(F.col("_part") == p).drop("_part", "_pos").coalesce(1)
         .write.parquet(path))
        paths.append(path)
    return paths


def land(paths, source):
    """Move written files into the watched folder, oldest first."""
    os.makedirs(source, exist_ok=True)
    for path in paths:
        for f in sorted(glob.glob(os.path.join(path, "*.parquet"))):
            os.rename(f, os.path.join(source, os.path.basename(path) + ".parquet"))
            time.sleep(0.01)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_forecast_summary_stream_restarts(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-forecast-")
    payloads = tables.forecast_payloads(spark, sf001)
    parts = split_into_files(spark, payloads, ["landed_at", "fetch_id"], 4,
                             os.path.join(base, "staged"))
    source, summary, quarantine = (os.path.join(base, n) for n in ("src", "summary", "quar"))
    checkpoint = os.path.join(base, "cp")
    land(parts[:2], source)
    run(start_forecast_summary_stream(spark, source, summary, quarantine, checkpoint, 1))
    land(parts[2:], source)
    run(start_forecast_summary_stream(spark, source, summary, quarantine, checkpoint, 1))
    got = frame(read_batch_table(spark, summary, SUMMARY_COLUMNS))
    assert_same_rows(got, frame(jobs.forecast_24h(spark, sf001)))
    assert got.fetch_id.is_unique
    got_q = frame(read_batch_table(spark, quarantine, QUARANTINE_COLUMNS))
    assert_same_rows(got_q, frame(jobs.forecast_quarantine(spark, sf001)))


def test_latest_forecast_stream_restarts(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-latest-")
    payloads = tables.forecast_payloads(spark, sf001)
    parts = split_into_files(spark, payloads, ["landed_at", "fetch_id"], 3,
                             os.path.join(base, "staged"))
    source, table, checkpoint = (os.path.join(base, n) for n in ("src", "latest", "cp"))
    land(parts[:1], source)
    run(start_latest_forecast_stream(spark, source, table, checkpoint, 1))
    land(parts[1:], source)
    run(start_latest_forecast_stream(spark, source, table, checkpoint, 1))
    assert_same_rows(frame(spark.read.parquet(table)),
                     frame(latest_usable_forecasts(payloads)))


def test_event_versions_stream_restarts(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-events-")
    events = tables.disaster_events(spark, sf001)
    ordered = events.withColumn("_pos", F.monotonically_increasing_id())
    parts = split_into_files(spark, ordered, ["_pos"], 3, os.path.join(base, "staged"))
    source, table, checkpoint = (os.path.join(base, n) for n in ("src", "current", "cp"))
    land(parts[:2], source)
    run(start_event_versions_stream(spark, source, table, checkpoint, 1))
    land(parts[2:], source)
    run(start_event_versions_stream(spark, source, table, checkpoint, 1))
    got = frame(read_current(spark, table, RAW_EVENT_COLUMNS))
    assert_same_rows(got, frame(jobs.current_event_versions(spark, sf001)))


def test_merge_is_idempotent_and_ignores_older_rows(spark, sf001):
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "current")
    events = tables.disaster_events(spark, sf001)
    merge_latest(events, table, "a")
    first = frame(read_current(spark, table, RAW_EVENT_COLUMNS))
    merge_latest(events, table, "a")
    older = events.withColumn("last_update", F.col("last_update") - F.expr("INTERVAL 3650 DAYS"))
    merge_latest(older.withColumn("location", F.lit("stale")), table, "b")
    assert_same_rows(frame(read_current(spark, table, RAW_EVENT_COLUMNS)), first)
    compact(spark, table, table + "-compacted")
    assert_same_rows(frame(read_current(spark, table + "-compacted", RAW_EVENT_COLUMNS)), first)


def test_a_rerun_stores_nothing_new(spark, sf0001):
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "current")
    first = frame(jobs.current_event_versions(spark, sf0001, table))
    files = glob.glob(f"{table}/**/*.parquet", recursive=True)
    again = frame(jobs.current_event_versions(spark, sf0001, table))
    assert glob.glob(f"{table}/**/*.parquet", recursive=True) == files
    assert_same_rows(again, first)
    newer = tables.disaster_events(spark, sf0001).limit(1).withColumn("last_update", F.lit("2100-01-01").cast("timestamp"))
    merge_latest(newer, table, "newer")
    assert spark.read.parquet(table).count() == len(first) + 1 and read_current(spark, table).count() == len(first)


def test_a_merge_that_fails_half_way_loses_nothing(spark, sf0001):
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "current")
    events = tables.disaster_events(spark, sf0001)
    merge_latest(events, table, "a")
    first = frame(read_current(spark, table, RAW_EVENT_COLUMNS))
    failing = events.withColumn("location", F.when(F.col("dis_no") > "2000", F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception):
        merge_latest(failing, table, "b")
    assert_same_rows(frame(read_current(spark, table, RAW_EVENT_COLUMNS)), first)
    merge_latest(events, table, "b")
    assert_same_rows(frame(read_current(spark, table, RAW_EVENT_COLUMNS)), first)


def test_forecast_stream_takes_requests_in_any_order(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-late-")
    source, summary, quarantine, checkpoint = (os.path.join(base, n) for n in ("src", "summary", "quar", "cp"))
    payloads = tables.forecast_payloads(spark, sf0001)
    middle = payloads.selectExpr("percentile(unix_seconds(landed_at), 0.5)").first()[0]
    late = F.unix_seconds("landed_at") <= middle
    old = payloads.where(late).withColumn("landed_at", F.col("landed_at") - F.expr("INTERVAL 60 DAYS"))
    for part in (payloads.where(~late), old, payloads):  # newest first, then far older ones, then copies
        part.coalesce(1).write.mode("append").parquet(source)
        run(start_forecast_summary_stream(spark, source, summary, quarantine, checkpoint, 1))
    assert_same_rows(frame(read_batch_table(spark, summary, SUMMARY_COLUMNS)), frame(jobs.forecast_24h(spark, sf0001)))
    assert_same_rows(frame(read_batch_table(spark, quarantine, QUARANTINE_COLUMNS)), frame(jobs.forecast_quarantine(spark, sf0001)))


def test_live_budget_stream_tracks_latest_landing(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-budget-")
    payloads = tables.forecast_payloads(spark, sf001)
    climate = tables.state_climate(spark, sf001)
    raw = tables.disaster_events(spark, sf001)
    parts = split_into_files(spark, payloads, ["landed_at", "fetch_id"], 3,
                             os.path.join(base, "staged"))
    source, checkpoint = os.path.join(base, "src"), os.path.join(base, "cp")
    baseline = budget_baseline(raw).checkpoint()
    land(parts[:1], source)
    run(start_live_budget_stream(spark, source, baseline, climate, checkpoint, "live_budget", 1))
    seen = spark.read.parquet(source).agg(F.max("landed_at")).first()[0]
    expected = recommendations(spark, raw, payloads, climate, seen.replace(tzinfo=timezone.utc)
                               if seen.tzinfo is None else seen)
    assert_same_rows(frame(spark.table("live_budget")), frame(expected))
    land(parts[1:], source)
    run(start_live_budget_stream(spark, source, baseline, climate, checkpoint, "live_budget", 1))
    last = payloads.agg(F.max("landed_at")).first()[0]
    expected = recommendations(spark, raw, payloads, climate, last.replace(tzinfo=timezone.utc)
                               if last.tzinfo is None else last)
    assert_same_rows(frame(spark.table("live_budget")), frame(expected))


def test_export_csv_round_trip_with_odd_text(spark):
    # invented records for the test: quotes, separators, line breaks, no-break spaces, tokens
    texts = ['say "hi", then go', "line one\nline two", " padded\t", "NA", " NA", "none",
             "", "NULL", "असम, Assam", None]
    names = [f.name for f in RAW_EVENTS.fields]
    rows = []
    for i, t in enumerate(texts):
        r = {n: None for n in names}
        r.update(dis_no=f"2000-{i:09d}-IND", location=t, event_name=t, start_year=2000 + i,
                 cpi=1.5 * i, entry_date=datetime(2001, 1, 2).date(),
                 last_update=datetime(2020, 1, 1, 12, 0, 0, 123456, tzinfo=timezone.utc))
        rows.append(tuple(r[n] for n in names))
    df = spark.createDataFrame(rows, RAW_EVENTS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    write_csv(df, path, single_file=True)
    back = read_raw_events_csv(spark, path).orderBy("dis_no").collect()
    assert len(back) == len(texts)
    tokens = {"NA", "", "NULL"}
    for r, t in zip(back, texts):
        assert r.location == (None if t is None or t in tokens else t)
        assert r.last_update.microsecond == 123456
    with pytest.raises(Exception):
        read_raw_events_csv(spark, path + "-missing").count()


def test_long_exports_are_read_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 10)
    df = spark.range(95).coalesce(1).select(F.format_string("line %d\nand another", "id").alias("Dis No"))
    write_csv(df, str(tmp_path / "parts"))
    parts = list((tmp_path / "parts").glob("*.csv"))
    assert len(parts) == 10 and all(p.read_text().count("and another") <= 10 for p in parts)
    back = read_public_export(spark, str(tmp_path / "parts"))
    assert sorted(r.dis_no for r in back.collect()) == sorted(r[0] for r in df.collect())
    write_csv(df, str(tmp_path / "one"), single_file=True)
    assert len(list((tmp_path / "one").glob("*.csv"))) == 1


def test_ranked_report_file(spark, sf0001):
    report = jobs.budget_recommendations(spark, sf0001)
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "budget")
    from perilscope.operators.risk import report_order
    write_ranked_csv(report, path, report_order())
    write_ranked_csv(report, path, report_order())
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        header = fh.readline().rstrip("\n")
    assert header.split(",")[0] in ('""', "")
    assert header.split(",")[1:] == report.columns
    back = frame(read_ranked_csv(spark, path, report.schema))
    assert list(back.row_number) == list(range(1, len(back) + 1))
    expected = frame(report)
    assert list(back.state) == list(expected.state)
    assert_same_rows(back.drop(columns=["row_number"]), expected, rel=0)


def test_publish_table_replaces_rows(spark, sf0001):
    report = jobs.budget_recommendations(spark, sf0001)
    first = publish_table(report, "dynamic_budget_test").count()
    again = publish_table(report, "dynamic_budget_test")
    assert again.count() == first
    assert_same_rows(frame(again), frame(report))
    assert list(again.columns) == list(report.columns)


def test_publish_over_jdbc_embedded(spark, sf0001):
    report = jobs.budget_recommendations(spark, sf0001)
    url = "jdbc:derby:memory:perilscope_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    try:
        publish_table(report, "dynamic_budget", url, props)
    except Exception as error:
        if "ClassNotFoundException" in str(error) or "No suitable driver" in str(error):
            pytest.skip("embedded Derby driver not on the classpath")
        raise
    again = publish_table(report, "dynamic_budget", url, props)
    assert again.count() == report.count()


def test_register_tables_and_views(spark, sf0001):
    out = {r.table_name: r.rows for r in jobs.register_analysis_tables(spark, sf0001).collect()}
    assert out == {"disaster_events_clean": jobs.clean_events(spark, sf0001).count(),
                   "historical_baseline": jobs.vulnerability_baseline(spark, sf0001).count(),
                   "vulnerability_scores": jobs.vulnerability_scores(spark, sf0001).count()}
    jobs.view_state_risk_summary(spark, sf0001)
    assert_same_rows(frame(jobs.view_state_risk_summary(spark, sf0001)), frame(jobs.total_risk_by_state(spark, sf0001)))
    assert_same_rows(frame(jobs.view_top_state_hazard(spark, sf0001)), frame(jobs.top_hazard_per_state(spark, sf0001)))
    listed = {t.name: t.isTemporary for t in spark.catalog.listTables()}
    assert listed["state_risk_summary"] is False and listed["top_state_hazard"] is False
    save_table(spark.createDataFrame([("Assam", "Flood", 7.0)], "state string, disaster_type string, historical_vulnerability_index double"),
               "vulnerability_scores")
    assert [tuple(r) for r in spark.sql("select * from state_risk_summary").collect()] == [("Assam", 7.0)]


def read_file(spark, path):
    return frame(spark.read.option("header", "true").csv(path))


def test_batch_runs_write_and_replace_their_files(spark, sf0001):
    out = tempfile.mkdtemp(prefix="batch-")
    export = os.path.join(out, "export")
    names = {c: " ".join(w.capitalize() for w in c.removesuffix("_kusd").split("_")) + (" ('000 US$)" if c.endswith("_kusd") else "")
             for c in RAW_EVENT_COLUMNS}
    events = tables.disaster_events(spark, sf0001)
    write_csv(events.select(*[F.col(c).alias(names[c]) for c in reversed(RAW_EVENT_COLUMNS)]), export)
    expected = frame(jobs.vulnerability_baseline(spark, sf0001))
    for source in (None, export):
        paths = jobs.run_vulnerability(spark, sf0001 if source is None else None, os.path.join(out, "v"), export=source)
        assert len(glob.glob(paths["historical_baseline"] + "/*.csv")) == 1
        got = read_file(spark, paths["historical_baseline"])
        index = got.historical_vulnerability_index.astype(float)
        assert len(got) == len(expected) and list(index.dropna()) == sorted(index.dropna(), reverse=True)
        assert index.sum() == pytest.approx(expected.historical_vulnerability_index.sum())
        assert len(read_file(spark, paths["vulnerability_scores"])) == jobs.vulnerability_scores(spark, sf0001).count()
        assert read_file(spark, paths["disaster_events_clean"]).shape[0] == int(expected.total_events.sum())
    report = frame(jobs.budget_recommendations(spark, sf0001))
    fallback = frame(jobs.state_weather(spark, sf0001).where("is_fallback").select("state", "city", "fetch_id"))
    for source in (None, export):
        result = jobs.run_budget(spark, sf0001, os.path.join(out, "b"), export=source)
        files = glob.glob(os.path.join(out, "b", "budget_recommendations", "*.csv"))
        assert len(files) == 1 and list(pd.read_csv(files[0]).state) == list(report.state)
        assert_same_rows(frame(result["published"]), report)
        assert_same_rows(frame(result["fallback_states"]), fallback)
        assert result["high_priority_risks"].count() == report.risk_tier.isin(["High", "Critical"]).sum()


def test_report_file_and_current_events_are_kept_between_runs(spark, sf0001):
    first = jobs.budget_report_file(spark, sf0001).inputFiles()
    second = jobs.budget_report_file(spark, sf0001).inputFiles()
    assert len(second) == 1 and os.path.dirname(first[0]) == os.path.dirname(second[0])
    before = jobs.current_event_versions(spark, sf0001)
    rows, files = before.count(), before.inputFiles()
    again = jobs.current_event_versions(spark, sf0001)
    assert again.count() == rows and sorted(again.inputFiles()) == sorted(files)
