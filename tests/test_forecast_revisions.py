"""Forecast revisions against the slots of all requests in plain Python, for other landing orders and a restart."""

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from perilscope import jobs
from perilscope.sources import tables
from perilscope.streaming.forecasts import read_revisions, start_forecast_revisions_stream
from tests.test_streams_and_sinks import land, run, split_into_files


def expected(slots):
    last, by_time = {}, defaultdict(list)
    for s in slots:
        if s.slot_time is not None:
            key = (s.city, s.slot_time, s.fetch_id)
            last[key] = max(last.get(key, s), s, key=lambda r: r.slot)
    for s in last.values():
        by_time[s.city, s.slot_time].append(s)
    out = {}
    for own in by_time.values():
        own.sort(key=lambda s: (s.requested_at, s.fetch_id))
        for before, s in zip(own, own[1:]):
            changes = [None if a is None or b is None else pytest.approx(a - b) for a, b in
                       ((s.temp, before.temp), (s.rain_3h, before.rain_3h), (s.wind_speed, before.wind_speed))]
            lead = (s.slot_time - s.requested_at).total_seconds() / 3600
            out[s.fetch_id, s.slot] = (s.city, s.slot_time, before.fetch_id, pytest.approx(lead), *changes)
    return out


def rows_of(frame):
    rows = frame.collect()
    assert len({(r.fetch_id, r.slot) for r in rows}) == len(rows)
    return {(r.fetch_id, r.slot): tuple(r)[2:] for r in rows}


def test_job_on_whole_tables(spark, sf001, odd):
    for root in (sf001, odd):
        want = expected(jobs.forecast_slots(spark, root).collect())
        assert want and rows_of(jobs.forecast_revisions_stream(spark, root)) == want


def test_any_landing_order_and_a_restart(spark, sf0001):
    payloads = tables.forecast_payloads(spark, sf0001)
    want = expected(jobs.forecast_slots(spark, sf0001).collect())
    base = tempfile.mkdtemp(prefix="stream-revisions-")
    parts = split_into_files(spark, payloads, [F.xxhash64("fetch_id", "landed_at")], 4, os.path.join(base, "staged"))
    source, table, checkpoint = (os.path.join(base, n) for n in ("src", "revisions", "cp"))
    for some in (parts[:2], parts[2:]):
        land(some, source)
        run(start_forecast_revisions_stream(spark, source, table, checkpoint, 1))
    assert rows_of(read_revisions(spark, table)) == want
