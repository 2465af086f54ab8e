"""Misspelt and former state names against the definition of one edit, and their use in both cleaning profiles."""

import random
from dataclasses import replace

from pyspark.sql import functions as F

from perilscope import jobs
from perilscope.config import BUDGET_PROFILE, FORMER_STATE_NAMES, TRACKED_STATES, VULNERABILITY_PROFILE
from perilscope.functions.states import nearly_matched_states
from perilscope.operators.clean import select_events
from perilscope.sources import tables


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return a == b
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:]


def named(location):
    text, found = (location or "").lower(), set()
    for name, state in [*((s, s) for s in TRACKED_STATES), *FORMER_STATE_NAMES]:
        for n in range(len(name) - 1, len(name) + 2):
            for i in range(len(text) - n + 1):
                free = not text[i - 1:i].isalpha() and not text[i + n:i + n + 1].isalpha()
                if free and one_edit(text[i:i + n], name.lower()):
                    found.add(state)
    return [s for s in TRACKED_STATES if s in found]


def made_up_locations():
    rng, out = random.Random(8), ["Tamil  Nadu", "Tamilnadu", "Uttar-Pradesh", "Rajastan", "Orissa", "Asom", "Assamese", "Asam\nOrrisa", None, ""]
    for _ in range(400):
        words = []
        for _ in range(rng.randint(1, 3)):
            word = list(rng.choice([*TRACKED_STATES, "Orissa", "Goa"]))
            for _ in range(rng.randint(0, 2)):
                i = rng.randrange(len(word))
                word[i:i + rng.randint(0, 1)] = rng.choice(["", "x", " ", "é", ".", "\n"])
            words.append("".join(word))
        out.append(rng.choice([", ", " ", "", "("]).join(words))
    return out


def test_names_within_one_edit(spark):
    rows = spark.createDataFrame([(t,) for t in made_up_locations()], "location string")
    for r in rows.select("location", nearly_matched_states(F.col("location"), TRACKED_STATES).alias("states")).collect():
        assert r.states == named(r.location), r.location


def test_job_on_whole_tables(spark, sf001, odd):
    for root in (sf001, odd):
        want = {(r.location, s, r.rows) for r in jobs.unmatched_location_audit(spark, root).collect() for s in named(r.location)}
        got = [tuple(r) for r in jobs.repaired_locations(spark, root).collect()]
        assert len(got) == len(want) and set(got) == want


def test_profiles_take_repaired_names_if_asked_to(spark, sf001):
    raw = tables.disaster_events(spark, sf001)
    for profile in (BUDGET_PROFILE, VULNERABILITY_PROFILE):
        before, after = (select_events(raw, p).select("dis_no", "last_update", "state", "location") for p in (profile, replace(profile, repair_names=True)))
        assert before.exceptAll(after).count() == 0
        added = after.exceptAll(before).collect()
        assert added
        for r in added:
            states = named(r.location)
            assert states == [r.state] if profile.single_state_only else r.state == next(s for s in profile.states if s in states)
