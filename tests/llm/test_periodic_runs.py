"""Runs against a search through all periods and stretches of short texts."""

import hashlib
import random

import pytest

from perilscope.llm.periodic_runs import RunSettings, collapse_runs


def expected(words, least_words=6, least_periods=4):
    runs = {}
    for q in range(1, len(words) // least_periods + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least_words, least_periods * q):
                runs.setdefault((start, end - start), q)  # periods ascend, so the first is the smallest
            start = end - q + 1
    runs = sorted((s, n, q) for (s, n), q in runs.items())
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    kept = " ".join(w for i, w in enumerate(words) if i not in gone)
    best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    listed = "".join("%d,%d,%d\n" % r for r in runs)
    return (len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None, hashlib.sha256(listed.encode()).hexdigest(),
            hashlib.sha256(kept.encode()).hexdigest(), kept)


def made_up_texts():
    rng = random.Random(4)
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 4)):
            pattern = rng.choices("abcé", k=rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 16, 17, 33]))
            words += (pattern * 9)[:rng.randint(1, 9 * len(pattern))] + rng.choices("abcd", k=rng.choice([0, 1, 20]))
        texts.append(words)
    return [*texts, ["be"] * 700, ["to", "be"] * 3, ["to", "be"] * 4, ["x"] * 5, ["x"] * 6, rng.choices("ab", k=900)]


def test_matches_search_through_all_periods(spark):
    texts = made_up_texts()
    rows = [(i, random.Random(i).choice([" ", "\n", " \t"]).join(words), 0) for i, words in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "a " * 9, 1), (-1, None, 1), (-2, " \n", 1)], "doc_id long, text string, period long")
    got = collapse_runs(docs).collect()
    want = [(i, *expected(words)) for i, words in enumerate(texts)]
    want += [want[0], (None, *expected(["a"] * 9)), (-1, *expected([])), (-2, *expected([]))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    longer = collapse_runs(docs.where("doc_id >= 0").dropDuplicates(), RunSettings(10, 5)).collect()
    assert sorted(map(tuple, longer)) == [(i, *expected(words, 10, 5)) for i, words in enumerate(texts)]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_too_few_periods_are_refused(spark):
    with pytest.raises(ValueError):
        collapse_runs(spark.createDataFrame([], "doc_id long, text string"), RunSettings(least_periods=2))
