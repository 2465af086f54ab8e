"""Fill-in-the-middle examples against the same cuts made on plain strings."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from perilscope.llm import infilling
from perilscope.llm.infilling import InfillingSettings, infilling_examples, restored_text


def expected(doc_id, text, settings):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or c % 100 >= settings.rate:
        return len(lines), "plain", None, None, text
    first, last = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:first], lines[first:last], lines[last:]))
    if d % 100 < settings.suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    rng = random.Random(3)
    parts = ["a", "é", "\n", "\n\n", "日本", "<", ">", "P", "<P", "S>", "\r\n", " ", "😀", "<M>"]
    texts = ["".join(rng.choices(parts, [6, 6, 6, 1, 3, 1, 1, 1, 1, 1, 1, 5, 1, 0.02], k=rng.choice([0, 1, 3, 30, 300]))) for _ in range(400)]
    return [*enumerate(texts), (None, "x\ny\nz"), (7, None), (8, ""), (9, "\n"), (9, "\n"), (10, "long line " * 30_000 + "\n" + "<" * 9)]


def test_matches_plain_strings_and_restores_them(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, n long")
    for settings in (InfillingSettings(), InfillingSettings(seed=1, rate=60, suffix_first=10)):
        examples = infilling_examples(docs, settings)
        got = examples.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
        assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(((i, *expected(i, t, settings)) for i, t in rows), key=str)
        assert sorted(((r.doc_id, r.restored) for r in got), key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    assert infilling_examples(docs.limit(0)).count() == 0


def test_blocks_and_steps_join_up(monkeypatch):
    monkeypatch.setattr(infilling.hashing, "BLOCK", 7)
    rng = np.random.default_rng(2)
    starts = np.sort(rng.integers(0, 200, 30))
    starts[0] = 0
    lengths = np.diff(np.append(starts, 200))
    order = rng.permutation(30)
    targets = np.zeros(30, np.int64)
    targets[order] = np.cumsum(lengths[order]) - lengths[order]
    raw, out = rng.integers(0, 256, 200).astype(np.uint8), np.zeros(200, np.uint8)
    infilling.scatter(raw, starts, targets, out)
    assert out.tolist() == [b for part in order for b in raw[starts[part]:starts[part] + lengths[part]].tolist()]
    assert infilling.gather(out, starts, targets, 200).tolist() == raw.tolist()
