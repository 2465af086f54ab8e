"""Fingerprints: edit distance against its definition, and likeness of edited texts."""

import random

from pyspark.sql import functions as F

from perilscope.llm.edits import edit_distance
from perilscope.llm.fingerprints import fingerprint, fingerprints, likeness, similarity


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_edit_distance():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ("".join(rng.choices("abc", k=rng.randint(0, 70))) for _ in "ab")
        assert edit_distance(a, b) == plain_distance(a, b)
        short = b[:12]
        parts = [short[i:j] for i in range(len(short) + 1) for j in range(i, len(short) + 1)]
        assert edit_distance(a[:8], short, anywhere=True) == min(plain_distance(a[:8], p) for p in parts)


def test_edited_texts_stay_alike(spark):
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.choice([80, 400, 3000]))) for _ in range(80)]
    edited = [t[:len(t) * 3 // 4] + o[:len(t) // 4] for t, o in zip(texts, texts[1:] + texts[:1])]
    frame = spark.createDataFrame(list(zip(texts, edited, texts[1:] + texts[:1])), "text string, edited string, other string")
    prints = frame.select(*[fingerprints(F.col(c)).alias(c) for c in frame.columns])
    rows = prints.select(likeness(F.col("text"), F.col("edited")).alias("edited"), likeness(F.col("text"), F.col("other")).alias("other")).collect()
    assert min(r.edited for r in rows) > 0.4 > 0.3 > max(r.other for r in rows)


def test_odd_texts():
    assert fingerprint(None) == fingerprint("") and similarity(fingerprint(""), fingerprint("")) == 1
    assert similarity(fingerprint(""), fingerprint("some text")) == 0
    for text in ("a", "be " * 5000, "x" * 100_000, "é"):
        assert similarity(fingerprint(text), fingerprint(text)) == 1 and fingerprint(text).count(":") == 2


def test_pieces_cover_the_whole_text():
    rng = random.Random(8)
    for _ in range(40):
        repeated = ("".join(rng.choices("abcdefgh ", k=40)) + "\n") * 200
        rest = "".join(rng.choices("abcdefgh ", k=8000))
        a, b = (fingerprint(repeated + x).split(":")[1] for x in (rest, "XYZ" * 20 + rest[60:]))
        assert a[-1] == b[-1]  # the end is a piece of its own, however many cuts come before
