"""Repeated passages against a brute-force search over small made-up documents."""

import hashlib
import random

from perilscope.llm.byte_passages import remove_repeated_bytes
from perilscope.llm.passages import PassageSettings
from perilscope.llm.word_passages import drop_repeated_words, remove_repeated_words


def made_up_documents():
    """Random words with copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    shared = [rng.choices(vocabulary, k=rng.choice([49, 50, 51, 75])) for _ in range(6)]
    docs = []
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.choice([0, 3, 49, 50, 120, 400]))
        for passage in rng.sample(shared, rng.choice([0, 1, 2])):
            at = rng.randint(0, len(words))
            words[at:at] = passage
        docs.append((i * 3, rng.choice([" ", "  ", "\n"]).join(words)))
    docs += [(1000 + i, docs[i * 7][1]) for i in range(10)]
    docs += [(2000 + i, docs[i * 5][1].replace("a", "b", 1)) for i in range(10)]
    docs += [(3000, None), (3001, ""), (3002, "be " * 300), (3003, "be " * 200), (3004, "x" * 500), (3005, "x" * 60),
             (3006, " a\x1cb " * 60)]
    rng.shuffle(docs)
    return docs


def expected(docs, symbols, join, window=50):
    first, out = {}, {}
    split = [(i, symbols(t or "")) for i, t in sorted(docs)]
    for i, s in split:
        for a in range(len(s) - window + 1):
            first.setdefault(join(s[a:a + window]), i)
    for i, s in split:
        gone = [False] * len(s)
        for a in range(len(s) - window + 1):
            if first[join(s[a:a + window])] < i:
                gone[a:a + window] = [True] * window
        kept = join([x for x, g in zip(s, gone) if not g])
        out[i] = (len(s), sum(gone), hashlib.sha256(kept).hexdigest(), sum(g and not p for g, p in zip(gone, [False, *gone])))
    return out


def test_words_match_brute_force(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, chunk string")
    want = expected(docs, lambda t: t.encode().split(), b" ".join)
    for settings in (PassageSettings(), PassageSettings(chunk_bytes=4000, bucket_bytes=9000)):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_words(frame, settings).collect()}
        assert got == {i: x[:3] for i, x in want.items()}


def test_bytes_match_brute_force(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    want = expected(docs, lambda t: [bytes([b]) for b in t.encode()], b"".join)
    for settings in (PassageSettings(gram=24), PassageSettings(gram=24, chunk_bytes=4000, bucket_bytes=9000)):
        rows = remove_repeated_bytes(frame, settings, texts=False).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256, r.n_spans) for r in rows} == want


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_words(empty).count() == 0 and remove_repeated_bytes(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(80))
    twice = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_words(twice).collect()] == [0, 0]


def test_documents_keep_their_columns(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, "en", 5), (2, text, "en", 5), (3, text + " new  words", "en", 5), (4, None, None, None)],
                                 "doc_id long, text string, lang string, n_chars long")
    kept = drop_repeated_words(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text, r.n_chars) for r in kept.collect()} == {(1, text, 5), (3, " new  words", 11), (4, None, None)}


def test_repeated_rows_stay_as_many_as_they_were(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, passage, 0), (2, passage + " new", 0), (2, passage + " new", 0), (2, "other " + passage, 0), (2, "short", 0), (3, None, 0), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = sorted(((r.doc_id, r.text) for r in drop_repeated_words(docs).collect()), key=str)
    assert kept == sorted([(1, passage), (2, " new"), (2, " new"), (2, "other "), (2, "short"), (3, None), (3, None)], key=str)


def test_text_around_a_cut_passage_stays_as_it_was(spark):
    passage = "\n".join(f"w{i}" for i in range(60))
    before, after = "def é(x):\n\tif x:\n", "\n\n    return  x\r\n"
    docs = spark.createDataFrame([(1, passage, 0), (2, before + passage + after, 0), (3, f"\n{passage} \n", 0),
                                  (4, f"{passage}\tand\n{passage}\n", 0)], "doc_id long, text string, n_chars long")
    assert {r.doc_id: r.text for r in drop_repeated_words(docs).collect()} == {1: passage, 2: before + after, 4: "\tand\n\n"}
