"""Leaked passages: every planted one within the allowed edits is found, other text is left alone."""

import random

from perilscope.llm.decontamination import LeakSettings, best_match, find_leaks


def test_planted_passages_are_found(spark):
    rng = random.Random(4)
    vocabulary = [f"word{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 8, 15, 37, 60])))) for i in range(60)]
    docs, planted = [], {}
    for i in range(400):
        words = rng.choices(vocabulary, k=rng.choice([0, 40, 300]))
        if i % 2:
            item, text = rng.choice(items)
            leaked = text.upper().split() if i % 3 else text.split()
            for _ in range(max(0, min(len(leaked) // 5, len(leaked) // 3 - 1)) if i % 5 else 0):
                at = rng.randrange(len(leaked))
                leaked[at:at + 1] = rng.choice([[], ["new"], [leaked[at], "more"]])
            at = rng.randint(0, len(words))
            words[at:at] = leaked
            planted[i] = item
        docs.append((i, " ".join(words), 1))
    docs += [(1000, None, 1), (1001, "", 1)]
    items += [(100, None), (101, "of"), (102, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for settings in (LeakSettings(), LeakSettings(block=25), LeakSettings(block_bytes=4000)):
        found = {(r.doc_id, r.item_id) for r in find_leaks(frame, benchmark, settings).collect()}
        missed = set(planted.items()) - found
        assert len(missed) <= 0.02 * len(planted), missed
        assert {d for d, _ in found} <= set(planted)
    assert find_leaks(frame, benchmark.limit(0)).count() == 0 and find_leaks(frame.limit(0), benchmark).count() == 0


def test_best_match_counts_edits():
    assert best_match([1, 2, 3, 4], [9, 1, 2, 4, 9]) == (1, 1, 4)
    assert best_match([1, 2], [1, 2]) == (0, 0, 2)
