"""Near-duplicate groups against all pairs of small made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from perilscope.llm.components import connected_components
from perilscope.llm.near_duplicates import NearDuplicateSettings, dealt_members, near_duplicate_groups


def made_up_documents():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(500)]
    docs = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([4, 6, 30, 200]))
        for _ in range(rng.choice([1, 5, 30])):
            words = [rng.choice(vocabulary) if rng.random() < rng.choice([0, .01, .04, .08]) else w for w in base]
            docs.append(" ".join(words))
    docs += [None, "", " \n", "one", "One", "two", "one one", "a b", "A  B", "b a"]
    rng.shuffle(docs)
    return [(i * 2, t, -1) for i, t in enumerate(docs)]


def brute_force(docs, size, percent):
    sets = {}
    for i, text, _ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)}
        sets[i] = grams if words else set()
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                group[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize("size, block", [(2, 4096), (5, 7)])
def test_groups_match_all_pairs(spark, size, block):
    docs = made_up_documents()
    frame = spark.createDataFrame(docs, "doc_id long, text string, label int")
    rows = near_duplicate_groups(frame, NearDuplicateSettings(words=size, block=block)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == brute_force(docs, size, 80)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 30] + [(5, 5)], "a long, b long")
    labels = {r.id: r.label for r in connected_components(edges).collect()}
    assert len(labels) == 61 and len({labels[i] for i in range(31)}) == 1 and len(set(labels.values())) == 2


def test_tasks_hold_two_blocks_and_compare_each_pair_once(spark):
    away = {(key, i): i % 10 < share for key, share in ((1, 9), (2, 1), (3, 0)) for i in range(300)}
    members = spark.createDataFrame([(*at, x) for at, x in away.items()], "key long, doc_id long, away boolean")
    tasks = defaultdict(list)
    for r in dealt_members(members, 50).collect():
        tasks[r.key, r.x, r.y].append(r)
    met = Counter()
    for (key, x, _), rows in tasks.items():
        assert len(rows) <= 2 * 50 * 1.5  # blocks are dealt by hash
        for i, a in enumerate(rows):
            for b in rows[i + 1:]:
                if a.own != b.own or (a.own == x and a.within):
                    met[key, *sorted((a.doc_id, b.doc_id))] += 1
    assert set(met.values()) == {1}
    assert set(met) == {(k, i, j) for k in (1, 2, 3) for j in range(300) for i in range(j) if away[k, i] or away[k, j]}
