"""Packing: whole documents in gapless sequences, and few of them."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from perilscope.llm.packing import (Places, PackingSettings, best_packing, evolve, fewest_sequences, filled, first_packing, pack_documents,
                                    sequences, worth)


def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_documents():
    rng = random.Random(9)
    parts = ["Flood", "don't", "É", "é", "日本語", "x1y2", " ", "\x1c", " a", "...", "<|endoftext|>", "😀", "ΣΑΣ", "ﬁ", "a" * 150]
    docs = [(i, "".join(rng.choice(parts) + rng.choice(["", " ", "\n", "\t "]) for _ in range(rng.choice([0, 1, 9, 60, 900])))) for i in range(250)]
    return [*docs, (7, docs[7][1]), (None, "no id"), (-1, None), (-2, "")]


def test_documents_come_back_whole(spark):
    path, docs = tokenizer_path(), made_up_documents()
    settings = PackingSettings(capacity=256, rows_per_group=50)
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, offset long")
    packed = pack_documents(frame, path, settings)
    rows, ids_of = packed.collect(), {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequences(packed).collect()}
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    want = Counter()
    for i, text in docs:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        want.update((i, k, first, tuple(ids[first:first + 256])) for k, first in enumerate(range(0, len(ids), 256)))
    assert Counter((r.doc_id, r.piece, r.start, tuple(ids_of[r.sequence_id][r.offset:r.offset + r.length])) for r in rows) == want
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 256
    lengths, counts = np.unique([r.length for r in rows], return_counts=True)
    assert len(places) <= fewest_sequences(lengths, counts, 256) * 1.01 + 1
    assert pack_documents(frame.limit(0), path, settings).count() == 0


def fewest_by_search(lengths, capacity):
    best = len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for i in {room: i for i, room in enumerate(rooms) if room >= lengths[at]}.values():
            place(at + 1, [*rooms[:i], rooms[i] - lengths[at], *rooms[i + 1:]])
        place(at + 1, [*rooms, capacity - lengths[at]])

    place(0, [])
    return best


def test_few_pieces_are_packed_nearly_as_well_as_possible():
    rng, more = random.Random(2), []
    for _ in range(60):
        lengths = sorted((rng.randint(1, 60) for _ in range(rng.randint(1, 10))), reverse=True)
        demand = dict(Counter(lengths))
        bound = fewest_sequences(np.array(list(demand)), np.array(list(demand.values())), 100)
        found = evolve([], demand, bound, PackingSettings(capacity=100), [0])[0]
        fewest = fewest_by_search(lengths, 100)
        assert bound <= fewest
        more.append(worth(found, 100)[0] - fewest)
    assert min(more) == 0 and sum(more) <= 3  # sequences more than a search through all packings needs


def test_breeding_betters_the_first_packing(spark):
    rng = np.random.default_rng(5)
    demand = dict(Counter(rng.integers(400, 900, 600).tolist()))
    settings = PackingSettings(epochs=2)
    bins = best_packing(spark, demand, settings)
    assert worth(bins, 2048)[0] < worth(first_packing(demand, 2048, 0, rng), 2048)[0]
    assert max(filled(items) for _, items in bins) <= 2048
    sequence, offset = Places(demand, bins).find(np.arange(600))
    assert len(set(zip(sequence.tolist(), offset.tolist()))) == 600 and len(set(sequence.tolist())) == worth(bins, 2048)[0]
