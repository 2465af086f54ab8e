"""Find passages of benchmark items in documents, with words changed, added or left out.

An item's words and the document's windows of the item's length are embedded by random walks (CGK):
each step copies the current word and moves on if a hash bit of it says so, so that a few edits put
two walks out of step only for a while and edit distance becomes the number of places that differ.
Repeated samples of places then pick the windows worth an exact comparison.  Windows are embedded
only where the text shares enough runs of three words with the item: an edit touches at most three
of the item's runs, so every match within the allowed distance keeps the others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.llm import hashing
from perilscope.llm.edits import edit_distance


@dataclass(frozen=True)
class LeakSettings:
    """An item of n words is found with up to ``n // edits_in`` word edits.

    ``agreement`` is the share of places in which the walks of such a match agree at least; samples
    of ``sampled`` places are repeated until a match is picked with probability ``recall``.
    About ``block`` items and ``block_bytes`` of text at most are sent to the tasks at a time.
    """

    edits_in: int = 5
    agreement: float = 0.35
    sampled: int = 2
    recall: float = 0.99
    block: int = 50_000
    block_bytes: int = 32 << 20

    @property
    def repetitions(self) -> int:
        return math.ceil(math.log(1 - self.recall) / math.log(1 - self.agreement ** self.sampled))


RUN, WALK, FILTER = 3, 3, np.uint64((1 << 20) - 1)


def allowed_edits(words: int, settings: LeakSettings) -> int:
    """Few enough that one of the item's runs of three words stays whole."""
    return max(0, min(words // settings.edits_in, words // RUN - 1))


def walk(windows: np.ndarray, seed: int) -> np.ndarray:
    """Embed rows of words into rows ``WALK`` times as long."""
    n, length = windows.shape
    padded = np.concatenate([windows, np.zeros((n, 1), np.uint64)], axis=1)
    factors = np.random.default_rng(seed).integers(1, 1 << 63, WALK * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    at, rows, out = np.zeros(n, np.int64), np.arange(n), np.empty((n, WALK * length), np.uint64)
    for step, factor in enumerate(factors):
        out[:, step] = padded[rows, at]
        at = np.minimum(at + ((out[:, step] * factor) >> np.uint64(63)).astype(np.int64), length)
    return out


def alike(windows: np.ndarray, item: np.ndarray, settings: LeakSettings) -> np.ndarray:
    """Which windows agree with the item in one of the samples of places."""
    picked = np.zeros(len(windows), bool)
    rng = np.random.default_rng(len(item))
    for repetition in range(settings.repetitions):
        if repetition % 16 == 0:
            walks = walk(np.concatenate([item[None], windows]), repetition)
        places = rng.integers(0, walks.shape[1], settings.sampled)
        picked |= (walks[1:, places] == walks[0, places]).all(axis=1)
    return picked


def best_match(item: list[int], text: list[int]) -> tuple[int, int, int]:
    """Least word edits between the item and any part of the text, and where that part lies."""
    row = [(0, start) for start in range(len(text) + 1)]
    for i, word in enumerate(item, 1):
        above, row = row, [(i, 0)]
        for j, other in enumerate(text, 1):
            row.append(min((above[j - 1][0] + (word != other), above[j - 1][1]), (above[j][0] + 1, above[j][1]),
                           (row[j - 1][0] + 1, row[j - 1][1])))
    end = min(range(len(row)), key=lambda j: row[j][0])
    return row[end][0], row[end][1], end


class Items:
    """Benchmark items and the runs of three words they have."""

    def __init__(self, ids: list[int], texts: list[str]):
        raw, ends = hashing.text_bytes(pa.array(texts, pa.string()))
        words, word_ends = words_of(raw, ends)
        self.ids, self.words = ids, np.split(words, word_ends[:-1]) if ids else []
        runs = [hashing.rolling(w, RUN) for w in self.words]
        keys = np.concatenate([np.zeros(0, np.uint64), *runs])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order]
        self.offset = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(r)) for r in runs)])[order].astype(np.int64)
        self.known = np.zeros(int(FILTER) + 1, bool)
        self.known[(keys & FILTER).astype(np.int64)] = True

    def starts_in(self, words: np.ndarray) -> np.ndarray:
        """(item, where it would start) for every run of the text that an item has."""
        runs = hashing.rolling(words, RUN)
        at = np.flatnonzero(self.known[(runs & FILTER).astype(np.int64)])
        first, last = (np.searchsorted(self.keys, runs[at], side) for side in ("left", "right"))
        counts = last - first
        entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.stack([self.item[entry], np.repeat(at, counts) - self.offset[entry]])


def words_of(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    raw = hashing.lower_ascii(raw)
    starts, stops, word_ends = hashing.word_spans(raw, ends)
    return hashing.word_values(raw, starts, stops), word_ends


def leaks_in(words: np.ndarray, word_ends: np.ndarray, items: Items, settings: LeakSettings) -> list[tuple[int, int, int, int, int]]:
    """(text, item_id, first word, number of words, edits) of every match in texts laid end to end."""
    found = []
    which, starts = items.starts_in(words)
    order = np.lexsort((starts, which))
    which, starts = which[order], starts[order]
    edges = np.flatnonzero(np.diff(which, prepend=-1, append=-1)) if len(which) else []
    for item, own_starts in zip(which[edges[:-1]].tolist(), np.split(starts, edges[1:-1])):
        own = items.words[item]
        edits, length = allowed_edits(len(own), settings), len(own)
        shared = (np.searchsorted(own_starts, own_starts + 2 * edits, "right")
                  - np.searchsorted(own_starts, own_starts - 2 * edits, "left"))
        own_starts = np.unique(own_starts[shared >= length - RUN + 1 - RUN * edits])
        near = np.unique(own_starts[:, None] + np.arange(-edits, edits + 1))
        near = near[(near > -length) & (near < len(words))]
        for part in np.array_split(near, len(near) // 20_000 + 1) if len(near) else []:
            places = part[:, None] + np.arange(length)
            inside = (places >= 0) & (places < len(words))
            windows = np.where(inside, words[np.clip(places, 0, len(words) - 1)], np.uint64(0))
            last = None
            for start in part[alike(windows, own, settings)].tolist():
                if last is not None and start < last:
                    continue
                middle = min(max(start + length // 2, 0), len(words) - 1)
                text = int(np.searchsorted(word_ends, middle, "right"))
                low = max(start - edits, int(word_ends[text - 1]) if text else 0)
                high = min(start + length + 2 * edits, int(word_ends[text]))
                text_words = words[low:high].tolist()
                if edit_distance(own.tolist(), text_words, anywhere=True) <= edits:
                    distance, a, b = best_match(own.tolist(), text_words)
                    begin = int(word_ends[text - 1]) if text else 0
                    found.append((text, items.ids[item], low + a - begin, b - a, distance))
                    last = low + b
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, edits) for every passage of ``docs`` (doc_id, text) that
    matches an item of ``benchmark`` (item_id, text).

    Words are separated by ASCII white space and compared with A-Z in lower case.  Items of fewer than
    three words are not searched for, as ordinary text would match them; null texts match nothing.
    A benchmark too large for one block is searched for block by block.  Other columns
    are ignored; repeated rows give repeated matches.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int64())])
    usable = benchmark.where("text is not null").select("item_id", "text")
    size = usable.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(size.items // settings.block, size.bytes // settings.block_bytes) + 1
    parts = []
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = docs.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))

        def search(batches, items=items):
            known = Items(*items.value)
            for batch in batches:
                for start in range(0, len(batch), 512):
                    part = batch.slice(start, 512)
                    ids = part["doc_id"].to_pylist()
                    found = leaks_in(*words_of(*hashing.text_bytes(part["text"])), known, settings)
                    if found:
                        columns = list(zip(*((ids[t], *rest) for t, *rest in found)))
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

        parts.append(docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, first_word long, n_words long, edits long"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
