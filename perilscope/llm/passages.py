"""Passages that documents repeat from earlier ones, found exactly over a whole corpus.

A window is ``window`` consecutive symbols (words or bytes) of one document.  A symbol is removed
when a window that covers it also starts in a document with a smaller ``doc_id``.

Shuffling every window of a corpus would cost many times its size, so windows meet in three steps:

1. Each window is represented by the smallest hash among its short grams (its anchor).  Equal
   windows have equal anchors and neighbours mostly share one, so about one anchor per twenty
   symbols is exchanged, as 32-bit keys within hash buckets, to learn which anchors more than one
   document has.
2. Neighbouring windows with one such anchor form a run, and long copies consist of equal runs.
   Each distinct run is exchanged as one fingerprint with the smallest ``doc_id`` that has it.  This
   settles all windows of the run in later documents.
3. The first document of a run sends its single windows only where the anchor also has a different
   run.  These go out as sorted fingerprints with the smallest ``doc_id`` of the chunk; each bucket
   merges them and answers with the smaller ``doc_id`` found elsewhere.

Documents are held in chunks of bounded size.  Equal texts share a chunk, so that copies send one
set of fingerprints; a text whose copies would overfill a chunk is spread over several.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.llm import hashing


@dataclass(frozen=True)
class PassageSettings:
    """``window`` symbols make a passage; ``gram`` symbols are hashed to choose anchors.

    ``chunk_bytes`` of text are held by a task at a time, and about ``bucket_symbols`` of text send
    their anchors and fingerprints to one bucket.
    """

    window: int = 50
    gram: int = 8
    chunk_bytes: int = 8 << 20
    bucket_bytes: int = 24 << 20


Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_symbols(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, stops, word_ends = hashing.word_spans(raw, ends)
    return hashing.word_values(raw, starts, stops), word_ends


def byte_symbols(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashing.byte_values(raw), ends


def in_chunks(docs: DataFrame, settings: PassageSettings) -> tuple[DataFrame, int]:
    """(chunk, doc_id, text) of all documents and the number of hash buckets for their size."""
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("_key", F.xxhash64("text"))
    sizes = keyed.groupBy("_key").agg(F.sum(F.octet_length("text") + F.lit(64)).alias("_bytes"))
    total = sizes.agg(F.sum("_bytes")).first()[0] or 0
    chunks = total // settings.chunk_bytes + 1
    # at most total / chunk_bytes texts have copies that overfill a chunk
    large = sizes.where(F.col("_bytes") > settings.chunk_bytes).withColumnRenamed("_key", "_large")
    spread = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("_bytes") * 2 / F.lit(settings.chunk_bytes)))
    chunk = F.pmod(F.xxhash64("_key", F.coalesce(spread, F.lit(0))), F.lit(int(chunks) * 4))
    placed = keyed.join(F.broadcast(large), F.col("_key") == F.col("_large"), "left")
    return placed.select(chunk.alias("chunk"), "doc_id", "text"), int(total // settings.bucket_bytes) + 1


def ordered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids in ascending order, with their texts' bytes and ends."""
    table = table.sort_by("doc_id")
    raw, ends = hashing.text_bytes(table["text"])
    return table["doc_id"].to_numpy(), raw, ends


def window_anchors(values: np.ndarray, ends: np.ndarray, settings: PassageSettings) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of windows with one anchor start, and end, and each run's anchor."""
    count, width = len(values) - settings.window + 1, settings.window - settings.gram + 1
    if count <= 0:
        return np.zeros((2, 0), np.int64), np.zeros(0, np.uint64)
    low = np.empty(count, np.uint64)
    for start in range(0, count, hashing.BLOCK):
        end = min(count, start + hashing.BLOCK)
        grams = hashing.rolling(values[start:end + settings.window - 1], settings.gram)
        low[start:end] = hashing.sliding_minimum(grams, width)
    whole = np.ones(count + 1, bool)
    whole[count] = False
    for end in ends[:-1]:  # windows across two documents
        whole[max(0, end - settings.window + 1):end] = False
    whole[count] = False
    new = np.empty(count + 1, bool)
    new[0], new[count] = True, True
    np.not_equal(low[1:], low[:-1], out=new[1:count])
    new[1:] |= whole[1:] != whole[:-1]
    edges = np.flatnonzero(new)
    starts, stops = edges[:-1], edges[1:]
    kept = whole[starts]
    return np.stack([starts[kept], stops[kept]]), low[starts[kept]]


def groups(sorted_values: np.ndarray) -> np.ndarray:
    """Where each group of equal values starts."""
    if not len(sorted_values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]]))


def anchor_keys(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket in the upper and key in the lower 32 bits."""
    low = np.uint64(0xFFFFFFFF)
    return (((anchors >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32)) | (anchors & low)


#: What chunks and buckets send each other: arrays as bytes.  A chunk's note to itself has the bucket -1 - chunk.
MESSAGE = "bucket long, chunk long, keys binary, docs binary, anchors binary"
MESSAGE_ARROW = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("docs", pa.binary()),
                           ("anchors", pa.binary())])


def by_bucket(chunk: int, buckets: np.ndarray, **arrays: np.ndarray) -> list[dict]:
    """One row for each bucket's part of the arrays; buckets are in ascending order."""
    edges = [*groups(buckets), len(buckets)]
    return [{"bucket": int(buckets[a]), "chunk": chunk} | {name: x[a:b].tobytes() for name, x in arrays.items()}
            for a, b in zip(edges[:-1], edges[1:])]


def arrays_in(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x or b"", kind) for x in column.to_pylist()]


def note_and_answers(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The rows a chunk left for itself and those that buckets sent."""
    own = pc.less(table["bucket"], 0)
    return table.filter(own), table.filter(pc.invert(own))


def send_anchors(key: tuple, table: pa.Table, symbols: Symbols, buckets: int, settings: PassageSettings) -> pa.Table:
    """The chunk's anchors by bucket, sorted: once if one document has the anchor, else twice."""
    _, raw, ends = ordered(table)
    values, ends = symbols(raw, ends)
    spans, anchors = window_anchors(values, ends, settings)
    keys = anchor_keys(anchors, buckets)
    order = np.argsort(keys)
    keys, docs = keys[order], np.searchsorted(ends, spans[0][order], "right")
    first = groups(keys)
    if not len(first):
        return MESSAGE_ARROW.empty_table()
    shared = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
    keys = np.repeat(keys[first], 1 + shared)
    rows = by_bucket(key[0].as_py(), keys >> np.uint64(32), keys=keys.astype(np.uint32))
    return pa.Table.from_pylist(rows, MESSAGE_ARROW)


def repeated_anchors(table: pa.Table) -> pa.Table:
    """Of a bucket's runs, the keys that occur more than once, for each chunk that sent them."""
    runs = arrays_in(table["keys"], np.uint32)
    merged = np.sort(np.concatenate(runs), kind="stable")
    twice = np.unique(merged[1:][merged[1:] == merged[:-1]])
    rows = []
    for bucket, chunk, run in zip(table["bucket"].to_pylist(), table["chunk"].to_pylist(), runs):
        at = np.searchsorted(twice, run)
        found = run[twice[np.minimum(at, len(twice) - 1)] == run] if len(twice) else run[:0]
        if len(found):
            rows.append({"bucket": bucket, "chunk": chunk, "keys": np.unique(found).tobytes()})
    return pa.Table.from_pylist(rows, MESSAGE_ARROW)


def fingerprints_in(values: np.ndarray, regions: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of the windows that start in the regions."""
    starts = [np.arange(a, b) for a, b in regions.T]
    prints = [hashing.rolling(values[a:b + window - 1], window) for a, b in regions.T]
    return (np.concatenate(starts), np.concatenate(prints)) if starts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def joined_regions(spans: np.ndarray) -> np.ndarray:
    """Adjoining runs of windows made one."""
    if not spans.shape[1]:
        return spans
    apart = np.flatnonzero(spans[0][1:] != spans[1][:-1])
    return np.stack([spans[0][np.concatenate([[0], apart + 1])], spans[1][np.concatenate([apart, [-1]])]])


def smallest_docs(prints: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct fingerprint, sorted, and the smallest doc_id that has it."""
    order = np.argsort(prints)
    prints = prints[order]
    first = groups(prints)
    return prints[first], np.minimum.reduceat(docs[order], first) if len(first) else docs[:0]


def send_runs(key: tuple, table: pa.Table, flags: pa.Table, symbols: Symbols, buckets: int,
              settings: PassageSettings) -> pa.Table:
    """The chunk's distinct runs whose anchor other documents have, by the anchor's bucket, and a
    note of where all such runs are."""
    if not flags.num_rows or not table.num_rows:
        return MESSAGE_ARROW.empty_table()
    ids, raw, ends = ordered(table)
    values, ends = symbols(raw, ends)
    spans, anchors = window_anchors(values, ends, settings)
    known = np.sort(np.concatenate([k.astype(np.uint64) | np.uint64(b << 32) for b, k in
                                    zip(flags["bucket"].to_pylist(), arrays_in(flags["keys"], np.uint32))]))
    keys = anchor_keys(anchors, buckets)
    flagged = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
    spans, keys = spans[:, flagged], keys[flagged]
    prints = hashing.span_values(values, spans[0], spans[1] + settings.window - 1)
    # documents are in ascending order, so the first of equal runs is in the smallest
    prints, first = np.unique(prints, return_index=True)
    keys, docs = keys[first], ids[np.searchsorted(ends, spans[0][first], "right")]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    chunk = key[0].as_py()
    rows = by_bucket(chunk, keys >> np.uint64(32), keys=prints[order], docs=docs[order], anchors=keys.astype(np.uint32))
    rows.append({"bucket": -1 - chunk, "chunk": chunk, "keys": spans.astype(np.uint32).tobytes()})
    return pa.Table.from_pylist(rows, MESSAGE_ARROW)


def first_runs(table: pa.Table) -> pa.Table:
    """Answer each chunk with its runs that a smaller doc_id has elsewhere (``keys``), and with those
    that it has first while other runs share their anchor (``anchors``)."""
    if table["bucket"][0].as_py() < 0:
        return table.select(MESSAGE_ARROW.names).cast(MESSAGE_ARROW)
    runs, docs = arrays_in(table["keys"], np.uint64), arrays_in(table["docs"], np.int64)
    sent = np.concatenate(runs)
    prints, smallest = smallest_docs(sent, np.concatenate(docs))
    anchors = np.empty(len(prints), np.uint32)
    anchors[np.searchsorted(prints, sent)] = np.concatenate(arrays_in(table["anchors"], np.uint32))
    _, anchor, count = np.unique(anchors, return_inverse=True, return_counts=True)
    several = count[anchor] > 1
    rows = []
    for bucket, chunk, run, own in zip(table["bucket"].to_pylist(), table["chunk"].to_pylist(), runs, docs):
        at = np.searchsorted(prints, run)
        less = smallest[at] < own
        rows.append({"bucket": bucket, "chunk": chunk, "keys": run[less].tobytes(),
                     "anchors": run[~less & several[at]].tobytes()})
    return pa.Table.from_pylist(rows, MESSAGE_ARROW)


def send_windows(key: tuple, table: pa.Table, told: pa.Table, symbols: Symbols, buckets: int,
                 settings: PassageSettings) -> pa.Table:
    """Fingerprints of the windows that whole runs don't settle, by bucket, and a note of where they
    are (``keys``) and where windows are known to be repeated (``docs``)."""
    note, answers = note_and_answers(told)
    if not note.num_rows or not table.num_rows:
        return MESSAGE_ARROW.empty_table()
    ids, raw, ends = ordered(table)
    values, ends = symbols(raw, ends)
    spans = arrays_in(note["keys"], np.uint32)[0].reshape(2, -1).astype(np.int64)
    runs = hashing.span_values(values, spans[0], spans[1] + settings.window - 1)
    docs = ids[np.searchsorted(ends, spans[0], "right")]
    known, smallest = smallest_docs(runs, docs)
    earlier, several = (np.concatenate([runs[:0], *arrays_in(answers[name], np.uint64)]) for name in ("keys", "anchors"))
    repeated = np.isin(runs, earlier) | (smallest[np.searchsorted(known, runs)] < docs)
    regions = joined_regions(spans[:, np.isin(runs, several) & ~repeated])
    starts, prints = fingerprints_in(values, regions, settings.window)
    prints, docs = smallest_docs(prints, ids[np.searchsorted(ends, starts, "right")])
    # buckets are ranges of fingerprints, so a sorted run is cut and not dealt out
    chunk, bucket = key[0].as_py(), (prints >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    rows = by_bucket(chunk, bucket, keys=prints, docs=docs) if len(prints) else []
    rows.append({"bucket": -1 - chunk, "chunk": chunk, "keys": regions.astype(np.uint32).tobytes(),
                 "docs": joined_regions(spans[:, repeated]).astype(np.uint32).tobytes()})
    return pa.Table.from_pylist(rows, MESSAGE_ARROW)


def earlier_documents(table: pa.Table) -> pa.Table:
    """Merge a bucket's runs; answer each with the fingerprints that a smaller doc_id has elsewhere."""
    if table["bucket"][0].as_py() < 0:
        return table.select(MESSAGE_ARROW.names).cast(MESSAGE_ARROW)
    runs, docs = arrays_in(table["keys"], np.uint64), arrays_in(table["docs"], np.int64)
    prints, smallest = smallest_docs(np.concatenate(runs), np.concatenate(docs))
    rows = []
    for bucket, chunk, run, own in zip(table["bucket"].to_pylist(), table["chunk"].to_pylist(), runs, docs):
        found = smallest[np.searchsorted(prints, run)]
        less = found < own
        if less.any():
            rows.append({"bucket": bucket, "chunk": chunk, "keys": run[less].tobytes(), "docs": found[less].tobytes()})
    return pa.Table.from_pylist(rows, MESSAGE_ARROW)


def covered(table: pa.Table, answers: pa.Table, symbols: Symbols, settings: PassageSettings
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, bytes, their ends, symbol ends, and which symbols are to be removed."""
    ids, raw, ends = ordered(table)
    values, symbol_ends = symbols(raw, ends)
    edges = np.zeros(len(values) + 1, np.int32)
    note, answers = note_and_answers(answers)
    if note.num_rows:
        regions, repeated = (arrays_in(note[name], np.uint32)[0].reshape(2, -1).astype(np.int64) for name in ("keys", "docs"))
        starts, prints = fingerprints_in(values, regions, settings.window)
        docs = ids[np.searchsorted(symbol_ends, starts, "right")]
        known, smallest = smallest_docs(np.concatenate([prints, *arrays_in(answers["keys"], np.uint64)]),
                                        np.concatenate([docs, *arrays_in(answers["docs"], np.int64)]))
        gone = starts[smallest[np.searchsorted(known, prints)] < docs]
        np.add.at(edges, np.concatenate([gone, repeated[0]]), 1)
        np.add.at(edges, np.concatenate([gone + settings.window, repeated[1] + settings.window - 1]), -1)
    return ids, raw, ends, symbol_ends, np.cumsum(edges[:-1]) > 0


def without_repeats(docs: DataFrame, symbols: Symbols, finish: Callable[..., pa.Table], schema: str,
                    settings: PassageSettings) -> DataFrame:
    """Apply ``finish(ids, raw, ends, symbol_ends, removed)`` to every chunk of documents."""
    chunks, buckets = in_chunks(docs, settings)
    by_chunk = chunks.groupBy("chunk")

    def anchors(key, table):
        return send_anchors(key, table, symbols, buckets, settings)

    def runs(key, table, flags):
        return send_runs(key, table, flags, symbols, buckets, settings)

    def windows(key, table, told):
        return send_windows(key, table, told, symbols, buckets, settings)

    def result(table, answers):
        return finish(*covered(table, answers, symbols, settings))

    flags = by_chunk.applyInArrow(anchors, MESSAGE).groupBy("bucket").applyInArrow(repeated_anchors, MESSAGE)
    told = (by_chunk.cogroup(flags.groupBy("chunk")).applyInArrow(runs, MESSAGE)
            .groupBy("bucket").applyInArrow(first_runs, MESSAGE))
    answers = by_chunk.cogroup(told.groupBy("chunk")).applyInArrow(windows, MESSAGE).groupBy("bucket").applyInArrow(earlier_documents, MESSAGE)
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(result, schema)
