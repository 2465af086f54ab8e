"""Stretches of words that repeat themselves with a fixed period, found word by word.

For each word, its earlier occurrence ``lag`` words back lengthens the match on the diagonal of that
lag; a diagonal that the next word doesn't lengthen ends, and is a run if it is long enough.  An
occurrence counts only together with the words before it (its context), which keeps the diagonals
sparse.  Of a run with smallest period q, no context of q words or more recurs within less than q
words, so the latest earlier occurrence lies exactly q words back and no other needs to be followed.
Contexts double in length, each for the periods that the one before doesn't cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from perilscope.llm import hashing

Run = tuple[int, int, int]  # first word, number of words, period


@dataclass(frozen=True)
class RunSettings:
    """Runs have ``least_words`` words and ``least_periods`` periods (at least 4, whole ones) or more."""

    least_words: int = 6
    least_periods: int = 4


#: The shortest context, so that the shortest run of one word still has two matches.
CONTEXT = 4
#: Texts are searched this many bytes at a time; a longer one is a step of its own.
STEP_BYTES = 1 << 20


def latest_occurrences(words: np.ndarray, at: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``at`` whose context occurs more than once among them, and how far back each last did (0: never)."""
    keys = hashing.rolling(words, context)[at - context + 1]
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    lags = np.zeros(len(at), np.int64)
    lags[order[1:][again]] = at[order[1:][again]] - at[order[:-1][again]]
    repeated = lags > 0
    repeated[order[:-1][again]] = True
    return at[repeated], lags[repeated]


def diagonal_runs(at: list[int], lags: list[int], context: int, settings: RunSettings) -> Iterator[Run]:
    """Follow the words that repeat the one ``lag`` before, in order, and emit each run where its diagonal ends."""
    word, lag, matched = -1, 0, 0
    for i, q in zip([*at, -1], [*lags, 0]):
        if q == lag and i == word + 1:
            matched += 1
        else:
            if matched and matched + lag >= max(settings.least_words, settings.least_periods * lag):
                yield word + 1 - matched - lag, matched + lag, lag
            matched = context
        word, lag = i, q


def periodic_runs(words: np.ndarray, ends: np.ndarray, settings: RunSettings = RunSettings()) -> list[Run]:
    """All runs in texts laid end to end: stretches with a smallest period that no neighbouring word extends.

    ``words`` holds a hash of each word; runs don't cross from one text to the next.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    sizes = ends - starts
    if not sizes.size or sizes.max() < settings.least_words:
        return []
    # a text's words differ from all other texts' words, so contexts never match across texts
    text = np.repeat(np.arange(len(ends), dtype=np.uint64), sizes)
    words = hashing.mix(words + (text + np.uint64(1)) * np.uint64(hashing.BASE))
    runs, context, shorter = [], CONTEXT, 0
    at = np.arange(len(words))
    while len(at) and settings.least_periods * shorter < sizes.max():
        at = at[at - np.repeat(starts, sizes)[at] >= context - 1]
        at, lags = latest_occurrences(words, at, context)
        own = (lags > shorter) & (lags <= context)
        runs += diagonal_runs(at[own].tolist(), lags[own].tolist(), context, settings)
        context, shorter = 2 * context, context
    return sorted(runs)


COLUMNS = [("doc_id", pa.int64()), ("n_runs", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64()),
           ("exponent_milli", pa.int64()), ("runs_sha256", pa.string()), ("collapsed_sha256", pa.string()), ("collapsed", pa.string())]
SCHEMA = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, "
          "collapsed_sha256 string, collapsed string")


def describe(doc_id: int | None, words: list[bytes], runs: list[Run], texts: bool) -> tuple:
    """One row of :func:`collapse_runs`."""
    kept = words
    if runs:
        gone = np.zeros(len(words), bool)
        for start, length, period in runs:
            gone[start + period:start + length] = True
        kept = compress(words, (~gone).tolist())
    collapsed = b" ".join(kept)
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
    return (doc_id, len(runs), start, length, period, 1000 * length // period if runs else None, hashlib.sha256(listed.encode()).hexdigest(),
            hashlib.sha256(collapsed).hexdigest(), collapsed.decode() if texts else None)


def collapse_runs(docs: DataFrame, settings: RunSettings = RunSettings(), texts: bool = True) -> DataFrame:
    """(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256[, collapsed])
    for every row of ``docs`` (doc_id, text).

    Words are separated by ASCII white space.  ``start``, ``length`` and ``period`` are those of the
    longest run (the first of equal ones), ``exponent_milli`` is a thousand times length / period; they are
    null without a run.  ``collapsed`` keeps one period of each run and all words outside runs, joined by one
    space.  A null or empty text has no words; equal rows give equal rows; other columns are ignored.
    """
    if settings.least_periods < 4:
        raise ValueError("runs need four periods at least")

    def found(ids: list[int | None], raw: np.ndarray, text_ends: np.ndarray) -> pa.RecordBatch:
        firsts, lasts, ends = hashing.word_spans(raw, text_ends)
        runs = periodic_runs(hashing.word_values(raw, firsts, lasts), ends, settings)
        owner = np.searchsorted(ends, [start for start, _, _ in runs], "right").tolist()
        by_text: dict[int, list[Run]] = {}
        starts = [0, *ends[:-1].tolist()]
        for (start, length, period), i in zip(runs, owner):
            by_text.setdefault(i, []).append((start - starts[i], length, period))
        begin, rows = 0, []
        for i, (doc_id, end) in enumerate(zip(ids, text_ends.tolist())):
            rows.append(describe(doc_id, raw[begin:end].tobytes().split(), by_text.get(i, []), texts))
            begin = end
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), COLUMNS)], names=[name for name, _ in COLUMNS])

    def search(batches):
        for batch in batches:
            first, ids = 0, batch["doc_id"].to_pylist()
            for part in hashing.steps(batch["text"], STEP_BYTES):
                yield found(ids[first:first + len(part)], *hashing.text_bytes(part))
                first += len(part)

    result = docs.select("doc_id", "text").mapInArrow(search, SCHEMA)
    return result if texts else result.drop("collapsed")
