"""Context-triggered piecewise hashes: fingerprints that stay alike when part of a text changes.

A text is cut where a hash of its last seven bytes ends a block, so cuts move with the text, and
each piece becomes one character.  The block size follows from the text's length and number of cuts,
so that the pieces cover the whole text.  Fingerprints hold the characters at a block size and at twice
that size; two are compared by edit distance where they have a size in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from perilscope.llm import hashing
from perilscope.llm.edits import edit_distance

CONTEXT, SMALLEST_BLOCK, MOST_PIECES, FEWEST_PIECES = 7, 3, 64, 32
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def possible_cuts(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a text may be cut, and the highest level at which it is: block 3 * 2**level."""
    places, levels = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint8)]
    for start in range(0, len(raw) - CONTEXT + 1, hashing.BLOCK):
        context = hashing.rolling(hashing.byte_values(raw[start:start + hashing.BLOCK + CONTEXT - 1]), CONTEXT)
        ends = np.flatnonzero(context % np.uint64(SMALLEST_BLOCK) == SMALLEST_BLOCK - 1)
        quotients = context[ends] // np.uint64(SMALLEST_BLOCK)
        lowest_zero = ~quotients & (quotients + np.uint64(1))  # a cut's quotient ends in as many ones as its level
        places.append((ends + (start + CONTEXT)).astype(np.uint32))
        levels.append(np.log2(lowest_zero.astype(np.float64)).astype(np.uint8))
    return np.concatenate(places), np.concatenate(levels)


def piece_hashes(raw: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A hash of the bytes between each two neighbours of ``edges``, which start at 0 and ascend."""
    sums, total, shifts = np.zeros(len(edges), np.uint64), 0, []
    up, down = hashing.powers(min(hashing.BLOCK, len(raw)) + 1)
    for start in range(0, len(raw), hashing.BLOCK):
        part = raw[start:start + hashing.BLOCK]
        shifts.append(pow(hashing.BASE, start, 1 << 64))
        running = np.cumsum(hashing.byte_values(part) * up[:len(part)])
        first, last = np.searchsorted(edges, [start + 1, start + len(part) + 1])
        sums[first:last] = running[edges[first:last] - start - 1] * np.uint64(shifts[-1]) + np.uint64(total)
        total = (total + int(running[-1]) * shifts[-1]) % (1 << 64)
    back = np.array([pow(shift, -1, 1 << 64) for shift in shifts], np.uint64)
    from_start = back[edges[:-1] // hashing.BLOCK] * down[edges[:-1] % hashing.BLOCK]
    return hashing.mix((sums[1:] - sums[:-1]) * from_start)


def fingerprint(text: str | bytes | np.ndarray | None) -> str:
    """``block:pieces:pieces at twice the block``; equal texts have equal ones, null is empty."""
    raw = text if isinstance(text, np.ndarray) else np.frombuffer(text.encode() if isinstance(text, str) else text or b"", np.uint8)
    if not len(raw):
        return f"{SMALLEST_BLOCK}::"
    places, levels = possible_cuts(raw)
    level = max(0, int(np.ceil(np.log2(max(1, len(raw) / (SMALLEST_BLOCK * MOST_PIECES))))))
    while level and np.count_nonzero(levels >= level) < FEWEST_PIECES:
        level -= 1
    while np.count_nonzero(levels >= level) >= MOST_PIECES:
        level += 1
    pieces = []
    for k in (level, level + 1):
        cuts = places[levels >= k].astype(np.int64)
        hashes = piece_hashes(raw, np.concatenate([[0], cuts[cuts < len(raw)], [len(raw)]]))
        pieces.append(ALPHABET[(hashes & np.uint64(63)).astype(np.int64)].tobytes().decode())
    return f"{SMALLEST_BLOCK << level}:{pieces[0]}:{pieces[1]}"


def similarity(a: str, b: str) -> float:
    """1 for equal fingerprints, 0 for those without a common block size or piece."""
    if a == b:
        return 1.0
    (size_a, *pieces_a), (size_b, *pieces_b) = a.split(":"), b.split(":")
    by_size = {int(size_b) * f: p for f, p in zip((1, 2), pieces_b)}
    common = [(p, by_size[int(size_a) * f]) for f, p in zip((1, 2), pieces_a) if int(size_a) * f in by_size]
    return max([1 - edit_distance(p, q) / max(len(p), len(q)) for p, q in common if p and q], default=0.0)


def fingerprints(texts: Column) -> Column:
    """The fingerprint of each text.  A null text is empty and has the empty text's fingerprint.

    Long texts are hashed block by block, so a text takes about twice its own size in memory.
    """
    @F.arrow_udf("string")
    def compute(batch: pa.Array) -> pa.Array:
        raw, ends = hashing.text_bytes(batch)
        starts = [0, *ends[:-1].tolist()]
        return pa.array([fingerprint(raw[a:b]) for a, b in zip(starts, ends.tolist())], pa.string())

    return compute(texts)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null where either is null."""
    @F.pandas_udf("double")
    def compute(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) if x and y else None for x, y in zip(left, right)], dtype=float)

    return compute(a, b)
