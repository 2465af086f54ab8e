"""Vectorised hashes of byte and word sequences, for use inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Sequences are hashed in blocks of this many positions, so temporary arrays stay in cache.
BLOCK = 1 << 17
BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits (in place)."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values; equal runs have equal hashes."""
    n = len(values) - length + 1
    out = np.empty(max(n, 0), np.uint64)
    up, down = powers(min(BLOCK, max(n, 1)) + length)
    for start in range(0, n, BLOCK):
        end = min(n, start + BLOCK)
        part = values[start:end + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        out[start:end] = mix((sums[length:] - sums[:end - start]) * down[:end - start])
    return out


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts laid end to end, and where each text ends.  Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):  # an empty column keeps its chunks
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets[1:] - offsets[0]


def steps(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """The texts in slices of about ``size`` bytes, of one text at least."""
    ends = text_bytes(texts)[1]
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(first, last - first)
        first = last


def byte_values(raw: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte, as :func:`rolling` takes them."""
    return _BYTE_VALUES[raw]


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    upper = (raw >= 65) & (raw <= 90)
    return raw + (upper.view(np.uint8) << 5)


def word_spans(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (bytes between ASCII white space) of texts laid end to end, and
    after how many words each text ends.  A word never crosses from one text to the next."""
    inside = ~_SPACE[raw]
    before = np.zeros(len(raw), bool)
    before[1:] = inside[:-1]
    inner = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(raw))] if len(ends) else ends
    before[inner] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(raw), bool)
    after[:-1] = inside[1:]
    after[inner - 1] = False
    stops = np.flatnonzero(inside & ~after) + 1
    return starts, stops, np.searchsorted(starts, ends, "left")


def span_values(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the values in each span; spans are in ascending order and may overlap.

    With a ``table``, ``values`` are places in it.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(stops, at + BLOCK, "right")))
        part = values[at:stops[last - 1]] if table is None else table[values[at:stops[last - 1]]]
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        s, e = starts[first:last] - at, stops[first:last] - at
        out[first:last] = mix((sums[e] - sums[s]) * down[s])
        first = last
    return out


def word_values(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_values(raw, starts, stops, _BYTE_VALUES)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    size, low = 1, values
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
