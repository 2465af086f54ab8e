"""Sets of word shingles and their MinHash bands."""

from __future__ import annotations

import numpy as np

from perilscope.llm import hashing


def shingle_sets(raw: np.ndarray, ends: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text its distinct shingles of ``size`` words, A-Z in lower case, as sorted hashes.

    A text with fewer words has its whole sequence as one shingle; without words its set is empty.
    """
    raw = hashing.lower_ascii(raw)
    starts, stops, word_ends = hashing.word_spans(raw, ends)
    words = hashing.word_values(raw, starts, stops)
    grams = hashing.rolling(words, size)
    sets, first = [], 0
    for last in word_ends.tolist():
        if last - first >= size:
            own = np.unique(grams[first:last - size + 1])
        else:  # shorter sequences can't equal longer ones: their length is part of the hash
            own = hashing.mix(hashing.rolling(words[first:last], last - first) + np.uint64(last - first)) if last > first else grams[:0]
        sets.append(own)
        first = last
    return sets


def one_permutation_bands(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Keys of ``bands`` bands of ``rows`` bins each, from one hash of every shingle.

    Every shingle falls into one bin, which keeps its smallest.  An empty bin takes the value of a
    bin that its own sequence of hashes names first among the filled ones, so that two sets agree
    in a bin with the probability of their Jaccard similarity, however small they are.
    """
    bins = bands * rows
    index = (shingles >> np.uint64(40)) % np.uint64(bins)
    values = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(values, index.astype(np.int64), hashing.mix(shingles.copy()))
    filled = np.zeros(bins, bool)
    filled[index.astype(np.int64)] = True
    empty, attempt = np.flatnonzero(~filled), 0
    while len(empty):
        attempt += 1
        source = (hashing.mix(empty.astype(np.uint64) + np.uint64(attempt << 20)) % np.uint64(bins)).astype(np.int64)
        found = filled[source]
        values[empty[found]] = values[source[found]]
        empty = empty[~found]
    keys = hashing.rolling(values, rows)[::rows]
    return hashing.mix(keys + np.arange(bands, dtype=np.uint64))
