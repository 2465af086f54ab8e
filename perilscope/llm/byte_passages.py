"""Remove byte strings that an earlier document already has."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from perilscope.llm.passages import PassageSettings, byte_symbols, without_repeats

BYTES = PassageSettings(window=50, gram=24)


def remove_repeated_bytes(docs: DataFrame, settings: PassageSettings = BYTES, texts: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256[, kept]) for every row of ``docs``.

    Texts are UTF-8 bytes.  Each byte inside a string of ``settings.window`` bytes that also starts
    in a document with a smaller doc_id is removed; the input decides, not what earlier removals
    leave.  ``n_spans`` counts the maximal removed runs; ``kept`` (binary, as a cut may split a
    character) is what remains.  A null text is empty; rows with equal doc_id never count as
    earlier than each other.  Other columns are ignored.
    """
    def finish(ids, raw, ends, symbol_ends, removed):
        rows, start = [], 0
        for end in ends.tolist():
            gone = removed[start:end]
            n_removed = int(np.count_nonzero(gone))
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])) if n_removed else 0
            kept = (raw[start:end][~gone] if n_removed else raw[start:end]).tobytes()
            rows.append((end - start, n_removed, spans, hashlib.sha256(kept).hexdigest(), kept if texts else None))
            start = end
        columns = list(zip(*rows)) or [[]] * 5
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(columns[0], pa.int64()),
                         "n_removed": pa.array(columns[1], pa.int64()), "n_spans": pa.array(columns[2], pa.int64()),
                         "kept_sha256": pa.array(columns[3], pa.string()), "kept": pa.array(columns[4], pa.binary())})

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    result = without_repeats(docs, byte_symbols, finish, schema, settings)
    return result if texts else result.drop("kept")
