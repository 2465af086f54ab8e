"""Remove passages of words that an earlier document already has."""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.llm import hashing
from perilscope.llm.passages import PassageSettings, without_repeats, word_symbols


def cut_words(text: np.ndarray, gone: np.ndarray) -> bytes:
    """The text's bytes without its words marked in ``gone``.  White space goes only between two
    words in a row that do; all other stays as it was."""
    starts, stops, _ = hashing.word_spans(text, np.array([len(text)]))
    edges = np.diff(gone.astype(np.int8), prepend=0, append=0)
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    kept_from, kept_to = [0, *stops[last].tolist()], [*starts[first].tolist(), len(text)]
    return b"".join(text[a:b].tobytes() for a, b in zip(kept_from, kept_to))


def remove_repeated_words(docs: DataFrame, settings: PassageSettings = PassageSettings(),
                          texts: bool = True) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256[, text_md5, kept]) for every row of ``docs`` (doc_id, text).

    Words are separated by ASCII white space.  Each word inside a window of ``settings.window``
    words that also starts in a document with a smaller doc_id is removed; the input decides, not
    what earlier removals leave.  ``kept_sha256`` is of the remaining words joined by one space,
    ``kept`` the text with the removed passages cut out and all else, white space too, as it was.  A
    null or empty text has no words; ``text_md5`` is of the text as it was; rows with equal doc_id never count as earlier than each other.
    Other columns are ignored.
    """
    def finish(ids, raw, ends, symbol_ends, removed):
        rows, start, first = [], 0, 0
        for end, last in zip(ends.tolist(), symbol_ends.tolist()):
            text = raw[start:end].tobytes()
            words, gone = text.split(), removed[first:last]
            n_removed = int(np.count_nonzero(gone))
            kept = b" ".join(compress(words, (~gone).tolist()) if n_removed else words)
            rows.append((len(words), n_removed, hashlib.sha256(kept).hexdigest(), hashlib.md5(text).hexdigest() if texts else None,
                         (cut_words(raw[start:end], gone) if n_removed else text).decode() if texts else None))
            start, first = end, last
        columns = list(zip(*rows)) or [[]] * 5
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(columns[0], pa.int64()),
                         "n_removed": pa.array(columns[1], pa.int64()), "kept_sha256": pa.array(columns[2], pa.string()),
                         "text_md5": pa.array(columns[3], pa.string()), "kept": pa.array(columns[4], pa.string())})

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, text_md5 string, kept string"
    result = without_repeats(docs, word_symbols, finish, schema, settings)
    return result if texts else result.drop("text_md5", "kept")


def drop_repeated_words(docs: DataFrame, settings: PassageSettings = PassageSettings()) -> DataFrame:
    """The documents with repeated passages cut from their texts; n_chars follows the new text.

    A document of which no word is left is dropped; one without any words, its text null or empty, stays.
    Repeated rows stay as many as they are.  Rows with one doc_id and different texts are each cut by
    what documents with smaller doc_ids have.
    """
    left = F.when(F.col("n_removed") < F.col("n_words"), F.col("kept")).otherwise("")
    cut = (remove_repeated_words(docs, settings).where("n_removed > 0")
           .select(F.col("doc_id").alias("_id"), F.col("text_md5").alias("_md5"), left.alias("_kept")).dropDuplicates(["_id", "_md5"]))
    n_chars = F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length("_kept").cast("long"))
    own = (F.col("doc_id") == F.col("_id")) & (F.md5("text") == F.col("_md5"))
    return (docs.join(cut, own, "left").where("_kept is null or _kept != ''")
            .withColumn("n_chars", n_chars).withColumn("text", F.coalesce("_kept", "text")).select(*docs.columns))
