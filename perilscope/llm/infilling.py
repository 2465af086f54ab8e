"""Fill-in-the-middle examples: texts cut at two places and put together in another order.

The texts of an Arrow batch lie end to end as bytes.  Each part of a text moves by one distance, so the
parts' starts and the changes of that distance, summed up along the bytes, say where every byte
goes.  One scatter writes all outputs of a batch, and the same sums read the texts back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilscope.llm import hashing

#: What stands before the prefix, the suffix and the middle of an example.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
#: How the parts of a text (0 prefix, 1 middle, 2 suffix) follow each other in each form, with their marks.
FORMS = {"psm": ((0, PREFIX), (2, SUFFIX), (1, MIDDLE)), "spm": ((2, SUFFIX), (0, PREFIX), (1, MIDDLE))}
#: Texts are rearranged this many bytes at a time; a longer one is a step of its own.
STEP_BYTES = 4 << 20


@dataclass(frozen=True)
class InfillingSettings:
    """Of the texts ``rate`` % are rearranged, of these ``suffix_first`` % with the suffix in front."""

    seed: int = 7
    rate: int = 100
    suffix_first: int = 50


def displacements(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """How far each of ``size`` bytes moves, in blocks (first byte, distances).

    The parts begin at ``starts``, in ascending order, and move by ``shifts``; an empty part starts
    where the next one does.
    """
    changes = np.diff(shifts, prepend=0)
    current = 0
    for first in range(0, size, hashing.BLOCK):
        last = min(first + hashing.BLOCK, size)
        a, b = np.searchsorted(starts, [first, last])
        steps = np.zeros(last - first, np.int64)
        np.add.at(steps, starts[a:b] - first, changes[a:b])
        steps[0] += current
        moved = np.cumsum(steps)
        current = int(moved[-1])
        yield first, moved


def scatter(raw: np.ndarray, starts: np.ndarray, targets: np.ndarray, out: np.ndarray) -> None:
    """Write every part of ``raw`` to its target in ``out``."""
    for first, moved in displacements(starts, targets - starts, len(raw)):
        out[np.arange(first, first + len(moved)) + moved] = raw[first:first + len(moved)]


def gather(out: np.ndarray, starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes that :func:`scatter` would have written to ``out``."""
    raw = np.empty(size, np.uint8)
    for first, moved in displacements(starts, targets - starts, size):
        raw[first:first + len(moved)] = out[np.arange(first, first + len(moved)) + moved]
    return raw


def marks(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every mark inside a text: its place, its letter, and the text's number."""
    at = np.flatnonzero((raw[:-2] == PREFIX[0]) & (raw[2:] == PREFIX[2]))
    at = at[np.isin(raw[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]
    text = np.searchsorted(ends, at, "right")
    inside = at + MARK <= ends[text]
    return at[inside], raw[at[inside] + 1], text[inside]


def draws(ids: list[int | None], seed: int) -> np.ndarray:
    """Four numbers from 0 to 2**32 - 1 for each id; a null id counts as an empty one."""
    hashes = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids]
    return np.frombuffer(b"".join(hashes), ">u4").reshape(-1, 4).astype(np.int64)


def characters(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[int]:
    """Number of code points in each span."""
    return [int(np.count_nonzero((raw[a:b] & 0xC0) != 0x80)) for a, b in zip(starts.tolist(), stops.tolist())]


def rearrange(ids: list[int | None], raw: np.ndarray, ends: np.ndarray, settings: InfillingSettings) -> pa.RecordBatch:
    """One example for each text, from the texts' bytes laid end to end."""
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    breaks = np.flatnonzero(raw == 10)
    first_break, breaks_before_end = np.searchsorted(breaks, starts), np.searchsorted(breaks, ends)
    closed = breaks_before_end - first_break  # lines with a break at their end
    last_byte = raw[np.maximum(ends - 1, 0)] if len(raw) else np.zeros(len(ends), np.uint8)
    lines = closed + ((ends > starts) & (last_byte != 10))

    draw = draws(ids, settings.seed)
    marked = np.zeros(len(ends), bool)
    marked[marks(raw, ends)[2]] = True
    plain = (ends == starts) | marked | (draw[:, 2] % 100 >= settings.rate)
    cuts = np.sort(draw[:, :2] % (lines + 1)[:, None], axis=1)

    def place(units: np.ndarray) -> np.ndarray:
        """Where a text's first ``units`` lines end."""
        line_ends = np.concatenate([breaks + 1, [0]])
        inner = line_ends[np.minimum(first_break + np.maximum(units, 1) - 1, len(breaks))]
        return np.where(units == 0, starts, np.where(units <= closed, inner, ends))

    parts = np.stack([starts, place(cuts[:, 0]), place(cuts[:, 1])], axis=1)
    lengths = np.diff(np.column_stack([parts, ends]), axis=1)
    sizes = ends - starts + np.where(plain, 0, 3 * MARK)
    out_ends = np.cumsum(sizes)
    out_starts = out_ends - sizes
    out = np.empty(int(sizes.sum()), np.uint8)
    targets = np.column_stack([out_starts, out_starts + lengths[:, 0], out_starts + lengths[:, 0] + lengths[:, 1]])
    suffix_first = draw[:, 3] % 100 < settings.suffix_first
    for form, rows in (("spm", np.flatnonzero(~plain & suffix_first)), ("psm", np.flatnonzero(~plain & ~suffix_first))):
        at = out_starts[rows]
        for part, mark in FORMS[form]:
            out[at[:, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
            targets[rows, part] = at + MARK
            at = at + MARK + lengths[rows, part]
    scatter(raw, parts.ravel(), targets.ravel(), out)

    output = pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(np.concatenate([[0], out_ends]).astype(np.int64)), pa.py_buffer(out)])
    forms = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
    prefix, middle = characters(raw, parts[:, 0], parts[:, 1]), characters(raw, parts[:, 1], parts[:, 2])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(lines, pa.int64()), pa.array(forms.tolist(), pa.string()), pa.array(prefix, pa.int64(), mask=plain),
         pa.array(middle, pa.int64(), mask=plain), output.cast(pa.string())],
        names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def infilling_examples(docs: DataFrame, settings: InfillingSettings = InfillingSettings()) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs`` (doc_id, text).

    A text of ``n`` lines is cut after two numbers of lines that follow from its doc_id.  ``form`` is
    ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle), each part after its mark, or
    ``plain`` for a text that stays as it is: an empty one, one that holds a mark itself, or one
    outside the rate.  A plain text has null prefix_chars and middle_chars.  A null text is empty;
    equal rows give equal rows; other columns are ignored.
    """
    def examples(batches):
        for batch in batches:
            first, ids = 0, batch["doc_id"].to_pylist()
            for texts in hashing.steps(batch["text"], STEP_BYTES):
                yield rearrange(ids[first:first + len(texts)], *hashing.text_bytes(texts), settings)
                first += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        examples, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(raw: np.ndarray, ends: np.ndarray, plain: np.ndarray) -> pa.Array:
    """The texts that the examples were made from, found by the marks in them."""
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    at, letter, text = marks(raw, ends)
    kept = ~plain[text]
    at, letter, text = at[kept].reshape(-1, 3), letter[kept].reshape(-1, 3), text[kept][::3]
    stops = np.column_stack([at[:, 1:], ends[text]])
    sources = np.repeat(starts[:, None], 3, axis=1)
    lengths = np.zeros((len(ends), 3), np.int64)
    lengths[:, 0] = ends - starts
    for part, mark in enumerate((PREFIX, MIDDLE, SUFFIX)):
        own = letter == mark[1]
        sources[text, part] = at[own] + MARK
        lengths[text, part] = (stops - at)[own] - MARK
    sizes = lengths.sum(axis=1)
    out_ends = np.cumsum(sizes)
    parts = (out_ends - sizes)[:, None] + np.cumsum(lengths, axis=1) - lengths
    restored = gather(raw, parts.ravel(), sources.ravel(), int(sizes.sum()))
    offsets = pa.py_buffer(np.concatenate([[0], out_ends]).astype(np.int64))
    return pa.Array.from_buffers(pa.large_string(), len(ends), [None, offsets, pa.py_buffer(restored)]).cast(pa.string())


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made from; a null output is empty."""
    @F.arrow_udf("string")
    def compute(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        plain, first, found = np.array(forms.to_pylist()) == "plain", 0, [pa.array([], pa.string())]
        for part in hashing.steps(outputs, STEP_BYTES):
            found.append(restore(*hashing.text_bytes(part), plain[first:first + len(part)]))
            first += len(part)
        return pa.concat_arrays(found)

    return compute(output, form)
