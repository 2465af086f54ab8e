"""Format conversations with a chat template that is only ever called, never looked into.

Each turn's place in the output is found by rendering the conversation up to it, with and without
it, and comparing the two.  A template that changes what it wrote for earlier turns shows as an
output that doesn't start with the one before.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_PLAIN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    r"""No control string starts inside the result: ``<|`` becomes ``<\|``, ``<\|`` ``<\\|``, and so on."""
    return _PLAIN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def one_line(text: str) -> str:
    """The text on one line, to be read back by :func:`many_lines`."""
    return text.replace("\\", r"\\").replace("\n", r"\n")


def many_lines(line: str) -> str:
    return re.sub(r"\\([\\n])", lambda m: "\n" if m[1] == "n" else "\\", line)


def marked_turns(turns: list[Turn]) -> str:
    """A template that puts every turn between start and end marks, the role on the first line."""
    return "".join(f"<|im_start|>{one_line(escape(role))}\n{escape(text)}<|im_end|>\n" for role, text in turns)


#: Characters for private use, of which one that a turn doesn't hold shows where its text goes.
PROBES = [chr(c) for c in range(0xE000, 0xF900)]


def turn_span(template: Template, earlier: list[Turn], turn: Turn, before: str, after: str) -> tuple[str, int, int, bool]:
    """What the turn adds to the output ``before`` it, where its text starts and ends in that, and whether
    the template rewrote the earlier turns.  If it did, the addition is the whole output ``after`` it."""
    rewritten = not after.startswith(before)
    probe = next(c for c in PROBES if c not in turn[0] and c not in turn[1])
    other = template([*earlier, (turn[0], probe)])
    offset = 0 if rewritten else len(before)
    start = other.find(probe, offset)
    if start < 0 or after[:start] != other[:start]:  # the text has no place of its own
        return after[offset:], 0, 0, rewritten
    return after[offset:], start - offset, len(after) - (len(other) - start - 1) - offset, rewritten


#: How many turns before the current one a template sees, besides the first, if it treats each turn alone.
RECENT = 6


def format_turns(turns: DataFrame, template: Template = marked_turns, each_alone: bool = False) -> DataFrame:
    """One row per row of ``turns`` (conv_id, turn, role, text), in order within its conversation.

    Turns are ordered by turn (nulls first), role and text; null role and text are empty.  Columns:
    conv_id, position (from 0), formatted (what the turn adds to the output), text_start and
    text_end within it, and rewrites_history.  The template sees the whole conversation up to each
    turn, so work grows with the square of a conversation's length.  ``each_alone`` declares that the
    template writes every turn without regard to the others, as :func:`marked_turns` does; it then
    sees only the first turn and the latest ones, and work stays in proportion to the number of turns.
    Other columns are ignored.
    """
    def formatted(batches):
        current, position, first, recent, before = None, 0, [], deque(maxlen=RECENT if each_alone else None), ""
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != current:
                    current, position, first, before = conv_id, 0, [], ""
                    recent.clear()
                earlier = [*first, *recent]
                if each_alone and earlier:
                    before = template(earlier)
                after = template([*earlier, (role, text)])
                piece, start, end, rewritten = turn_span(template, earlier, (role, text), before, after)
                before = after
                rows.append((conv_id, position, role, piece, start, end, rewritten))
                (recent if first else first).append((role, text))
                position += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=COLUMNS)

    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    in_order = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return in_order.drop("turn").mapInArrow(formatted, SCHEMA)


COLUMNS = ["conv_id", "position", "role", "formatted", "text_start", "text_end", "rewrites_history"]
SCHEMA = ("conv_id long, position long, role string, formatted string, text_start long, text_end long, "
          "rewrites_history boolean")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash conversations turn by turn; one is finished when the next begins."""
    current, state = None, None

    def new():
        return [0, hashlib.sha256(), 0, hashlib.sha256(), 0]

    def row():
        n, turns, loss_chars, loss, chars = state
        return pa.RecordBatch.from_pylist([{"conv_id": current, "n_turns": n, "turns_sha256": turns.hexdigest(),
                                            "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(),
                                            "formatted_chars": chars}])

    for batch in batches:
        for conv_id, piece, start, end in zip(*(batch[c].to_pylist() for c in
                                                ("conv_id", "formatted", "text_start", "text_end"))):
            if state is None or conv_id != current:
                if state is not None:
                    yield row()
                current, state = conv_id, new()
            line, escaped = TURN.fullmatch(piece).groups()
            role, text = unescape(many_lines(line)), unescape(escaped)
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            if role == "assistant":
                learned = unescape(piece[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
            state[4] += len(piece)
    if state is not None:
        yield row()


def conversation_digests(turns: DataFrame, each_alone: bool = False) -> DataFrame:
    """Read formatted conversations back: per conversation, counts and hashes of its turns and of
    the text that a model is to learn (the assistant's), for comparing two runs.

    Turns stream through in order.  Every prefix of a conversation is rendered; for conversations of many
    thousand turns, ``each_alone`` says that :func:`marked_turns` needs no prefixes.
    """
    return format_turns(turns, each_alone=each_alone).mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
