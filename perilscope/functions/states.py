"""State tagging by case-insensitive substring match on the free-text location."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilscope.config import FORMER_STATE_NAMES


def _hits(location: Column, states: Sequence[str]) -> list[Column]:
    lowered = F.lower(location)
    return [F.when(lowered.contains(s.lower()), F.lit(s)) for s in states]


def matched_states(location: Column, states: Sequence[str]) -> Column:
    """The states whose name the location contains, ignoring case, in ``states`` order.

    A name inside a longer word counts; there are no aliases.  Empty for a null location.
    """
    return F.filter(F.array(*_hits(location, states)), lambda s: s.isNotNull())


def first_state(location: Column, states: Sequence[str]) -> Column:
    """The first state of ``states`` that the location names, else null."""
    return F.coalesce(*_hits(location, states))


def state_count(location: Column, states: Sequence[str]) -> Column:
    lowered = F.lower(location)
    total = F.lit(0)
    for s in states:
        total = total + F.when(lowered.contains(s.lower()), F.lit(1)).otherwise(F.lit(0))
    return F.when(location.isNull(), F.lit(0)).otherwise(total)


def sole_state(location: Column, states: Sequence[str]) -> Column:
    """The state the location names when it names exactly one of ``states``, else null."""
    return F.when(state_count(location, states) == 1, first_state(location, states))


def near_name_pattern(name: str) -> str:
    """A pattern for the lower-case name with at most one character added, left out or replaced, and no
    letter directly before or after it."""
    text = name.lower()
    forms = {re.escape(text)}
    for i in range(len(text) + 1):
        before, after = re.escape(text[:i]), re.escape(text[i + 1:])
        forms |= {f"{before}.{re.escape(text[i:])}"} | ({f"{before}.{after}", before + after} if i < len(text) else set())
    return rf"(?s)(?<!\p{{L}})(?:{'|'.join(sorted(forms))})(?!\p{{L}})"


def nearly_matched_states(location: Column, states: Sequence[str],
                          former_names: Sequence[tuple[str, str]] = FORMER_STATE_NAMES) -> Column:
    """The states that the location names under a misspelt or former name, in ``states`` order.

    Case doesn't matter, every other character does, white space too.  Empty for a null location.
    """
    lowered = F.lower(location)
    hits = []
    for state in states:
        names = [state, *(former for former, current in former_names if current == state)]
        hits.append(F.when(reduce(or_, [lowered.rlike(near_name_pattern(n)) for n in names]), F.lit(state)))
    return F.array_compact(F.array(*hits))
