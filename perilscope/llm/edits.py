"""Edit distance between two short sequences."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def edit_distance(a: Sequence[Hashable], b: Sequence[Hashable], anywhere: bool = False) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``, or with ``anywhere`` into the
    part of ``b`` that is nearest to it.

    The table of distances is gone through a column at a time: the bits of ``rises`` and ``falls``
    tell where the distance grows or shrinks by one from row to row.
    """
    if not a:
        return 0 if anywhere else len(b)
    places: dict[Hashable, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, last, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    rises, falls, least, top = full, 0, len(a), 0 if anywhere else 1
    for c in b:
        same = places.get(c, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        right_up, right_down = falls | ~(diagonal | rises) & full, rises & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        least = min(least, distance)
        right_up = right_up << 1 | top
        rises = (right_down << 1 | ~(diagonal | right_up)) & full
        falls = right_up & diagonal & full
    return least if anywhere else distance
