"""Ordered folds of busy keys, split into slices.

Some rules are sequential by nature: a refused withdrawal uses nothing up, so
a later one may pass; stock refused to one line is still there for the next.
No running sum expresses that.  The rows of a busy key are cut into slices in
order.  A short summary mostly tells what level a slice ends at; where it does
not, that slice alone is folded row by row.  Once every slice's opening level
is known, all of them run in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Row

Start = tuple[int, int, int]


def chain_slices(
    slices: Iterable[Row], key: str, levels: dict[int, int],
    after: Callable[[int, Row], int | None], fold: Callable[[list[Start]], dict[int, int]],
) -> list[Start]:
    """The level that each slice opens with, as ``(key, slice, level)``.

    ``slices`` has one summary per key and ``_part``, and ``levels`` each key's
    opening level.  ``after`` gives the level after a slice, or None if the
    summary does not tell; ``fold`` then works it out from the rows, for one
    slice of every such key at a time.
    """
    rest: dict[int, list[Row]] = {}
    for row in sorted(slices, key=lambda r: r["_part"], reverse=True):
        rest.setdefault(row[key], []).append(row)
    levels, starts = dict(levels), []
    while rest:
        unclear = []
        for k, own in rest.items():
            while own:
                row = own.pop()
                starts.append((k, row["_part"], levels[k]))
                level = after(levels[k], row)
                if level is not None:
                    levels[k] = level
                elif own:
                    unclear.append(starts[-1])
                    break
        levels.update(fold(unclear) if unclear else {})
        rest = {k: rest[k] for k, _, _ in unclear}
    return starts
