"""Locally consistent parsing of word sequences by rounds of run and pair naming.

Each round replaces runs of one symbol by a symbol named after the run, then
splits the alphabet by a bit of each name and replaces every pair (left, right)
by a symbol named after the pair.  A name is a hash of what it stands for, so
all tasks give equal text equal names without sharing a dictionary.

A symbol also carries its reach: the words that decided where it begins, where
it ends and what it is called.  Wherever those words stand, the same symbol
stands too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marketlens.llm.words import mix


@dataclass
class Level:
    """Symbols in text order; each one's reach is ``low`` to ``high``, in words, end excluded."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray


def _beside(level: Level) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whether a symbol has a neighbour after and before it in its text, and the reach that includes them.

    A text's edge decides symbols that stand otherwise elsewhere: it lies outside of every reach.
    """
    after = np.zeros(len(level.names), bool)
    after[:-1] = level.text[1:] == level.text[:-1]
    before = np.zeros(len(level.names), bool)
    before[1:] = after[:-1]
    low = np.where(before, np.concatenate([level.low[:1], level.low[:-1]]), -(1 << 40))
    high = np.where(after, np.concatenate([level.high[1:], level.high[-1:]]), 1 << 40)
    return after, before, low, high


def _name_runs(level: Level) -> Level:
    after, _, low, high = _beside(level)
    same = np.zeros(len(after), bool)
    same[1:] = after[:-1] & (level.names[1:] == level.names[:-1])
    first = np.flatnonzero(~same)
    last = np.append(first[1:], len(same)) - 1
    names, n = level.names[first], (last - first + 1).astype(np.uint64)
    names = np.where(n > 1, mix(names + n * np.uint64(0xD6E8FEB86659FD93)), names)
    return Level(names, low[first], high[last], level.text[first])


def _name_pairs(level: Level, number: int) -> Level:
    after, _, low, high = _beside(level)
    left = (mix(level.names + np.uint64(number)) & np.uint64(1)).astype(bool)
    joins = np.zeros(len(after), bool)
    joins[:-1] = after[:-1] & left[:-1] & ~left[1:]
    joined = np.zeros(len(after), bool)
    joined[1:] = joins[:-1]
    # an unpaired left symbol was decided by the one after it, an unpaired right one by the one before
    low = np.where(joins | joined | left, level.low, low)
    high = np.where(joins | joined | ~left, level.high, high)
    at = np.flatnonzero(~joined)
    pair = joins[at]
    second = np.minimum(at + 1, len(after) - 1)
    names = np.where(pair, mix(level.names[at] * np.uint64(0xA0761D6478BD642F) + level.names[second]), level.names[at])
    return Level(names, low[at], np.where(pair, high[second], high[at]), level.text[at])


def parse(names: np.ndarray, text: np.ndarray, rounds: int) -> list[Level]:
    """The symbols of every round over word names; ``text`` numbers the text that each word is in."""
    at = np.arange(len(names))
    levels = [Level(names, at, at + 1, text)]
    for number in range(rounds if len(names) else 0):
        levels.append(_name_pairs(_name_runs(levels[-1]), number))
    return levels


def _range_least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values`` from each ``first`` to ``last``, both included."""
    width = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    out = np.empty(len(first), values.dtype)
    for k in range(int(width.max(initial=-1)) + 1):
        at = width == k
        out[at] = np.minimum(values[first[at]], values[last[at] - (1 << k) + 1])
        values = np.minimum(values[:-(1 << k)], values[1 << k:])
    return out


def window_symbols(levels: list[Level], starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``size`` words, the reach of a symbol that lies inside it: first word and end word.

    The symbol is the one with the least name in the highest round that has any, the
    first of several.  So equal windows have the same one, and a symbol serves
    many windows in a row.
    """
    low, high = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    open_ = np.arange(len(starts))
    for k, level in reversed(list(enumerate(levels))):
        if not len(open_):
            break
        # reaches begin and end in text order, so the symbols that fit a window stand side by side
        rank = mix(level.names + np.uint64(k)) >> np.uint64(32) << np.uint64(32) | np.arange(len(level.names), dtype=np.uint64)
        inside = (level.low >= 0) & (level.high < 1 << 40)
        at = np.flatnonzero(inside)
        first = np.searchsorted(level.low[at], starts[open_])
        last = np.searchsorted(level.high[at], starts[open_] + size, side="right") - 1
        fits = last >= first
        chosen = (_range_least(rank[at], first[fits], last[fits]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        low[open_[fits]], high[open_[fits]] = level.low[chosen], level.high[chosen]
        open_ = open_[~fits]
    return low, high
