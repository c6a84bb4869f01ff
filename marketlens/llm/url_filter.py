"""Allow and block rules over URLs, matched by one bit-parallel automaton.

Every rule is a glob.  All globs stand side by side in one row of bits, as many
machine words as they need.  A bit is set while the text so far fits its glob
up to that symbol.  One shift, one mask and one "stay" mask for the stars step
all globs over the next symbol of a whole batch of URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# hosts that sell, track or gamble; judged only where no rule fits
BLOCKED_HOSTS = ("*ads-*", "*-track*", "*casino*", "*-bets*", "*-pills*", "*spam*", "*adult-*")

_EDGE = 256  # stands between host and path, where no byte can
_STAR, _ANY = -1, -2


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, all its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def symbols(self) -> list[int]:
        return [_STAR, *f".{self.host}".encode(), _EDGE, *self.path.encode(), _STAR]


def host_glob(glob: str) -> list[int]:
    """Symbols of a glob over the host; ``*`` is any run of characters and ``?`` any one byte."""
    own = [{"*": _STAR, "?": _ANY}.get(c) or list(c.encode()) for c in glob]
    flat = [x for part in own for x in (part if isinstance(part, list) else [part])]
    return [_ANY, *flat, _EDGE, _STAR]


class GlobAutomaton:
    """Simulates all globs at once; :meth:`match` gives a row of booleans for each text."""

    def __init__(self, globs: Sequence[Sequence[int]]) -> None:
        sizes = [sum(x != _STAR for x in glob) for glob in globs]
        if not all(sizes):
            raise ValueError("a glob needs a symbol besides stars")
        total = sum(sizes)
        step = np.zeros((_EDGE + 1, total), bool)
        stay, first, loose, anchored = (np.zeros(total, bool) for _ in range(4))
        self._last = np.cumsum(sizes) - 1
        at = 0
        for glob in globs:
            first[at] = True
            (loose if glob[0] == _STAR else anchored)[at] = True
            begin = at
            for x in glob:
                if x == _STAR:
                    if at > begin:
                        stay[at - 1] = True
                else:
                    step[slice(None) if x == _ANY else x, at] = True
                    at += 1
        self._step, self._stay, self._inner = self._pack(step), self._pack(stay), self._pack(~first)
        self._loose, self._anchored = self._pack(loose), self._pack(anchored)

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
        padded[..., :bits.shape[-1]] = bits
        return np.packbits(padded, axis=-1, bitorder="little").view("<u8")

    def match(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        symbols = np.concatenate([*texts, np.zeros(0, np.int16)])
        starts = (np.cumsum(sizes) - sizes)[order]
        state = np.zeros((len(texts), self._stay.shape[-1]), np.uint64)
        running = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        for t, n in enumerate(running.tolist()):
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved = moved & self._inner | (self._loose | self._anchored if t == 0 else self._loose)
            state[:n] = moved & self._step[symbols[starts[:n] + t]] | now & self._stay
        bits = np.unpackbits(state.view(np.uint8), axis=-1, bitorder="little")[:, self._last].astype(bool)
        out = np.empty_like(bits)
        out[order] = bits
        return out


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z as a-z) and path of a URL; both empty if it has no ``://``."""
    rest = (url or "").partition("://")[2]
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def _judged(batches: Iterator[pa.RecordBatch], rules: Sequence[Rule], blocked: Sequence[str]) -> Iterator[pa.RecordBatch]:
    longest = sorted(rules, key=lambda r: -len(str(r)))
    automaton = GlobAutomaton([*(r.symbols() for r in longest), *map(host_glob, blocked)])
    edge = np.array([_EDGE], np.int16)
    for batch in batches:
        parts = [split_url(u.as_py()) for u in batch.column("url")]
        texts = [np.concatenate([np.frombuffer(f".{h}".encode(), np.uint8).astype(np.int16), edge,
                                 np.frombuffer(p.encode(), np.uint8).astype(np.int16)]) for h, p in parts]
        fits = automaton.match(texts)
        by_rule, by_glob = fits[:, :len(longest)], fits[:, len(longest):].any(1)
        chosen = [longest[k] if any_ else None for k, any_ in zip(
            by_rule.argmax(1) if longest else [0] * len(parts), by_rule.any(1), strict=True)]
        yield pa.RecordBatch.from_pydict({
            "page_id": batch.column("page_id"),
            "host": pa.array([h for h, _ in parts], pa.string()), "path": pa.array([p for _, p in parts], pa.string()),
            "rule": pa.array([r and str(r) for r in chosen], pa.string()),
            "verdict": pa.array([r.verdict if r else "block" if g else "allow" for r, g in zip(chosen, by_glob, strict=True)],
                                pa.string())})


def judge_urls(pages: DataFrame, rules: Sequence[Rule], blocked_hosts: Sequence[str] = BLOCKED_HOSTS) -> DataFrame:
    """Allow or block every URL of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; other columns are not read.
    Returns a row for each input row: ``page_id``, ``host``, ``path``, ``rule``
    (the longest rule that fits, the first of equals; null if none does) and
    ``verdict`` (that rule's; without a rule, ``block`` if the host fits a glob
    of ``blocked_hosts``, else ``allow``).  A null URL has an empty host and path.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    return pages.mapInArrow(lambda batches: _judged(batches, rules, blocked_hosts),
                            "page_id long, host string, path string, rule string, verdict string")
