"""Training documents that hold test items of a benchmark, also edited ones.

Each item is known by its word n-grams, its seeds.  Wherever a document has one,
rare or common, the item is aligned with the words around it by Smith-Waterman.
Edits, insertions and gaps lower the score little by little.  Passages that
share too few words with the item to reach the wanted score are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import Words, column_words, range_hashes

SEED_WORDS = 3
BLOCK_BYTES = 32 << 20  # of test items that one pass looks for
_MATCH, _MISMATCH, _GAP = 2, 1, 1
_LOW = np.uint64((1 << 12) - 1)  # bits of a word's hash that tell most words of an item apart


@dataclass
class Items:
    """Word hashes of test items, and their seeds sorted by hash with item and place."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _n_grams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place in the text of every n-gram."""
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(text))
    whole = at + SEED_WORDS <= words.first[1:][text]
    at, text = at[whole], text[whole]
    return range_hashes(words.hashes, at, at + SEED_WORDS), text, at - words.first[:-1][text]


def _items(rows: list) -> Items:
    ids, words, parts = [], [], []
    for row, w in column_words(pa.array([r["text"] for r in rows], pa.string()), lower=True, plain=True):
        seeds, text, place = _n_grams(w)
        parts.append((seeds, text + row, place))
        words += [w.hashes[a:b] for _, a, b in w.texts()]
    ids = [r["item_id"] for r in rows]
    seeds, item, place = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (
        np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    order = np.argsort(seeds, kind="stable")
    return Items(ids, words, seeds[order], item[order], place[order])


class _Finder:
    """Which n-grams are among sorted seeds; a table of their low bits settles most at once."""

    def __init__(self, seeds: np.ndarray) -> None:
        self.seeds = seeds
        self._mask = np.uint64((1 << 22) - 1)
        self._maybe = np.zeros(1 << 22, bool)
        self._maybe[seeds & self._mask] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self._maybe[hashes & self._mask])
        low = np.searchsorted(self.seeds, hashes[at])
        inside = low < len(self.seeds)
        at, low = at[inside], low[inside]
        return at[self.seeds[low] == hashes[at]]


def _may_reach(item: np.ndarray, passages: np.ndarray, min_score: float) -> np.ndarray:
    """Rows of ``passages`` that share enough words with ``item``, in any order, for an alignment of ``min_score``."""
    used, own = np.unique(item & _LOW, return_counts=True)
    number = np.full(int(_LOW) + 1, len(used), np.int64)
    number[used] = np.arange(len(used))
    width = len(used) + 1
    cells = number[passages & _LOW] + np.arange(0, len(passages) * width, width)[:, None]
    held = np.bincount(cells.ravel(), minlength=len(passages) * width).reshape(-1, width)[:, :-1]
    return np.flatnonzero(np.minimum(held, own).sum(axis=1) >= min_score * len(item) - 1e-6)


def align(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Smith-Waterman score of ``item`` in each row of ``passages``, as a share of a full match."""
    ramp = _GAP * np.arange(passages.shape[1] + 1, dtype=np.int32)
    last = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    for word in item:
        now = np.maximum(last - _GAP, 0)
        now[:, 1:] = np.maximum(now[:, 1:], last[:, :-1] + np.where(passages == word, _MATCH, -_MISMATCH))
        last = np.maximum.accumulate(now + ramp, axis=1) - ramp
        best = np.maximum(best, last.max(axis=1))
    return best / (_MATCH * len(item))


def _leaks(batches: Iterator[pa.RecordBatch], items: Items, min_score: float) -> Iterator[pa.RecordBatch]:
    finder, sizes = _Finder(items.seeds), np.array([len(w) for w in items.words])
    for batch in batches:
        for row, words in column_words(batch.column("text"), lower=True, plain=True):
            hashes, text, place = _n_grams(words)
            hit = finder.find(hashes)
            low = np.searchsorted(items.seeds, hashes[hit], side="left")
            n = np.searchsorted(items.seeds, hashes[hit], side="right") - low
            seed = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
            hit = np.repeat(hit, n)
            item, owner = items.item[seed], text[hit]
            begin = place[hit] - items.place[seed]  # where the item would begin; near ones share a passage
            spot = begin // np.maximum(sizes[item] // 4, 4)
            order = np.lexsort((spot, owner, item))
            spots = np.stack([item, owner, spot])[:, order]
            spots = spots[:, np.append(True, (spots[:, 1:] != spots[:, :-1]).any(axis=0))[:len(order)]]
            found: dict[tuple[int, int], float] = {}
            known, starts = np.unique(spots[0], return_index=True)
            for i, start, end in zip(known.tolist(), starts, np.append(starts, spots.shape[1])[1:], strict=True):
                size = int(sizes[i])
                grid = max(size // 4, 4)
                width = size + grid + 2 * (size // 3 + 2)
                for a in range(start, end, 512):
                    own = spots[1, a:min(a + 512, end)]
                    at = (words.first[own] + spots[2, a:min(a + 512, end)] * grid - size // 3 - 2)[:, None] + np.arange(width)
                    inside = (at >= words.first[own, None]) & (at < words.first[own + 1, None])
                    passages = np.where(inside, words.hashes[np.clip(at, 0, len(words.hashes) - 1)], 0)
                    likely = _may_reach(items.words[i], passages, min_score)
                    for o, score in zip(own[likely].tolist(), align(items.words[i], passages[likely]).tolist(), strict=True):
                        if score >= min_score and score > found.get((o, i), 0):
                            found[o, i] = score
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(row).take(pa.array([o for o, _ in found], pa.int64())),
                "item_id": pa.array([items.ids[i] for _, i in found], pa.int64()),
                "score": pa.array(list(found.values()), pa.float64())})


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Pairs of a document and a test item that it holds, whole or edited.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are not read.  Returns ``doc_id``, ``item_id`` and
    ``score``, the best alignment as a share of a full match, from
    ``min_score`` up.  Words are compared without case or punctuation.  Items
    of fewer than three words are too short to judge and match nothing, as do
    null texts.  An edited copy must keep three words in a row somewhere.  Each input row is judged on its own, so repeated rows repeat
    their pairs.  A benchmark of any size works: its items are taken in blocks,
    each with its own pass over ``docs``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    schema = "doc_id long, item_id long, score double"
    out = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        known = _items(own.orderBy("item_id", "text").collect())  # at most about a block's bytes
        if len(known.seeds):
            out = out.unionByName(docs.mapInArrow(lambda batches, known=known: _leaks(batches, known, min_score), schema))
    return out
