"""Stupid-backoff scores of documents against n-gram counts of the whole corpus.

The score of a word is its share among the words that followed the same
context.  If the corpus lacks that n-gram, it is ``BACKOFF`` times the score
after a context one word shorter.

N-grams are known by 64-bit hashes.  The corpus is dealt into parts of a few
megabytes.  Each part asks for the counts of its distinct words, then of longer
n-grams if several texts hold both runs that are one word shorter; no others can
be shared.  The sorted hashes go out in ranges, one for each group that counts,
and the counts come back in the same order.  So an n-gram crosses the network as
a hash and a count, without its words, and no table of n-grams is written.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import column_words, range_hashes

BACKOFF = 0.4
PART_BYTES = 1 << 22  # text that asks for its counts together
GROUP_KEYS = 1 << 21  # n-grams that are counted together
ASKED = "part int, size int, group int, keys binary, marks binary"
COUNTED = "part int, size int, group int, counts binary"


def _small(data: pa.Buffer | bytes) -> bytes:
    """Compressed ``data`` after its size."""
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def _whole(value: pa.BinaryScalar) -> bytes:
    data = value.as_buffer()
    return pa.decompress(data.slice(4), int.from_bytes(data[:4].to_pybytes(), "little"), "zstd", asbytes=True)


def _packed(values: np.ndarray) -> bytes:
    """Bytes of the same weight side by side, as those of small numbers then compress to almost nothing."""
    return _small(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpacked(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    size = np.dtype(dtype).itemsize
    return [np.frombuffer(_whole(value), np.uint8).reshape(size, -1).T.copy().view(dtype).ravel() for value in column]


def _small_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, as all of them cross the network."""
    for batch in batches:
        for row in range(0, len(batch), 500):
            rows = batch.slice(row, 500)
            text = pc.fill_null(rows.column("text").cast(pa.large_binary()), b"")
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "part": rows.column("part"),
                                              "text": pa.array([_small(value.as_buffer()) for value in text], pa.binary())})


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words in column_words(batch.column("text"), lower=True, plain=True):
            yield pa.RecordBatch.from_pydict({"words": [len(words.hashes)], "bytes": [len(words.data)]})


def _words(text: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of compressed texts, and the number of its text."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, words in column_words(pa.array(map(_whole, text), pa.large_binary()), lower=True, plain=True):
        hashes.append(words.hashes)
        counts.append(np.diff(words.first))
    counts = np.concatenate(counts)
    return np.concatenate(hashes), np.repeat(np.arange(len(counts), dtype=np.int32), counts)


def _counts(hashes: np.ndarray, text: np.ndarray, counted: pa.Table | None, sizes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For n-grams of 1 to ``sizes`` words: keys, last words, and the count of the run that ends with each word, if known.

    Only n-grams that several texts may hold are given: those whose shorter runs have counts.
    """
    last = np.arange(len(hashes))
    for size in range(1, sizes + 1):
        if size > 1:
            last = last[last >= size - 1]
            last = last[(text[last] == text[last - size + 1]) & (count[last - 1] > 0) & (count[last] > 0)]
        keys = range_hashes(hashes, last - size + 1, last + 1) if size > 1 else hashes
        count = np.zeros(len(hashes), np.uint64)
        if counted is not None:
            found = counted.filter(pc.equal(counted["size"], size)).sort_by("group")["counts"]
            found = np.concatenate([np.zeros(0, np.uint64), *_unpacked(found, np.uint64)])
            if len(found):
                count[last] = found[np.unique(keys, return_inverse=True)[1]]
        yield keys, last, count


def _new(values: np.ndarray) -> np.ndarray:
    """Whether each of the sorted ``values`` differs from the one before."""
    return np.append(np.ones(min(len(values), 1), bool), values[1:] != values[:-1])


def _asked(part: pa.Table, counted: pa.Table | None, size: int, groups: int) -> pa.Table:
    """The distinct n-grams of ``size`` words in a part, in ranges of their keys.

    ``marks`` has twice the count of each, and one more if several texts hold it.
    """
    hashes, text = _words(part["text"])
    *_, (keys, last, _) = _counts(hashes, text, counted, size)
    text = text[last]
    by_key = np.argsort(keys, kind="stable")  # the texts of an n-gram stay in order
    keys, text = keys[by_key], text[by_key]
    first = np.flatnonzero(_new(keys))
    last = np.append(first[1:], len(keys))[:len(first)] - 1
    marks = ((last - first + 1) * 2 + (text[first] != text[last])).astype(np.uint32)
    keys = keys[first]
    group = ((keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(_new(group))
    ends = np.append(starts[1:], len(keys))[:len(starts)]
    return pa.table({
        "part": pa.array(np.full(len(starts), part["part"][0].as_py()), pa.int32()),
        "size": pa.array(np.full(len(starts), size), pa.int32()), "group": pa.array(group[starts], pa.int32()),
        "keys": pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends, strict=True)], pa.binary()),
        "marks": pa.array([_packed(marks[a:b]) for a, b in zip(starts, ends, strict=True)], pa.binary())})


def _counted(asked: pa.Table) -> pa.Table:
    """How often the corpus has each n-gram that a part asked for; 0 if a single text holds it."""
    keys = [np.cumsum(steps, dtype=np.uint64) for steps in _unpacked(asked["keys"], np.uint64)]
    ends = np.cumsum([len(k) for k in keys])
    keys, marks = np.concatenate(keys), np.concatenate(_unpacked(asked["marks"], np.uint32))
    by_key = np.argsort(keys, kind="stable")
    first = np.flatnonzero(_new(keys[by_key]))
    sizes = np.diff(np.append(first, len(keys)))
    marks = marks[by_key]
    several = (sizes > 1) | (np.maximum.reduceat(marks & 1, first) > 0)
    counts = np.where(several, np.add.reduceat(marks >> 1, first, dtype=np.uint64), np.uint64(0))
    found = np.empty(len(keys), np.uint64)
    found[by_key] = np.repeat(counts, sizes)
    return pa.table({"part": asked["part"], "size": asked["size"], "group": asked["group"],
                     "counts": pa.array([_packed(c) for c in np.split(found, ends[:-1])], pa.binary())})


def _scored(part: pa.Table, counted: pa.Table, order: int, total: int) -> pa.Table:
    """Number of words and sum of their scores for each text of a part."""
    hashes, text = _words(part["text"])
    score = np.full(len(hashes), -math.log(total))
    for size, (_, last, count) in enumerate(_counts(hashes, text, counted, order), 1):
        at = last[count[last] > 0]
        if size == 1:
            score[at] += np.log(count[at])
        else:
            tried = np.arange(size - 1, len(hashes))
            score[tried[text[tried] == text[tried - size + 1]]] += math.log(BACKOFF)
            score[at] = np.log(count[at] / shorter[at - 1])
        shorter = count
    rows = len(part)
    return pa.table({"doc_id": part["doc_id"], "n_words": np.bincount(text, minlength=rows),
                     "total": np.bincount(text, score, rows).astype(float)})


def score_texts(docs: DataFrame, order: int = 2) -> DataFrame:
    """How well the rest of the corpus predicts each document, by n-grams of up to ``order`` (1 to 3) words.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are not
    read.  Returns a row for each distinct id: ``doc_id``, ``n_words`` and
    ``score``, the mean natural logarithm of a word's score, null for a
    document without words.  Rows that repeat an id are one document.

    All documents are counted.  An n-gram that one row alone holds is taken as
    unknown, as a text must not vouch for itself; such a word scores as one
    seen once.  Words are compared without case or punctuation.
    """
    if not 1 <= order <= 3:
        raise ValueError("order must be 1, 2 or 3")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words, size = docs.mapInArrow(_sizes, "words long, bytes long").agg(F.sum("words"), F.sum("bytes")).first()
    total = words or 1
    parts, groups = (size or 0) // PART_BYTES + 1, total // GROUP_KEYS + 1
    docs = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")).mapInArrow(
        _small_texts, "doc_id long, part int, text binary")

    def ask(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda part, found: _asked(part, found, size, groups)

    asked = docs.groupBy("part").applyInArrow(lambda part: _asked(part, None, 1, groups), ASKED)
    counted = asked.groupBy("group").applyInArrow(_counted, COUNTED)
    for size in range(2, order + 1):
        asked = docs.groupBy("part").cogroup(counted.groupBy("part")).applyInArrow(ask(size), ASKED)
        counted = counted.unionByName(asked.groupBy("group").applyInArrow(_counted, COUNTED))
    sums = docs.groupBy("part").cogroup(counted.groupBy("part")).applyInArrow(
        lambda part, found: _scored(part, found, order, total), "doc_id long, n_words long, total double")
    return sums.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total")).select(
        "doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("score"))
