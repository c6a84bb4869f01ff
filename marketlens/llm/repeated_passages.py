"""Removal of word passages that stand anywhere else in the corpus, by recompression.

1. Each text is parsed into named symbols (see ``recompression``).  Every
   window of ``size`` words is filed under one symbol inside it, known by the
   words that it reaches over.  Neighbouring windows mostly share it, so a text
   becomes a short list of spans.
2. Spans are counted by symbol.  A symbol seen once proves that none of its
   windows is repeated.  This settles most of a corpus with one small row for
   about ten words.
3. Where all spans of a symbol read the same, all their windows are repeated.
   Elsewhere the single windows are hashed and counted.
4. Words covered by a repeated window are removed from their texts.

Nothing is gathered by symbol or window: both are counted, then joined back,
so a passage that a third of the corpus holds is split like any skewed join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.recompression import parse, window_symbols
from marketlens.llm.tables import saved
from marketlens.llm.words import column_words, range_hashes

ROUNDS = 3


def _windows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all whole windows of each text, and the text of each."""
    n = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    return np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + first[:-1][text], text


def _span_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("text_id")
        for row, words in column_words(batch.column("body")):
            first = words.first
            starts, text = _windows(first, size)
            if not len(starts):
                continue
            levels = parse(words.hashes, np.repeat(np.arange(len(first) - 1), np.diff(first)), ROUNDS)
            low, high = window_symbols(levels, starts, size)
            new = np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(starts)) - 1
            owner = text[begin]
            bounds = words_bytes(words, first)
            check = np.array([zlib.crc32(words.data[a:b]) for a, b in bounds], np.int64)
            yield pa.RecordBatch.from_pydict({
                "text_id": ids.slice(row).take(pa.array(owner)),
                "text_check": pa.array(check[owner]),
                "symbol": pa.array(range_hashes(words.hashes, low[begin], high[begin]).view(np.int64)),
                "span": pa.array(range_hashes(words.hashes, starts[begin], starts[end] + size).view(np.int64)),
                "first": pa.array((starts[begin] - first[owner]).astype(np.int32)),
                "last": pa.array((starts[end] - first[owner]).astype(np.int32)),
            })


def words_bytes(words, first: np.ndarray) -> list[tuple[int, int]]:
    """Byte range of each text from its first word to its last."""
    return [(words.starts[a], words.ends[b - 1]) if b > a else (0, 0) for a, b in zip(first, first[1:], strict=False)]


def _window_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the single windows in the spans that each text is listed with."""
    for batch in batches:
        for row, words in column_words(batch.column("body")):
            n = len(words.first) - 1
            spans = batch.column("spans").slice(row, n)
            owner = np.repeat(np.arange(n), spans.value_lengths().to_numpy())
            low, high = (np.asarray(spans.flatten().field(k)) for k in ("first", "last"))
            count = high - low + 1
            at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
            owner = np.repeat(owner, count)
            starts = words.first[owner] + at
            yield pa.RecordBatch.from_pydict({
                "text_id": batch.column("text_id").slice(row, n).take(pa.array(owner)),
                "text_check": batch.column("text_check").slice(row, n).take(pa.array(owner)),
                "window": pa.array(range_hashes(words.hashes, starts, starts + size).view(np.int64)),
                "first": pa.array(at.astype(np.int32)),
            })


def _kept_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in column_words(batch.column("body")):
            n = len(words.first) - 1
            spans = batch.column("spans").slice(row, n).to_pylist()
            texts, counts, removed = [], [], []
            for i, a, b in words.texts():
                gone = np.zeros(b - a + 1, np.int64)
                for s in spans[i] or ():
                    gone[s["first"]] += 1
                    gone[s["last"] + size] -= 1
                stay = np.cumsum(gone)[:-1] == 0
                starts, ends = words.starts[a:b][stay].tolist(), words.ends[a:b][stay].tolist()
                raw = words.data[words.starts[a]:words.ends[b - 1]].tobytes() if b > a else b""
                shift = int(words.starts[a]) if b > a else 0
                texts.append(b" ".join([raw[s - shift:e - shift] for s, e in zip(starts, ends, strict=True)]).decode())
                counts.append(b - a)
                removed.append(b - a - int(stay.sum()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("own_id").slice(row, n), "text": pa.array(texts, pa.large_string()).cast(pa.string()),
                "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})


def remove_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``size`` words which also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.
    Returns a row for each input row: ``doc_id``, ``text`` (the words that
    stay, joined by one space), ``n_words`` and ``n_removed``.  Words are runs
    of anything but ASCII white space, compared as they are.  Runs are judged
    on the texts as given; each place counts, also a second one in the same
    text or in a row that repeats another.  Null texts have no words.
    """
    # new names for all columns keep the plans of repeated uses alike, so that Spark shuffles the texts once
    docs = docs.select(F.col("doc_id").cast("long").alias("own_id"), F.col("text").cast("string").alias("body"))
    # ids may be null or repeated, so a text is found again by its id and a checksum of its words
    docs = docs.withColumn("text_id", F.coalesce("own_id", F.lit(-1)))
    spans = saved(docs.select("text_id", "body").mapInArrow(
        lambda batches: _span_rows(batches, size),
        "text_id long, text_check long, symbol long, span long, first int, last int"), "spans")
    symbols = spans.groupBy("symbol").agg(F.count("*").alias("n"), (F.min("span") == F.max("span")).alias("alike")).where("n > 1")
    key = ["text_id", "text_check"]
    found = saved(spans.join(symbols, "symbol").select(*key, "first", "last", "alike"), "repeated-symbols")
    texts = docs.withColumn("text_check", F.coalesce(F.crc32(F.btrim("body", F.lit(" \t\n\u000b\f\r"))), F.lit(0)))

    def listed(rows: DataFrame, how: str) -> DataFrame:
        return texts.join(rows.groupBy(*key).agg(F.collect_list(F.struct("first", "last")).alias("spans")), key, how)

    # not saved: all that follows is one query, in which the texts are shuffled once and read three times
    windows = listed(found.where("not alike"), "inner").mapInArrow(
        lambda batches: _window_rows(batches, size), "text_id long, text_check long, window long, first int")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    single = windows.join(again, "window", "left_semi").select(*key, "first", F.col("first").alias("last"))
    repeated = found.where("alike").select(*key, "first", "last").unionByName(single)
    return listed(repeated, "left").mapInArrow(
        lambda batches: _kept_rows(batches, size), "doc_id long, text string, n_words long, n_removed long")
