"""Removal of lines that several documents share.

Each line is normalised and hashed, distinct documents are counted per hash,
and the lines over the threshold are dropped from all documents but the first.
Only hashes are shuffled by line.  Texts move once, to meet their own list.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key(line: bytes, min_length: int) -> bytes | None:
    """Hash of a line without outer white space and with A-Z as a-z; null if it is too short to judge."""
    line = line.strip().lower()
    if len(line) < min_length or not line.isascii() and len(line.decode()) < min_length:
        return None
    return xxhash.xxh3_128_digest(line)


def _line_rows(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, keys = [], []
        for i, text in enumerate(batch.column("text")):
            own = {_key(line, min_length) for line in (text.as_py() or "").encode().split(b"\n")} - {None}
            owner += [i] * len(own)
            keys += own
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").take(pa.array(owner, pa.int64())), "line": pa.array(keys, pa.binary())})


def _kept_rows(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, dropped = [], [], []
        for text, drop in zip(batch.column("text"), batch.column("_drop"), strict=True):
            lines = (text.as_py() or "").encode().split(b"\n")
            gone = set(drop.as_py() or ())
            kept = [line for line in lines if _key(line, min_length) not in gone] if gone else lines
            texts.append(b"\n".join(kept).decode())
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept))
        columns = {name: batch.column(name) for name in batch.schema.names if name != "_drop"}
        columns |= {"text": pa.array(texts, pa.string()), "n_lines": pa.array(counts, pa.int64()),
                    "n_dropped": pa.array(dropped, pa.int64())}
        yield pa.RecordBatch.from_pydict(columns)


def drop_repeated_lines(docs: DataFrame, min_documents: int = 2, min_length: int = 10) -> DataFrame:
    """Drop lines that ``min_documents`` or more documents hold, except in the smallest ``doc_id`` holding them.

    Returns ``docs`` with the lines that stay in ``text``, joined by line
    feeds, and the counts ``n_lines`` (before) and ``n_dropped``, which replace
    columns of those names.  Lines are compared without ASCII white space at
    both ends and with A-Z as a-z.  Those with fewer than ``min_length``
    characters always stay.  A null text is one empty line.  Rows that repeat
    an id are one document.  Lines of a row without an id neither count nor go.
    """
    docs = docs.drop("n_lines", "n_dropped", "_drop").withColumn("text", F.col("text").cast("string"))
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(
        lambda batches: _line_rows(batches, min_length), "doc_id long, line binary")
    shared = lines.groupBy("line").agg(F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first_id"))
    drops = lines.join(shared.where(F.col("n") >= min_documents), "line").where("doc_id > first_id")
    drops = drops.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_drop"))
    schema = docs.drop("text").schema.add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    order = [*docs.columns, "n_lines", "n_dropped"]
    return docs.join(drops, docs.doc_id == drops["_id"], "left").drop("_id").mapInArrow(
        lambda batches: (b.select(schema.names) for b in _kept_rows(batches, min_length)), schema).select(order)
