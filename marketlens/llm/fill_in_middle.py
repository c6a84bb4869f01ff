"""Fill-in-middle training texts: prefix, middle and suffix in another order, between marks.

All texts of a chunk lie in one row of bytes.  Every part of a text moves by
one distance, so distances are noted only where they change.  A running sum
spreads them over the bytes, and one numpy scatter writes all outputs.  The
way back finds the marks and gathers the bytes by the same sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.llm.words import text_chunks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
CHUNK_BYTES = 1 << 19

_IS_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_PLAIN, _PSM, _SPM = 0, 1, 2
FORMS = np.array(["plain", "psm", "spm"])


def token_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where tokens begin: runs of A-Z and a-z, and every other character on its own."""
    letter = _IS_LETTER[data]
    begins = ~letter & (data & 0xC0 != 0x80)
    begins[1:] |= letter[1:] & ~letter[:-1]
    begins[rows[:-1][rows[:-1] < rows[1:]]] = True
    return np.flatnonzero(begins)


def _mark_places(data: np.ndarray, mark: bytes) -> np.ndarray:
    a, b, c = mark
    return np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c)) if len(data) > 2 else np.zeros(0, np.int64)


def _draws(ids: list, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each id, from a digest of the seed and the id."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, ">u4").astype(np.int64).reshape(-1, 4)


def _moved(n: int, starts: list[np.ndarray], shifts: list[np.ndarray]) -> np.ndarray:
    """New place of each of ``n`` bytes; part ``k`` of a row begins at ``starts[k]`` and moves by ``shifts[k]``."""
    at, by = np.stack(starts, 1).ravel(), np.stack(shifts, 1).ravel()
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, at, np.diff(by, prepend=0))  # parts without bytes cancel out
    return np.arange(n) + np.cumsum(steps[:n])


def _rearranged(data: np.ndarray, rows: np.ndarray, ids: list, seed: int, plain_percent: int, spm_percent: int) -> dict:
    start, end = rows[:-1], rows[1:]
    tokens = np.append(token_starts(data, rows), len(data))
    first = np.searchsorted(tokens[:-1], rows)
    n = np.diff(first)
    h = _draws(ids, seed)
    cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
    # the token after the last one of a row begins where the row ends, also before empty rows
    left, right = (np.minimum(tokens[first[:-1] + cuts[:, k]], end) for k in (0, 1))

    marked = np.zeros(len(n), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        at = _mark_places(data, mark)
        row = np.searchsorted(rows, at, side="right") - 1
        marked[row[at + 3 <= rows[row + 1]]] = True
    form = np.where((n == 0) | marked | (h[:, 2] % 100 >= 100 - plain_percent), _PLAIN, np.where(h[:, 3] % 100 < spm_percent, _SPM, _PSM))

    cut, spm = form != _PLAIN, form == _SPM
    sizes = end - start + 9 * cut
    out_rows = np.concatenate([[0], np.cumsum(sizes)])
    base = out_rows[:-1] - start
    tail = end - right
    shifts = [base + cut * 3 + spm * (tail + 3), base + cut * 9 + cut * tail, base + cut * 6 - cut * (right - left) - spm * (left - start + 3)]
    out = np.empty(out_rows[-1], np.uint8)
    out[_moved(len(data), [start, left, right], shifts)] = data
    head = out_rows[:-1]
    for mark, at in ((PREFIX, head + spm * (tail + 3)), (SUFFIX, head + ~spm * (left - start + 3)), (MIDDLE, head + left - start + tail + 6)):
        for k, byte in enumerate(mark):
            out[at[cut] + k] = byte
    chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    return {"n": pa.array(n, pa.int64()), "form": pa.array(FORMS[form], pa.string()),
            "prefix_chars": pa.array(chars[left] - chars[start], pa.int64(), mask=~cut),
            "middle_chars": pa.array(chars[right] - chars[left], pa.int64(), mask=~cut),
            "output": _strings(out, out_rows)}


def _restored(data: np.ndarray, rows: np.ndarray, form: np.ndarray) -> pa.Array:
    start, end, cut, spm = rows[:-1], rows[1:], form != "plain", form == "spm"
    prefix, suffix, middle = start.copy(), start.copy(), end.copy()
    for mark, found in ((PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle)):
        at = _mark_places(data, mark)
        found[cut] = at[np.searchsorted(at, start[cut])]
    out_rows = np.concatenate([[0], np.cumsum(end - start - 9 * cut)])
    # parts in the order of the text: the prefix, the middle after the last mark, the suffix
    begins = [np.where(cut, prefix + 3, start), np.where(cut, middle + 3, end), np.where(cut, suffix + 3, end)]
    ends = [np.where(cut, np.where(spm, middle, suffix), end), end, np.where(cut, np.where(spm, prefix, middle), end)]
    first, second = ends[0] - begins[0], ends[1] - begins[1]
    places = [out_rows[:-1], out_rows[:-1] + first, out_rows[:-1] + first + second]
    source = _moved(int(out_rows[-1]), places, [b - p for b, p in zip(begins, places, strict=True)])
    return _strings(data[source], out_rows)


def _strings(data: np.ndarray, rows: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(rows.astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(rows) - 1, offsets, pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())


def _outputs(batches: Iterator[pa.RecordBatch], seed: int, plain_percent: int, spm_percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, rows in text_chunks(batch.column("text"), CHUNK_BYTES):
            ids = batch.column("doc_id").slice(row, end - row)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": ids} | _rearranged(data, rows, ids.to_pylist(), seed, plain_percent, spm_percent))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, rows in text_chunks(batch.column("output"), CHUNK_BYTES):
            own = batch.slice(row, end - row)
            form = np.array(own.column("form").to_pylist(), str)
            yield own.append_column("text", _restored(data, rows, form))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Cut every text of ``docs`` at two random tokens and put its middle last.

    A token is a run of A-Z and a-z or any other single character.  Cuts and
    form depend on ``seed`` and ``doc_id`` alone.  ``form`` is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix, prefix, middle; ``spm_percent`` of those
    cut) or ``plain``: the text as it is, for ``plain_percent`` of all texts,
    for empty ones and for those that hold a mark already.

    Returns ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``, one row for each input
    row.  Other columns are not read.  A null text is empty, and all rows
    without an id share their draws.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(
        lambda batches: _outputs(batches, seed, plain_percent, spm_percent),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(outputs: DataFrame) -> DataFrame:
    """``outputs`` with the ``text`` that each ``output`` of a ``form`` was made from."""
    outputs = outputs.drop("text")
    return outputs.mapInArrow(_texts, StructType([*outputs.schema, StructField("text", StringType())]))
