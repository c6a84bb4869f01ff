"""Nearest vectors by largest inner product, with a forest of hash prefixes.

Every tree turns each vector into a long string of bits, the sides of random
planes that it lies on, and keeps the strings sorted.  A query descends to the
strings that share the longest prefix with its own.  All trees then ascend
together to shorter prefixes, which adds candidates, until a vector as near as
the last of the nearest found so far would have shared such a prefix with a
chance of at least ``recall``.  Close neighbours end the search early; where
nothing is close, it goes on through most of the vectors.

Rows are dealt into blocks, each with its own forest, and queries into blocks
that visit all of them.  The best of every block are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import saved

BITS = 32
ROW_BLOCK = 32_768
QUERY_BLOCK = 4_096


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column("vec_id").to_numpy(), values.reshape(table.num_rows, -1)


class Forest:
    """Sorted bit strings of ``vectors`` in several trees."""

    def __init__(self, vectors: np.ndarray, trees: int) -> None:
        self._vectors = vectors
        # one more component gives all vectors one length, so the largest product has the smallest angle
        self._norm = np.sqrt((vectors ** 2).sum(1)).max()
        unit = vectors / self._norm
        unit = np.column_stack([unit, np.sqrt(np.maximum(1 - (unit ** 2).sum(1), 0))])
        self._planes = np.random.default_rng(11).standard_normal((trees, unit.shape[1], BITS))
        codes = self._codes(unit)
        self._order = np.argsort(codes, axis=1, kind="stable")
        self._sorted = np.take_along_axis(codes, self._order, axis=1)

    def _codes(self, unit: np.ndarray) -> np.ndarray:
        """The bit string of every vector in each tree, as a number."""
        weights = np.int64(1) << np.arange(BITS, dtype=np.int64)[::-1]
        return np.stack([(unit @ planes > 0) @ weights for planes in self._planes])

    def search(self, queries: np.ndarray, k: int, recall: float) -> list[np.ndarray]:
        """Rows that hold the ``k`` nearest of each query, with a chance of ``recall`` for the last one."""
        norms = np.sqrt((queries ** 2).sum(1))
        codes = self._codes(np.column_stack([queries / norms[:, None], np.zeros(len(queries))]))
        # per tree, prefix length and query: where the strings with that prefix begin and end
        drop = np.arange(BITS, -1, -1, dtype=np.int64)[:, None]
        low = np.stack([np.searchsorted(s, c >> drop << drop) for s, c in zip(self._sorted, codes, strict=True)])
        high = np.stack([np.searchsorted(s, (c >> drop) + 1 << drop) for s, c in zip(self._sorted, codes, strict=True)])
        found = (high - low).sum(0)
        out = []
        for q, query in enumerate(queries):
            wanted = min(2 * k * len(codes), int(found[0, q]))
            length = int(np.flatnonzero(found[:, q] >= wanted)[-1])
            rows, scores = self._candidates(query, low[:, length, q], high[:, length, q])
            while length:
                last = np.partition(scores, -k)[-k] if len(rows) >= k else -np.inf
                agree = 1 - np.arccos(np.clip(last / (norms[q] * self._norm), -1, 1)) / np.pi
                chance = 1 - (1 - agree ** np.arange(length + 1)) ** len(codes)
                shorter = int(np.flatnonzero(chance >= recall)[-1])
                if shorter == length:
                    break
                length = shorter
                rows, scores = self._candidates(query, low[:, length, q], high[:, length, q])
            if len(rows) > k:  # products of a whole matrix may differ in the last digits, so near ties stay
                last = np.partition(scores, -k)[-k]
                rows = rows[scores >= last - 1e-9 * norms[q] * self._norm]
            out.append(rows)
        return out

    def _candidates(self, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chosen = np.zeros(len(self._vectors), bool)
        for order, a, b in zip(self._order, low, high, strict=True):
            chosen[order[a:b]] = True
        rows = np.flatnonzero(chosen)
        return rows, self._vectors[rows] @ query


def _block_nearest(rows: pa.Table, queries: pa.Table, k: int, trees: int, recall: float) -> pa.Table:
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if rows.num_rows and queries.num_rows:
        (ids, vectors), (query_ids, wanted) = _matrix(rows), _matrix(queries)
        # one more than asked for, as the query itself may be among them
        for own, query, found in zip(query_ids, wanted, Forest(vectors, trees).search(wanted, k + 1, recall), strict=True):
            found = found[ids[found] != own]
            scores = (vectors[found] * query).sum(1)
            best = np.lexsort((ids[found], -scores))[:k]
            out["query_id"].append(np.full(len(best), own))
            out["vec_id"].append(ids[found][best])
            out["score"].append(scores[best])
    types = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
    return pa.table({c: np.concatenate([np.zeros(0, types[c]), *parts]) for c, parts in out.items()})


def _usable(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 8, recall: float = 0.95) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Both need ``vec_id`` and ``embedding`` (numbers); other columns are not
    read.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    exact product in double precision.  Ties go to the smaller id.  A query
    never finds its own id, and only vectors as long as itself.  Rows without
    an id take no part, nor do vectors that are null, empty, all zero or hold a
    null or a number that is not finite.
    """
    rows = saved(_usable(vectors), "vectors")
    wanted = saved(_usable(queries), "queries")
    row_blocks, query_blocks = 1 + rows.count() // ROW_BLOCK, 1 + wanted.count() // QUERY_BLOCK

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("vec_id", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))

    key = ["size", "row_block", "query_block"]
    found = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*key).cogroup(
        dealt(wanted, "query_block", query_blocks, "row_block", row_blocks).groupBy(*key)).applyInArrow(
        lambda a, b: _block_nearest(a, b, k, trees, recall), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
