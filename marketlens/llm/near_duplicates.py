"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. One hash function gives each document its set of shingle hashes.  The
   ``SKETCH`` smallest are its sketch.  Documents with equal sets are one from
   here on, under their smallest id.
2. Inverted lists say which documents retain a value.  Two documents as alike
   as asked for share most of their sketch, so each is listed only under its
   rarest values, as many as must include a shared one.  Text that half of the
   corpus repeats therefore brings no documents together.
3. Each list has a hub, the member whose values are most common.  Lists with
   one hub form one neighbourhood, so a pair that meets in many lists is
   compared once.  Large neighbourhoods are compared in pairs of blocks.
4. In a block, the sketch of each pair's union estimates its similarity, and
   the full sets confirm it.  A block returns a tree of its links, not every
   pair, and the trees are merged into groups.

The lists and the estimate miss a pair at the threshold with a chance of about
one in ten million (their margin is over five standard deviations).  A linked
pair is always right: it is counted on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import linked_groups, saved
from marketlens.llm.words import column_words, shingle_sets

SKETCH = 64
MARGIN = 0.24  # how far a sketch's share may fall below the true similarity
BLOCK_DOCUMENTS = 800
BLOCK_SHINGLES = 500_000


def _set_rows(batches: Iterator[pa.RecordBatch], size: int, full: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in column_words(batch.column("text"), lower=True):
            sets = list(shingle_sets(words, size))
            columns = {"doc_id": batch.column("doc_id").slice(row, len(sets)),
                       "n_shingles": pa.array([len(s) for s in sets], pa.int64())}
            if full:
                columns["shingles"] = pa.array([s.tobytes() for s in sets], pa.binary())
            else:
                columns["set_hash"] = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
                columns["sketch"] = pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)


def _block_links(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """A tree of links for each group of alike documents among ``rows``."""
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    sketches = [s[:SKETCH] for s in sets]
    shared = _overlaps(sketches)
    last = np.array([s[-1] for s in sketches])
    # values up to the smaller of two sketches' last ones: there the union's sketch is complete
    held = np.stack([np.searchsorted(s, last, side="right") for s in sketches])
    full = np.array([len(s) for s in sketches])
    complete = sizes <= SKETCH
    union = np.where(last[None, :] <= last[:, None], held + full[None, :], held.T + full[:, None]) - shared
    both = complete[:, None] & complete[None, :]
    union = np.where(both, full[:, None] + full[None, :] - shared, union)
    likely = shared >= (similarity - MARGIN) * union
    np.fill_diagonal(likely, False)
    keep = np.flatnonzero(likely.any(1))
    if not len(keep):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    common = _overlaps([sets[i] for i in keep])
    total = sizes[keep][:, None] + sizes[keep][None, :] - common
    linked = likely[np.ix_(keep, keep)] & (100 * common >= round(100 * similarity) * total)
    ids, out, left = rows["doc_id"].to_numpy()[keep], [], np.ones(len(keep), bool)
    for i in range(len(keep)):
        if left[i]:
            left[i], reached = False, [i]
            while reached:
                j = reached.pop()
                new = np.flatnonzero(linked[j] & left)
                left[new] = False
                reached.extend(new.tolist())
                out.extend((ids[k], ids[i]) for k in new)
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of membership matrices over the shared values."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    number = np.cumsum(common) - 1
    at = common[value]
    owner, value = owner[at], number[value[at]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(common.sum()), width):
        a, b = np.searchsorted(value, (low, low + width))
        members = np.zeros((len(sets), width), np.float32)
        members[owner[a:b], value[a:b] - low] = 1
        out += members @ members.T
    np.fill_diagonal(out, 0)
    return out.astype(np.int64)


def _neighbourhoods(sketches: DataFrame, similarity: float) -> DataFrame:
    """``(hub, doc_id, n_shingles)``: every alike pair is together under some hub."""
    values = sketches.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    held = F.least("n_shingles", F.lit(SKETCH))
    # of a sketch, so many of the rarest values must include one that an alike document retains too
    needed = held - F.ceil(held * (similarity - MARGIN)) + 1
    listed = saved(
        values.join(common, "value").groupBy("doc_id", "n_shingles").agg(
            F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("common"),
            F.sum("documents").alias("weight"))
        .withColumn("first", needed - (held - F.size("common"))).where("first > 0")
        .select("doc_id", "n_shingles", "weight", F.explode(F.slice("common", F.lit(1), F.col("first").cast("int"))).alias("c"))
        .select("doc_id", "n_shingles", "weight", F.col("c.value").alias("value")), "inverted-lists")
    hubs = listed.groupBy("value").agg(
        F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("top"), F.count("*").alias("members")
    ).where("members > 1").select("value", (-F.col("top.id")).alias("hub"))
    return listed.join(hubs, "value").select("hub", "doc_id", "n_shingles").distinct()


def find_near_duplicates(docs: DataFrame, similarity: float = 0.85, shingle_size: int = 5) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``similarity`` or more.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are not
    read.  Returns a row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept`` (whether that is its own id).  ``similarity`` counts in whole
    hundredths.  A-Z count as a-z.  A text with fewer words than a shingle is
    one shingle.  Texts without words, null ones included, link with nothing.
    Rows that repeat an id are one document with several texts.  A row without
    an id has no component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = saved(docs.mapInArrow(
        lambda batches: _set_rows(batches, shingle_size, full=False),
        "doc_id long, n_shingles long, set_hash binary, sketch array<long>"), "sketches")
    some = rows.where("doc_id is not null and n_shingles > 0")
    first = some.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    same = saved(some.select("doc_id", "set_hash").join(first, "set_hash").select("doc_id", "first_id").distinct(), "equal-sets")
    distinct = some.join(first, "set_hash").where("doc_id = first_id").dropDuplicates(["set_hash"])
    near = saved(_neighbourhoods(distinct.select("doc_id", "n_shingles", "sketch"), similarity), "neighbourhoods")
    sizes = near.groupBy("hub").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("total")).where("members > 1")
    sizes = sizes.select("hub", F.greatest(
        F.ceil(F.col("members") / BLOCK_DOCUMENTS), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = near.join(sizes, "hub").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    placed = placed.select("hub", "doc_id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("hub", "doc_id", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    sets = saved(docs.join(near.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
        lambda batches: _set_rows(batches, shingle_size, full=True),
        "doc_id long, n_shingles long, shingles binary"), "shingle-sets")
    links = placed.join(sets.select("doc_id", "shingles"), "doc_id").groupBy("hub", "left", "right").applyInPandas(
        lambda rows: _block_links(rows, similarity), "a long, b long")
    # an id that has several rows with unlike texts ties their groups together
    several = Window.partitionBy("doc_id")
    ties = same.withColumn("b", F.min("first_id").over(several)).select(F.col("first_id").alias("a"), "b").where("a <> b")
    groups = linked_groups(links.unionByName(ties))
    component = same.join(groups, same.first_id == groups.id, "left").groupBy("doc_id").agg(
        F.min(F.coalesce("group_id", "first_id")).alias("group_id"))
    return rows.select("doc_id", "n_shingles").join(component, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("group_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
