"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows of a group are leaves in order of their id.  Up to three neighbours become
one node, level by level, until one is left for the group; the groups' nodes
become the root in the same way.

Each builder takes an aligned block of leaves, so that its subtree is whole, and
appends every node to a log once its children are there.  Subtree sizes tell
where in the log a node lies, so a proof reads siblings by position.  The
blocks' own nodes are the leaves of the next tier, until each tree is in one
block.  Tasks hold single blocks, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.ranking import group_positions
from marketlens.llm.tables import saved

FANOUT = 3
BLOCK_LEVELS = 7  # 2187 leaves in a block

PATH_TYPE = "array<struct<before: string, after: string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: of each value its length in bytes, a colon and the value, or ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _joined(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def tree_height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FANOUT), height + 1
    return height


def append_log(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes of a tree in the order in which they are complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(height + 1)]

    def close(level: int) -> None:
        log.append(_joined(runs[level]))
        runs[level] = []
        runs[level + 1].append(log[-1])

    for leaf in leaves:
        log.append(leaf)
        runs[0].append(leaf)
        level = 0
        while level < height and len(runs[level]) == FANOUT:
            close(level)
            level += 1
    for level in range(height):
        if runs[level]:
            close(level)
    return log


@lru_cache(1 << 14)
def log_position(level: int, index: int, leaves: int, height: int) -> int:
    """Where node ``index`` of a level lies in the log of a tree with that many leaves.

    Before it come all nodes of its own and lower levels that begin no later,
    and those of higher levels that were complete before its first leaf.
    """
    start = index * FANOUT**level
    end = min(start + FANOUT**level, leaves)
    return sum(-(-end // FANOUT**k) for k in range(level + 1)) + sum(start // FANOUT**k for k in range(level + 1, height + 1)) - 1


def sibling_path(log: Sequence[str], leaf: int, leaves: int, height: int) -> list[dict[str, str]]:
    """The siblings before and after each node from a leaf up to its tree's top, joined as hex text."""
    path, index, nodes = [], leaf, leaves
    for level in range(height):
        first = index - index % FANOUT
        run = [log[log_position(level, k, leaves, height)] for k in range(first, min(first + FANOUT, nodes))]
        path.append({"before": "".join(run[:index - first]), "after": "".join(run[index - first + 1:])})
        index, nodes = index // FANOUT, -(-nodes // FANOUT)
    return path


def _build(block: pa.Table, levels: int) -> pa.Table:
    """One row for a block of neighbours: its log, its top node and what came with its leaves, in order."""
    block = block.sort_by("at").combine_chunks()
    number = block.column("at")[0].as_py() // FANOUT**levels
    height = levels if number else tree_height(len(block))  # the first block may be the whole tree
    log = append_log(block.column("digest").to_pylist(), height)
    rows = block.column("row").chunk(0)
    return pa.table({
        "tree": block.column("tree")[:1], "at": pa.array([number], pa.int64()), "digest": [log[-1]],
        "height": pa.array([height], pa.int32()), "log": pa.array([log], pa.list_(pa.string())),
        "rows": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)})


def build_tiers(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> list[DataFrame]:
    """Blocks of every tier, from the leaves up to where each tree has one block.

    ``leaves`` has ``tree``, ``at`` (its place there, from 0), ``digest`` and a
    struct ``row`` that stays with it.
    """
    tiers = []
    while True:
        kind = leaves.schema["row"].dataType.simpleString()
        blocks = leaves.groupBy("tree", F.floor(F.col("at") / FANOUT**levels)).applyInArrow(
            lambda block: _build(block, levels),
            f"tree string, at long, digest string, height int, log array<string>, rows array<{kind}>")
        tiers.append(saved(blocks, "manifest"))
        if tiers[-1].where("at > 0").isEmpty():
            return tiers
        leaves = tiers[-1].select("tree", "at", "digest", F.struct("tree", "at").alias("row"))


def _with_paths(batches: Iterator[pa.RecordBatch], carried: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in (batch.slice(k, 1) for k in range(len(batch))):
            log, height, above = (block.column(c)[0].as_py() for c in ("log", "height", "path"))
            rows = block.column("rows").flatten()
            paths = [sibling_path(log, k, len(rows), height) + above for k in range(len(rows))]
            first = pa.array([0] * len(rows), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*rows.flatten(), pa.array(paths, block.column("path").type), *(block.column(c).take(first) for c in carried)],
                names=[*(f.name for f in rows.type), "path", *carried])


def extract_paths(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """What came with the leaves, each with the ``path`` of siblings from its leaf up.

    ``tops`` has ``tree``, ``at``, and the ``path`` above each tree's top node;
    its other columns are carried along.
    """
    carried = [c for c in tops.columns if c not in ("tree", "at", "path")]
    for blocks in reversed(tiers):
        joined = blocks.select("tree", "at", "height", "log", "rows").join(tops, ["tree", "at"])
        fields = [*blocks.schema["rows"].dataType.elementType, *(tops.schema[c] for c in ["path", *carried])]
        tops = joined.mapInArrow(lambda batches: _with_paths(batches, carried), StructType(fields))
    return tops


def build_manifest(docs: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "source",
                   received: Column | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Digest every row of ``docs`` over ``fields`` and prove that it belongs to the table.

    Returns a row for each input row: ``key``, ``leaf`` (the row's digest),
    ``received`` (by default the leaf), ``subroot`` (of its group), ``root`` (of the table) and
    ``path``, from which :func:`fold_path` recomputes the root.  ``received``
    is an expression over ``docs`` for the digest of the row as someone else
    holds it.  A task builds ``levels`` levels of a tree at once.

    Leaves of a group are in order of ``key``, nulls first, and of their digest
    where keys repeat.  A null group is a group of its own and comes first.
    Groups are in order of their UTF-8 bytes.  An empty table has no rows and no root.
    """
    leaf = row_digest(fields)
    rows = saved(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
        leaf.alias("digest"), (leaf if received is None else received).alias("received")), "manifest-leaves")
    leaves = group_positions(rows, ["tree"], ["key", "digest", "received"], "at").select(
        "tree", (F.col("at") - 1).alias("at"), "digest", F.struct("key", F.col("digest").alias("leaf"), "received").alias("row"))
    groups = build_tiers(leaves, levels)
    subroots = group_positions(groups[-1].select("tree", "at", "digest"), [], ["tree"]).select(
        F.lit("").alias("tree"), (F.col("position") - 1).alias("at"), "digest",
        F.struct("tree", "at", F.col("digest").alias("subroot")).alias("row"))
    table = build_tiers(subroots, levels)
    root = table[-1].select("tree", "at", F.array().cast(PATH_TYPE).alias("path"), F.col("digest").alias("root"))
    return extract_paths(groups, extract_paths(table, root)).withColumnRenamed("key", key)


def fold_path(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf and the siblings on its path give."""
    leaf, path = (F.col(c) if isinstance(c, str) else c for c in (leaf, path))
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["before"], node, at["after"]), 256))


def path_digest(path: str | Column = "path") -> Column:
    """SHA-256 of all siblings on a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["before"], at["after"])), ""), 256)
