"""Bulk inserts: fill column defaults and number new rows after the current largest id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schema
from marketlens.functions.ranking import group_positions


def with_defaults(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` shaped as ``table``: declared types, defaults for absent or null columns."""
    defaults = schema.DEFAULTS.get(table, {})
    cols = []
    for f in schema.TABLES[table].fields:
        if f.name in rows.columns:
            c = F.col(f.name).cast(f.dataType)
            if f.name in defaults:
                c = F.coalesce(c, F.lit(defaults[f.name]).cast(f.dataType))
        elif f.name in defaults:
            c = F.lit(defaults[f.name]).cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return rows.select(*cols)


def split_rows(table: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Rows that meet ``condition``, and all others.

    A change that can only concern some rows of a large table is joined with
    these alone, so that the others are copied without a shuffle.
    """
    met = F.coalesce(condition, F.lit(False))
    return table.where(met), table.where(~met)


def once(changes: DataFrame) -> DataFrame:
    """Each event of a change feed once; events that arrive again are copies with the same ``event_id``."""
    return changes.dropDuplicates(["event_id"])


def new_ids(adds: DataFrame, current: DataFrame, id_col: str) -> DataFrame:
    """``adds`` without those whose id is in ``current`` or was brought by an earlier one; null ids stay."""
    first = adds.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(F.struct("ts", "event_id"))["event_id"].alias("event_id"))
    free = first.join(current.select(id_col), id_col, "left_anti").select("event_id")
    return adds.join(free, "event_id", "left_semi").unionByName(adds.where(F.col(id_col).isNull()))


def append_rows(
    current: DataFrame, rows: DataFrame, id_col: str, order_by: Sequence[str | Column],
    table: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` to ``current`` with ids after its largest ``id_col``, in ``order_by`` order.

    Rows that bring an id of their own keep it; it must be new.  Returns the
    whole new table and the new rows with their ids (and any extra columns of
    ``rows``, such as the event id that asked for them).  Ids come from the
    skew-safe numbering, so no single task numbers the whole batch.
    """
    table = table or _table_of(current)
    given, unnumbered, ids = None, rows, current.select(id_col)
    if id_col in rows.columns:
        given, unnumbered = rows.where(F.col(id_col).isNotNull()), rows.where(F.col(id_col).isNull()).drop(id_col)
        ids = ids.unionByName(given.select(id_col))
    top = ids.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    numbered = group_positions(unnumbered, [], order_by, "_pos")
    assigned = numbered.withColumn(id_col, top + F.col("_pos")).drop("_pos")
    if given is not None:
        assigned = assigned.unionByName(given)
    new_rows = with_defaults(assigned, table)
    return current.unionByName(new_rows), assigned


def _table_of(df: DataFrame) -> str:
    names = set(df.columns)
    for name, st in schema.TABLES.items():
        if names == set(st.fieldNames()):
            return name
    raise ValueError("cannot tell which table these columns belong to; pass table=")
