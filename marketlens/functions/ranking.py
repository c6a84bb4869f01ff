"""Per-group row numbers that stay balanced when one key holds a large share of rows.

A plain ``row_number().over(Window.partitionBy(key))`` sends a whole group to
one task.  Here rows are range-partitioned on (key, order), which splits a hot
key over several partitions; each partition numbers its own slice, and the
slice sizes of earlier partitions of the same key are added as an offset.
The range-partitioned rows are checkpointed (to ``spark.checkpoint.dir``) so
that both passes see the same slices, also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
    sums: dict[str, Column | str] | None = None, position: str | None = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Row number and inclusive running sums within each ``keys`` group, in ``order``.

    ``order`` must be total within a group (end it with a unique column) so
    that the result is repeatable.  With no keys the whole frame is one group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sums = dict(sums or {})
    order_cols = [_as_col(c) for c in order]
    key_cols = [F.col(k) for k in keys]
    base = df
    for name, expr in sums.items():
        base = base.withColumn(f"_v_{name}", _as_col(expr))
    # The slice number is fixed once by a checkpoint, so the slice sizes and the
    # rows they are added to come from the same materialised partitioning.
    ranged = base.repartitionByRange(n, *key_cols, *order_cols).withColumn(
        "_part", F.spark_partition_id()
    ).checkpoint(eager=True)
    within = Window.partitionBy("_part", *keys).orderBy(*order_cols)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.row_number().over(within))
    for name in sums:
        local = local.withColumn(f"_r_{name}", F.sum(f"_v_{name}").over(running))
    slice_totals = local.groupBy("_part", *keys).agg(
        F.max("_local").alias("_n"), *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums]
    )
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        "_part", *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.sum(f"_t_{name}").over(before).alias(f"_o_{name}") for name in sums],
    )
    out = local.join(offsets, ["_part", *keys], "inner")
    if position:
        out = out.withColumn(position, F.col("_local") + F.col("_off"))
    for name in sums:
        prior = F.col(f"_o_{name}")
        out = out.withColumn(name, F.when(prior.isNull(), F.col(f"_r_{name}")).otherwise(prior + F.col(f"_r_{name}")))
    helpers = ["_part", "_local", "_off"] + [f"_{p}_{name}" for name in sums for p in "vrto"]
    return out.drop(*helpers)


def group_positions(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows from 1 within each ``keys`` group by ``order``."""
    return running_totals(df, keys, order, None, name, partitions)


def next_values(df: DataFrame, key: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same ``key`` by ``order``, null for the last one.

    A key with very many rows is split into slices as in :func:`running_totals`;
    the last row of a slice takes the first value of the key's next slice.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    within = ranged.withColumn("_next", F.lead(F.struct(value)).over(Window.partitionBy("_part", key).orderBy(order)))
    first = ranged.groupBy(key, "_part").agg(F.min_by(value, order).alias("_first"))
    after = first.select(key, "_part", F.lead("_first").over(Window.partitionBy(key).orderBy("_part")).alias("_after"))
    out = within.join(after.where(F.col("_after").isNotNull()), [key, "_part"], "left")
    return out.withColumn(name, F.when(F.col("_next").isNotNull(), F.col("_next")[value]).otherwise(F.col("_after"))).drop(
        "_part", "_next", "_after")
