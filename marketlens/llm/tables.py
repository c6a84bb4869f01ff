"""Intermediate tables in the shared work folder, and groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it from there.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``(id, group_id)`` from links ``(a, b)``.

    Alternates two steps that hang ids under smaller neighbours until nothing
    moves.  Each step is a minimum per id joined back, so an id with any number
    of links is never gathered in one place.  Ids without links have no row.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # every larger neighbour of an id moves under the smallest id next to it
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        # every smaller neighbour of an id moves under the smallest of them, as does the id itself
        under = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(under, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            under.select("a", F.col("m").alias("b")))
        links = saved(small.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("group_id")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("group_id")).distinct())
        state = now
