"""Ingest: read the raw tables with declared types, audit them, and publish one snapshot.

Rows that break a value rule or name a missing parent are quarantined with the
names of the rules they break; the rest are kept.  The snapshot folder is
named after a fingerprint of the input files, so a rerun after a stop lands in
the same folder, reuses the tables that finished and writes only the rest.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schema
from marketlens.operators.quality import annotate
from marketlens.session import work_root
from marketlens.sources.snapshot import publish, read_snapshot_table, write_once
from marketlens.sources.tables import load_tables

QUARANTINE_PREFIX = "quarantine_"
# Kept rows of these tables are written range-clustered on these columns, so
# that a date window read from the snapshot skips whole files and row groups
# through their min/max statistics (order ids ascend with order dates).
CLUSTER_BY = {"order_lines": ("order_date", "order_id")}


def input_fingerprint(spark: SparkSession, location: str, fmt: str = "parquet") -> str:
    """A digest of the input files' names, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [location.rstrip("/"), fmt]
    for name in schema.TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/{name}.{fmt}")
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        parts.append(f"{name}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:24]


def ingest_snapshot(spark: SparkSession, location: str, fmt: str = "parquet",
                    snapshot_dir: str | None = None) -> tuple[DataFrame, str]:
    """Publish kept and quarantined rows of every table; return the counts and the folder."""
    m = load_tables(spark, location, fmt)
    folder = snapshot_dir or (
        f"{work_root(spark)}/marketlens/snapshots/ingest-{input_fingerprint(spark, location, fmt)}"
    )
    paths: dict[str, str] = {}
    for name in schema.TABLES:
        # the audited rows feed two writes; keep them for the second instead of re-auditing
        marked = annotate(m, name).persist(StorageLevel.MEMORY_AND_DISK)
        kept = marked.where(F.size("_rules") == 0).drop("_rules")
        if name in CLUSTER_BY:
            kept = kept.repartitionByRange(*CLUSTER_BY[name]).sortWithinPartitions(*CLUSTER_BY[name])
        held = marked.where(F.size("_rules") > 0).withColumnRenamed("_rules", "rules")
        paths[name] = write_once(spark, f"{folder}/{name}", kept)
        paths[QUARANTINE_PREFIX + name] = write_once(spark, f"{folder}/{QUARANTINE_PREFIX + name}", held)
        marked.unpersist()
    publish(spark, folder, paths)
    counts = None
    for name in schema.TABLES:
        kept = spark.read.parquet(paths[name]).agg(F.count("*").alias("rows_kept"))
        held = spark.read.parquet(paths[QUARANTINE_PREFIX + name]).agg(F.count("*").alias("rows_quarantined"))
        row = kept.join(held, how="inner").select(
            F.lit(name).alias("table_name"),
            (F.col("rows_kept") + F.col("rows_quarantined")).alias("rows_read"),
            "rows_quarantined", "rows_kept",
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts, folder


def summary_from_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of a published ingest snapshot, recomputed from its tables."""
    parts = []
    for name in schema.TABLES:
        kept = read_snapshot_table(spark, folder, name).count()
        held = read_snapshot_table(spark, folder, QUARANTINE_PREFIX + name).count()
        parts.append((name, kept + held, held, kept))
    return spark.createDataFrame(parts, "table_name string, rows_read bigint, rows_quarantined bigint, rows_kept bigint")
