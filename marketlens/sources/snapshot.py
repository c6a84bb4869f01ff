"""Snapshots: a change job writes every table it produces into one new folder.

A snapshot folder holds one Parquet table per name and, written last, a
``_manifest`` listing them.  Readers open a snapshot only through its manifest,
so a stopped job never exposes half its tables.  Nothing is overwritten or
deleted: each write goes to a fresh attempt folder, and a job restarted with
the same snapshot folder reuses the attempts that finished (Spark's
``_SUCCESS`` marker) and writes only the missing tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens import schema
from marketlens.sources.tables import Marketplace

MANIFEST = "_manifest"
_MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("path", T.StringType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _fs_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(hpath) if st.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    return _fs_exists(spark, f"{path}/_SUCCESS")


def finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first attempt under ``folder`` that Spark committed, if any."""
    for attempt in subfolders(spark, folder):
        if attempt.rsplit("/", 1)[-1].startswith("attempt-") and is_complete(spark, attempt):
            return attempt
    return None


def write_once(spark: SparkSession, folder: str, df: DataFrame, fmt: str = "parquet",
               partition_by: list[str] | None = None) -> str:
    """Write ``df`` into a new attempt folder under ``folder`` unless one already finished."""
    done = finished_attempt(spark, folder)
    if done is not None:
        return done
    path = f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return path


def write_snapshot(
    spark: SparkSession, snapshot_dir: str, tables: dict[str, DataFrame],
    partition_by: dict[str, list[str]] | None = None,
) -> dict[str, str]:
    """Write each table unless a complete copy is already there, then publish the manifest."""
    root = snapshot_dir.rstrip("/")
    paths = {
        name: write_once(spark, f"{root}/{name}", df, partition_by=(partition_by or {}).get(name))
        for name, df in tables.items()
    }
    publish(spark, root, paths)
    return paths


def publish(spark: SparkSession, snapshot_dir: str, paths: dict[str, str]) -> None:
    """Write the manifest that makes a snapshot's tables readable; done once, last."""
    rows = sorted(paths.items())
    manifest = spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1)
    write_once(spark, f"{snapshot_dir.rstrip('/')}/{MANIFEST}", manifest, "json")


def published_tables(spark: SparkSession, snapshot_dir: str) -> dict[str, str]:
    """The tables of a published snapshot; fails if the snapshot was never published."""
    manifest = finished_attempt(spark, f"{snapshot_dir.rstrip('/')}/{MANIFEST}")
    if manifest is None:
        raise FileNotFoundError(f"snapshot {snapshot_dir} is not published")
    rows = spark.read.schema(_MANIFEST_SCHEMA).json(manifest).collect()
    return {r["table_name"]: r["path"] for r in rows}


def read_snapshot_table(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    path = published_tables(spark, snapshot_dir)[name]
    reader = spark.read
    if name in schema.TABLES:
        reader = reader.schema(schema.TABLES[name])
    return reader.parquet(path)


def load_snapshot(spark: SparkSession, snapshot_dir: str, base: Marketplace) -> Marketplace:
    """``base`` with every marketplace table the snapshot holds replaced by its new version."""
    paths = published_tables(spark, snapshot_dir)
    changed = {
        name: spark.read.schema(schema.TABLES[name]).parquet(path)
        for name, path in paths.items() if name in schema.TABLES
    }
    return base.with_tables(**changed)
