"""Snapshots: a rerun after a stop yields the same tables and counts, and never rewrites."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlens import load_tables
from marketlens.operators.quality import annotate
from marketlens.plans import ingest
from marketlens.session import new_run_dir
from marketlens.sources.snapshot import published_tables, write_snapshot


def _counts(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_resumes_after_a_stop(spark, sf0001):
    folder = new_run_dir(spark, "test-ingest")
    m = load_tables(spark, sf0001)
    # a first run stopped after writing two tables and before publishing
    partial = {"accounts": annotate(m, "accounts").where(F.size("_rules") == 0).drop("_rules"),
               "shops": annotate(m, "shops").where(F.size("_rules") == 0).drop("_rules")}
    for name, df in partial.items():
        df.write.parquet(f"{folder}/{name}/attempt-stopped-{name}")
    # and one more table whose write died half way: no commit marker
    broken = os.path.join(folder.replace("file:", ""), "listings", "attempt-broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as f:
        f.write(b"made-up half-written file")
    first, _ = ingest.ingest_snapshot(spark, sf0001, snapshot_dir=folder)
    counts = _counts(first)
    tables = published_tables(spark, folder)
    assert tables["accounts"].endswith("attempt-stopped-accounts")
    again, _ = ingest.ingest_snapshot(spark, sf0001, snapshot_dir=folder)
    assert _counts(again) == counts
    assert published_tables(spark, folder) == tables
    local = folder.replace("file:", "")
    assert "attempt-broken" not in tables["listings"]
    assert all(len(os.listdir(os.path.join(local, name))) == (2 if name == "listings" else 1) for name in tables)
    for table_name, read, held, kept in counts:
        assert read == held + kept
        assert read == m.table(table_name).count()


def test_snapshot_is_unreadable_until_published(spark):
    folder = new_run_dir(spark, "test-publish")
    df = spark.range(3).withColumnRenamed("id", "x")
    try:
        published_tables(spark, folder)
        raise AssertionError("an unpublished snapshot must not be readable")
    except FileNotFoundError:
        pass
    write_snapshot(spark, folder, {"t": df})
    assert set(published_tables(spark, folder)) == {"t"}
