"""Cleans a corpus of documents and cuts it into pieces of a vocabulary, one stage after another.

Each stage reads what the one before it kept from a table in the shared work
folder, so a lost executor costs one stage at most.  Rows without a
``doc_id`` pass the stages that decide by id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.contamination import find_leaks
from marketlens.llm.jobs import held_out_rows
from marketlens.llm.near_duplicates import find_near_duplicates
from marketlens.llm.repeated_lines import drop_repeated_lines
from marketlens.llm.segmentation import sample_segmentations
from marketlens.llm.tables import saved
from marketlens.llm.toxicity import fit_toxicity, score_toxicity


def _with_own(docs: DataFrame, names: tuple[str, ...], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``stage``, which adds columns of these ``names``, and keep those that ``docs`` had of its own."""
    aside = {name: f"_own_{name}" for name in names if name in docs.columns}
    done = stage(docs.withColumnsRenamed(aside)).drop(*names)
    return done.withColumnsRenamed({own: name for name, own in aside.items()}).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{path}/labels.parquet").where(~held_out_rows()))
    return _with_own(docs, ("toxicity",), lambda rows: score_toxicity(rows, model).where("toxicity < 0.5"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds too."""
    kept = _with_own(docs, ("n_lines", "n_dropped"), drop_repeated_lines)
    return (kept.withColumn("n_chars", F.length("text")) if "n_chars" in docs.columns else kept).select(docs.columns)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group that shares 80 % of its shingles, and one row of those that repeat it."""
    gone = find_near_duplicates(docs, similarity=0.8).where("not kept").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    kept = kept.withColumn("_unnamed", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))  # rows without an id all stay
    return kept.dropDuplicates(["doc_id", "_text", "_unnamed"]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that hold no test item of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(f"{path}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Sampled segmentations of each document, as ids of vocabulary pieces."""
    return sample_segmentations(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_shared_lines),
    ("near duplicates", keep_one_of_alike),
    ("benchmark leaks", drop_leaks),
    ("segmentation", encode),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``path``."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, path), name.replace(" ", "-"))
    return docs
