"""Jobs over a folder of tables: each takes ``(spark, path)`` and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.contamination import find_leaks
from marketlens.llm.fill_in_middle import fill_in_middle, restore_texts
from marketlens.llm.language_model import score_texts
from marketlens.llm.licenses import scan_licences
from marketlens.llm.manifest import build_manifest, fold_path, path_digest, row_digest
from marketlens.llm.near_duplicates import find_near_duplicates
from marketlens.llm.nearest_vectors import nearest_vectors
from marketlens.llm.page_text import extract_text
from marketlens.llm.repeated_lines import drop_repeated_lines
from marketlens.llm.repeated_passages import remove_repeated_passages
from marketlens.llm.segmentation import decode_segmentations, sample_segmentations
from marketlens.llm.toxicity import fit_toxicity, score_toxicity
from marketlens.llm.url_filter import Rule, judge_urls

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def licences(spark: SparkSession, path: str) -> DataFrame:
    """Licences that documents say they are under, with the notice and its differences from the usual wording."""
    return scan_licences(spark.read.parquet(f"{path}/documents.parquet"))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return find_near_duplicates(spark.read.parquet(f"{path}/documents.parquet"))


def repeated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line counts of each document, and a digest of the text left without lines that others hold too."""
    kept = drop_repeated_lines(spark.read.parquet(f"{path}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Word counts of each document, and a digest of the text left without passages that stand elsewhere too."""
    kept = remove_repeated_passages(spark.read.parquet(f"{path}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Which crawled pages may be used, by their URLs."""
    return judge_urls(spark.read.parquet(f"{path}/pages.parquet"), URL_RULES)


def held_out_rows() -> Column:
    """Whether a document is kept from training and left to measure with: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{path}/labels.parquet").where(~held_out_rows()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out_rows().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Documents that hold test items, with the items and alignment scores."""
    return find_leaks(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/benchmark.parquet"))


def text_segmentations(spark: SparkSession, path: str) -> DataFrame:
    """Two sampled segmentations of every document, and whether each spells the text again."""
    spelled = decode_segmentations(sample_segmentations(spark.read.parquet(f"{path}/documents.parquet")))
    return spelled.select("doc_id", "sample", "pieces", "log_chance", "log_included", F.sha2("text", 256).alias("text_sha256"))


def text_scores(spark: SparkSession, path: str) -> DataFrame:
    """How well the corpus predicts each of its documents, by up to two words of context."""
    return score_texts(spark.read.parquet(f"{path}/documents.parquet"), order=3)


def similar_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{path}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(spark.read.parquet(f"{path}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))


def middle_last_texts(spark: SparkSession, path: str) -> DataFrame:
    """How each document is cut for fill-in-middle training, with digests of the output and of the text restored from it."""
    restored = restore_texts(fill_in_middle(spark.read.parquet(f"{path}/documents.parquet")))
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2("text", 256).alias("restored_sha256"))


def corpus_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Digest and proof of every document, and whether copies that lost line feeds on their way are found out.

    Half of the documents, by a checksum of the id, are checked as a copy without line feeds.
    """
    lossy = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(lossy, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = build_manifest(spark.read.parquet(f"{path}/documents.parquet"), ["doc_id", "source", "lang", "n_chars", "text"],
                          received=row_digest(["doc_id", "source", "lang", "n_chars", text]))
    return rows.select(
        "doc_id", "leaf", "subroot", "root", path_digest().alias("proof_sha256"), fold_path("received").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
