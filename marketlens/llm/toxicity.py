"""Toxicity scores by a factorization machine over hashed terms.

Terms are words and their beginnings, so inflected forms share evidence.  The
model adds a weight for each term and a product of learned factors for each
pair, which lets an insult beside the name of a group count for more than the
two do apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.tables import saved
from marketlens.llm.words import Words, column_words, mix

BEGINNINGS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the terms in use, with a weight and factors for each."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    intercept: float


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every term, repeats included."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    texts, hashes = [text], [words.hashes]
    for size in BEGINNINGS:
        long = words.ends - words.starts >= size
        starts = words.starts[long]
        texts.append(text[long])
        hashes.append(mix(words.bytes.hashes(starts, starts + size) + np.uint64(size)))
    return np.concatenate(texts), np.concatenate(hashes)


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in column_words(batch.column("text"), lower=True, plain=True):
            text, hashes = _terms(words)
            n = len(words.first) - 1
            order = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[order], np.arange(n + 1))
            own = [np.unique(hashes[order[a:b]]).view(np.int64) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic").slice(row, n), "terms": pa.array(own, pa.list_(pa.int64()))})


def _features(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A one for each of the sorted ``terms`` that a row holds, else a zero."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            own = [np.isin(terms, np.asarray(t.values).view(np.uint64)).astype(float) for t in part.column("terms")]
            yield pa.RecordBatch.from_pydict({"toxic": part.column("toxic"), "held": pa.array(own, pa.list_(pa.float64()))})


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 512,
                 factors: int = 4, iterations: int = 100) -> ToxicityModel:
    """Learn which terms go with ``labels.toxic`` (0 or 1).

    At most ``max_rows`` labelled documents are used, chosen by a hash of their
    id, and the ``max_terms`` terms that tell the labels apart best.  Ids with
    no label, or with both, are left out.  Without a document of each label
    the model gives every text the share of toxic labels.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.min("toxic").cast("double").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other")
    chosen = chosen.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = saved(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select(
        "text", "toxic").mapInArrow(_term_rows, "toxic double, terms array<long>"), "toxicity-terms")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    if not 0 < toxic < total:
        share = (toxic + 0.5) / (total + 1)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, factors)), math.log(share / (1 - share)))
    seen = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("t")).where("n >= 3")
    # how far a term's toxic share lies from the share of all, in standard deviations
    share = toxic / total
    score = (F.col("t") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    best = seen.select("term", score.alias("score")).orderBy(F.abs("score").desc(), "term").limit(max_terms).toPandas()
    terms = np.sort(best["term"].to_numpy().view(np.uint64))
    data = saved(rows.mapInArrow(lambda batches: _features(batches, terms), "toxic double, held array<double>"), "toxicity-features")
    # the assembler stores the mostly empty vectors as sparse ones
    data = VectorAssembler(inputCols=["vector"], outputCol="features").transform(
        data.select("toxic", array_to_vector("held").alias("vector"))).select("toxic", "features")
    model = FMClassifier(labelCol="toxic", featuresCol="features", factorSize=factors, maxIter=iterations,
                         stepSize=0.05, regParam=1e-4, seed=5).fit(data.coalesce(8))
    return ToxicityModel(terms, model.linear.toArray(), model.factors.toArray(), model.intercept)


def _scores(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    mask = np.uint64((1 << 20) - 1)
    maybe = np.zeros(1 << 20, bool)
    maybe[model.terms & mask] = True
    for batch in batches:
        out = []
        for _, words in column_words(batch.column("text"), lower=True, plain=True):
            text, hashes = _terms(words)
            hit = maybe[hashes & mask]
            text, hashes = text[hit], hashes[hit]
            at = np.minimum(np.searchsorted(model.terms, hashes), max(len(model.terms) - 1, 0))
            hit = model.terms[at] == hashes if len(at) else np.zeros(0, bool)
            n, width = len(words.first) - 1, max(len(model.terms), 1)
            text, at = np.divmod(np.unique(text[hit] * width + at[hit]), width)
            raw = model.intercept + np.bincount(text, model.weights[at], n)
            for f in model.factors.T:
                raw += 0.5 * (np.bincount(text, f[at], n) ** 2 - np.bincount(text, f[at] ** 2, n))
            out.append(1 / (1 + np.exp(-np.clip(raw, -500, 500))))
        score = np.concatenate([*out, np.zeros(0)])
        yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in batch.schema.names}, "toxicity": pa.array(score)})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) of each whole ``text``, which replaces a column of that name.

    A null or empty text has no terms and gets the score of such texts.
    """
    docs = docs.drop("toxicity").withColumn("text", F.col("text").cast("string"))
    schema = T.StructType([*docs.schema, T.StructField("toxicity", T.DoubleType())])
    return docs.mapInArrow(lambda batches: _scores(batches, model), schema)
