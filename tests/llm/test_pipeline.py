"""Stages of the corpus pipeline."""

from corpus_pipeline import STAGES, drop_leaks, drop_shared_lines, drop_toxic, keep_one_of_alike, run
from marketlens.llm.segmentation import decode_segmentations
from marketlens.llm.tables import saved


def test_copies_that_share_four_fifths_are_dropped(spark):
    """Made-up texts: 91 of 109 shingles are shared, a similarity of 0.83."""
    words = [f"w{k}" for k in range(104)]
    edited = words[:95] + [f"new{k}" for k in range(9)]
    other = [f"x{k}" for k in range(104)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([words, edited, other])], "doc_id long, text string")
    assert {r.doc_id for r in keep_one_of_alike(spark, docs, "").collect()} == {0, 2}


DOCS = "doc_id long, text string, n_lines string, toxicity string"
OWN = ("mine", "too")  # columns named like those that stages add


def _ids(df):
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_toxic_documents_go(spark, tmp_path):
    """Made-up insults stand for toxic text; a sixth of the labels is held out."""
    plain = "the house by the lake was quiet and green that year"
    docs = [(i, f"{plain} {i % 7}" + (" you vile blorgs" if i % 3 == 0 else ""), *OWN) for i in range(300)] + [(None, plain, *OWN), (999, None, *OWN)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = drop_toxic(spark, spark.createDataFrame(docs, DOCS), str(tmp_path))
    assert _ids(left) == sorted([*(i for i in range(300) if i % 3), 999, None], key=str)
    assert {(r.n_lines, r.toxicity) for r in left.collect()} == {OWN}


def test_shared_lines_go_from_later_documents(spark):
    docs = [(1, "one shared line\nfirst", *OWN), (2, "second\nOne shared line ", *OWN), (None, "one shared line", *OWN), (3, None, *OWN)]
    left = drop_shared_lines(spark, spark.createDataFrame(docs, DOCS), "").collect()
    assert {(r.doc_id, r.text or "", r.n_lines) for r in left} == {
        (1, "one shared line\nfirst", "mine"), (2, "second", "mine"), (None, "one shared line", "mine"), (3, "", "mine")}


def test_rows_without_an_id_stay(spark):
    docs = [(None, "same text", *OWN), (None, "same text", *OWN), (4, "same text", *OWN), (4, "same text", *OWN)]
    assert _ids(keep_one_of_alike(spark, spark.createDataFrame(docs, DOCS), "")) == [4, None, None]


def test_benchmark_leaks_go(spark, tmp_path):
    item = " ".join(f"q{k}" for k in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"before {item} after", *OWN), (2, "nothing of it here", *OWN), (None, "no id", *OWN)], DOCS)
    assert _ids(drop_leaks(spark, docs, str(tmp_path))) == [2, None]


def test_whole_run_spells_what_is_left(spark, sf0001):
    """Every kept document comes out once for each sample, spelled as the stage before left it."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf0001), "test-stage")
    found = decode_segmentations(run(spark, sf0001)).select("doc_id", "text").distinct()
    assert {tuple(r) for r in found.collect()} == {(r.doc_id, r.text or "") for r in docs.collect()}
