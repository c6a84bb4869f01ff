"""Picture folders are listed and read by tasks, with the rows of Spark's own reader."""

from __future__ import annotations

import pytest

from marketlens.operators import changes
from marketlens.sources import files
from marketlens.sources.photos import product_picture_files
from tests.builders import listing, market

# Made-up names and bytes: nested, hidden and empty files, and names that a URI has to escape.
FILES = {
    "top.png": b"top", "1/a.png": b"\x89PNG a", "1/b c%41#é.JPG": b"\xff\xd8 b", "1/empty.png": b"", "1/.hidden.png": b"x",
    "1/_hidden.png": b"x", "1/_k=v.png": b"kv", "1/c.png._COPYING_": b"half", "_away/a.png": b"x", "2/deep/er/z.gif": b"GIF8",
    "2/plain": b"no extension", "3/a.png.gz": b"not compressed", "k=v/q.png": b"q",
}


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "pictures of é %20"
    for name, data in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)
    (root / "none").mkdir()
    return str(root)


def _rows(df):
    return sorted((r["path"], r["length"], bytes(r["content"])) for r in df.select("path", "length", "content").collect())


def test_rows_are_those_of_sparks_reader(spark, folder, monkeypatch):
    want = _rows(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder))
    assert len(want) == 8
    assert _rows(files.files_below(spark, folder)) == want
    monkeypatch.setattr(files, "PER_TASK", 2)
    monkeypatch.setattr(files, "HELD_BYTES", 5)
    assert _rows(files.files_below(spark, folder)) == want
    assert files.files_below(spark, f"{folder}/none").count() == 0
    assert files.files_below(spark, f"{folder}/[12]").count() == 5


def test_no_list_of_files_on_the_driver(spark, folder):
    assert product_picture_files(spark, folder).inputFiles() == []


def test_bytes_of_new_pictures_are_not_broadcast(spark, tmp_path):
    (tmp_path / "7").mkdir()
    (tmp_path / "7" / "new.png").write_bytes(b"made-up picture")
    m = market(spark, listings=[listing(7, 1)])
    photos = changes.ingest_photos(m, product_picture_files(spark, str(tmp_path)))[1]["photos"]
    assert [bytes(r["image_data"]) for r in photos.collect()] == [b"made-up picture"]
    assert "SortMergeJoin [path" in photos._jdf.queryExecution().executedPlan().toString()
