"""Fill-in-middle texts against a plain version that slices strings."""

import hashlib
import random
import re

from marketlens.llm import fill_in_middle as fim


def _plain(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    prefix, middle, suffix = ("".join(tokens[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    spm = h[3] % 100 < 20
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if spm else "psm", len(prefix), len(middle), out


def test_equals_slices_and_restores(spark, monkeypatch):
    rng = random.Random(4)
    parts = ["word", "A", " ", "\n", "é", "猫", "🙂", "<", "P", "S>", "<M", ">", "-", "7", "́", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 1, 2, 5, 40, 400]))) for _ in range(600)]
    texts += [None, "", "<P>", "x<S>", "<", "P>", "é" * 30000, "long " * 60000, ""]
    rows = [(i * 7, t, "x", "y") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, output string, form string").repartition(3)
    restored = fim.restore_texts(fim.fill_in_middle(table)).collect()
    found = {r.doc_id: tuple(r)[1:] for r in restored}
    assert found == {i: (*_plain(i, t), t or "") for i, t, *_ in rows}
    assert {r.form for r in restored} == {"plain", "psm", "spm"}


def test_odd_rows(spark):
    """A missing id, repeated rows and an empty table."""
    table = spark.createDataFrame([(None, "no id"), (None, "no id"), (5, "same"), (5, "same")], "doc_id long, text string")
    rows = fim.fill_in_middle(table).collect()
    assert len(rows) == 4 and len(set(rows)) == 2
    assert fim.restore_texts(fim.fill_in_middle(table.limit(0))).count() == 0


def test_other_shares(spark):
    table = spark.range(300).selectExpr("id as doc_id", "'some text to cut' as text")
    forms = {r.form for r in fim.fill_in_middle(table, seed=9, plain_percent=0, spm_percent=100).collect()}
    assert forms == {"spm"}
