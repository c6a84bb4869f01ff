"""Nearest vectors, URL verdicts and benchmark leaks against plain versions."""

import fnmatch
import random

import numpy as np

from marketlens.llm.contamination import find_leaks
from marketlens.llm.nearest_vectors import nearest_vectors
from marketlens.llm.url_filter import GlobAutomaton, Rule, host_glob, judge_urls


def _brute(ids, vectors, q, k):
    scores = (vectors * vectors[q]).sum(1)
    order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[q]][:k]
    return [int(ids[j]) for j in order]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.standard_normal((900, 16)), np.repeat(rng.standard_normal((1, 16)), 100, 0)])
    vectors *= rng.uniform(0.5, 2, 1000)[:, None] ** np.repeat([1, 0], [900, 100])[:, None]
    ids = np.arange(1000) * 3
    rows = [(int(i), v.tolist(), 1) for i, v in zip(ids, vectors, strict=True)]
    odd = [(5001, None, 1), (5002, [0.0] * 16, 1), (5003, [float("nan")] * 16, 1), (5004, [None] * 16, 1), (None, [1.0] * 16, 1),
           (5005, [1e300, float("inf")], 1), (5006, [], 1), (5007, [2.0, 1.0], 1), (5008, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0 or vec_id = 5007"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found.pop(5007) == [5008]
    wanted = {int(ids[q]): _brute(ids, vectors, q, 10) for q in range(1000) if ids[q] % 20 == 0}
    assert found.keys() == wanted.keys()
    assert np.mean([len(set(found[q]) & set(wanted[q])) / 10 for q in wanted]) >= 0.9
    assert all(found[q] == wanted[q] for q in wanted if q >= 2700)  # of equal vectors, those with the smallest ids
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_automaton_equals_plain_globs():
    rng = random.Random(5)
    globs = ["".join(rng.choices("ab?*", k=rng.randint(1, 9))) + "a" for _ in range(60)]
    hosts = ["".join(rng.choices("ab", k=rng.randint(0, 14))) for _ in range(200)]
    texts = [np.array([*f".{h}".encode(), 256], np.int16) for h in hosts]
    found = GlobAutomaton([host_glob(g) for g in globs]).match(texts)
    assert found.tolist() == [[fnmatch.fnmatchcase(h, g) for g in globs] for h in hosts]


def test_url_rules(spark):
    rules = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/")]
    urls = {"http://a.Example.ORG/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "https://example.org/en#x": ("example.org", "/en", "org/", "allow"), "https://notexample.org/es/": (
                "notexample.org", "/es/", "org/", "allow"), "x://casino.net": ("casino.net", "", None, "block"),
            "x://org": ("org", "", None, "allow"), "/es/": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], "page_id long, url string, host int")
    found = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_leaks_whole_and_edited(spark):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=40)) + ".") for i in range(12)]
    docs, expected = [], set()
    for d in range(120):
        text = rng.choices(words, k=300)
        if d % 3 == 0:
            own = items[d % 12][1].split()
            for _ in range(d % 5):
                own[rng.randrange(40)] = "edited"
            text[100:100] = own
            expected.add((d, d % 12))
        docs.append((d, " ".join(text).upper(), 1.0))
    table = spark.createDataFrame(docs + [(500, None, 0.0), (501, "", 0.0)], "doc_id long, text string, score double")
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "two words")], "item_id long, text string")
    found = find_leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert find_leaks(table, benchmark.limit(0)).count() == 0


def test_leaks_found_by_common_words_alone(spark):
    """Made-up copies whose changed words leave no rare n-gram: every fifth word differs, and whole copies hold the rest."""
    rng = random.Random(8)
    words = [f"w{k}" for k in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=40))) for i in range(10)]
    docs = []
    for i, text in items:
        edited = [f"new{k}" if k % 5 == 4 else w for k, w in enumerate(text.split())]
        docs.append((i, " ".join(rng.choices(words, k=50) + edited + rng.choices(words, k=50))))
        docs.append((100 + i, text if i % 2 else "nothing of it"))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(10)} | {(100 + i, i) for i in range(1, 10, 2)}
