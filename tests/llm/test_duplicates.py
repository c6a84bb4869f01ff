"""Near duplicates, repeated lines and repeated passages against plain versions."""

import random
import re

import pytest

from marketlens.llm.near_duplicates import find_near_duplicates
from marketlens.llm.repeated_lines import drop_repeated_lines
from marketlens.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(seed=3):
    """Made-up texts: unlike ones, edited copies, exact copies, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)] + ["Öl", "猫", "É,"]
    base = [[rng.choice(words) for _ in range(rng.randint(1, 160))] for _ in range(25)]
    texts = [" ".join(b) for b in base]
    for b in base[:12]:
        for edits in (1, 3):
            copy = list(b)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\t ".join(copy))
    texts += [texts[0], texts[0].upper(), texts[1] + "\n" + texts[2], "same " * 90, "same " * 40, None, "", " \n\t", "one", "ONE"]
    texts += [f"A shared line of text\n{texts[k]}\n  a SHARED line of text  \nshort\nshort" for k in (3, 4, 5)]
    return list(enumerate(texts, 10))


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, n_words string, spans string").repartition(5)


def _sets(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_groups_equal_all_pairs(spark):
    rows = _texts()
    sets = {i: _sets(t) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in find_near_duplicates(_frame(spark, rows)).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(set(group.values())) < len(group)


def _without_lines(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(i)
    return {i: "\n".join(x for x in (t or "").split("\n") if i == min(holders.get(key(x), {i})) or len(holders[key(x)]) < 2) for i, t in rows}


def test_lines_stay_in_first_document(spark):
    rows = _texts()
    found = drop_repeated_lines(_frame(spark, rows)).collect()
    assert {r.doc_id: r.text for r in found} == _without_lines(rows)
    assert all(r.n_lines - r.n_dropped == len(r.text.split("\n")) or not r.text for r in found)
    assert sum(r.n_dropped for r in found) >= 4


@pytest.mark.parametrize("size", [5, 35])
def test_passages_equal_window_counts(spark, size):
    rows = _texts()
    words = {i: WORD.findall(t or "") for i, t in rows}
    places = {}
    for i, own in words.items():
        for k in range(len(own) - size + 1):
            places.setdefault(tuple(own[k:k + size]), []).append((i, k))
    gone = {(i, k + j) for found in places.values() if len(found) > 1 for i, k in found for j in range(size)}
    kept = {i: " ".join(w for k, w in enumerate(own) if (i, k) not in gone) for i, own in words.items()}
    found = remove_repeated_passages(_frame(spark, rows), size).collect()
    assert {r.doc_id: r.text for r in found} == kept
    assert sum(r.n_removed for r in found) == len(gone) > 0


@pytest.mark.parametrize("job", [find_near_duplicates, drop_repeated_lines, remove_repeated_passages])
def test_no_rows_and_rows_without_id(spark, job):
    assert job(_frame(spark, [])).count() == 0
    text = " ".join(map(str, range(60)))
    odd = [(None, text), (None, None), (7, text), (7, text), (8, "alone")]
    found = job(_frame(spark, odd)).collect()
    assert sorted(str(r.doc_id) for r in found) == ["7", "7", "8", "None", "None"]
