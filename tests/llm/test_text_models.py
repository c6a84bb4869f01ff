"""Licences, language model scores, segmentations and toxicity."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.jobs import text_scores
from marketlens.llm.language_model import BACKOFF, _asked, _small, _unpacked, score_texts
from marketlens.llm.licenses import TEMPLATES, LicenceScanner, scan_licences
from marketlens.llm.segmentation import Vocabulary, _sampled, decode_segmentations, load_vocabulary, model_path, sample_segmentations
from marketlens.llm.toxicity import fit_toxicity, score_toxicity
from marketlens.session import work_root


def _frame(spark, rows, extra="score"):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], f"doc_id long, text string, {extra} string").repartition(3)


@pytest.mark.parametrize(("text", "licence"), [
    ("Code.\nReleased under the MIT License.\nMore", "MIT"),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("this work is licensed under the gnu general public license, version 3", "GPL-3.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("She lost her driving license in a copyright trial.", None), ("", None), (None, None)])
def test_licences(spark, text, licence):
    found = scan_licences(_frame(spark, [(1, text)], "licence")).collect()
    assert [r.licence for r in found] == ([licence] if licence else [])


_GNU = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU %sGeneral Public License as published by
 * the Free Software Foundation, either version %s of the License, or
 * (at your option) any later version."""
_BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.

2. Redistributions in binary form must reproduce the above copyright notice.
%s
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS"."""


def test_licence_headers_texts_and_identifiers(spark):
    texts = [
        (_GNU % ("", "3"), "GPL-3.0"), (_GNU % ("", "2"), "GPL-2.0"), (_GNU % ("Lesser ", "3"), "LGPL-3.0"),
        (_GNU % ("Lesser ", "2.1"), "LGPL-2.1"), (_GNU % ("Affero ", "3"), "AGPL-3.0"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files", "MIT"),
        ("# SPDX-License-Identifier: Apache-2.0\nimport os", "Apache-2.0"), ("SPDX-License-Identifier: MIT", "MIT"),
        ("License: GPL-3.0", "GPL-3.0"), ("Released under GPLv3.", "GPL-3.0"), ("License: BSD-3-Clause", "BSD-3-Clause"),
        (_BSD % "\n3. Neither the name of the holder nor the names of its contributors may be used.\n", "BSD-3-Clause"), (_BSD % "", "BSD-2-Clause"),
        ("Ein Wagen mit Copyright.\nDie Lizenz kam mit 3 Seiten.", None)]
    found = {}
    for r in scan_licences(_frame(spark, [(i, t) for i, (t, _) in enumerate(texts)], "licence")).collect():
        found.setdefault(r.doc_id, []).append(r.licence)
    assert found == {i: [licence] for i, (_, licence) in enumerate(texts) if licence}


def test_licences_equal_a_search_for_their_names(spark):
    """Notices with every name and lead, and with names of no template, between other words made up for the test."""
    rng, texts = random.Random(4), []
    for template in TEMPLATES:
        for notice in template.notices:
            lead = "Released " if notice.startswith("under") else "" if re.search("(?i)licen[sc]|rights|under", notice) else "License: "
            texts.append((f"{' '.join(rng.choices(['house', 'tree', 'runs'], k=9))}\n{lead}{notice}\n\nmore", template.licence))
    texts += [(text, None) for text in ("License: GPL-1.0", "Licensed under the Apache License, Version 1.1.", "Released under CC BY 3.0.",
                                        "Licensed under the Fair Example License, version 2.0.", "A license to mit and run.")]
    found = {}
    for r in scan_licences(_frame(spark, [(i, t) for i, (t, _) in enumerate(texts)], "licence")).collect():
        found.setdefault(r.doc_id, set()).add(r.licence)
    assert found == {i: {licence} for i, (_, licence) in enumerate(texts) if licence}
    assert scan_licences(_frame(spark, [], "licence")).count() == 0


def test_compression_ranks_relatives():
    """Of licences that differ in a word or a number, the right one saves the most."""
    scanner = LicenceScanner(TEMPLATES)
    for text, licence in ((_GNU % ("Lesser ", "2.1"), "LGPL-2.1"), (_GNU % ("Affero ", "3"), "AGPL-3.0"),
                          ("This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0")):
        assert scanner.name(text.replace("*", ""))[0][0].licence == licence == scanner.ranked(text.replace("*", ""))[0][1].licence


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_backoff(spark, order):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("abcdefg", k=rng.randint(0, 30))) + (" Only%d!" % i) * (i % 2)) for i in range(20)] + [(50, None), (None, "a b c")]
    texts = [re.findall(r"\w+", (t or "").lower()) for _, t in rows]
    counts, held = Counter(), Counter()
    for words in texts:
        grams = [tuple(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
        counts.update(grams)
        held.update(set(grams))
    total = sum(map(len, texts))

    def score(gram):
        if len(gram) == 1:
            return (counts[gram] if held[gram] > 1 else 1) / total
        return counts[gram] / counts[gram[:-1]] if held[gram] > 1 else BACKOFF * score(gram[1:])

    expected = {i: sum(math.log(score(tuple(w[max(0, k - order + 1):k + 1]))) for k in range(len(w))) / len(w) if w else None
                for (i, _), w in zip(rows, texts, strict=True)}
    found = {r.doc_id: r.score for r in score_texts(_frame(spark, rows), order).collect()}
    assert found == {i: None if s is None else pytest.approx(s) for i, s in expected.items()}
    assert score_texts(_frame(spark, []), order).count() == 0


def test_scores_know_every_shared_word(spark):
    """More words than are looked up without a join, each in two documents."""
    text = " ".join(f"w{k}" for k in range(280_000))
    found = score_texts(_frame(spark, [(1, text), (2, text)]), 1).collect()
    assert [r.score for r in found] == [pytest.approx(math.log(2 / 560_000))] * 2


def test_score_job_uses_two_words_of_context(spark, tmp_path):
    _frame(spark, [(1, "a b c"), (2, "a b c"), (3, "x b d"), (4, "x b d")]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.score for r in text_scores(spark, str(tmp_path)).collect()}
    # "c" always follows "a b", but only half of the times "b"
    assert found[1] == pytest.approx((math.log(2 / 12) + math.log(1) + math.log(1)) / 3)


def test_scores_keep_n_grams_small(spark):
    """No table of n-grams is left in the work folder, and one crosses the network in less than its eight bytes."""
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{rng.randrange(9999)}" for _ in range(500))) for i in range(200)]
    written = lambda: sum(len(files) for _, _, files in os.walk(work_root(spark)))
    before = written()
    assert score_texts(_frame(spark, rows), 3).where("score < 0").count() == 200
    assert written() == before
    asked = _asked(pa.table({"text": [_small(t.encode()) for _, t in rows], "part": [0] * 200}), None, 1, 1)
    sizes = [len(asked[c][0].as_py()) for c in ("keys", "marks")]
    assert sum(sizes) < 7.5 * len(_unpacked(asked["keys"], np.uint64)[0])


def test_segmentations_spell_the_text(spark):
    rows = [(1, "The cat sat."), (2, "  two  spaces\n\tand 猫 ▁ \x00 😀é"), (3, ""), (4, None), (5, "x" * 3000), (6, "a")]
    drawn = sample_segmentations(_frame(spark, rows, "sample"), count=4)
    found = decode_segmentations(drawn).collect()
    assert {(r.doc_id, r.text) for r in found} == {(i, t or "") for i, t in rows}
    assert len({(r.doc_id, tuple(r.pieces)) for r in found}) == len(found)
    assert all(r.log_chance <= r.log_included + 1e-9 <= 1e-6 for r in found if r.doc_id != 6)
    again = sample_segmentations(_frame(spark, rows[::-1], "sample").coalesce(1), count=4).collect()
    assert {(r.doc_id, r["sample"], tuple(r.pieces)) for r in again} == {(r.doc_id, r["sample"], tuple(r.pieces)) for r in found}


def test_empty_texts_alone_have_one_segmentation(spark):
    found = sample_segmentations(_frame(spark, [(1, ""), (2, None)], "sample").coalesce(1)).collect()
    assert sorted((r.doc_id, r["sample"], r.pieces) for r in found) == [(1, 1, []), (2, 1, [])]


def test_segmentations_copy_few_texts_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(4000), "key": range(4000), "text": ["the cat " * 250] * 4000})
    before = pa.total_allocated_bytes()
    drawn = _sampled(iter([batch]), model_path(), 1)
    assert next(drawn).num_rows > 0
    assert pa.total_allocated_bytes() - before < batch.nbytes / 2


def test_pieces_are_found_by_a_table_of_their_low_bits():
    """Two pieces share their low bits, and an unknown hash has them too."""
    hashes = np.array([5, 9, 5 + (1 << 20)], np.uint64)
    slots = np.full(1 << 20, -2, np.int32)
    slots[[5, 9, 11]] = 2, 1, -1
    vocabulary = Vocabulary([], hashes, np.arange(3), np.zeros(3), np.zeros(256), 1, slots)
    hit, number, longer = vocabulary.find(np.array([7, 5, 5 + (1 << 20), 9, 5 + (1 << 21), 11], np.uint64))
    assert (hit.tolist(), number.tolist()) == ([1, 2, 3], [0, 2, 1])
    assert longer.tolist() == [False, True, True, True, True, True]


def test_any_list_of_pieces_is_spelled(spark):
    """More lists than are spelled at a time, some null or empty, and bytes that are no text."""
    pieces = load_vocabulary(model_path()).pieces
    lists = [None, [], [pieces.index(b" a"), pieces.index(b"\xff"), pieces.index(b"b")]] * 400
    rows = spark.createDataFrame(list(enumerate(lists)), "doc_id long, pieces array<int>").coalesce(1)
    found = {r.doc_id: r.text for r in decode_segmentations(rows).collect()}
    assert found == {i: "a\ufffdb" if ids else "" for i, ids in enumerate(lists)}


def test_first_segmentation_follows_its_chance(spark):
    found = sample_segmentations(_frame(spark, [(i * 7919, "the cat") for i in range(4000)])).where("sample = 1").collect()
    chance = {tuple(r.pieces): math.exp(r.log_chance) for r in found}
    for pieces, n in Counter(tuple(r.pieces) for r in found).items():
        assert abs(n / 4000 - chance[pieces]) < 5 * math.sqrt(chance[pieces] / 4000) + 1e-3


def test_toxicity_of_unseen_texts(spark):
    """Made-up insults: harmful only beside the name of a group."""
    rng = random.Random(4)
    filler = [f"word{k}" for k in range(40)]

    def text(i):
        own = rng.choices(filler, k=12)
        if i % 4 in (0, 1):
            own.insert(3, "blarg")
        if i % 4 in (0, 2):
            own.insert(7, "zorgs")
        return " ".join(own)

    docs = _frame(spark, [(i, text(i)) for i in range(480)], "toxicity")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, labels, iterations=300)).collect()
    unseen = [r for r in scored if r.doc_id >= 400]
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in unseen) >= 0.9 * len(unseen)
    share = fit_toxicity(docs, labels.where("toxic = 0"))
    assert all(r.toxicity < 0.5 for r in score_toxicity(_frame(spark, [(1, None), (None, "")]), share).collect())
