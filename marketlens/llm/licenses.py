"""Licence notices in documents, told apart by compression.

A line that speaks of rights is a candidate, alone and with the lines around it,
as headers and licence texts run over several.  It is compressed by zstandard
once alone and once with each template as a raw dictionary.  The template that
saves the most bytes knows the wording best.  The best few are confirmed by
their exact differences: no word that tells licences apart, version numbers
included, may be missing or added.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CANDIDATE = (r"(?i)licen[sc]|copyright|\bspdx\b|permission is|public domain|all rights (are )?reserved|warrant(y|ies)"
             r"|redistribution and use|\b(released|distributed|available|published) under\b")
BLOCK_WORDS = 200  # longer lines are judged in overlapping parts of this length, and neighbouring lines are joined up to it
SHORT = 16  # words; notices below it name the licence, longer ones are texts of it
RANKED = 6  # templates with the largest savings that are looked at closely


@dataclass(frozen=True)
class Template:
    """Usual notices of one licence, its names first, and the terms that matter for training."""

    licence: str
    terms: str
    names: tuple[str, ...]
    texts: tuple[str, ...] = ()

    @property
    def notices(self) -> tuple[str, ...]:
        said = [f"{before} {name}" for name in self.names for before in (
            "Licensed under the", "Released under the", "This work is licensed under the", "Distributed under the terms of the",
            "SPDX-License-Identifier:", "License:", "Released under")]
        return (*self.names, *said, *self.texts)


def _gnu(name: str, version: str) -> str:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution.")

TEMPLATES = (
    Template("MIT", "permissive", ("MIT License", "License: MIT", "Identifier: MIT", "under MIT", "MIT/X11 license"), (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction",)),
    Template("Apache-2.0", "permissive", ("Apache License, Version 2.0", "Apache-2.0", "Apache Software License 2.0"), (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",)),
    Template("BSD-3-Clause", "permissive", ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"), (
        f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",)),
    Template("BSD-2-Clause", "permissive", ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"), (
        f"{_BSD} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS",)),
    Template("MPL-2.0", "weak copyleft", ("Mozilla Public License, version 2.0", "MPL-2.0"), (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",)),
    *(Template(f"{short}-{version}", terms, (f"{name}, version {version}", f"{name} {version}", f"{short}-{version}", f"version {version} of the {name}"),
               (_gnu(name, version),))
      for short, version, terms, name in (
          ("LGPL", "2.0", "weak copyleft", "GNU Library General Public License"),
          ("LGPL", "2.1", "weak copyleft", "GNU Lesser General Public License"),
          ("LGPL", "3.0", "weak copyleft", "GNU Lesser General Public License"),
          ("GPL", "2.0", "copyleft", "GNU General Public License"),
          ("GPL", "3.0", "copyleft", "GNU General Public License"),
          ("AGPL", "3.0", "copyleft", "GNU Affero General Public License"))),
    Template("CC0-1.0", "permissive", ("CC0 1.0 Universal", "CC0", "CC Zero"), ("Dedicated to the public domain under CC0.",)),
    *(Template(f"CC-{short}-4.0", terms, (f"CC {short} 4.0", f"Creative Commons {name} 4.0 International License", f"Creative Commons {name} License 4.0"))
      for short, terms, name in (
          ("BY", "permissive", "Attribution"), ("BY-SA", "copyleft", "Attribution-ShareAlike"),
          ("BY-NC", "non-commercial", "Attribution-NonCommercial"))),
    Template("all-rights-reserved", "closed", ("All rights reserved", "All rights are reserved"), ("Copyright. All rights reserved.",)),
)


def _words(text: str) -> list[str]:
    """Lower-case words and numbers; ``GPLv3``, ``GPL-3.0`` and ``GPL, version 3`` all give ``gpl`` and ``3``."""
    text = re.sub(r"(?<![^\W\d_])v(?:ersion|\.)?[ .]*(?=\d)|(?<=[gm]pl)v(?=\d)", " ", text.lower())
    return [w.removesuffix(".0") for w in re.findall(r"\d+(?:\.\d+)*|[^\W\d_]+", text)]


@dataclass(frozen=True)
class Wording:
    """The words of one notice against a text: those ``missing`` there, and those ``added`` within the part that matches."""

    missing: list[str]
    added: list[str]
    size: int


def wording(words: Sequence[str], notice: Sequence[str]) -> Wording:
    if f" {' '.join(notice)} " in f" {' '.join(words)} ":
        return Wording([], [], len(notice))
    blocks = [b for b in difflib.SequenceMatcher(None, notice, words, autojunk=False).get_matching_blocks() if b.size]
    kept = {k for b in blocks for k in range(b.a, b.a + b.size)}
    used = {k for b in blocks for k in range(b.b, b.b + b.size)}
    return Wording([w for k, w in enumerate(notice) if k not in kept],
                   [words[k] for k in range(min(used), max(used) + 1) if k not in used] if used else [], len(notice))


class LicenceScanner:
    """Names the licence of a block of text."""

    def __init__(self, templates: Sequence[Template]) -> None:
        # small tables, and matches from three bytes on, as blocks are short
        fine = zstandard.ZstdCompressionParameters(
            window_log=14, chain_log=14, hash_log=14, search_log=6, min_match=3, target_length=64, strategy=zstandard.STRATEGY_BTOPT,
            write_content_size=False)
        self._plain = zstandard.ZstdCompressor(compression_params=fine)
        self._with = []
        named = [{w for name in t.names for w in _words(name)} for t in templates]
        # words that tell licences apart are in the names of a few; "license" is in most
        telling = {w for words in named for w in words if sum(w in other for other in named) <= len(templates) // 2}
        self._telling = telling - {"the", "under", "are", "identifier"}
        # in whole texts, names are among ordinary words; those that most texts hold tell nothing
        texts = [set(_words(" ".join(t.texts))) for t in templates if t.texts]
        rare = {w for words in texts for w in words if sum(w in other for other in texts) <= len(texts) // 2}
        self._telling_in_texts = {w for w in telling if w in rare or w[0].isdigit()}
        for template in templates:
            notices = [_words(n) for n in template.notices]
            content = zstandard.ZstdCompressionDict("\n".join(map(" ".join, notices)).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=fine)
            self._with.append((template, notices, zstandard.ZstdCompressor(compression_params=fine, dict_data=content)))
        self.name = lru_cache(maxsize=10_000)(self._name)

    def _confirmed(self, words: Sequence[str], notices: Sequence[Sequence[str]]) -> Wording | None:
        """The nearest notice, if it differs by few words and by none that tells licences apart."""
        near = min((wording(words, notice) for notice in notices),
                   key=lambda w: (len(w.missing) > w.size // 2, len(w.missing) + len(w.added), -w.size))
        short = near.size < SHORT
        few, telling = (near.size // 4, self._telling) if short else (near.size // 2, self._telling_in_texts)
        differs = len(near.missing) > few or short and len(near.added) > few
        return None if differs or telling & {*near.missing, *near.added} else near

    def ranked(self, block: str) -> list[tuple[float, Template, list[list[str]]]]:
        """All templates by the share of bytes that each saves, with their notices."""
        data = " ".join(_words(block)).encode()
        alone = len(self._plain.compress(data))
        savings = [(1 - len(compressor.compress(data)) / alone, template, notices) for template, notices, compressor in self._with]
        return sorted(savings, key=lambda s: -s[0])

    def _name(self, block: str) -> list[tuple[Template, float, list[str], list[str]]]:
        """The confirmed templates, each with the share of bytes it saves and the differences in wording."""
        words, found = _words(block), []
        for saving, template, notices in self.ranked(block)[:RANKED]:
            if saving > 0 and (near := self._confirmed(words, notices)):
                found.append((template, saving, near.missing, near.added))
        return found


def _parts(words: list[str]) -> Iterator[str]:
    for at in range(0, max(len(words) - BLOCK_WORDS // 2, 1), BLOCK_WORDS // 2):
        block = " ".join(words[at:at + BLOCK_WORDS])
        if re.search(CANDIDATE, block):
            yield block


def _blocks(text: str) -> Iterator[str]:
    """Each candidate line, its paragraph, and the text from it on, without comment signs where lines are joined."""
    lines = text.split("\n")
    likely = [k for k, line in enumerate(lines) if re.search(CANDIDATE, line)]
    plain = [re.sub(r"^[\s*#/;!<>%-]+", "", line).split() for line in lines] if likely and len(lines) > 1 else []
    done = -1
    for k in likely:
        yield from _parts(lines[k].split())
        if not plain:
            continue
        if k > done:
            first = done = k
            while first and plain[first - 1]:
                first -= 1
            while done + 1 < len(plain) and plain[done + 1]:
                done += 1
            yield from _parts([w for line in plain[first:done + 1] for w in line])
        onward: list[str] = []
        for line in plain[k:k + BLOCK_WORDS]:
            onward += line
            if len(onward) >= BLOCK_WORDS:
                break
        yield " ".join(onward[:BLOCK_WORDS])


def _found(batches: Iterator[pa.RecordBatch], templates: Sequence[Template]) -> Iterator[pa.RecordBatch]:
    scanner = LicenceScanner(templates)
    names = ("licence", "terms", "saving", "missing", "added", "notice")
    for batch in batches:
        owner, rows = [], []
        likely = pc.fill_null(pc.match_substring_regex(batch.column("text"), CANDIDATE), False)
        for i in pc.indices_nonzero(likely).to_pylist():
            best: dict[str, tuple] = {}
            for block in _blocks(batch.column("text")[i].as_py()):
                for template, saving, missing, added in scanner.name(block):
                    if saving > best.get(template.licence, (0, 0, 0.0))[2]:
                        best[template.licence] = (template.licence, template.terms, saving, missing, added, block)
            owner += [i] * len(best)
            rows += best.values()
        columns = dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else {name: () for name in names}
        words = pa.list_(pa.string())
        types = dict(zip(names, (pa.string(), pa.string(), pa.float64(), words, words, pa.string()), strict=True))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(owner, pa.int64()))} | {
            name: pa.array(columns[name], types[name]) for name in names})


def scan_licences(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Licences that documents say they are under.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.
    Returns a row for each row of ``docs`` and licence found in it: ``doc_id``,
    ``licence``, ``terms``, ``saving`` (the share of the notice's compressed size
    that the template saves), the words ``missing`` from and ``added`` to the
    template's wording, and the ``notice`` itself, the one with the largest
    saving of several.  Null and empty texts have none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = T.StructType.fromDDL("doc_id long, licence string, terms string, saving double, "
                                  "missing array<string>, added array<string>, notice string")
    return docs.mapInArrow(lambda batches: _found(batches, templates), schema)
