"""Sampled subword segmentations of whole texts, without repeats, and their decoding.

A text's segmentations are the paths of a lattice of vocabulary pieces, each
with a chance.  Distinct paths are drawn by a perturbed best-first search.
Every set of paths has an arrival time, exponential with its total chance as
rate (the exponential form of Gumbel noise).  A drawn path leaves, at each of
its steps, the set of paths that turn off there, and the search opens the set
that arrives next.  So paths come out in order, each once.  The arrival of the
first path not drawn gives each drawn one its chance of being included.

All noise is a hash of the row's key and the place in its text, so a text gets
the same segmentations in any partition.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.words import byte_ranges, mix, text_chunks

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_BYTES = 1 << 17
ROWS = 500  # texts copied at a time, as a batch may hold many megabytes
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOW_BITS = np.uint64((1 << 20) - 1)


def model_path(path: str | None = None) -> str:
    """The given model file, or the default one in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id as bytes (the word mark is a space), and sorted hashes of those that text can match.

    ``slots`` has the number of a hash by its low bits, -1 if only the begin of
    a piece has them, and -2 if nothing has.
    """

    pieces: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray
    log_chances: np.ndarray
    byte_ids: np.ndarray
    longest: int
    slots: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of ``hashes`` are pieces, their numbers, and which of all may go on to a longer piece."""
        number = self.slots[hashes & _LOW_BITS]
        longer = number > -2
        hit = np.flatnonzero(number >= 0)
        number, hashes = number[hit], hashes[hit]
        other = np.flatnonzero(self.hashes[number] != hashes)  # pieces may share their low bits
        number[other] = np.minimum(np.searchsorted(self.hashes, hashes[other]), len(self.hashes) - 1)
        same = self.hashes[number] == hashes
        return hit[same], number[same], longer


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model with byte pieces.

    A BPE model ranks its pieces instead of giving them chances; by Zipf's law
    the chance of a piece falls with its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, ids, byte_ids = [], [], np.zeros(256, np.int32)
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            byte_ids[value] = i
            pieces.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append(b"")
        else:
            pieces.append(model.id_to_piece(i).replace("▁", " ").encode())
            ids.append(i)
            if b" " in pieces[i].lstrip(b" "):
                raise ValueError("pieces that reach over several words are not supported")
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.round(scores)).all():
        scores = -np.log(scores.max() - scores + 1)
    scores -= np.log(np.exp(scores).sum())
    sizes = np.array([len(pieces[i]) for i in ids])
    ends = np.cumsum(sizes)
    ranges = byte_ranges(np.frombuffer(b"".join(pieces[i] for i in ids), np.uint8))
    hashes = ranges.hashes(ends - sizes, ends)
    order = np.argsort(hashes)
    slots = np.full(1 << 20, -2, np.int32)
    slots[ranges.hashes(np.repeat(ends - sizes, sizes), np.arange(sizes.sum()) + 1) & _LOW_BITS] = -1
    slots[hashes[order] & _LOW_BITS] = np.arange(len(order))
    return Vocabulary(pieces, hashes[order], np.array(ids, np.int32)[order], scores[order], byte_ids, max(map(len, pieces)), slots)


class Lattice:
    """All pieces that fit into words, as steps from byte to byte.

    ``data`` holds the words one after another, ``word_ends`` the end of its
    word for each byte.  A character that is no piece is stepped over in bytes.
    ``log_chances`` has the chance of each step among those from its start,
    given all ways to the end of the word.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, word_ends: np.ndarray) -> None:
        begins = (data & 0xC0) != 0x80
        character = np.cumsum(begins) - 1
        widths = np.bincount(character, minlength=1)
        known = np.zeros(len(widths), bool)
        steps, ranges = [], byte_ranges(data)
        at = np.flatnonzero(begins)
        for size in range(1, vocabulary.longest + 1):
            at = at[at + size <= word_ends[at]]
            if not len(at):
                break
            hit, number, longer = vocabulary.find(ranges.hashes(at, at + size))
            found, at = at[hit], at[longer]
            known[character[found[widths[character[found]] == size]]] = True
            steps.append((found, size, vocabulary.ids[number], vocabulary.log_chances[number]))
        rest = np.flatnonzero(~known[character]) if len(data) else np.zeros(0, np.int64)
        steps.append((rest, 1, vocabulary.byte_ids[data[rest]], vocabulary.log_chances.min()))
        counts = np.zeros(len(data) + 1, np.int64)
        for found, *_ in steps:
            counts[found + 1] += 1
        self.first = np.cumsum(counts)
        self.start = np.repeat(np.arange(len(data)), counts[1:])
        self.size, self.ids = np.empty(len(self.start), np.int64), np.empty(len(self.start), np.int32)
        self.word_ends = word_ends
        weight, free = np.empty(len(self.start)), self.first[:-1].copy()
        for found, size, ids, chances in steps[::-1]:  # long pieces first, as the likelier
            at = free[found]
            self.size[at], self.ids[at], weight[at] = size, ids, chances
            free[found] += 1
        self.log_chances = self._given_start(weight)
        running = np.cumsum(np.exp(self.log_chances))
        self.running = running - np.repeat(np.append(0, running)[self.first[:-1]], counts[1:])
        self.running[self.first[1:][counts[1:] > 0] - 1] = 1

    def _given_start(self, weight: np.ndarray) -> np.ndarray:
        if not len(weight):
            return weight
        counts = np.diff(self.first)
        left = np.repeat(self.word_ends - np.arange(len(self.word_ends)), counts)
        order = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")  # short numbers sort faster
        total = np.zeros(len(self.word_ends) + 1)
        cuts = np.flatnonzero(np.append(True, np.diff(left[order]) != 0))
        starts, sizes, weights = self.start[order], self.size[order], weight[order]
        ends = starts + sizes
        for a, b in zip(cuts, np.append(cuts[1:], len(order)), strict=True):
            start, value = starts[a:b], weights[a:b]
            inside = np.flatnonzero(sizes[a:b] < left[order[a]])
            value[inside] += total[ends[a:b][inside]]
            first = np.flatnonzero(np.append(True, start[1:] != start[:-1]))
            top, n = np.maximum.reduceat(value, first), counts[start[first]]
            total[start[first]] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, n)), first))
        weight[order] = weights
        return np.minimum(weight - np.repeat(total[:-1], counts), 0)

    def walk(self, at: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random steps from each byte ``at`` to the end of its word, and how many each took."""
        active, ends = np.arange(len(at)), self.word_ends[at]
        count, taken = np.zeros(len(at), np.int64), []
        while len(active):
            seeds = seeds + _GOLDEN
            drawn, step = _uniform(seeds), self.first[at]
            passed = np.flatnonzero(self.running[step] <= drawn)
            while len(passed):
                step[passed] += 1
                passed = passed[self.running[step[passed]] <= drawn[passed]]
            taken.append((active, step))
            count[active] += 1
            at = at + self.size[step]
            more = np.flatnonzero(at < ends)
            active, at, seeds, ends = active[more], at[more], seeds[more], ends[more]
        out, offset = np.empty(int(count.sum()), np.int64), np.cumsum(count) - count
        for k, (which, step) in enumerate(taken):
            out[offset[which] + k] = step
        return out, count


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return ((mix(seeds) >> np.uint64(11)) + 0.5) * 2.0**-53


@dataclass
class _Path:
    """A drawn path: its steps, the first step of each word, and when each set that turns off arrives.

    ``barred`` has the steps already taken from where the path itself turned off.
    """

    steps: np.ndarray
    firsts: np.ndarray
    log_chance: float
    arrivals: np.ndarray
    turn: int
    barred: np.ndarray


class _Search:
    """Draws paths through the lattice of one text, whose words begin at the bytes ``words``."""

    def __init__(self, lattice: Lattice, words: np.ndarray, seed: np.uint64) -> None:
        self._lattice, self._words, self._seed = lattice, words, np.array([seed])
        self.paths: list[_Path] = []
        self.now = float(np.log(-np.log(_uniform(seed[None]))[0]))

    def add(self, steps: np.ndarray, firsts: np.ndarray, turn: int = 0, barred: Sequence[int] = ()) -> None:
        """Take a path that turned off at ``turn``, where ``barred`` were taken before; time the sets it leaves."""
        lattice = self._lattice
        chances = lattice.log_chances[steps]
        until = np.cumsum(chances)
        rest = -np.expm1(chances[turn:])
        barred = np.append(barred, steps[turn]).astype(np.int64)
        at = lattice.start[steps[turn]]
        left = lattice.first[at + 1] - lattice.first[at] - len(barred)
        rest[0] = 1 - np.exp(lattice.log_chances[barred]).sum() if left else 0
        own = mix(self._seed + np.uint64(len(self.paths) + 1))
        noise = -np.log(_uniform(own + _GOLDEN * np.arange(turn, len(steps), dtype=np.uint64)))
        arrivals = np.full(len(steps), np.inf)
        with np.errstate(divide="ignore"):
            later = np.log(noise / np.where(rest > 1e-12, rest, 0)) + chances[turn:] - until[turn:]
        arrivals[turn:] = np.logaddexp(self.now, later)
        self.paths.append(_Path(steps, firsts, float(until[-1]), arrivals, turn, barred))

    def next_turn(self) -> tuple[_Path, int] | None:
        """Go on to the set that arrives next: the path it leaves, and where.  None if all paths are drawn."""
        source = min(self.paths, key=lambda p: p.arrivals.min())
        turn = int(source.arrivals.argmin())
        self.now = float(source.arrivals[turn])
        return None if self.now == np.inf else (source, turn)

    def turn_off(self, source: _Path, turn: int) -> tuple[np.ndarray, _Path, int, int, np.ndarray]:
        """Take another step at ``turn``: bytes to walk on from, then what :meth:`arrive` needs."""
        lattice = self._lattice
        source.arrivals[turn] = np.inf
        barred = source.barred if turn == source.turn else source.steps[turn:turn + 1]
        at = int(lattice.start[source.steps[turn]])
        options = [k for k in range(lattice.first[at], lattice.first[at + 1]) if k not in barred]
        running = np.cumsum(np.exp(lattice.log_chances[options]))
        drawn = _uniform(self._seed - np.uint64(len(self.paths)))[0] * running[-1]
        option = options[min(int(np.searchsorted(running, drawn)), len(options) - 1)]
        word = int(np.searchsorted(source.firsts, turn, side="right"))
        to = at + int(lattice.size[option])
        later = self._words[word:]
        return later if to == lattice.word_ends[at] else np.append(to, later), source, turn, option, barred

    def arrive(self, tail: np.ndarray, sizes: np.ndarray, source: _Path, turn: int, option: int, barred: np.ndarray) -> None:
        """Add the path that took ``option`` at ``turn`` and then the steps ``tail``."""
        word = int(np.searchsorted(source.firsts, turn, side="right"))
        begins = turn + 1 + np.cumsum(sizes) - sizes
        self.add(np.concatenate([source.steps[:turn], [option], tail]),
                 np.append(source.firsts[:word], begins[len(sizes) - (len(self._words) - word):]), turn, barred)


def _seeds(keys: np.ndarray, sizes: np.ndarray, number: int) -> np.ndarray:
    """Noise for each word of texts with ``sizes`` words, by the text's key and the place of the word."""
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return mix(np.repeat(keys + np.uint64(number), sizes) + place.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


def _searches(lattice: Lattice, words: np.ndarray, first: np.ndarray, keys: np.ndarray, count: int) -> list[_Search]:
    """Draw up to ``count`` paths for each text that has words; all texts walk together."""
    texts = np.flatnonzero(np.diff(first))
    searches = [_Search(lattice, words[first[i]:first[i + 1]], keys[i]) for i in texts]
    sizes = np.diff(first)[texts]
    steps, counts = lattice.walk(words, _seeds(keys[texts], sizes, 1))
    at = np.append(0, np.cumsum(counts))
    for search, a, b in zip(searches, first[texts], first[texts + 1], strict=True):
        search.add(steps[at[a]:at[b]], at[a:b] - at[a])
    going = list(zip(searches, keys[texts], strict=True))
    for number in range(2, count + 2):
        going = [(search, key, turn) for search, key in going if (turn := search.next_turn())]
        if number > count or not going:
            break
        turned = [search.turn_off(*turn) for search, _, turn in going]
        sizes = np.array([len(t[0]) for t in turned])
        steps, counts = lattice.walk(np.concatenate([t[0] for t in turned]), _seeds(np.array([key for _, key, _ in going]), sizes, number))
        at, ends = np.append(0, np.cumsum(counts)), np.cumsum(sizes)
        for (search, _, _), (_, *turn), a, b in zip(going, turned, ends - sizes, ends, strict=True):
            search.arrive(steps[at[a]:at[b]], counts[a:b], *turn)
        going = [(search, key) for search, key, _ in going]
    return searches


def _log_arrived(log_rate: float) -> float:
    """log(1 - exp(-rate))"""
    return log_rate if log_rate < -30 else math.log(-math.expm1(-math.exp(min(log_rate, 700.0))))


def _marked_words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word with the spaces before it, and the first word of each text."""
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[rows[rows < len(data)]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data))[:len(starts)], np.searchsorted(starts, rows)


def _sampled(batches: Iterator[pa.RecordBatch], path: str, count: int) -> Iterator[pa.RecordBatch]:
    vocabulary = load_vocabulary(path)
    for batch in (batch.slice(row, ROWS) for batch in batches for row in range(0, len(batch), ROWS)):
        text = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        text = pc.if_else(pc.equal(text, ""), text, pc.binary_join_element_wise(pa.scalar(" ", text.type), text, pa.scalar("", text.type)))
        keys = batch.column("key").to_numpy().view(np.uint64)
        for row, _, data, rows in text_chunks(text, CHUNK_BYTES):
            starts, ends, first = _marked_words(data, rows)
            # equal words share one part of the lattice
            _, example, kind = np.unique(byte_ranges(data).hashes(starts, ends), return_index=True, return_inverse=True)
            sizes = (ends - starts)[example]
            begins = np.cumsum(sizes) - sizes
            own = np.repeat(starts[example] - begins, sizes) + np.arange(sizes.sum())
            lattice = Lattice(vocabulary, data[own], np.repeat(begins + sizes, sizes))
            found = iter(_searches(lattice, begins[kind], first, mix(keys[row:row + len(rows) - 1]), count))
            owner, number, ids, chance, included = [], [], [], [], []
            for i, n in enumerate(np.diff(first)):
                search = next(found) if n else None
                for k, path in enumerate(search.paths if search else [None]):
                    owner.append(row + i)
                    number.append(k + 1)
                    ids.append(lattice.ids[path.steps] if path else lattice.ids[:0])
                    chance.append(path.log_chance if path else 0.0)
                    # a path is included if it arrives before the first one left out
                    included.append(_log_arrived(path.log_chance + search.now) if path else 0.0)
            offsets = np.append(0, np.cumsum([len(x) for x in ids]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(owner)), "sample": pa.array(number, pa.int32()),
                "pieces": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids), pa.int32())),
                "log_chance": pa.array(chance), "log_included": pa.array(included)})


def sample_segmentations(docs: DataFrame, model: str | None = None, count: int = 2) -> DataFrame:
    """Draw up to ``count`` different segmentations of each whole text, likely ones first.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Returns
    a row for each segmentation: ``doc_id``, ``sample`` (from 1), ``pieces`` (ids
    of the vocabulary), ``log_chance`` of drawing it first and ``log_included``,
    the logarithm of its chance to be among those drawn, which corrects sums
    over samples.  A text with fewer segmentations has them all.  Null and empty
    texts have one, without pieces.  ``model`` is a SentencePiece model file
    with byte pieces that every executor can read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = T.StructType.fromDDL("doc_id long, sample int, pieces array<int>, log_chance double, log_included double")
    path = model_path(model)
    return docs.withColumn("key", F.xxhash64("doc_id")).mapInArrow(lambda batches: _sampled(batches, path, count), schema)


def _spelled(pieces: pa.Array, ids: pa.ListArray) -> list[str]:
    """The text of each list of ``ids``, without the word mark at its begin."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces.take(ids.flatten())), pa.scalar(b""))
    return [text[1:].decode(errors="replace") for text in joined.to_pylist()]


def _restored(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    pieces = pa.array(load_vocabulary(path).pieces, pa.binary())
    for batch in batches:
        for row in range(0, len(batch), ROWS):
            rows = batch.slice(row, ROWS)
            yield pa.RecordBatch.from_pydict({c: rows.column(c) for c in rows.schema.names} | {
                "text": pa.array(_spelled(pieces, rows.column("pieces")), pa.string())})


def decode_segmentations(rows: DataFrame, model: str | None = None) -> DataFrame:
    """``rows`` with the ``text`` that their ``pieces`` spell, which replaces a column of that name.

    Null and empty lists spell an empty text.
    """
    rows = rows.drop("text")
    path = model_path(model)
    schema = T.StructType([*rows.schema, T.StructField("text", T.StringType())])
    return rows.mapInArrow(lambda batches: _restored(batches, path), schema)
