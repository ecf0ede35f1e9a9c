"""Language-model scores of documents by a hashed maximum-entropy model.

The model predicts a text's next token in three steps: its class, its unit within
the class, and the word within the unit. A unit is one frequent word, the end of a
text, or all rarer words with the same ending; such a word's share of its unit is
counted, with one more for each, and each ending has room for one unseen word. So a
text with many unseen words scores low.

Class and unit come from softmaxes over hashed features of the units before: the
last one, the last two together, and those two and three places back. The weights
learn by gradient updates in a few rounds, each over its own part of the documents.
Tasks add up how often each outcome came with each feature, and how often one drawn
from the model did; the difference estimates the gradient, and each weight's step is
scaled to its count.

Classes hold equally many units and are found by halving them repeatedly along the
main direction of their neighbours' profile, so words of one language come together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import slices, stored

#: Classes, and units in each.
SIDE = 64
UNITS, ENDINGS = SIDE * SIDE, 1024
#: Units of frequent words; the last of them is the end of a text.
WORDS = UNITS - ENDINGS
END = WORDS - 1
#: Rows of hashed features in each table of weights.
ROWS = 4096
ROUNDS = 4
#: Tokens' worth of the average outcome added to each feature, so that rare ones stay near zero.
CALM = 8.0
#: Neighbours that tell words apart when classes are formed.
NEIGHBOURS = 128
#: Most words whose counts are looked up in the tasks instead of joined.
FREQUENT = 300_000
#: Word counts held by a task before it hands them on, and tokens scored at a time.
COUNTED, STEP = 2_000_000, 4096
#: Bytes of text taken apart at a time.
SLICE = 1 << 20


class Tokens(NamedTuple):
    """The words of several texts: 64-bit hash and ending of each, and each text's first word (one more at the end)."""

    words: np.ndarray
    endings: np.ndarray
    first: np.ndarray


#: A number for each byte, upper-case letters as lower-case ones, and the factor of a word's hash.
LETTERS = np.array([xxhash.xxh3_64_intdigest(bytes([b]).lower()) for b in range(256)], np.uint64)
FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(factor: int, bits: int) -> np.ndarray:
    """Powers 0 to 2**bits - 1 of ``factor``, kept between texts."""
    return np.append(np.uint64(1), np.full((1 << bits) - 1, factor, np.uint64)).cumprod()


def tokens(texts: pa.Array) -> Tokens:
    """Words of UTF-8 texts (binary), A-Z lower-cased; they end at ASCII white space.

    A word's hash is a polynomial in its bytes, so all are found at once from running sums.
    """
    n = len(texts)
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    edges -= edges[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    starts = np.flatnonzero(inside[1:-1] & (cut[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (cut[1:] | ~inside[2:])) + 1
    bits = max(20, len(data).bit_length())
    shift = _powers(pow(FACTOR, -1, 1 << 64), bits)
    sums = np.append(np.uint64(0), np.cumsum(LETTERS[data] * _powers(FACTOR, bits)[:len(data)]))
    words = (sums[ends] - sums[starts]) * shift[starts]
    words = (words ^ (words >> np.uint64(32))) * np.uint64(FACTOR)
    last = np.maximum(ends - 3, starts)
    endings = (sums[ends] - sums[last]) * shift[last] >> np.uint64(40)
    return Tokens(words.view(np.int64), endings.astype(np.int64) % ENDINGS, np.searchsorted(starts, edges))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (64-bit hash), ``ending`` and ``n`` of every word in ``texts`` (text as binary)."""

    def merged(parts: list[np.ndarray]) -> np.ndarray:
        """The same counts with each word once."""
        words, endings, counts = np.concatenate(parts, axis=1)
        order = np.argsort(words)
        first = np.flatnonzero(np.diff(words[order], prepend=0) | (np.arange(len(words)) == 0))
        return np.stack([words[order][first], endings[order][first], np.add.reduceat(counts[order], first) if len(first) else counts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.zeros((3, 0), np.int64)]
        for part in slices(batches, "text", SLICE):
            found = tokens(part.column("text"))
            parts.append(merged([np.stack([found.words, found.endings, np.ones_like(found.words)])]))
            if sum(p.shape[1] for p in parts) > COUNTED:
                parts = [merged(parts)]
                if parts[0].shape[1] > COUNTED // 2:
                    yield rows(parts.pop())
        if parts:
            yield rows(merged(parts))

    def rows(counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, counts)), names=["word", "ending", "n"])

    return (texts.select("text").mapInArrow(run, "word long, ending long, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


class Vocabulary(NamedTuple):
    """Frequent words' hashes in ascending order with their counts and units, and totals over all training tokens."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray  # -1: the word's ending
    tokens: int
    types: int
    room: np.ndarray  # log10 of each ending's tokens, words and one unseen word


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The vocabulary of ``texts`` documents with these :func:`word_counts`; no more than :data:`FREQUENT` words are listed."""
    level = F.floor(F.log2("n") * 8)
    total = types = listed = 0
    least = math.inf
    for at, n, tokens in counts.groupBy(level.alias("level")).agg(F.count("*"), F.sum("n")).orderBy(F.desc("level")).collect():
        total, types = total + tokens, types + n
        if types <= FREQUENT:
            least, listed = at, types
    table = (counts.filter(level >= least) if listed else counts.limit(0)).select("word", "n").toPandas().to_numpy(np.int64).reshape(-1, 2)
    table = table[np.lexsort((table[:, 0], -table[:, 1]))]
    units = np.where(np.arange(len(table)) < END, np.arange(len(table)), -1)
    order = np.argsort(table[:, 0])
    last = table[END - 1] if len(table) >= END else (np.iinfo(np.int64).max, 0)
    rarer = (F.col("n") < int(last[1])) | (F.col("n") == int(last[1])) & (F.col("word") > int(last[0]))
    room = np.ones(ENDINGS)
    for ending, n in counts.filter(rarer).groupBy("ending").agg(F.sum(F.col("n") + 1)).collect():
        room[ending] += n
    return Vocabulary(table[order, 0], table[order, 1], units[order], total + texts, types + (texts > 0), np.log10(room))


def encoded(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """Each row of ``docs`` (row, doc_id, round, text) as units (unsigned 16-bit), with sums over its frequent words.

    ``log_counts`` adds up log10(count + 1) of words in the vocabulary's list,
    ``log_rare`` of those without a unit of their own; all other words are in ``rare``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.append(known.words, 0), np.append(known.counts, 0)  # one more for words beyond the last
        own = np.append(known.units, -1)
        for part in slices(batches, "text", SLICE):
            found = tokens(part.column("text"))
            different, which = np.unique(found.words, return_inverse=True)
            at = np.searchsorted(known.words, different)
            listed = (words[at] == different) & (at < len(known.words))
            logs = np.where(listed, np.log10(counts[at] + 1), 0)[which]
            unit, listed = np.where(listed, own[at], -1)[which], listed[which]
            units = np.insert(np.where(unit < 0, WORDS + found.endings, unit), found.first[1:], END).astype("<u2")

            def sums(values: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(values))[found.first])

            lengths = np.diff(found.first) + 1
            edges = np.append(0, np.cumsum(2 * lengths)).astype(np.int32)
            left = np.append(0, np.cumsum(~listed))[found.first]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("row", "doc_id", "round")),
                 pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(edges), pa.py_buffer(units)]),
                 *map(pa.array, (lengths, sums(listed), sums(logs), sums(np.where(unit < 0, logs, 0)))),
                 pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(found.words[~listed]))],
                names=["row", "doc_id", "round", "units", "n_tokens", "n_known", "log_counts", "log_rare", "rare"])

    return docs.mapInArrow(run, "row long, doc_id long, round int, units binary, n_tokens long, n_known long, log_counts double, "
                                "log_rare double, rare array<long>")


def _added(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of arrays that tasks returned in pieces (``piece``, ``data`` as float32), added up where the pieces meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, data in zip(*(c.to_pylist() for c in batch.columns)):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(data, np.float32)
        yield _pieces(sums)

    out = np.zeros(shape, np.float32)
    flat = out.reshape(-1, SIDE * SIDE)
    for piece, data in parts.repartition("piece").mapInArrow(run, "piece int, data binary").collect():
        flat[piece] = np.frombuffer(data, np.float32)
    return out


def _pieces(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array([r.astype(np.float32).tobytes() for r in rows.values()], pa.binary())],
                                      names=["piece", "data"])


def _sums(array: np.ndarray) -> pa.RecordBatch:
    return _pieces({i: row for i, row in enumerate(array.reshape(-1, SIDE * SIDE)) if row.any()})


def history(units: bytes) -> np.ndarray:
    """A text's units after three ends, which stand for the units before its beginning."""
    return np.concatenate([np.full(3, END), np.frombuffer(units, "<u2")])


def profiles(texts: DataFrame) -> np.ndarray:
    """How often each unit follows each of the first :data:`NEIGHBOURS` units, by unit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(UNITS * (NEIGHBOURS + 1))
        for part in slices(batches, "units"):
            line = np.concatenate([history(u)[2:] for u in part.column("units").to_pylist()]).astype(np.int64)
            counts += np.bincount(line[1:] * (NEIGHBOURS + 1) + np.minimum(line[:-1], NEIGHBOURS), minlength=len(counts))
        yield _sums(counts)

    return _added(texts.select("units").mapInArrow(run, "piece int, data binary"), (UNITS, NEIGHBOURS + 1))


def places(profile: np.ndarray) -> np.ndarray:
    """Each unit's place, class * SIDE + member, from its neighbours' profile."""
    weight = profile.sum(axis=1) + 1
    shape = np.sqrt((profile + profile.sum(axis=0) / max(profile.sum(), 1)) / weight[:, None])
    groups = [np.arange(UNITS)]
    while len(groups) < SIDE:
        halves = []
        for group in groups:
            own = shape[group] - np.average(shape[group], axis=0, weights=weight[group])
            direction = np.linalg.eigh((own * weight[group][:, None]).T @ own)[1][:, -1]
            order = group[np.argsort(own @ direction, kind="stable")]
            halves += [order[:len(order) // 2], order[len(order) // 2:]]
        groups = halves
    out = np.zeros(UNITS, np.int64)
    out[np.concatenate(groups)] = np.arange(UNITS)
    return out


class Model:
    """Weights of both softmaxes: ``weights[0]`` for classes and ``weights[1]`` for members, by hashed feature."""

    def __init__(self, place: np.ndarray, counts: np.ndarray) -> None:
        self.place = place.astype(np.int32)
        share = np.zeros(UNITS)
        share[place] = counts + 0.5
        share = share.reshape(SIDE, SIDE)
        self.prior = (np.log(share.sum(axis=1) / share.sum()).astype(np.float32)[None],
                      np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32))
        self.weights = np.zeros((2, ROWS, SIDE), np.float32)
        self.buffers: list[np.ndarray] = []

    def buffer(self, i: int, n: int) -> np.ndarray:
        """One of two arrays that are used again and again; it holds ``n`` rows of one value per class or member."""
        if not self.buffers:
            self.buffers = [np.empty((STEP, SIDE), np.float32) for _ in range(2)]
        return self.buffers[i][:n]

    def features(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[list[np.ndarray], ...]]:
        """Class, member and features of each unit from the fourth on."""
        at = self.place[line]
        group, member = at[3:] // SIDE, at[3:] % SIDE
        one, two, three = at[2:-1], at[1:-2], at[:-3]

        def row(kind: int, *parts: np.ndarray) -> np.ndarray:
            mixed = np.full(len(group), kind, np.uint32)
            for p in parts:
                mixed = (mixed ^ p.astype(np.uint32)) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
            return (mixed % np.uint32(ROWS)).astype(np.int16)

        return group, member, ([row(1, one), row(2, two), row(3, three), row(4, one, two)], [row(5, one // SIDE, group), row(6, two // SIDE, group)])

    def chances(self, level: int, group: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
        """Chances of every class (level 0) or every member of ``group`` (level 1), which don't add up to 1 yet."""
        z = self.buffer(0, len(group))
        self.prior[level].take(group * np.int64(level), axis=0, out=z, mode="clip")
        for r in rows:
            z += self.weights[level].take(r, axis=0, out=self.buffer(1, len(group)), mode="clip")
        np.exp(z, out=z)
        return z

    def log10(self, line: np.ndarray) -> np.ndarray:
        """log10 probability of each unit of a line from the fourth on, given those before it."""
        out = np.zeros(len(line) - 3)
        for i in range(0, len(out), STEP):
            group, member, rows = self.features(line[i:i + STEP + 3])
            at = np.arange(len(group))
            for level, outcome in enumerate((group, member)):
                chances = self.chances(level, group, rows[level])
                out[i:i + STEP] += np.log10(chances[at, outcome] / chances.sum(axis=1))
        return out

    def gather(self, line: np.ndarray, seen: np.ndarray, drawn: np.ndarray) -> None:
        """Adds what came with each feature of a line, and what the model drew, to two arrays shaped like the weights."""
        rng = np.random.default_rng(crc32(line.tobytes()))  # a repeated task draws the same
        for i in range(0, len(line) - 3, STEP):
            group, member, rows = self.features(line[i:i + STEP + 3])
            for level, outcome in enumerate((group, member)):
                sums = self.chances(level, group, rows[level]).cumsum(axis=1)
                draw = (sums[:, :-1] < rng.random((len(group), 1), np.float32) * sums[:, -1:]).sum(axis=1)
                for r in rows[level]:
                    np.add.at(seen[level].reshape(-1), r * np.int64(SIDE) + outcome, np.float32(1))
                    np.add.at(drawn[level].reshape(-1), r * np.int64(SIDE) + draw, np.float32(1))

    def update(self, seen: np.ndarray, drawn: np.ndarray) -> None:
        """One step along the gradient ``seen - drawn``, scaled to each weight's count."""
        for level, features in enumerate((4, 2)):
            calm = 1 + CALM * np.exp(self.prior[0] if level == 0 else np.float32(-math.log(SIDE)))
            step = np.log((seen[level] + calm) / (drawn[level] + calm)) / features
            self.weights[level] = np.clip(self.weights[level] + step, -8, 8)


def train(texts: DataFrame) -> Model:
    """A model of ``texts`` (units, round), learned in :data:`ROUNDS` rounds that together read each text once."""
    profile = profiles(texts)
    model = Model(places(profile), profile.sum(axis=1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, drawn = np.zeros((2, *model.weights.shape), np.float32)
        for part in slices(batches, "units"):
            model.gather(np.concatenate([history(u) for u in part.column("units").to_pylist()]), seen, drawn)
        yield _sums(np.stack([seen, drawn]))

    for i in range(ROUNDS):
        part = texts.filter(F.col("round") == i).select("units")
        model.update(*_added(part.mapInArrow(run, "piece int, data binary"), (2, *model.weights.shape)))
    return model


def scored(texts: DataFrame, model: Model, room: np.ndarray) -> DataFrame:
    """``row`` and ``log_units``: log10 probability of a text's units, less the room of its rarer words' endings."""
    cost = np.append(np.zeros(WORDS), room)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "units"):
            lines = [history(u) for u in part.column("units").to_pylist()]
            line = np.concatenate(lines)
            # the three ends before a text are no tokens of it
            logs = np.append(np.zeros(3), model.log10(line)) - cost[line]
            starts = np.cumsum([0, *map(len, lines[:-1])])
            logs[(starts[:, None] + np.arange(3)).ravel()] = 0
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(np.add.reduceat(logs, starts))], names=["row", "log_units"])

    return texts.select("row", "units").mapInArrow(run, "row long, log_units double")


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probability of every row of ``docs`` (doc_id, text) under a model of those that aren't ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end of the text),
    ``n_known`` (those that occur in training), ``train_tokens``, ``base_score`` (by
    word counts alone, with one added to each and one unseen word) and ``score``.
    Null and empty texts consist of their end. A null ``held_out`` counts as false.
    """
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("round"))
            .withColumn("round", F.when(F.col("round"), ROUNDS).otherwise(F.pmod("row", F.lit(ROUNDS)).cast("int"))))
    training = rows.filter(F.col("round") < ROUNDS)
    counts, texts = stored(word_counts(training), "word-counts"), training.count()
    known = vocabulary(counts, texts)
    lines = stored(encoded(rows, known), "encoded", "round")
    model = train(lines.filter(F.col("round") < ROUNDS))
    listed = scored(lines, model, known.room)
    rare = (lines.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    end = F.lit(math.log10(texts + 1))
    both = lines.drop("units", "rare").join(listed, "row").join(rare, "row", "left").fillna(0, ["more_known", "more_logs"])
    return both.select(
        "doc_id", (F.col("round") == ROUNDS).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.col("more_known") + int(texts > 0)).alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.col("more_logs") + end - F.col("n_tokens") * math.log10(known.tokens + known.types + 1)).alias("base_score"),
        (F.col("log_units") + F.col("log_rare") + F.col("more_logs")).alias("score"))
