"""Passages that repeat in a corpus, by sparse suffix arrays.

Only suffixes at minimisers are kept: of each window of ``length`` words, the
8-word head whose hash is smallest. Equal windows choose equal minimisers, so two
copies of a passage keep the same suffixes wherever they stand, and a text keeps
about one suffix in twenty words.

Suffixes are brought together by their heads, where equal ones are neighbours.
Each suffix extends left and right as far as the windows that chose it, and the
hash of that stretch says whether neighbours agree on all of it; such copies are
represented by the first. Only where neighbours share a head and differ further
out, at the edges of passages, are the representatives compared window by window.
Every step aggregates before it moves rows, so a passage that a third of all
documents share never meets in one task.

A window is a repeat when an equal one comes earlier in order of doc_id and place;
so one copy of every passage stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import chosen, keyed, slices, stored

HEAD = 8
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


class Hashes:
    """Hashes of any stretch of a text's words, in constant time each."""

    def __init__(self, text: bytes | None) -> None:
        words = (text or b"").split()
        self.n = len(words)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, self.n)
        powers = np.cumprod(np.full(self.n, FACTOR, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
        self.shift = np.cumprod(np.full(self.n + 1, INVERSE, np.uint64))

    def stretch(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        found = (self.sums[starts + lengths] - self.sums[starts]) * self.shift[starts]
        found ^= found >> np.uint64(32)
        return found * np.uint64(FACTOR)


def suffixes(text: bytes | None, length: int) -> tuple[np.ndarray, ...]:
    """Of each kept suffix: the first window that chose it, how many did, hash of its head and of its stretch."""
    hashes = Hashes(text)
    windows = hashes.n - length + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 4
    heads = hashes.stretch(np.arange(hashes.n - HEAD + 1), HEAD)
    chosen = sliding_window_view(heads, length - HEAD + 1).argmin(axis=1) + np.arange(windows)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    counts = np.diff(first, append=windows)
    return first, counts, heads[chosen[first]].view(np.int64), hashes.stretch(first, counts + length - 1).view(np.int64)


def _windows(first: list[int], counts: list[int]) -> np.ndarray:
    return np.concatenate([np.arange(a, a + n) for a, n in zip(first, counts)])


def _rows(doc_ids: list, columns: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    lengths = [len(c[0]) for c in columns]
    merged = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (zip(*columns) if columns else [()] * (len(names) - 1))]
    ids = np.repeat(np.array(doc_ids, np.int64), lengths)
    return pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(np.ascontiguousarray(c, np.int64)) for c in merged)], names=names)


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Passages of ``length`` words or more that occurred before, in ``docs`` (doc_id, text).

    Returns ``doc_id``, ``start_word`` and ``n_words`` of each, and the document and
    word where the first copy of its beginning is (``first_doc_id``, ``first_word``). Words end at ASCII white space. Shorter,
    empty and null texts have no passages, and rows without a doc_id are left out.
    Rows that share a doc_id count as one document.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield _rows(part.column("doc_id").to_pylist(),
                        [suffixes(t, length) for t in part.column("text").to_pylist()],
                        ["doc_id", "at", "n", "head", "stretch"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = []
            for text, stretches in zip(part.column("text").to_pylist(), part.column("stretches").to_pylist()):
                hashes, at = Hashes(text), _windows([s["at"] for s in stretches], [s["n"] for s in stretches])
                at = at[at <= hashes.n - length]
                found.append((at, hashes.stretch(at, length).view(np.int64)))
            yield _rows(part.column("doc_id").to_pylist(), found, ["doc_id", "at", "window"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).filter("doc_id IS NOT NULL")
    kept = stored(texts.mapInArrow(keep, "doc_id long, at long, n long, head long, stretch long"), "suffixes")
    place = F.struct("doc_id", "at")
    firsts = stored(kept.groupBy("head", "stretch")
                    .agg(F.min(place).alias("first"), F.min("n").alias("n"), F.count("*").alias("copies")), "stretches")

    # suffixes that agree with an earlier one on their whole stretch
    again = firsts.filter("copies > 1").select("head", "stretch", "first")
    whole = (kept.join(again, ["head", "stretch"]).filter(place != F.col("first"))
             .select("doc_id", "at", (F.col("n") + length - 1).alias("words"), "first"))

    # edges: the same head with different stretches
    mixed = firsts.groupBy("head").count().filter("count > 1").select("head")
    edges = (firsts.join(mixed, "head").select("first.doc_id", F.struct("first.at", "n").alias("stretch"))
             .groupBy("doc_id").agg(F.collect_list("stretch").alias("stretches")))
    windows = stored(texts.join(edges, "doc_id").select("doc_id", "text", "stretches")
                     .mapInArrow(compare, "doc_id long, at long, window long"), "windows")
    equal = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    part = (windows.join(equal, "window").filter(place != F.col("first"))
            .select("doc_id", "at", F.lit(length).cast("long").alias("words"), "first"))

    # join the pieces that touch and have their first copy in the same document
    pieces = whole.unionByName(part).select("doc_id", "at", (F.col("at") + F.col("words")).alias("stop"), "first")
    line = Window.partitionBy("doc_id", "first.doc_id").orderBy("at", "stop")
    before = F.max("stop").over(line.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.col("at") > F.coalesce(before, F.lit(-1))).cast("int")
    return (pieces.withColumn("begins", begins)
            .withColumn("passage", F.sum("begins").over(line.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", F.col("first.doc_id").alias("first_doc_id"), "passage")
            .agg(F.min("at").alias("start_word"), F.max("stop").alias("stop"), F.min_by("first.at", "at").alias("first_word"))
            .select("doc_id", "start_word", (F.col("stop") - F.col("start_word")).alias("n_words"), "first_doc_id",
                    "first_word"))


def without_passages(text: str, passages: list[dict]) -> str:
    """``text`` without the words of ``passages`` (start_word, n_words) and the white space after each."""
    cut = bytearray(text.encode())
    words = np.frombuffer(cut, np.uint8)
    inside = ~((words == 32) | (words >= 9) & (words <= 13))
    starts = np.append(np.flatnonzero(np.diff(inside, prepend=False) & inside), len(words))
    keep = np.ones(len(words), bool)
    for p in passages:
        keep[starts[min(p["start_word"], len(starts) - 1)]:starts[min(p["start_word"] + p["n_words"], len(starts) - 1)]] = False
    return words[keep].tobytes().decode()


def cut_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with every repeated passage cut but for its first copy, and ``n_chars`` counted anew.

    Rows of which nothing is left are dropped; all others stay. Rows that share a
    doc_id or have none are told apart.
    """
    passages = "passages"
    while passages in map(str.lower, docs.columns):
        passages += "_"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = [without_passages(t, p) for t, p in zip(part.column("text").to_pylist(), part.column(passages).to_pylist())]
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string())).drop_columns([passages])

    rows = keyed(docs)
    found = repeated_passages(rows.select(F.col("key").alias("doc_id"), "row.text"), length)
    # stored, so the disk of the search is free again before texts move, and only those with passages do
    found = stored(found.groupBy(F.col("doc_id").alias("key"))
                   .agg(F.collect_list(F.struct("start_word", "n_words")).alias(passages)), "passages")
    repeating, others = chosen(rows, found.select("key"))
    left = others.select("row.*")
    changed = (repeating.join(found, "key").select("row.*", passages)
               .mapInArrow(cut, docs.schema).filter(F.trim("text") != ""))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.unionByName(changed)
