"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; a bit is 1 when it is set in more than half of the
hashes of the text's word shingles. Two fingerprints are linked when they
differ in at most ``radius`` bits, and a group is whatever such links connect.

Links are found between distinct fingerprints, so any number of copies costs
one row. Cutting the bits into ``radius + 1`` blocks puts two linked
fingerprints into at least one common shard, the one of a block they share
whole. Shards over ``shard_limit`` fingerprints are cut again by the bits still
free, which loses no link either. Each shard becomes a BK-tree, whose children
are keyed by their distance to the parent; a search follows only the edges
within the radius. A shard gives one link per member to its group's first
member, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import chosen, keyed, slices, stored
from shelfwise.operators.graph import connected_components

BITS = 64
LEVELS = 3


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a UTF-8 text, A-Z lower-cased; 0 when it has no words.

    Words end at ASCII white space. A text shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8", n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, 255):  # 255 ones fit a byte
        bits = np.unpackbits(hashes[i:i + 255].view(np.uint8).reshape(-1, 8), axis=1)
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (signed 64-bit) of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [fingerprint(t, shingle_words) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.int64())],
                                             names=["doc_id", "fp"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, fp long")


class BKTree:
    """Fingerprints by Hamming distance; node i's children are keyed by their distance to it."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def insert(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        at, new = 0, len(self.values) - 1
        while at != new:
            at = self.children[at].setdefault((self.values[at] ^ value).bit_count(), new)

    def within(self, value: int, radius: int) -> list[int]:
        """Indexes of the stored values at most ``radius`` bits from ``value``."""
        found, todo = [], [0] if self.values else []
        while todo:
            at = todo.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            children = self.children[at]
            if children:
                todo += [children[d] for d in range(max(1, distance - radius), distance + radius + 1) if d in children]
        return found


def shard_links(members: list[dict], radius: int) -> list[tuple[int, int]]:
    """One link from each linked member of a shard to the first member of its group."""
    tree, first = BKTree(), list(range(len(members)))

    def root(i: int) -> int:
        while first[i] != i:
            first[i] = i = first[first[i]]
        return i

    for i, m in enumerate(members):
        value = m["fp"] & (2**BITS - 1)
        for j in tree.within(value, radius):
            first[root(j)] = root(i)
        tree.insert(value)
    return [(m["id"], members[root(i)]["id"]) for i, m in enumerate(members) if root(i) != i]


def _masks(radius: int) -> list[list[tuple[int, int]]]:
    """Per level, (parent's index, bits held equal): each level cuts the free bits into radius + 1 blocks."""
    levels = [[(0, 0)]]
    for _ in range(LEVELS):
        below = []
        for parent, (_, mask) in enumerate(levels[-1]):
            free = [1 << b for b in range(BITS) if not mask >> b & 1]
            below += [(parent, mask | sum(free[i::radius + 1])) for i in range(radius + 1)]
        levels.append(below)
    return levels[1:]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(distinct: DataFrame, radius: int = 2, shard_limit: int = 2000) -> DataFrame:
    """Links (a, b) that connect all rows of ``distinct`` (id, fp) within ``radius`` bits of each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [p for row in batch.column("members") for p in shard_links(row.as_py(), radius)]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)],
                                             names=["a", "b"])

    rows, links = distinct.withColumn("parent", F.lit(0)), None
    for level, masks in enumerate(_masks(radius)):
        shards = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(i).alias("mask"),
                                    F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                           for i, (p, m) in enumerate(masks)])
        rows = (rows.withColumn("shard", F.explode(shards)).filter(F.col("shard.p") == F.col("parent"))
                .select("id", "fp", F.col("shard.mask").alias("mask"), F.col("shard.bits").alias("bits")))
        sizes = rows.groupBy("mask", "bits").agg(F.count("*").alias("n")).filter("n > 1")
        rows = rows.join(sizes, ["mask", "bits"])
        fits = rows if level == LEVELS - 1 else rows.filter(F.col("n") <= shard_limit)
        found = (fits.groupBy("mask", "bits").agg(F.collect_list(F.struct("id", "fp")).alias("members"))
                 .select("members").mapInArrow(run, "a long, b long"))
        links = found if links is None else links.unionByName(found)
        rows = rows.filter(F.col("n") > shard_limit).select("id", "fp", F.col("mask").alias("parent"))
    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` (smallest doc_id of the group) per row of ``docs``.

    Texts without words, null included, have fingerprint 0 and are linked like
    any other. Rows without a doc_id keep a null component unless a numbered
    document has their fingerprint; rows that repeat a doc_id count as one document.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(found.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    links = fingerprint_links(distinct.filter("id IS NOT NULL").select("id", "fp"), radius)
    components = connected_components(links)
    groups = (distinct.join(components, F.col("id") == F.col("node"), "left")
              .select("fp", F.coalesce("component", "id").alias("component_id")))
    return found.join(groups, "fp", "left").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The first row of each group of near-duplicates in ``docs``; rows that share a doc_id or have none are told apart."""
    rows = keyed(docs)
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle_words, radius)
    dropped = groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("key"))
    return chosen(rows, dropped)[1].select("row.*")
