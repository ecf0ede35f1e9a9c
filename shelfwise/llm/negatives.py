"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

An anchor's positives are the rows of its own label that are most like it. Its
hard negatives are rows of other labels whose likeness lies in a window below
that of a positive: close enough to teach something, not so close that the label
is in doubt. Likeness is the inner product of vectors of whole numbers.

Rows are dealt into blocks of bounded size, anchors into groups, and each task
searches one block for one group. A block has one sorted list per dimension. An
anchor reads all lists at once, each from the end where its own component's sign
promises the highest products, and scores every row when it first meets it. The
products at the present depth bound the score of all rows not met yet; the search
ends when that bound lies below what every window still accepts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored

#: Rows searched by one task, and anchors that it searches for.
BLOCK_ROWS, GROUP_ANCHORS = 20_000, 2_000
#: Components become multiples of 1 / SCALE, held within LIMIT so that scores stay exact.
SCALE, LIMIT = 256, 1 << 20
#: Entries read from each list before the first look at the bound; the depth doubles after each.
FIRST_DEPTH = 64


class SortedLists:
    """Vectors with one list per dimension, which holds the rows in ascending order of that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = vectors.argsort(axis=0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the first ``k`` allowed rows of each window (lowest score, highest score).

        Higher scores come first, equal ones by id.
        """
        n, up, down = len(self.ids), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, rows, scores = np.zeros(n, bool), np.zeros(0, np.int64), np.zeros(0)
        start, depth = 0, min(FIRST_DEPTH, n)
        while True:
            fresh = np.zeros(n, bool)
            fresh[self.order[n - depth:n - start, up]] = True
            fresh[self.order[start:depth, down]] = True
            fresh &= ~met
            met |= fresh
            new = np.flatnonzero(fresh & allowed)
            rows, scores = np.append(rows, new), np.append(scores, self.vectors[new] @ anchor)
            if depth == n or met.all():
                break
            bound = (self.vectors[self.order[n - depth, up], up] @ anchor[up]
                     + self.vectors[self.order[depth - 1, down], down] @ anchor[down])
            if all(bound < low or self._full(scores, low, high, k, bound) for low, high in windows):
                break
            start, depth = depth, min(2 * depth, n)
        if not (len(up) or len(down)):  # no list promises anything: every row scores zero
            rows, scores = np.flatnonzero(allowed), np.zeros(int(allowed.sum()))
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]]
            found.append((self.ids[rows[first]], scores[first]))
        return found

    @staticmethod
    def _full(scores: np.ndarray, low: float, high: float, k: int, bound: float) -> bool:
        """Whether ``k`` rows of the window score more than ``bound``, so that no row still to come can enter."""
        return np.count_nonzero((scores > bound) & (scores >= low) & (scores <= high)) >= k


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that can be compared.

    A component x becomes floor(256 * x). Rows with a null id or label, a null
    vector or a component that is null or not finite are left out. Rows that
    share an id count as one, the smallest. Shorter vectors are filled up with zeros.
    """
    def usable(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN counts as larger than infinity

    def whole(x: Column) -> Column:
        return F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x * SCALE))).cast("int")

    vector = F.col("embedding").cast("array<double>")
    kept = (rows.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))
            .filter(F.forall("vector", usable)).withColumn("vector", F.transform("vector", whole)))
    return kept.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The column ``vector`` as float64, which holds these whole numbers and their products exactly."""
    lists = table.column("vector").combine_chunks()
    lengths, out = np.diff(lists.offsets.to_numpy()), np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _search(anchors: DataFrame, rows: DataFrame, blocks: int, groups: int, width: int, columns: str,
            look: Callable[[SortedLists, np.ndarray, dict, np.ndarray], list[tuple]]) -> DataFrame:
    """What ``look`` finds for every anchor in every block of rows."""
    names = [c.split()[0] for c in columns.split(", ")]

    def run(wanted: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(wanted) and len(block):
            lists = SortedLists(block.column("vec_id").to_numpy(), _matrix(block, width))
            labels = block.column("label").to_numpy()
            for anchor, vector in zip(wanted.drop_columns(["vector"]).to_pylist(), _matrix(wanted, width)):
                found += look(lists, labels, anchor, vector)
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * len(names))], names=names)

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    wanted = anchors.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("block", numbers(blocks))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("group", numbers(groups))
    return wanted.groupBy("block", "group").cogroup(dealt.groupBy("block", "group")).applyInArrow(run, columns)


def _first(found: DataFrame, keys: list[str], other: str, k: int) -> DataFrame:
    """The first ``k`` rows per key, with their ``rank`` from 1: highest ``score`` first, equal ones by ``other``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of an anchor's first ``positives`` rows of its own label.

    ``embeddings`` has vec_id, embedding and label; ``anchors`` says which rows
    are anchors. A negative has another label and between ``lowest`` and
    ``highest`` percent of the positive's score. Anchors alone in their label, and
    positives with a score below zero, have none. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. :func:`whole_vectors` says which rows take part.
    """
    rows = stored(whole_vectors(embeddings), "vectors")
    wanted = rows.filter(anchors).toDF(*rows.columns)  # new columns, since Spark can't tell those of one table apart
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    grid = -(-max(n, 1) // BLOCK_ROWS), -(-max(wanted.count(), 1) // GROUP_ANCHORS), width

    def alike(lists: SortedLists, labels: np.ndarray, anchor: dict, vector: np.ndarray) -> list[tuple]:
        allowed = (labels == anchor["label"]) & (lists.ids != anchor["vec_id"])
        (ids, scores), = lists.best(vector, allowed, [(-np.inf, np.inf)], positives)
        return [(anchor["vec_id"], int(i), int(s)) for i, s in zip(ids, scores)]

    def hard(lists: SortedLists, labels: np.ndarray, anchor: dict, vector: np.ndarray) -> list[tuple]:
        likes = anchor["positives"]
        windows = [(-(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in likes]
        found = lists.best(vector, labels != anchor["label"], windows, negatives)
        return [(anchor["vec_id"], p["positive_id"], p["score"], int(i), int(s))
                for p, (ids, scores) in zip(likes, found) for i, s in zip(ids, scores)]

    near = _first(_search(wanted, rows, *grid, "vec_id long, positive_id long, score long", alike),
                  ["vec_id"], "positive_id", positives)
    near = near.filter("score >= 0").groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    found = _search(wanted.join(near, "vec_id"), rows, *grid,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, score long", hard)
    return (_first(found, ["anchor_id", "positive_id"], "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")))
