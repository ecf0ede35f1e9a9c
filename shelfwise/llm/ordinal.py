"""Quality grades by ordinal regression on hashed text.

Human ratings are grades in order. One weight per hashed token gives a text's
score, shared by all grades, and ascending thresholds cut the scores:
P(grade > k) = sigmoid(score - threshold k). That gives the expected grade and
the chance of reaching any grade, by which documents are selected.

The model is fitted on at most ``max_rows`` rated documents, the ones of
smallest hash; every document is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import slices

BUCKETS = 1 << 20
#: Words, and runs of other characters.
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")
STEM = 5
#: Tokens in fewer rated documents carry no weight.
MIN_DOCUMENTS = 5


def features(text: bytes | None) -> np.ndarray:
    """Hash buckets of the different tokens of a UTF-8 text, and of their stems (the first bytes)."""
    tokens = set(TOKEN.findall((text or b"").lower()))
    tokens |= {t[:STEM] + b"-" for t in tokens if len(t) >= STEM}
    return np.fromiter(map(crc32, tokens), np.int64, len(tokens)) % BUCKETS


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, buckets: np.ndarray) -> np.ndarray:
        """Per threshold, the chance that the grade is above it."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[buckets].sum(), -50, 50)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, steps: int = 300, rate: float = 0.03,
                penalty: float = 0.05) -> OrdinalModel:
    """Weights and ordered thresholds of the greatest penalised likelihood, by Adam over all rows.

    Every grade has the same total weight, so rare grades count. Grades without
    rows leave their thresholds where the neighbours put them. The penalty on
    the weights falls with the square root of the rows, as their noise does.
    """
    levels = max(2, int(grades.max(initial=0)) + 1)
    weights = np.zeros(BUCKETS, np.float32)
    if not len(rows):
        return OrdinalModel(weights, np.arange(levels - 1.0))
    shrink = penalty / np.sqrt(len(rows))
    lengths = np.array([len(r) for r in rows])
    buckets, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), lengths)
    active = np.flatnonzero(np.bincount(buckets, minlength=BUCKETS) >= MIN_DOCUMENTS)
    index = np.full(BUCKETS, -1)
    index[active] = np.arange(len(active))
    column, owner = index[buckets], owner[index[buckets] >= 0]
    column = column[column >= 0]
    importance = 1 / np.maximum(np.bincount(grades, minlength=levels), 1)[grades]
    importance /= importance.sum()
    target = grades[:, None] > np.arange(levels - 1)

    # a first threshold and the logarithms of the gaps between the others keep them in order
    values = np.concatenate([np.zeros(len(active)), [-(levels - 2) / 2], np.zeros(levels - 2)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        w, first, gaps = values[:len(active)], values[len(active)], np.exp(values[len(active) + 1:])
        thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(owner, w[column], len(rows))
        chance = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
        error = (chance - target) * importance[:, None]
        by_threshold = -error.sum(axis=0)
        slope = np.concatenate([np.bincount(column, error.sum(axis=1)[owner], len(active)) + shrink * np.sign(w),
                                [by_threshold.sum()], gaps * np.cumsum(by_threshold[::-1])[::-1][1:]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values = values - rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights[active] = values[:len(active)]
    return OrdinalModel(weights, values[len(active)] + np.concatenate([[0], np.cumsum(np.exp(values[len(active) + 1:]))]))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        found = pa.array([features(t) for t in part.column("text").to_pylist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([part.column("grade"), found], names=["grade", "buckets"])


def fit_grades(docs: DataFrame, ratings: DataFrame, max_rows: int = 10_000) -> OrdinalModel:
    """A model of ``ratings`` (doc_id, grade from 0 up) on the texts of ``docs``; null grades are left out."""
    chosen = (ratings.select("doc_id", F.col("grade").cast("int")).dropna().distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rated = docs.select("doc_id", F.col("text").cast("binary")).join(F.broadcast(chosen), "doc_id")  # max_rows rows
    found = rated.select("grade", "text").mapInArrow(_buckets, "grade int, buckets array<long>").toArrow()
    rows = [np.asarray(r.values) for r in found.column("buckets")]
    return fit_ordinal(rows, found.column("grade").to_numpy())


def grade_documents(docs: DataFrame, model: OrdinalModel, at_least: Mapping[str, int], chance: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``p_above`` (per threshold) and one verdict per entry of ``at_least`` for each row of ``docs``.

    A verdict is true when the chance of its grade or a higher one is ``chance``
    or more; grades above those the model knows are never reached. Null and
    empty texts are scored as texts without tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            above = [model.above(features(t)) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([float(p.sum()) for p in above]),
                                              pa.array(above, pa.list_(pa.float64()))],
                                             names=["doc_id", "expected_grade", "p_above"])

    verdicts = {name: F.coalesce(F.get("p_above", F.lit(grade - 1)) >= chance, F.lit(False)) for name, grade in at_least.items()}
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, expected_grade double, p_above array<double>").withColumns(verdicts))
