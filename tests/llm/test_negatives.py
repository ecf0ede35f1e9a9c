"""Hard negatives against scoring every pair."""

import math
import random

from pyspark.sql import functions as F

from shelfwise.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block int"


def plain(rows, positives=5, k=10):
    usable = {i: (tuple(math.floor(256 * x) for x in v), label) for i, v, label, *_ in rows
              if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][0], usable[b][0]))
    out = []
    for a in (i for i in usable if i % 10 == 0):
        ranked = sorted((-score(a, i), i) for i in usable if i != a)
        for s, p in [(-s, i) for s, i in ranked if usable[i][1] == usable[a][1]][:positives]:
            hard = [(-t, i) for t, i in ranked if usable[i][1] != usable[a][1] and 30 * s <= -100 * t <= 90 * s][:k]
            out += [(a, p, r, i, s, t) for r, (t, i) in enumerate(hard, 1)]
    return sorted(out)


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(negatives, "FIRST_DEPTH", 4)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 120)
    monkeypatch.setattr(negatives, "GROUP_ANCHORS", 15)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    vector = lambda i: [c + rng.gauss(0, 0.1) for c in centres[i % 4]]
    rows = [(i, vector(i), rng.choice([i % 4, i % 3]), "x", 1) for i in range(300)]
    same = vector(1)
    rows += [(i, same, i % 2, "x", 1) for i in range(300, 380)]  # one vector many times: all ties
    rows += [(400, None, 1, "x", 1), (410, same, None, "x", 1), (420, [None] * 6, 1, "x", 1), (430, [math.nan] * 6, 1, "x", 1),
             (440, [math.inf] * 6, 1, "x", 1), (450, [0.0] * 6, 1, "x", 1), (460, [], 2, "x", 1), (470, same, 99, "x", 1),
             (480, [0.5, 0.25], 1, "x", 1), (None, same, 1, "x", 1)]
    rows = [(i, [float(x) if x is not None else None for x in v] if v is not None else None, *rest) for i, v, *rest in rows]
    df = spark.createDataFrame(rows, SCHEMA)
    rows = [tuple(r) for r in df.collect()]  # as stored, in single precision
    found = negatives.hard_negatives(df.unionByName(df.limit(20)), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows)
    assert negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
