"""Language-model scores: counts against plain counting, probabilities that add up, and held-out likelihood."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import maxent
from tests.llm.rows import ODD_TEXTS, documents


def speech(seed, n):
    """Made-up text in one of two languages; both share no words."""
    rng = random.Random(seed)
    words = [f"{'ab'[seed % 2]}{k}{'xyz'[k % 3]}" for k in range(60)]
    return " ".join(rng.choices(words, [1 / (k + 1) for k in range(60)], k=n)) + (" New" if seed % 9 == 0 else f" word{seed}")


@pytest.mark.parametrize("listed", [300_000, 20])
def test_scores(spark, monkeypatch, listed):
    monkeypatch.setattr(maxent, "FREQUENT", listed)
    texts = [*ODD_TEXTS, *(speech(i, 120) for i in range(240))]
    held = F.col("doc_id") % 5 == 2
    rows = maxent.score_documents(documents(spark, texts), held).collect()
    words = [(t or "").encode().lower().split() for t in texts]
    training = [w for i, w in enumerate(words) if i % 5 != 2]
    counts = Counter(x for w in training for x in w)
    n, v = sum(counts.values()) + len(training), len(counts) + 1
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        own = [counts[x] for x in words[r.doc_id]] + [len(training)]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 5 == 2, len(own), sum(c > 0 for c in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((c + 1) / (n + v + 1)) for c in own))
        assert r.score < 0
    unseen = [r for r in rows if r.held_out and r.doc_id >= len(ODD_TEXTS)]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_chances_add_up_to_one():
    rng = np.random.default_rng(5)
    model = maxent.Model(rng.permutation(maxent.UNITS), rng.integers(0, 50, maxent.UNITS))
    model.weights = rng.normal(0, 1, model.weights.shape).astype(np.float32)
    lines = np.stack([np.array([7, 99, 2000, unit]) for unit in range(maxent.UNITS)])
    assert sum(10 ** model.log10(line)[0] for line in lines) == pytest.approx(1, abs=1e-4)


def test_no_documents(spark):
    empty = documents(spark, ["a"]).limit(0)
    assert maxent.score_documents(empty, F.lit(False)).count() == 0
    alone = maxent.score_documents(documents(spark, ["a b", None]), F.lit(True)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in sorted(alone)] == [(3, 0, 0), (1, 0, 0)]
