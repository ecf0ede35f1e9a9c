"""Made-up texts for the corpus tests: invented words, copies, and odd rows."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", "   \n\t ", "one", "two words", "é" * 40, "a\xa0b\x1cc", "x " * 3000, "\n".join(["same line"] * 30)]


def prose(seed: int, n: int) -> str:
    """``n`` invented words, in sentences."""
    rng = random.Random(seed)
    parts = ["ka", "lo", "mi", "ren", "tu", "vas", "é", "no", "sil", "du"]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(w + "." * (rng.random() < 0.1) for w in words)


def documents(spark, texts):
    """Rows (doc_id, text), with columns whose names could clash with the operators' own."""
    rows = [(i, t, "x", 7, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, first string, n int, component long")
