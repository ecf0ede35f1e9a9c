"""Benchmark leaks against plain search, and grades on held-out documents."""

import random

from pyspark.sql import functions as F

from shelfwise.llm import ordinal
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_subsequence(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_grades_of_held_out_documents(spark):
    # made-up ratings: grade 0 texts hold one of three rude invented words, grade 1 texts are full of symbols
    rng = random.Random(4)
    texts, grades = [], []
    for i in range(900):
        words, grade = prose(i, 60).split(), i % 3
        if grade == 0:
            words[rng.randrange(60)] = rng.choice(["grobnik", "flumpt", "zarko"])
        elif grade == 1:
            words = [w + "%%%" for w in words]
        texts.append(" ".join(words))
        grades.append(grade)
    docs = documents(spark, [*texts, *ODD_TEXTS])
    ratings = spark.createDataFrame([*enumerate(grades[:600]), (601, None)], "doc_id long, grade int")
    verdicts = {"kept": 1, "good": 2, "better": 3}  # nothing was rated better
    rows = {r.doc_id: r for r in ordinal.grade_documents(docs.unionByName(docs), ordinal.fit_grades(docs, ratings), verdicts).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    assert all(a >= b for r in rows.values() for a, b in [r.p_above])
    held_out = range(600, 900)
    assert sum(round(rows[i].expected_grade) == grades[i] for i in held_out) >= 0.95 * len(held_out)
    assert sum(rows[i].kept == (grades[i] > 0) for i in held_out) >= 0.95 * len(held_out)
    assert sum(rows[i].good == (grades[i] > 1) for i in held_out) >= 0.95 * len(held_out)
    assert not any(r.better for r in rows.values())
    unrated = ordinal.fit_grades(docs, ratings.filter(F.lit(False)))
    assert ordinal.grade_documents(docs.filter(F.lit(False)), unrated, verdicts).count() == 0
