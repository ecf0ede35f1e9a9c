"""Repetition rules and repeated passages against plain counting."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfwise.llm import repetition, suffixes
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = r"[^\x20\x09-\x0d]+"


def plain_measures(text):
    words = re.findall(WORD, text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        covered |= {i, i + 1, i + 2} if often[w] > 1 else set()
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def test_measures_and_verdicts(spark):
    sentence = prose(7, 12)
    texts = [*ODD_TEXTS, "a b c a b c", "\n é \n é \n%%% |", prose(1, 400), prose(2, 60) + "\n" + prose(2, 60),
             "\n".join(prose(i, 9) for i in range(20)), f"{sentence}\n{prose(8, 90)}\n{sentence}"]
    rows = {r.doc_id: r for r in repetition.repetition_rules(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        plain = plain_measures(text)
        assert {k: rows[i][k] for k in plain} == plain
        failed = plain["n_words"] < 50 or 2 * plain["n_repeat_words"] > plain["n_words"]
        assert rows[i].base_failed == failed and not (failed and rows[i].kept)
    n = len(ODD_TEXTS)
    assert [rows[i].kept for i in range(n + 2, n + 6)] == [True, False, True, True]
    kept = repetition.keep_unrepetitive(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in rows if rows[i].kept]
    assert repetition.keep_unrepetitive(kept.filter(F.lit(False))).count() == 0


def plain_repeats(texts, length=50):
    """Words that lie in a window which an earlier place has too."""
    seen, covered = set(), defaultdict(set)
    for i, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        for a in range(len(words) - length + 1):
            window = tuple(words[a:a + length])
            if window in seen:
                covered[i].update(range(a, a + length))
            seen.add(window)
    return covered


def corpus():
    a, b, c = prose(11, 300), prose(12, 200), prose(13, 120)
    part = lambda text, i, j: " ".join(text.split()[i:j])
    return [*ODD_TEXTS, a, b, c,
            f"{prose(14, 70)} {part(a, 40, 95)} {prose(15, 33)}",  # 55 shared words
            f"{prose(16, 20)} {part(a, 60, 109)} {prose(17, 20)}",  # 49, too few
            f"{part(a, 100, 180)} {part(b, 10, 90)}", f"{prose(18, 90)}\n{part(a, 45, 140)}", a, a + " more", b.replace("ka", "ko", 3),
            f"{part(c, 0, 60)} {prose(19, 15)} {part(c, 0, 60)}",
            *(f"{prose(30 + i, 10 + i)} {part(c, 20, 75)} {prose(60 + i, 40)}" for i in range(12))]


def test_passages_cover_all_repeated_windows(spark):
    texts = corpus()
    found, covered = suffixes.repeated_passages(documents(spark, texts)).collect(), defaultdict(set)
    for r in found:
        assert r.n_words >= 50 and (r.first_doc_id, r.first_word) < (r.doc_id, r.start_word)
        words, first = re.findall(WORD, texts[r.doc_id]), re.findall(WORD, texts[r.first_doc_id])
        assert words[r.start_word:r.start_word + 50] == first[r.first_word:r.first_word + 50]
        covered[r.doc_id].update(range(r.start_word, r.start_word + r.n_words))
    assert covered == plain_repeats(texts)


def test_rows_that_share_an_id_are_told_apart(spark):
    unique, good, bad = prose(41, 150), prose(42, 150), "same words " * 60
    docs = spark.createDataFrame([(1, f"{good} {prose(43, 20)}", 1), (1, unique, 2), (None, f"{prose(44, 20)} {good}", 3), (1, bad, 4), (None, bad, 5)],
                                 "doc_id long, text string, passages int")
    kept = repetition.keep_unrepetitive(docs)
    assert sorted(r.passages for r in kept.collect()) == [1, 2, 3]
    texts = {r.passages: r.text for r in suffixes.cut_repeats(kept).collect()}
    assert texts[2] == unique and sum(good in t for t in texts.values()) == 1 and len(texts) == 3


def test_one_copy_of_each_passage_stays(spark):
    texts, docs = corpus(), documents(spark, corpus()).withColumn("n_chars", F.length("text"))
    covered = plain_repeats(texts)
    left = suffixes.cut_repeats(docs)
    assert left.columns == docs.columns
    rows = {r.doc_id: r for r in left.collect()}
    for i, text in enumerate(texts):
        words = [w for k, w in enumerate(re.findall(WORD, text or "")) if k not in covered[i]]
        if covered[i] and not words:
            assert i not in rows
        elif covered[i]:
            assert re.findall(WORD, rows[i].text) == words and rows[i].n_chars == len(rows[i].text)
        else:
            assert rows[i].text == text
    assert not plain_repeats([rows[i].text for i in sorted(rows)]).keys() & {len(ODD_TEXTS), len(ODD_TEXTS) + 1}
    assert suffixes.cut_repeats(docs.filter(F.lit(False))).count() == 0
    assert suffixes.cut_repeats(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == len(rows)


def test_few_passages_move_to_the_texts(spark, capsys):
    suffixes.cut_repeats(documents(spark, corpus())).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
