"""The stages from documents to sequences, one after the other."""

import pytest

import corpus_pipeline
from tests.llm.rows import prose


def test_each_stage_takes_effect(spark, tmp_path):
    item, passage = prose(900, 30), prose(901, 80)
    texts = [prose(1, 200), prose(2, 200), prose(1, 200), None, "too short", "again and again " * 50, f"{prose(3, 90)} {item} {prose(4, 40)}",
             f"{prose(5, 90)} {passage}", f"{passage} {prose(6, 90)}"]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {0, 1, 7, 8}
    whole = {p.doc_id: p.doc_tokens for p in pieces}
    assert whole[8] < 0.8 * whole[7]  # the second copy of the passage is cut


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, tmp_path, monkeypatch):
    texts = ["a", "b", None, "c"]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    calls, broken = [], [True]

    def stage(name):
        def drop_first(spark, docs, folder):
            calls.append(name)
            if name == "third" and broken:
                raise RuntimeError(broken.pop())
            return docs.filter(docs.doc_id > len(set(calls)) - 1)
        return name, drop_first

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(n) for n in ("first", "second", "third")])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), "stopped")
    assert [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path), "stopped").collect()] == [3]
    assert calls == ["first", "second", "third", "third"]
    assert [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [3]
    assert len(calls) == 7
