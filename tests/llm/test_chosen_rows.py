"""Rows picked by key where they stand."""

from pyspark.sql import functions as F

from shelfwise.llm import simhash
from shelfwise.llm.tables import chosen, keyed
from tests.llm.rows import documents, prose


def test_chosen_rows_are_those_with_a_key(spark):
    rows = keyed(spark.range(0, 100_000, 1, 3))  # a bitmap holds 32,768 keys
    picked = rows.filter("row.id % 7 = 0 OR row.id BETWEEN 32760 AND 32775")
    found, others = (df.select("row.id") for df in chosen(rows, picked.select("key").unionByName(picked.select("key"))))
    wanted = {i for i in range(100_000) if i % 7 == 0 or 32760 <= i <= 32775}
    assert sorted(r.id for r in found.collect()) == sorted(wanted)
    assert sorted(r.id for r in others.collect()) == [i for i in range(100_000) if i not in wanted]
    assert chosen(rows, rows.select("key").filter(F.lit(False)))[1].count() == 100_000


def test_texts_stay_where_they_are_when_duplicates_are_many(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # no list of keys counts as small
    try:
        simhash.keep_one_per_group(documents(spark, [prose(1, 90), prose(2, 90), prose(1, 90)])).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
