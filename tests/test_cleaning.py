"""Cleaning helpers, row changes and generic checks."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.contracts import MEMBERS
from shelfwise.operators import changes, cleaning


def test_text_round_trip(spark):
    # made-up extract values: quoted, NULL tokens, two date layouts, masked commas
    raw = spark.createDataFrame([('"C1"', '"Ann; Bo"', "NULL", '"2024-02-29"'),
                                 ('"C2"', '"Cy"', '"x"', '"31/12/2023"'),
                                 ('"C3"', '"Di"', '"y"', '"31/02/2023"')],
                                "member_id string, member_name string, member_address string, reg_date string")
    df = cleaning.strip_qualifiers(raw, raw.columns)
    df = cleaning.null_literals(df, ["member_address"])
    df = cleaning.coerce_types(df, MEMBERS.schema)
    df = cleaning.swap_delimiter(df, "member_name", ";", ",")
    rows = {r.member_id: r for r in cleaning.normalize_table(df, MEMBERS).collect()}
    assert rows["C1"].member_name == "Ann, Bo" and rows["C1"].member_address is None
    assert rows["C1"].reg_date == dt.date(2024, 2, 29) and rows["C2"].reg_date == dt.date(2023, 12, 31)
    assert rows["C3"].reg_date is None


def test_row_changes(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), ("c", 3)], "k string, v int")
    upd = changes.update_where(df, F.col("v") > 1, {"v": F.lit(0)})
    assert sorted(map(tuple, upd.collect()), key=str) == [("a", 1), ("b", None), ("c", 0)]
    kept = changes.delete_where(df, F.col("v") > 1)
    assert sorted(r.k for r in kept.collect()) == ["a", "b"]
    src = spark.createDataFrame([("b", 7), ("z", 9)], "k string, w int")
    merged = changes.update_from(df, src, ["k"], {"v": "w"})
    assert merged.count() == 3 and {r.k: r.v for r in merged.collect()}["b"] == 7
    preview = {(r.change, r.k) for r in changes.preview_change(df, kept).collect()}
    assert preview == {("removed", "c")}
    assert changes.insert_rows(df, src.select("k", F.col("w").alias("v"))).count() == 5


def test_generic_checks(spark):
    from decimal import Decimal

    from shelfwise.operators import integrity
    from shelfwise.plans import reports
    # made-up ids and values, some planted to fail
    df = spark.createDataFrame([("E000000001", "yes", "abc", Decimal("1.00")),
                                ("E1", "Yes", "abcdef", Decimal("123456.00")),
                                ("E000000002\n", None, None, None)],
                               "id string, status string, txt string, price decimal(10,2)")
    assert [r.id for r in integrity.check_pattern(df, "id", "E", 9).collect()] == ["E1", "E000000002\n"]
    assert [r.status for r in integrity.check_domain(df, "status", ["yes", "no"]).collect()] == ["Yes"]
    assert [r.id for r in integrity.check_width(df, {"txt": 5}, {"price": "decimal(6,2)"}).collect()] == ["E1"]
    assert reports.lookup(df, "status", "yes", ["id"]).collect()[0].id == "E000000001"
    keys = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    assert {(r.k, r.occurrences) for r in integrity.check_primary_key(keys, "k").collect()} == {("a", 2), (None, 1)}
