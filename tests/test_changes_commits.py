"""Referential actions and multi-table commits: refusals change nothing, failures publish nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import referential
from shelfwise.sources.sinks import StagedCommit, commit_tables, read_committed

EMP = "emp_id string, emp_name string, position string, salary decimal(8,2), branch_id string"
BRANCH = "branch_id string, manager_id string, branch_address string, contact_no string"
LOANS = ("issued_id string, issued_member_id string, issued_book_name string, issued_date date, "
         "issued_book_isbn string, issued_emp_id string")


@pytest.fixture
def staff(spark):
    # made-up staff, branches and loans
    e = spark.createDataFrame([("E1", "a", None, None, "B1"), ("E2", "b", None, None, "B1"),
                               ("E3", "c", None, None, None)], EMP)
    b = spark.createDataFrame([("B1", "E1", "x", "1"), ("B2", "E2", "y", "2"), ("B3", None, "z", "3")], BRANCH)
    i = spark.createDataFrame([("L1", None, None, None, None, "E1"), ("L1", None, None, None, None, "E1"),
                               ("L2", None, None, None, None, "E3"), ("L3", None, None, None, None, "E9")], LOANS)
    return e, b, i


def test_delete_set_null(staff):
    e, b, i = staff
    log, new = referential.delete_employees_set_null(e, b, i, ["E1", "E9"])
    assert sorted(map(tuple, log.collect()), key=str) == sorted([
        ("employees", "E1", "deleted", None, "E1"), ("branch", "B1", "set_null", "manager_id", "E1"),
        ("issued_status", "L1", "set_null", "issued_emp_id", "E1")], key=str)
    assert [r.emp_id for r in new["employees"].orderBy("emp_id").collect()] == ["E2", "E3"]
    assert new["issued_status"].filter(F.col("issued_emp_id") == "E9").count() == 1
    assert new["issued_status"].count() == 4


def test_rename_carries_and_refuses(staff):
    e, b, i = staff
    log, new = referential.rename_employee_ids(e, b, i, {"E1": "E7", "E2": "E8"})
    assert {(r.table_name, r.row_key, r.new_value) for r in log.collect()} == {
        ("employees", "E1", "E7"), ("employees", "E2", "E8"), ("branch", "B1", "E7"), ("branch", "B2", "E8"),
        ("issued_status", "L1", "E7")}
    assert new["issued_status"].filter(F.col("issued_emp_id") == "E7").count() == 2
    with pytest.raises(referential.ReferentialError):
        referential.rename_employee_ids(e, b, i, {"E1": "E3"})
    with pytest.raises(referential.ReferentialError):
        referential.rename_employee_ids(e, b, i, {"E1": "E5", "E2": "E5"})


def test_failed_commit_publishes_nothing(spark):
    root = tempfile.mkdtemp(prefix="commit-test-")
    good = spark.createDataFrame([(1,)], "x int")
    commit_tables(spark, root, {"a": good, "b": good})
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        commit_tables(spark, root, {"a": spark.createDataFrame([(2,)], "x int"), "b": bad})
    assert [r.x for r in read_committed(spark, root, "a").collect()] == [1]
    staged = StagedCommit(spark, root)
    staged.write("a", spark.createDataFrame([(3,)], "x int"))
    assert [r.x for r in read_committed(spark, root, "a").collect()] == [1]
    staged.finish()
    assert [r.x for r in read_committed(spark, root, "a").collect()] == [3]


def test_generic_delete_and_rename_follow_declared_references(spark):
    from shelfwise.sources.tables import Tables
    import os
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    tables = {n: t[n] for n in ("books", "issued_status", "return_status", "employees", "branch", "members")}
    isbn = t["issued_status"].filter(F.col("issued_book_isbn").isNotNull()).first().issued_book_isbn
    log, new = referential.delete_keys(tables, "books", [isbn])
    assert new["books"].filter(F.col("isbn") == isbn).count() == 0
    assert new["issued_status"].filter(F.col("issued_book_isbn") == isbn).count() == 0
    assert new["issued_status"].count() == t["issued_status"].count()
    assert {r.table_name for r in log.collect()} >= {"books", "issued_status"}
    loan = t["return_status"].filter(F.col("issued_id").isNotNull()).join(
        t["issued_status"].select("issued_id"), "issued_id", "left_semi").first().issued_id
    with pytest.raises(referential.ReferentialError):
        referential.delete_keys(tables, "issued_status", [loan])
    log, new = referential.rename_keys(tables, "books", {isbn: "978-9-999-99999-9"})
    assert new["issued_status"].filter(F.col("issued_book_isbn") == "978-9-999-99999-9").count() == \
        t["issued_status"].filter(F.col("issued_book_isbn") == isbn).count()


def test_changes_keep_checks_that_passed(spark):
    import os

    from shelfwise.operators import integrity
    from shelfwise.sources.tables import Tables
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    tables = {n: t[n] for n in ("books", "employees", "branch", "members", "issued_status", "return_status")}

    def violations(ts):
        summary = integrity.integrity_summary(integrity.integrity_details(ts)).collect()
        return {(r.table_name, r.column_name, r.rule): r.violations for r in summary}

    before = violations(tables)
    _, deleted = referential.delete_keys(tables, "employees", ["E000000002", "E000000003"])
    after_delete = violations({**tables, **deleted})
    _, renamed = referential.rename_keys(tables, "employees", {"E000000001": "E909999991"})
    after_rename = violations({**tables, **renamed})
    for after in (after_delete, after_rename):
        # no check that passed before fails now, and no failing check gains violations
        assert all(key in before and n <= before[key] for key, n in after.items()), (before, after)
