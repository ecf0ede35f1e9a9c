"""Boundary cases on small made-up tables: dates, loan lengths, repeated returns, fences, empty input."""

import datetime as dt
from decimal import Decimal

from shelfwise.operators import integrity
from shelfwise.plans import reports

MEMBERS = "member_id string, member_name string, member_address string, reg_date date"
ISSUED = ("issued_id string, issued_member_id string, issued_book_name string, issued_date date, "
          "issued_book_isbn string, issued_emp_id string")
RETURNS = "return_id string, issued_id string, return_book_name string, return_date date, return_book_isbn string"
BOOKS = ("isbn string, book_title string, category string, rental_price decimal(6,2), status string, "
         "author string, publisher string")
EMP = "emp_id string, emp_name string, position string, salary decimal(8,2), branch_id string"
BRANCH = "branch_id string, manager_id string, branch_address string, contact_no string"


def test_tenure_boundaries(spark):
    # made-up registrations around the report date
    m = spark.createDataFrame([("a", "n", "x", dt.date(2024, 12, 31)), ("b", "n", "x", dt.date(2024, 1, 1)),
                               ("c", "n", "x", dt.date(2024, 1, 2)), ("d", "n", "x", None),
                               ("e", "n", "x", dt.date(2024, 2, 29)), ("f", "n", "x", dt.date(2026, 1, 1))], MEMBERS)
    full_year = {r.member_id for r in reports.long_term_members(m, dt.date(2025, 1, 1)).collect()}
    assert full_year == {"b"}
    calendar = {r.member_id for r in reports.prior_year_members(m, dt.date(2025, 1, 1)).collect()}
    assert calendar == {"a", "b", "c", "e"}
    # a year before 1 March 2025 is 1 March 2024, so 29 February 2024 qualifies
    leap = {r.member_id for r in reports.long_term_members(m, dt.date(2025, 3, 1)).collect()}
    assert leap == {"b", "c", "e"}


def test_thirty_days_is_not_overdue(spark):
    # made-up loans of exactly 30 and 31 days, returned and open
    as_of = dt.date(2025, 1, 31)
    issued = spark.createDataFrame([("L30r", "M", None, dt.date(2024, 12, 1), "B", "E"),
                                    ("L31r", "M", None, dt.date(2024, 12, 1), "B", "E"),
                                    ("L30o", "M", None, dt.date(2025, 1, 1), "B", "E"),
                                    ("L31o", "M", None, dt.date(2024, 12, 31), "B", "E"),
                                    ("Lnull", "M", None, None, "B", "E")], ISSUED)
    returns = spark.createDataFrame([("R1", "L30r", None, dt.date(2024, 12, 31), None),
                                     ("R2", "L31r", None, dt.date(2025, 1, 1), None)], RETURNS)
    members = spark.createDataFrame([("M", "n", "x", None)], MEMBERS)
    books = spark.createDataFrame([("B", "t", "c", Decimal("1.00"), "yes", "a", "p")], BOOKS)
    got = {r.issued_id: r.overdue_period for r in
           reports.overdue_loans(issued, returns, members, books, as_of).collect()}
    assert got == {"L31r": 31, "L31o": 31}
    activity = reports.member_activity(members, issued, returns, books, as_of).first()
    assert (activity.loans, activity.open_loans, activity.overdue_loans) == (5, 3, 2)


def test_branch_report_counts_each_return_row(spark):
    # made-up: one loan returned twice, one open, a branch without loans, a loan of a deleted copy
    issued = spark.createDataFrame([("L1", "M", None, dt.date(2024, 1, 1), "B1", "E1"),
                                    ("L1", "M", None, dt.date(2024, 1, 1), "B1", "E1"),
                                    ("L2", "M", None, dt.date(2024, 1, 1), "B1", "E1"),
                                    ("L3", "M", None, dt.date(2024, 1, 1), "GONE", "E1")], ISSUED)
    returns = spark.createDataFrame([("R1", "L1", None, None, None), ("R2", "L1", None, None, None)], RETURNS)
    emp = spark.createDataFrame([("E1", "Ann", None, None, "BR1"), ("E2", "Bo", None, None, "BR2")], EMP)
    branch = spark.createDataFrame([("BR1", "E2", "x", "1"), ("BR2", None, "y", "2")], BRANCH)
    books = spark.createDataFrame([("B1", "t", "c", Decimal("2.50"), "no", "a", "p")], BOOKS)
    rows = reports.branch_performance(issued, returns, emp, branch, books).collect()
    assert [tuple(r) for r in rows] == [("BR1", "Bo", 3, 2, Decimal("7.50"))]


def test_value_on_a_fence_is_kept(spark):
    # made-up prices: quartiles 2 and 4, fences -1 and 7
    books = spark.createDataFrame([(f"b{i}", "t", "c", Decimal(p), "yes", "a", "p")
                                   for i, p in enumerate(["1", "2", "3", "4", "5", "7", "7.01"])], BOOKS)
    fences = reports.iqr_fence_table(books, spark.createDataFrame([], EMP)).collect()
    price = [r for r in fences if r.table_name == "books"][0]
    assert (price.q1, price.q3, price.lower_fence, price.upper_fence) == (2.5, 6.0, -2.75, 11.25)
    # six zeros: both quartiles and both fences are 0, so the zeros lie exactly on the fences
    books = spark.createDataFrame([(f"b{i}", "t", "c", Decimal(p), "yes", "a", "p")
                                   for i, p in enumerate(["0"] * 6 + ["10", "-0.01"])], BOOKS)
    f = reports.iqr_fence_table(books, spark.createDataFrame([], EMP)).collect()[0]
    out = {r.isbn for r in reports.price_outliers(books).collect()}
    assert (f.lower_fence, f.upper_fence) == (0.0, 0.0) and out == {"b6", "b7"}


def test_all_null_column_and_empty_tables(spark):
    books = spark.createDataFrame([("b1", None, None, None, None, None, None),
                                   ("b2", None, None, None, None, None, None)], BOOKS)
    empty = {name: spark.createDataFrame([], schema) for name, schema in
             [("employees", EMP), ("branch", BRANCH), ("members", MEMBERS), ("issued_status", ISSUED),
              ("return_status", RETURNS)]}
    tables = {"books": books, **empty}
    nulls = {(r.table_name, r.column_name): r.null_count for r in integrity.null_profile(tables).collect()}
    assert nulls[("books", "category")] == 2 and nulls[("books", "isbn")] == 0
    assert nulls[("issued_status", "issued_id")] == 0
    assert integrity.duplicate_keys(tables).count() == 0
    assert reports.average_price(books).first().avg_price is None
    assert reports.high_rental_books(books).count() == 0
    assert reports.branch_performance(empty["issued_status"], empty["return_status"], empty["employees"],
                                      empty["branch"], books).count() == 0


def test_keys_move_to_small_parts_before_they_are_counted(spark, capsys):
    # made-up keys: one stored three times, one missing
    books = spark.createDataFrame([(k, None, None, None, None, None, None) for k in ("a", "a", "a", "b", None)], BOOKS)
    empty = {name: spark.createDataFrame([], schema) for name, schema in
             [("employees", EMP), ("branch", BRANCH), ("members", MEMBERS), ("issued_status", ISSUED),
              ("return_status", RETURNS)]}
    found = integrity.duplicate_keys({"books": books, **empty})
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan[plan.index("Exchange"):]
    assert {tuple(r) for r in found.collect()} == {("books", "a", 3), ("books", None, 1)}
