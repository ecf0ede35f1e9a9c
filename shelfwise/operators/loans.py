"""Loan views shared by the reports.

``issued_status`` may hold identical copies of a loan row (redelivered
extract lines). Every report counts loans, so copies are removed once, by
key, before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAN_COLUMNS = ["issued_id", "issued_member_id", "issued_date", "issued_book_isbn", "issued_emp_id"]


def distinct_loans(issued: DataFrame) -> DataFrame:
    """One row per ``issued_id``.

    Rows that share an ``issued_id`` are complete copies, so the distinct
    rows of any projection that keeps ``issued_id`` are one row per loan.
    ``distinct`` groups on the projected columns themselves, which Spark runs
    as a hash aggregate with map-side combining; deduplicating by key alone
    would need a sort-based aggregate to carry the other columns.
    """
    return issued.distinct()


def loans_by_branch(loans: DataFrame, employees: DataFrame) -> DataFrame:
    """Loans with ``branch_id``: the branch of the staff account that issued them.

    Loans whose account is unknown or has no branch are dropped. Staff tables
    are small next to loans, so the adaptive planner broadcasts them when
    their runtime size is under the broadcast threshold and falls back to a
    sort-merge join otherwise; the kiosk account's share of loans then goes
    through skew-join splitting.
    """
    staff = employees.select(F.col("emp_id").alias("_emp"), "branch_id").filter(F.col("branch_id").isNotNull())
    return (loans.join(staff, loans["issued_emp_id"] == staff["_emp"], "inner").drop("_emp"))


def returns_per_loan(returns: DataFrame) -> DataFrame:
    """Per ``issued_id``: the number of return rows naming it and its earliest return date."""
    return (returns.filter(F.col("issued_id").isNotNull())
                   .groupBy("issued_id")
                   .agg(F.count(F.lit(1)).alias("return_rows"),
                        F.min("return_date").alias("first_return_date")))


def open_loans(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Loans that no return row names."""
    return loans.join(returns.select("issued_id"), "issued_id", "left_anti")


def loans_per_book(loans: DataFrame) -> DataFrame:
    """Loan counts per ISBN, aggregated before any join so a popular copy costs one row."""
    return loans.groupBy("issued_book_isbn").agg(F.count(F.lit(1)).alias("loans"))
