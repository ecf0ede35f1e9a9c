"""Reports over the whole loan history: fines, stock turnover, overlapping loans and retention."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import date_lit, month_start
from shelfwise.functions.scans import sum_before
from shelfwise.operators.loans import distinct_loans, loans_by_branch, returns_per_loan

MONEY = "decimal(18,2)"


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per payment; rows that share a ``payment_id`` are complete copies."""
    return payments.select("payment_id", "issued_id", "paid_on", "amount").distinct()


def unmatched_payments(payments: DataFrame, issued: DataFrame) -> DataFrame:
    """Payments that name no existing loan, to be clarified by hand."""
    return distinct_payments(payments).join(issued.select("issued_id"), "issued_id", "left_anti")


def member_fines(issued: DataFrame, returns: DataFrame, payments: DataFrame, as_of: dt.date, free_days: int = 30,
                 daily_rate: Decimal = Decimal("0.50")) -> DataFrame:
    """Late loans, fines, payments and what is outstanding, per member with a fine or a payment.

    A loan costs ``daily_rate`` for each day past ``free_days`` until its
    earliest return, or ``as_of`` while it is out. Payments count for the loan
    they name, whatever their date; refunds are negative.
    """
    loans = distinct_loans(issued.select("issued_id", "issued_member_id", "issued_date"))
    paid = (distinct_payments(payments).filter(F.col("issued_id").isNotNull())
            .groupBy("issued_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("paid")))
    end = F.coalesce("first_return_date", date_lit(as_of))
    late_days = F.greatest(F.lit(0), F.coalesce(F.datediff(end, "issued_date") - free_days, F.lit(0)))
    charged = (loans.join(returns_per_loan(returns), "issued_id", "left").join(paid, "issued_id", "left")
               .withColumn("late_days", late_days).filter((F.col("late_days") > 0) | F.col("paid").isNotNull()))
    fined = (F.sum("late_days") * F.lit(daily_rate)).cast(MONEY)
    total_paid = F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY)
    return (charged.groupBy(F.col("issued_member_id").alias("member_id"))
            .agg(F.count_if(F.col("late_days") > 0).alias("late_loans"), fined.alias("fined"), total_paid.alias("paid"))
            .withColumn("outstanding", (F.col("fined") - F.col("paid")).cast(MONEY)))


def branch_stock_turnover(issued: DataFrame, employees: DataFrame, placements: DataFrame,
                          first: dt.date = dt.date(2016, 1, 1), last: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Loans, copies held at the end of the month, and loans per copy, per branch and month.

    Only a copy's last placement of each month matters, so placements are
    reduced to one row per copy and month before they are put in order.
    """
    loans = distinct_loans(issued.select("issued_id", "issued_date", "issued_emp_id")
                           .filter(F.col("issued_date").between(date_lit(first), date_lit(last))))
    lent = (loans_by_branch(loans, employees).groupBy("branch_id", month_start("issued_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("loans")))

    month = F.greatest(month_start("placed_on"), date_lit(first))
    standing = (placements.filter(F.col("isbn").isNotNull() & (F.col("placed_on") <= date_lit(last)))
                .groupBy("isbn", month.alias("month"))
                .agg(F.max(F.struct("placed_on", "placement_id", "branch_id"))["branch_id"].alias("branch_id")))
    until = F.lead("month").over(Window.partitionBy("isbn").orderBy("month"))  # a row per month at most
    moves = (standing.withColumn("until", until).filter(F.col("branch_id").isNotNull())
             .select("branch_id", F.explode(F.array(F.struct(F.col("month"), F.lit(1).alias("change")),
                                                    F.struct(F.col("until").alias("month"), F.lit(-1).alias("change"))))
                     .alias("move")).filter(F.col("move.month").isNotNull())
             .groupBy("branch_id", F.col("move.month").alias("month")).agg(F.sum("move.change").alias("change")))

    # from here on there is a row per branch and month at most
    both = (lent.withColumn("change", F.lit(0)).unionByName(moves.withColumn("loans", F.lit(0)))
            .groupBy("branch_id", "month").agg(F.sum("loans").alias("loans"), F.sum("change").alias("change")))
    months = F.explode(F.sequence(date_lit(first), month_start(date_lit(last)), F.expr("interval 1 month")))
    grid = both.select("branch_id").distinct().select("branch_id", months.alias("month"))
    so_far = Window.partitionBy("branch_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(both, ["branch_id", "month"], "left")
            .select("branch_id", "month", F.coalesce("loans", F.lit(0)).alias("loans"),
                    F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("copies"))
            .filter((F.col("loans") > 0) | (F.col("copies") > 0))
            .withColumn("loans_per_copy", F.when(F.col("copies") > 0, F.col("loans") / F.col("copies"))))


def overlapping_loans(issued: DataFrame, returns: DataFrame) -> DataFrame:
    """Loans made while earlier loans of the same copy were still out, with the number of those.

    A loan goes out at its place in the copy's history and comes back at the
    start of its return day. The balance of both just before a loan is what
    was still out, so no two loans need to be compared.
    """
    loans = distinct_loans(issued.select("issued_id", "issued_date", F.col("issued_book_isbn").alias("isbn"))).filter(
        F.col("issued_date").isNotNull() & F.col("isbn").isNotNull())
    ended = loans.join(returns_per_loan(returns), "issued_id", "left")
    # a loan returned on its first day or before it is never out for another one
    out = F.col("first_return_date").isNull() | (F.col("first_return_date") > F.col("issued_date"))
    went = F.struct(F.col("issued_date").alias("day"), F.col("issued_id"), out.cast("long").alias("change"))
    came_back = F.struct(F.col("first_return_date").alias("day"), F.lit(None).cast("string").alias("issued_id"),
                         F.lit(-1).cast("long").alias("change"))
    history = (ended.select("isbn", F.explode(F.array(went, F.when(out & F.col("first_return_date").isNotNull(), came_back)))
                            .alias("e")).filter(F.col("e").isNotNull()).select("isbn", "e.*"))
    # nulls sort first: returns of a day precede its loans
    counted = sum_before(history, ["isbn"], month_start("day"), ["day", "issued_id"], "change", "still_out")
    return (counted.filter(F.col("issued_id").isNotNull() & (F.col("still_out") > 0))
            .select("issued_id", "isbn", F.col("day").alias("issued_date"), "still_out"))


def member_retention(members: DataFrame, issued: DataFrame) -> DataFrame:
    """Share of each registration year's members who borrowed in each later year."""
    cohorts = members.filter(F.col("reg_date").isNotNull()).select("member_id", F.year("reg_date").alias("cohort_year"))
    sizes = cohorts.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    years = (issued.filter(F.col("issued_date").isNotNull())
             .select(F.col("issued_member_id").alias("member_id"), F.year("issued_date").alias("activity_year")).distinct())
    active = (years.join(cohorts, "member_id").filter(F.col("activity_year") >= F.col("cohort_year"))
              .groupBy("cohort_year", "activity_year").agg(F.count(F.lit(1)).alias("active_members")))
    return (active.join(sizes, "cohort_year")
            .select("cohort_year", "activity_year", "cohort_size", "active_members",
                    (F.col("active_members") / F.col("cohort_size")).alias("active_share")))


# Reference SQL (DuckDB) for the same reports, written as plain definitions.

MEMBER_FINES_SQL = """
WITH l AS (SELECT DISTINCT issued_id, issued_member_id, issued_date FROM issued_status),
r AS (SELECT issued_id, min(return_date) AS back FROM return_status GROUP BY issued_id),
p AS (SELECT issued_id, sum(coalesce(amount, 0)) AS paid FROM (SELECT DISTINCT * FROM fine_payments) GROUP BY issued_id),
f AS (SELECT l.issued_member_id AS member_id, p.issued_id IS NOT NULL AS has_payment, coalesce(p.paid, 0) AS paid,
             greatest(0, coalesce(date_diff('day', l.issued_date, coalesce(r.back, DATE '2025-01-01')) - 30, 0)) AS days
      FROM l LEFT JOIN r ON r.issued_id = l.issued_id LEFT JOIN p ON p.issued_id = l.issued_id)
SELECT member_id, count(*) FILTER (WHERE days > 0) AS late_loans, (sum(days) * 0.50)::DECIMAL(18,2) AS fined,
       sum(paid)::DECIMAL(18,2) AS paid, (sum(days) * 0.50 - sum(paid))::DECIMAL(18,2) AS outstanding
FROM f GROUP BY member_id HAVING bool_or(days > 0 OR has_payment)
"""

BRANCH_STOCK_TURNOVER_SQL = """
WITH m AS (SELECT unnest(generate_series(DATE '2016-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
l AS (SELECT e.branch_id, date_trunc('month', i.issued_date)::DATE AS month, count(DISTINCT i.issued_id) AS loans
      FROM issued_status i JOIN employees e ON e.emp_id = i.issued_emp_id WHERE e.branch_id IS NOT NULL GROUP BY ALL),
p AS (SELECT branch_id, placed_on, lead(placed_on) OVER (PARTITION BY isbn ORDER BY placed_on, placement_id) AS until
      FROM copy_placements WHERE isbn IS NOT NULL AND placed_on IS NOT NULL),
c AS (SELECT p.branch_id, m.month, count(*) AS copies FROM m JOIN p
      ON p.placed_on <= last_day(m.month) AND (p.until IS NULL OR p.until > last_day(m.month))
      WHERE p.branch_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(l.branch_id, c.branch_id) AS branch_id, coalesce(l.month, c.month) AS month, coalesce(loans, 0) AS loans,
       coalesce(copies, 0) AS copies, CASE WHEN copies > 0 THEN coalesce(loans, 0) / copies END AS loans_per_copy
FROM (SELECT l.* FROM l JOIN m USING (month)) l FULL JOIN c ON c.branch_id = l.branch_id AND c.month = l.month
"""

OVERLAPPING_LOANS_SQL = """
WITH r AS (SELECT issued_id, min(return_date) AS back FROM return_status GROUP BY issued_id),
l AS (SELECT DISTINCT i.issued_id, i.issued_book_isbn AS isbn, i.issued_date, r.back
      FROM issued_status i LEFT JOIN r ON r.issued_id = i.issued_id
      WHERE i.issued_date IS NOT NULL AND i.issued_book_isbn IS NOT NULL)
SELECT b.issued_id, b.isbn, b.issued_date, count(*) AS still_out
FROM l b JOIN l a ON a.isbn = b.isbn AND (a.issued_date, a.issued_id) < (b.issued_date, b.issued_id)
WHERE a.back IS NULL OR a.back > b.issued_date GROUP BY ALL
"""

MEMBER_RETENTION_SQL = """
WITH c AS (SELECT member_id, year(reg_date)::INTEGER AS cohort_year FROM members WHERE reg_date IS NOT NULL),
a AS (SELECT c.cohort_year, year(i.issued_date)::INTEGER AS activity_year, count(DISTINCT c.member_id) AS active_members
      FROM c JOIN issued_status i ON i.issued_member_id = c.member_id WHERE i.issued_date IS NOT NULL GROUP BY ALL)
SELECT cohort_year, activity_year, cohort_size, active_members, active_members / cohort_size AS active_share
FROM a JOIN (SELECT cohort_year, count(*) AS cohort_size FROM c GROUP BY ALL) USING (cohort_year)
WHERE activity_year >= cohort_year
"""
