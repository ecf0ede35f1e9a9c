"""Lending reports: staff, members, stock, loans and branches.

Each report is a function of DataFrames and explicit parameters (the report
date is an argument, never the wall clock). Loans are counted once per
``issued_id`` however often the extract delivered the row. Where a report
joins a large table to another, counts are aggregated first, so a popular
copy or the kiosk account becomes one row before the join.

Each ``*_SQL`` constant states the same report in DuckDB SQL over the
stored tables; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import date_lit, month_start
from shelfwise.functions.stats import (exact_decimal_mean, exact_mean, fence_values, iqr_fences, iqr_outliers,
                                       outside_fences, quantiles, round_half_up)
from shelfwise.operators.loans import distinct_loans, loans_by_branch, loans_per_book, returns_per_loan

DateLike = dt.date | str | None

# ---------------------------------------------------------------- staff

def entity_counts(employees: DataFrame, members: DataFrame, books: DataFrame) -> DataFrame:
    """Stored row counts of the staff, member and book tables."""
    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("entity"), "row_count")
    return one("employees", employees).unionByName(one("members", members)).unionByName(one("books", books))


ENTITY_COUNTS_SQL = """
SELECT 'employees' AS entity, count(*) AS row_count FROM employees
UNION ALL SELECT 'members', count(*) FROM members
UNION ALL SELECT 'books', count(*) FROM books
"""


def distinct_positions(employees: DataFrame) -> DataFrame:
    """Distinct positions as stored, with one null row when a position is missing."""
    return employees.select("position").distinct()


DISTINCT_POSITIONS_SQL = "SELECT DISTINCT position FROM employees"


def headcount_rollup(employees: DataFrame) -> DataFrame:
    """Staff per position plus a grand total.

    A missing position is labelled 'total employees' like the total row;
    ``is_total`` tells the two apart.
    """
    name = F.lit("total employees")
    count = F.count(F.lit(1)).alias("employees")
    positions = (employees.groupBy("position").agg(count)
                 .select(F.coalesce("position", name).alias("position_label"), "employees", F.lit(False).alias("is_total")))
    # an empty table still has its total, which a rollup would leave out
    total = employees.agg(count).select(name.alias("position_label"), "employees", F.lit(True).alias("is_total"))
    return positions.unionByName(total)


HEADCOUNT_ROLLUP_SQL = """
SELECT coalesce(position, 'total employees') AS position_label, count(*) AS employees, false AS is_total
FROM employees GROUP BY position
UNION ALL SELECT 'total employees', count(*), true FROM employees
"""


def average_salary(employees: DataFrame) -> DataFrame:
    """Mean salary rounded half up to two places, from the exact sum."""
    return employees.agg(round_half_up(exact_decimal_mean("salary"), 2, 12).alias("avg_salary"))


AVERAGE_SALARY_SQL = "SELECT round(avg(salary), 2)::DECIMAL(12,2) AS avg_salary FROM employees"


def employee_roster(employees: DataFrame) -> DataFrame:
    """Branch, name and position of every staff member, by branch (missing branch first)."""
    return (employees.select("emp_id", "branch_id", "emp_name", "position")
                     .orderBy(F.asc_nulls_first("branch_id")))


EMPLOYEE_ROSTER_SQL = "SELECT emp_id, branch_id, emp_name, position FROM employees ORDER BY branch_id NULLS FIRST"


def employees_with_manager(employees: DataFrame, branch: DataFrame) -> DataFrame:
    """Every staff member with their branch's details and the branch manager's name."""
    e = employees.select("emp_id", "emp_name", "position", "branch_id")
    b = branch.select(F.col("branch_id").alias("_bid"), "branch_address", "contact_no", "manager_id")
    m = employees.select(F.col("emp_id").alias("_mid"), F.col("emp_name").alias("manager_name"))
    return (e.join(b, e["branch_id"] == b["_bid"], "left")
             .join(m, F.col("manager_id") == m["_mid"], "left")
             .select("emp_id", "emp_name", "position", "branch_id", "branch_address", "contact_no",
                     "manager_id", "manager_name"))


EMPLOYEES_WITH_MANAGER_SQL = """
SELECT e.emp_id, e.emp_name, e.position, e.branch_id, b.branch_address, b.contact_no, b.manager_id,
       m.emp_name AS manager_name
FROM employees e LEFT JOIN branch b ON b.branch_id = e.branch_id
LEFT JOIN employees m ON m.emp_id = b.manager_id
"""


def top_employees(employees: DataFrame, issued: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` accounts that handled most loans; ties go to the smaller ``emp_id``.

    Loans are counted per account before the join, so the kiosk account is
    one row, and the ordered limit keeps only ``k`` rows per task.
    """
    per_account = (distinct_loans(issued.select("issued_id", "issued_emp_id"))
                   .groupBy("issued_emp_id").agg(F.count(F.lit(1)).alias("issues")))
    ranked = (employees.select("emp_id", "emp_name", "branch_id")
              .join(per_account, employees["emp_id"] == per_account["issued_emp_id"], "inner")
              .orderBy(F.desc("issues"), F.asc("emp_id")).limit(k))
    w = Window.orderBy(F.desc("issues"), F.asc("emp_id"))  # over at most k rows
    return ranked.select(F.row_number().over(w).alias("rank"), "emp_id", "emp_name", "issues", "branch_id")


TOP_EMPLOYEES_SQL = """
WITH l AS (SELECT DISTINCT issued_id, issued_emp_id FROM issued_status),
c AS (SELECT e.emp_id, e.emp_name, count(*) AS issues, e.branch_id
      FROM employees e JOIN l ON l.issued_emp_id = e.emp_id GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY issues DESC, emp_id) AS INTEGER) AS rank, emp_id, emp_name, issues, branch_id
FROM c ORDER BY issues DESC, emp_id LIMIT 3
"""


def branch_staff_summary(branch: DataFrame, employees: DataFrame, issued: DataFrame) -> DataFrame:
    """Per branch: head count, salary bill, loans handled and loans per staff member."""
    staff = (employees.filter(F.col("branch_id").isNotNull()).groupBy("branch_id")
             .agg(F.count(F.lit(1)).alias("staff"), F.sum("salary").alias("salary_total")))
    per_account = (distinct_loans(issued.select("issued_id", "issued_emp_id"))
                   .groupBy("issued_emp_id").agg(F.count(F.lit(1)).alias("n")))
    branch_loans = (employees.select("emp_id", "branch_id")
                    .join(per_account, F.col("emp_id") == F.col("issued_emp_id"), "inner")
                    .groupBy("branch_id").agg(F.sum("n").alias("loans")))
    out = (branch.select("branch_id").join(staff, "branch_id", "left").join(branch_loans, "branch_id", "left"))
    staff_n = F.coalesce("staff", F.lit(0)).cast("long")
    loans_n = F.coalesce("loans", F.lit(0)).cast("long")
    return out.select("branch_id", staff_n.alias("staff"),
                      F.col("salary_total").cast("decimal(18,2)").alias("salary_total"),
                      loans_n.alias("loans"),
                      F.when(staff_n > 0, loans_n.cast("double") / staff_n.cast("double")).alias("loans_per_staff"))


BRANCH_STAFF_SUMMARY_SQL = """
WITH s AS (SELECT branch_id, count(*) AS staff, sum(salary) AS salary_total FROM employees GROUP BY branch_id),
l AS (SELECT e.branch_id, count(DISTINCT i.issued_id) AS loans FROM employees e
      JOIN issued_status i ON i.issued_emp_id = e.emp_id GROUP BY e.branch_id)
SELECT b.branch_id, coalesce(s.staff, 0)::BIGINT AS staff, s.salary_total::DECIMAL(18,2) AS salary_total,
       coalesce(l.loans, 0)::BIGINT AS loans,
       CASE WHEN coalesce(s.staff, 0) > 0 THEN coalesce(l.loans, 0)::DOUBLE / s.staff END AS loans_per_staff
FROM branch b LEFT JOIN s ON s.branch_id = b.branch_id LEFT JOIN l ON l.branch_id = b.branch_id
"""

# ---------------------------------------------------------------- branches

def lookup(df: DataFrame, col: str, value, columns: list[str] | None = None) -> DataFrame:
    """Rows whose ``col`` equals ``value``, optionally projected; the filter reaches the scan."""
    hit = df.filter(F.col(col) == F.lit(value))
    return hit.select(*columns) if columns else hit


def branches_managed_by(branch: DataFrame, manager_id: str) -> DataFrame:
    """All columns of the branches whose manager is ``manager_id`` (exact text)."""
    return lookup(branch, "manager_id", manager_id)


BRANCHES_MANAGED_BY_SQL = "SELECT * FROM branch WHERE manager_id = 'E000000002'"


def branch_performance(issued: DataFrame, returns: DataFrame, employees: DataFrame,
                       branch: DataFrame, books: DataFrame) -> DataFrame:
    """Per branch: loans handled by its staff, returns recorded and rental revenue.

    A loan joins its account, that account's branch and its copy (all
    required) and every return naming it (optional); a loan returned twice
    counts twice and open loans earn revenue, as the branch report always
    has. Returns are counted per loan and loans per (account, copy) before
    any dimension join, so the large tables shrink first and no key's rows
    meet in one task.
    """
    loans = distinct_loans(issued.select("issued_id", "issued_emp_id", "issued_book_isbn"))
    per_loan = (loans.join(returns_per_loan(returns).select("issued_id", "return_rows"), "issued_id", "left")
                     .select("issued_emp_id", "issued_book_isbn",
                             F.coalesce("return_rows", F.lit(0)).alias("returned")))
    pairs = (per_loan.groupBy("issued_emp_id", "issued_book_isbn")
             .agg(F.sum(F.greatest("returned", F.lit(1))).alias("rows"), F.sum("returned").alias("returned")))
    staff = employees.select(F.col("emp_id").alias("_emp"), "branch_id")
    price = books.select(F.col("isbn").alias("_isbn"), "rental_price")
    joined = (pairs.join(price, pairs["issued_book_isbn"] == price["_isbn"], "inner")
                   .join(staff, pairs["issued_emp_id"] == staff["_emp"], "inner")
                   .join(branch.select("branch_id", "manager_id"), "branch_id", "inner"))
    per_branch = joined.groupBy("branch_id", "manager_id").agg(
        F.sum("rows").alias("books_issued"),
        F.sum("returned").alias("books_returned"),
        F.sum(F.col("rental_price") * F.col("rows")).alias("total_revenue"))
    managers = employees.select(F.col("emp_id").alias("_mid"), F.col("emp_name").alias("manager_name"))
    return (per_branch.join(managers, per_branch["manager_id"] == managers["_mid"], "left")
            .select("branch_id", "manager_name",
                    F.col("books_issued").cast("long"), F.col("books_returned").cast("long"),
                    F.col("total_revenue").cast("decimal(16,2)").alias("total_revenue")))


BRANCH_PERFORMANCE_SQL = """
WITH l AS (SELECT DISTINCT issued_id, issued_emp_id, issued_book_isbn FROM issued_status)
SELECT br.branch_id, m.emp_name AS manager_name, count(*)::BIGINT AS books_issued,
       count(rs.return_id)::BIGINT AS books_returned, sum(b.rental_price)::DECIMAL(16,2) AS total_revenue
FROM l JOIN employees e ON e.emp_id = l.issued_emp_id
JOIN branch br ON br.branch_id = e.branch_id
JOIN books b ON b.isbn = l.issued_book_isbn
LEFT JOIN return_status rs ON rs.issued_id = l.issued_id
LEFT JOIN employees m ON m.emp_id = br.manager_id
GROUP BY br.branch_id, m.emp_name
"""


def branch_monthly_activity(issued: DataFrame, returns: DataFrame, employees: DataFrame) -> DataFrame:
    """Loans issued and returns recorded per branch and calendar month.

    A loan belongs to the branch of the account that issued it; its returns
    are counted in the month of the return date.
    """
    loans = loans_by_branch(distinct_loans(issued.select("issued_id", "issued_emp_id", "issued_date")), employees)
    issued_m = (loans.filter(F.col("issued_date").isNotNull())
                .groupBy("branch_id", month_start("issued_date").alias("month"))
                .agg(F.count(F.lit(1)).alias("loans_issued")))
    returned_m = (returns.filter(F.col("return_date").isNotNull() & F.col("issued_id").isNotNull())
                  .groupBy("issued_id", month_start("return_date").alias("month"))
                  .agg(F.count(F.lit(1)).alias("n"))
                  .join(loans.select("issued_id", "branch_id"), "issued_id", "inner")
                  .groupBy("branch_id", "month").agg(F.sum("n").alias("returns_recorded")))
    out = issued_m.join(returned_m, ["branch_id", "month"], "full")
    return out.select("branch_id", "month",
                      F.coalesce("loans_issued", F.lit(0)).cast("long").alias("loans_issued"),
                      F.coalesce("returns_recorded", F.lit(0)).cast("long").alias("returns_recorded"))


BRANCH_MONTHLY_ACTIVITY_SQL = """
WITH l AS (SELECT DISTINCT i.issued_id, i.issued_date, e.branch_id FROM issued_status i
           JOIN employees e ON e.emp_id = i.issued_emp_id WHERE e.branch_id IS NOT NULL),
a AS (SELECT branch_id, date_trunc('month', issued_date)::DATE AS month, count(*) AS n FROM l
      WHERE issued_date IS NOT NULL GROUP BY ALL),
r AS (SELECT l.branch_id, date_trunc('month', r.return_date)::DATE AS month, count(*) AS n
      FROM return_status r JOIN l ON l.issued_id = r.issued_id WHERE r.return_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(a.branch_id, r.branch_id) AS branch_id, coalesce(a.month, r.month) AS month,
       coalesce(a.n, 0)::BIGINT AS loans_issued, coalesce(r.n, 0)::BIGINT AS returns_recorded
FROM a FULL JOIN r ON a.branch_id = r.branch_id AND a.month = r.month
"""

# ---------------------------------------------------------------- members

def registration_range(members: DataFrame) -> DataFrame:
    """Earliest and latest registration date (future dates included)."""
    return members.agg(F.min("reg_date").alias("first_date"), F.max("reg_date").alias("last_date"))


REGISTRATION_RANGE_SQL = "SELECT min(reg_date) AS first_date, max(reg_date) AS last_date FROM members"


def long_term_members(members: DataFrame, as_of: DateLike = None, years: int = 1) -> DataFrame:
    """Members registered at least ``years`` full years before ``as_of``."""
    return members.filter(F.col("reg_date") <= F.add_months(date_lit(as_of), -12 * years))


LONG_TERM_MEMBERS_SQL = "SELECT * FROM members WHERE reg_date <= DATE '2024-01-01'"


def prior_year_members(members: DataFrame, as_of: DateLike = None, years: int = 1) -> DataFrame:
    """Members registered in a calendar year at least ``years`` before ``as_of``'s year.

    Written as a date bound (before 1 January of the cut-off year) so the
    filter reaches the Parquet scan.
    """
    cut = F.make_date(F.year(date_lit(as_of)) - F.lit(years - 1), F.lit(1), F.lit(1))
    return members.filter(F.col("reg_date") < cut)


PRIOR_YEAR_MEMBERS_SQL = "SELECT * FROM members WHERE year(reg_date) <= 2024"


def repeat_borrowers(issued: DataFrame, more_than: int = 1) -> DataFrame:
    """Members (null member as one group) with more than ``more_than`` loans."""
    return (distinct_loans(issued.select("issued_id", "issued_member_id"))
            .groupBy("issued_member_id").agg(F.count(F.lit(1)).alias("issues"))
            .filter(F.col("issues") > more_than))


REPEAT_BORROWERS_SQL = """
SELECT issued_member_id, count(*) AS issues
FROM (SELECT DISTINCT issued_id, issued_member_id FROM issued_status) GROUP BY issued_member_id HAVING count(*) > 1
"""


def active_members(issued: DataFrame, as_of: DateLike = None, months: int = 2) -> DataFrame:
    """Loans per member from the first day of the month ``months`` before ``as_of``'s month.

    Later dates, even after ``as_of``, count too (the calendar-month rule).
    """
    start = F.add_months(F.trunc(date_lit(as_of), "month"), -months)
    loans = issued.select("issued_id", "issued_member_id", "issued_date").filter(F.col("issued_date") >= start)
    return (distinct_loans(loans).groupBy("issued_member_id")
            .agg(F.count(F.lit(1)).alias("issues")))


ACTIVE_MEMBERS_SQL = """
SELECT issued_member_id, count(DISTINCT issued_id) AS issues FROM issued_status
WHERE issued_date >= DATE '2024-11-01' GROUP BY issued_member_id
"""


def inactive_members(members: DataFrame, issued: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Members registered over a year ago who borrowed nothing in the year before ``as_of``.

    ``last_issue`` is their latest loan date before that year.
    """
    end = date_lit(as_of)
    start = F.add_months(end, -12)
    loans = issued.select("issued_member_id", "issued_date").filter(F.col("issued_member_id").isNotNull())
    recent = loans.filter((F.col("issued_date") >= start) & (F.col("issued_date") < end)).select("issued_member_id")
    before = (loans.filter(F.col("issued_date") < start).groupBy("issued_member_id")
              .agg(F.max("issued_date").alias("last_issue")))
    old = members.filter(F.col("reg_date") < start).select("member_id", "member_name", "reg_date")
    return (old.join(recent, old["member_id"] == recent["issued_member_id"], "left_anti")
               .join(before, old["member_id"] == before["issued_member_id"], "left")
               .select("member_id", "member_name", "reg_date", "last_issue"))


INACTIVE_MEMBERS_SQL = """
SELECT m.member_id, m.member_name, m.reg_date,
       (SELECT max(issued_date) FROM issued_status i WHERE i.issued_member_id = m.member_id
        AND i.issued_date < DATE '2024-01-01') AS last_issue
FROM members m WHERE m.reg_date < DATE '2024-01-01'
AND NOT EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_member_id = m.member_id
                AND i.issued_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
"""


def overdue_loans(issued: DataFrame, returns: DataFrame, members: DataFrame, books: DataFrame,
                  as_of: DateLike = None, days: int = 30) -> DataFrame:
    """Loans lasting more than ``days`` days, measured to the return or else to ``as_of``.

    One row per (loan, return); the figure is the whole loan length.
    """
    loans = distinct_loans(issued.select("issued_id", "issued_member_id", "issued_date", "issued_book_isbn")
                           .filter(F.col("issued_date").isNotNull()))
    m = members.select(F.col("member_id").alias("_mid"), "member_name")
    b = books.select(F.col("isbn").alias("_isbn"), "book_title")
    r = returns.select(F.col("issued_id").alias("_iid"), "return_id", "return_date")
    period = F.datediff(F.coalesce("return_date", date_lit(as_of)), F.col("issued_date"))
    return (loans.join(r, loans["issued_id"] == r["_iid"], "left")
                 .withColumn("overdue_period", period)
                 .filter(F.col("overdue_period") > days)
                 .join(m, F.col("issued_member_id") == m["_mid"], "inner")
                 .join(b, F.col("issued_book_isbn") == b["_isbn"], "inner")
                 .select("issued_id", "return_id", "issued_member_id", "member_name", "book_title",
                         "issued_date", F.col("overdue_period").cast("int")))


OVERDUE_LOANS_SQL = """
WITH l AS (SELECT DISTINCT issued_id, issued_member_id, issued_date, issued_book_isbn FROM issued_status)
SELECT l.issued_id, r.return_id, l.issued_member_id, m.member_name, b.book_title, l.issued_date,
       date_diff('day', l.issued_date, coalesce(r.return_date, DATE '2025-01-01'))::INTEGER AS overdue_period
FROM l LEFT JOIN return_status r ON r.issued_id = l.issued_id
JOIN members m ON m.member_id = l.issued_member_id JOIN books b ON b.isbn = l.issued_book_isbn
WHERE date_diff('day', l.issued_date, coalesce(r.return_date, DATE '2025-01-01')) > 30
"""


def member_activity(members: DataFrame, issued: DataFrame, returns: DataFrame, books: DataFrame,
                    as_of: DateLike = None, days: int = 30) -> DataFrame:
    """Per member: loans, open loans, overdue loans, first and last issue date.

    A loan is overdue when it appears in :func:`overdue_loans`: its copy is a
    known book and some return of it (or ``as_of`` when there is none or the
    date is missing) lies more than ``days`` days after the issue date.
    """
    end = date_lit(as_of)
    loans = distinct_loans(issued.select("issued_id", "issued_member_id", "issued_date", "issued_book_isbn")
                           .filter(F.col("issued_member_id").isNotNull()))
    per_loan_returns = (returns.filter(F.col("issued_id").isNotNull()).groupBy("issued_id")
                        .agg(F.max(F.coalesce("return_date", end)).alias("_end")))
    known = books.select(F.col("isbn").alias("_isbn"), F.lit(True).alias("_known"))
    l = (loans.join(per_loan_returns, "issued_id", "left")
              .join(known, loans["issued_book_isbn"] == known["_isbn"], "left"))
    is_open = F.col("_end").isNull()
    overdue = (F.col("_known").isNotNull() & F.col("issued_date").isNotNull()
               & (F.datediff(F.coalesce("_end", end), F.col("issued_date")) > days))
    per_member = l.groupBy("issued_member_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(is_open).alias("open_loans"),
        F.count_if(overdue).alias("overdue_loans"),
        F.min("issued_date").alias("first_issue"),
        F.max("issued_date").alias("last_issue"))
    out = members.select("member_id").join(per_member, F.col("member_id") == F.col("issued_member_id"), "left")
    zero = F.lit(0).cast("long")
    return out.select("member_id",
                      F.coalesce("loans", zero).alias("loans"),
                      F.coalesce("open_loans", zero).alias("open_loans"),
                      F.coalesce("overdue_loans", zero).alias("overdue_loans"),
                      "first_issue", "last_issue")


MEMBER_ACTIVITY_SQL = """
WITH l AS (SELECT DISTINCT issued_id, issued_member_id, issued_date, issued_book_isbn FROM issued_status),
r AS (SELECT issued_id, max(coalesce(return_date, DATE '2025-01-01')) AS e FROM return_status GROUP BY issued_id),
x AS (SELECT l.*, r.e, b.isbn IS NOT NULL AS known FROM l LEFT JOIN r ON r.issued_id = l.issued_id
      LEFT JOIN books b ON b.isbn = l.issued_book_isbn),
a AS (SELECT issued_member_id, count(*) AS loans, count(*) FILTER (WHERE e IS NULL) AS open_loans,
      count(*) FILTER (WHERE known AND issued_date IS NOT NULL
                       AND date_diff('day', issued_date, coalesce(e, DATE '2025-01-01')) > 30) AS overdue_loans,
      min(issued_date) AS first_issue, max(issued_date) AS last_issue FROM x GROUP BY issued_member_id)
SELECT m.member_id, coalesce(a.loans, 0)::BIGINT AS loans, coalesce(a.open_loans, 0)::BIGINT AS open_loans,
       coalesce(a.overdue_loans, 0)::BIGINT AS overdue_loans, a.first_issue, a.last_issue
FROM members m LEFT JOIN a ON a.issued_member_id = m.member_id
"""

# ---------------------------------------------------------------- books

def average_price(books: DataFrame) -> DataFrame:
    """Mean of all non-null rental prices, unrounded."""
    return books.agg(exact_mean("rental_price").alias("avg_price"))


AVERAGE_PRICE_SQL = "SELECT avg(rental_price::DOUBLE) AS avg_price FROM books"


def average_price_excluding_outliers(books: DataFrame, k: float = 1.5) -> DataFrame:
    """Mean rental price without the books outside the interquartile fences."""
    lower, upper = fence_values(books, "rental_price", k)
    kept = books.select("rental_price").filter(~outside_fences("rental_price", lower, upper))
    return kept.agg(exact_mean("rental_price").alias("avg_price"))


def median_price(books: DataFrame) -> DataFrame:
    """Interpolated median of the non-null rental prices."""
    return books.agg(quantiles("rental_price", [0.5])[0].alias("median_price"))


MEDIAN_PRICE_SQL = "SELECT quantile_cont(rental_price::DOUBLE, 0.5) AS median_price FROM books"


def high_rental_books(books: DataFrame) -> DataFrame:
    """Books priced strictly above the exact mean price of all books.

    The sum and count are computed first (one small aggregate). Prices are
    whole cents, so ``price > sum / n`` is the same as ``price > c / 100``
    with ``c = floor(100 * sum / n)``, a literal bound that reaches the
    Parquet scan; ``price * n > sum`` in decimals is kept as the exact test.
    """
    row = books.agg(F.sum("rental_price").alias("s"), F.count("rental_price").alias("n")).first()
    if not row or not row.n:
        return books.limit(0)
    cents_floor = int(row.s * 100) // row.n  # integer floor division, also right for negative sums
    bound = Decimal(cents_floor).scaleb(-2)
    price = F.col("rental_price")
    return books.filter((price > F.lit(bound)) & (price * F.lit(row.n) > F.lit(row.s)))


HIGH_RENTAL_BOOKS_SQL = "SELECT * FROM books WHERE rental_price > (SELECT avg(rental_price::DOUBLE) FROM books)"


def distinct_categories(books: DataFrame) -> DataFrame:
    return books.select("category").distinct()


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM books"


def category_count(books: DataFrame) -> DataFrame:
    return books.agg(F.count_distinct("category").alias("categories"))


CATEGORY_COUNT_SQL = "SELECT count(DISTINCT category) AS categories FROM books"


def books_per_category(books: DataFrame) -> DataFrame:
    return books.groupBy("category").agg(F.count(F.lit(1)).alias("books"))


BOOKS_PER_CATEGORY_SQL = "SELECT category, count(*) AS books FROM books GROUP BY category"


def catalog_value_by_category(books: DataFrame) -> DataFrame:
    """Sum of catalog prices per category; no loan is looked at."""
    return books.groupBy("category").agg(F.sum("rental_price").cast("decimal(16,2)").alias("total_price"))


CATALOG_VALUE_BY_CATEGORY_SQL = """
SELECT category, sum(rental_price)::DECIMAL(16,2) AS total_price FROM books GROUP BY category
"""


def top_categories(books: DataFrame, k: int = 3) -> DataFrame:
    """Categories with the highest mean price, ranked after rounding to two places.

    Ties go to the smaller category, a missing category first; categories
    without any price rank last.
    """
    avg = books.groupBy("category").agg(round_half_up(exact_decimal_mean("rental_price"), 2, 10).alias("avg_price"))
    order = [F.desc_nulls_last("avg_price"), F.asc_nulls_first("category")]
    top = avg.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "category", "avg_price")


TOP_CATEGORIES_SQL = """
WITH a AS (SELECT category, round(avg(rental_price), 2)::DECIMAL(10,2) AS avg_price FROM books GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY avg_price DESC NULLS LAST, category NULLS FIRST) AS INTEGER) AS rank,
       category, avg_price FROM a ORDER BY avg_price DESC NULLS LAST, category NULLS FIRST LIMIT 3
"""


def titles_containing(books: DataFrame, text: str) -> DataFrame:
    """Books whose title contains ``text`` (case-sensitive substring)."""
    return books.filter(F.col("book_title").contains(text))


TITLES_CONTAINING_SQL = "SELECT * FROM books WHERE contains(book_title, 'Almanac')"

# ---------------------------------------------------------------- loans and copies

def books_issued_by_employee(issued: DataFrame, books: DataFrame, emp_id: str) -> DataFrame:
    """Title of every loan one account handled, a title once per loan."""
    loans = distinct_loans(issued.select("issued_id", "issued_book_isbn", "issued_emp_id")
                           .filter(F.col("issued_emp_id") == F.lit(emp_id)))
    b = books.select(F.col("isbn").alias("_isbn"), "book_title")
    return loans.join(b, loans["issued_book_isbn"] == b["_isbn"], "inner").select("issued_id", "book_title")


BOOKS_ISSUED_BY_EMPLOYEE_SQL = """
SELECT DISTINCT i.issued_id, b.book_title FROM issued_status i JOIN books b ON b.isbn = i.issued_book_isbn
WHERE i.issued_emp_id = 'E000000001'
"""


def book_issues_summary(issued: DataFrame, books: DataFrame) -> DataFrame:
    """Loans per lent copy with its title; copies never lent are left out."""
    per_book = loans_per_book(distinct_loans(issued.select("issued_id", "issued_book_isbn")))
    return (per_book.join(books.select("isbn", "book_title"), per_book["issued_book_isbn"] == books["isbn"], "inner")
                    .select("isbn", "book_title", F.col("loans").alias("issues")))


BOOK_ISSUES_SUMMARY_SQL = """
SELECT b.isbn, b.book_title, count(DISTINCT i.issued_id) AS issues
FROM issued_status i JOIN books b ON b.isbn = i.issued_book_isbn GROUP BY b.isbn, b.book_title
"""


def unreturned_books(issued: DataFrame, returns: DataFrame, books: DataFrame) -> DataFrame:
    """Loans that no return names, with the title of the copy."""
    loans = distinct_loans(issued.select("issued_id", "issued_book_isbn"))
    open_ = loans.join(returns.select("issued_id"), "issued_id", "left_anti")
    b = books.select(F.col("isbn").alias("_isbn"), "book_title")
    return open_.join(b, open_["issued_book_isbn"] == b["_isbn"], "inner").select("issued_id", "book_title")


UNRETURNED_BOOKS_SQL = """
SELECT DISTINCT i.issued_id, b.book_title FROM issued_status i JOIN books b ON b.isbn = i.issued_book_isbn
WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)
"""


def loan_revenue_by_category(issued: DataFrame, books: DataFrame) -> DataFrame:
    """Rental revenue earned per category: the copy's price once per loan, open loans included."""
    per_book = loans_per_book(distinct_loans(issued.select("issued_id", "issued_book_isbn")))
    j = per_book.join(books.select("isbn", "category", "rental_price"),
                      per_book["issued_book_isbn"] == books["isbn"], "inner")
    return j.groupBy("category").agg(
        F.sum("loans").cast("long").alias("loans"),
        F.sum(F.col("rental_price") * F.col("loans")).cast("decimal(16,2)").alias("revenue"))


LOAN_REVENUE_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT issued_id, issued_book_isbn FROM issued_status)
SELECT b.category, count(*)::BIGINT AS loans, sum(b.rental_price)::DECIMAL(16,2) AS revenue
FROM l JOIN books b ON b.isbn = l.issued_book_isbn GROUP BY b.category
"""


def loan_duration_by_category(issued: DataFrame, returns: DataFrame, books: DataFrame) -> DataFrame:
    """Length of returned loans per category: count, mean, median and longest, in days.

    A loan ends at its earliest dated return; negative lengths (returns dated
    before the loan) are left out.
    """
    loans = distinct_loans(issued.select("issued_id", "issued_date", "issued_book_isbn")
                           .filter(F.col("issued_date").isNotNull()))
    first = (returns.filter(F.col("issued_id").isNotNull() & F.col("return_date").isNotNull())
             .groupBy("issued_id").agg(F.min("return_date").alias("_first")))
    b = books.select(F.col("isbn").alias("_isbn"), "category")
    d = (loans.join(first, "issued_id", "inner")
              .withColumn("days", F.datediff("_first", "issued_date"))
              .filter(F.col("days") >= 0)
              .join(b, F.col("issued_book_isbn") == b["_isbn"], "inner"))
    return d.groupBy("category").agg(
        F.count(F.lit(1)).alias("returned_loans"),
        F.avg(F.col("days").cast("double")).alias("mean_days"),
        F.percentile(F.col("days").cast("double"), F.lit(0.5)).alias("median_days"),
        F.max("days").cast("int").alias("max_days"))


LOAN_DURATION_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT issued_id, issued_date, issued_book_isbn FROM issued_status WHERE issued_date IS NOT NULL),
r AS (SELECT issued_id, min(return_date) AS f FROM return_status WHERE return_date IS NOT NULL GROUP BY issued_id),
d AS (SELECT b.category, date_diff('day', l.issued_date, r.f) AS days FROM l JOIN r ON r.issued_id = l.issued_id
      JOIN books b ON b.isbn = l.issued_book_isbn)
SELECT category, count(*) AS returned_loans, avg(days::DOUBLE) AS mean_days,
       quantile_cont(days::DOUBLE, 0.5) AS median_days, max(days)::INTEGER AS max_days
FROM d WHERE days >= 0 GROUP BY category
"""


def top_books_per_category(issued: DataFrame, books: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-lent copies of each category (ties by ISBN).

    Loans are counted per copy before the join. The rank filter lets Spark
    keep only the top ``k`` per category in each task before the shuffle,
    so a very large category does not land whole in one task.
    """
    per_book = loans_per_book(distinct_loans(issued.select("issued_id", "issued_book_isbn")))
    j = per_book.join(books.select("isbn", "book_title", "category"),
                      per_book["issued_book_isbn"] == books["isbn"], "inner")
    w = Window.partitionBy("category").orderBy(F.desc("loans"), F.asc("isbn"))
    return (j.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
             .select("category", "rank", "isbn", "book_title", "loans"))


TOP_BOOKS_PER_CATEGORY_SQL = """
WITH l AS (SELECT issued_book_isbn AS isbn, count(DISTINCT issued_id) AS loans FROM issued_status GROUP BY 1),
j AS (SELECT b.category, b.isbn, b.book_title, l.loans FROM l JOIN books b ON b.isbn = l.isbn),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY loans DESC, isbn) AS INTEGER) AS rank FROM j)
SELECT category, rank, isbn, book_title, loans FROM r WHERE rank <= 5
"""


def monthly_loan_trend(issued: DataFrame, returns: DataFrame) -> DataFrame:
    """Loans, distinct borrowers and returns per calendar month of the whole history."""
    loans = distinct_loans(issued.select("issued_id", "issued_member_id", "issued_date")
                           .filter(F.col("issued_date").isNotNull()))
    l = loans.groupBy(month_start("issued_date").alias("month")).agg(
        F.count(F.lit(1)).alias("loans"), F.count_distinct("issued_member_id").alias("borrowers"))
    r = (returns.filter(F.col("return_date").isNotNull())
         .groupBy(month_start("return_date").alias("month")).agg(F.count(F.lit(1)).alias("returns")))
    zero = F.lit(0).cast("long")
    return (l.join(r, "month", "full")
             .select("month", F.coalesce("loans", zero).alias("loans"),
                     F.coalesce("borrowers", zero).alias("borrowers"),
                     F.coalesce("returns", zero).alias("returns")))


MONTHLY_LOAN_TREND_SQL = """
WITH l AS (SELECT date_trunc('month', issued_date)::DATE AS month, count(DISTINCT issued_id) AS loans,
                  count(DISTINCT issued_member_id) AS borrowers FROM issued_status WHERE issued_date IS NOT NULL GROUP BY 1),
r AS (SELECT date_trunc('month', return_date)::DATE AS month, count(*) AS returns FROM return_status
      WHERE return_date IS NOT NULL GROUP BY 1)
SELECT coalesce(l.month, r.month) AS month, coalesce(l.loans, 0)::BIGINT AS loans,
       coalesce(l.borrowers, 0)::BIGINT AS borrowers, coalesce(r.returns, 0)::BIGINT AS returns
FROM l FULL JOIN r ON l.month = r.month
"""


def overdue_by_branch(issued: DataFrame, returns: DataFrame, employees: DataFrame,
                      as_of: DateLike = None, days: int = 30) -> DataFrame:
    """Open loans older than ``days`` days per branch, with the oldest issue date."""
    end = date_lit(as_of)
    loans = (issued.select("issued_id", "issued_emp_id", "issued_date")
             .filter(F.col("issued_date") < F.date_sub(end, days)))  # a fixed date, so the scan can skip rows
    open_ = loans.join(returns.select("issued_id"), "issued_id", "left_anti")
    with_branch = loans_by_branch(distinct_loans(open_), employees)
    return with_branch.groupBy("branch_id").agg(F.count(F.lit(1)).alias("open_overdue_loans"),
                                                F.min("issued_date").alias("oldest_issue_date"))


OVERDUE_BY_BRANCH_SQL = """
WITH l AS (SELECT DISTINCT i.issued_id, i.issued_date, e.branch_id FROM issued_status i
           JOIN employees e ON e.emp_id = i.issued_emp_id WHERE e.branch_id IS NOT NULL)
SELECT branch_id, count(*) AS open_overdue_loans, min(issued_date) AS oldest_issue_date FROM l
WHERE date_diff('day', issued_date, DATE '2025-01-01') > 30
AND NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id) GROUP BY branch_id
"""


def future_dated_rows(issued: DataFrame, members: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Loans and registrations dated after ``as_of``."""
    end = date_lit(as_of)
    loans = distinct_loans(issued.select("issued_id", "issued_date").filter(F.col("issued_date") > end))
    m = members.select("member_id", "reg_date").filter(F.col("reg_date") > end)
    return (loans.select(F.lit("issued_status").alias("table_name"), F.col("issued_id").alias("row_key"),
                         F.col("issued_date").alias("row_date"))
            .unionByName(m.select(F.lit("members").alias("table_name"), F.col("member_id").alias("row_key"),
                                  F.col("reg_date").alias("row_date"))))


FUTURE_DATED_ROWS_SQL = """
SELECT DISTINCT 'issued_status' AS table_name, issued_id AS row_key, issued_date AS row_date FROM issued_status
WHERE issued_date > DATE '2025-01-01'
UNION ALL SELECT 'members', member_id, reg_date FROM members WHERE reg_date > DATE '2025-01-01'
"""

# ---------------------------------------------------------------- profiling

def iqr_fence_table(books: DataFrame, employees: DataFrame, k: float = 1.5) -> DataFrame:
    """Quartiles and fences for book prices and staff salaries, one row each."""
    def one(table: str, col: str, df: DataFrame) -> DataFrame:
        return iqr_fences(df, col, k).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                             "q1", "q3", "lower_fence", "upper_fence")
    return one("books", "rental_price", books).unionByName(one("employees", "salary", employees))


IQR_FENCES_SQL = """
WITH q AS (SELECT 'books' AS table_name, 'rental_price' AS column_name,
                  quantile_cont(rental_price::DOUBLE, 0.25) AS q1, quantile_cont(rental_price::DOUBLE, 0.75) AS q3 FROM books
           UNION ALL SELECT 'employees', 'salary', quantile_cont(salary::DOUBLE, 0.25),
                  quantile_cont(salary::DOUBLE, 0.75) FROM employees)
SELECT table_name, column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
"""


def price_outliers(books: DataFrame, k: float = 1.5) -> DataFrame:
    return iqr_outliers(books, "rental_price", k)


PRICE_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(rental_price::DOUBLE, 0.25) AS q1, quantile_cont(rental_price::DOUBLE, 0.75) AS q3 FROM books),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT b.*, f.lower_fence, f.upper_fence FROM books b, f
WHERE b.rental_price::DOUBLE < f.lower_fence OR b.rental_price::DOUBLE > f.upper_fence
"""

AVERAGE_PRICE_EXCLUDING_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(rental_price::DOUBLE, 0.25) AS q1, quantile_cont(rental_price::DOUBLE, 0.75) AS q3 FROM books),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT avg(rental_price::DOUBLE) AS avg_price FROM books, f WHERE NOT (rental_price::DOUBLE < lo OR rental_price::DOUBLE > hi)
"""


def salary_outliers(employees: DataFrame, k: float = 1.5) -> DataFrame:
    return iqr_outliers(employees, "salary", k)


SALARY_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(salary::DOUBLE, 0.25) AS q1, quantile_cont(salary::DOUBLE, 0.75) AS q3 FROM employees),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT e.*, f.lower_fence, f.upper_fence FROM employees e, f
WHERE e.salary::DOUBLE < f.lower_fence OR e.salary::DOUBLE > f.upper_fence
"""


def category_demand(issued: DataFrame, returns: DataFrame, books: DataFrame) -> DataFrame:
    """Per category: copies, loans per copy, and the share of copies on loan now.

    A copy is on loan when it has a loan that no return names. Shows where
    demand outruns stock. Loans are counted per copy before the join.
    """
    loans = distinct_loans(issued.select("issued_id", "issued_book_isbn"))
    returned = returns.select(F.col("issued_id").alias("_rid")).filter(F.col("_rid").isNotNull()).distinct()
    per_copy = (loans.join(returned, loans["issued_id"] == returned["_rid"], "left")
                .groupBy("issued_book_isbn")
                .agg(F.count(F.lit(1)).alias("_loans"), F.count_if(F.col("_rid").isNull()).alias("_open")))
    j = books.select("isbn", "category").join(per_copy, books["isbn"] == per_copy["issued_book_isbn"], "left")
    g = j.groupBy("category").agg(
        F.count(F.lit(1)).alias("copies"),
        F.coalesce(F.sum("_loans"), F.lit(0)).cast("long").alias("loans"),
        F.count_if(F.col("_open") > 0).alias("copies_on_loan"))
    return g.select("category", "copies", "loans",
                    (F.col("loans") / F.col("copies")).alias("loans_per_copy"),
                    (F.col("copies_on_loan") / F.col("copies")).alias("share_on_loan"))


CATEGORY_DEMAND_SQL = """
WITH l AS (SELECT DISTINCT issued_id, issued_book_isbn FROM issued_status),
c AS (SELECT issued_book_isbn AS isbn, count(*) AS loans,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id)) AS open
      FROM l GROUP BY 1)
SELECT b.category, count(*) AS copies, coalesce(sum(c.loans), 0)::BIGINT AS loans,
       coalesce(sum(c.loans), 0) / count(*) AS loans_per_copy,
       count(*) FILTER (WHERE c.open > 0) / count(*) AS share_on_loan
FROM books b LEFT JOIN c ON c.isbn = b.isbn GROUP BY b.category
"""


def return_time_by_branch(issued: DataFrame, returns: DataFrame, employees: DataFrame,
                          days: int = 30) -> DataFrame:
    """Per branch: returned loans, mean and median days to the first return, and the share returned late.

    A loan belongs to the branch of the account that issued it; returns dated
    before the loan are left out as bad data.
    """
    loans = loans_by_branch(distinct_loans(issued.select("issued_id", "issued_emp_id", "issued_date")
                                           .filter(F.col("issued_date").isNotNull())), employees)
    first = (returns.filter(F.col("issued_id").isNotNull() & F.col("return_date").isNotNull())
             .groupBy("issued_id").agg(F.min("return_date").alias("_first")))
    d = (loans.join(first, "issued_id", "inner").withColumn("_days", F.datediff("_first", "issued_date"))
         .filter(F.col("_days") >= 0))
    return d.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("returned_loans"),
        F.avg(F.col("_days").cast("double")).alias("mean_days"),
        F.percentile(F.col("_days").cast("double"), F.lit(0.5)).alias("median_days"),
        (F.count_if(F.col("_days") > days) / F.count(F.lit(1))).alias("late_share"))


RETURN_TIME_BY_BRANCH_SQL = """
WITH l AS (SELECT DISTINCT i.issued_id, i.issued_date, e.branch_id FROM issued_status i
           JOIN employees e ON e.emp_id = i.issued_emp_id WHERE e.branch_id IS NOT NULL AND i.issued_date IS NOT NULL),
r AS (SELECT issued_id, min(return_date) AS f FROM return_status WHERE return_date IS NOT NULL GROUP BY issued_id),
d AS (SELECT l.branch_id, date_diff('day', l.issued_date, r.f) AS days FROM l JOIN r ON r.issued_id = l.issued_id)
SELECT branch_id, count(*) AS returned_loans, avg(days::DOUBLE) AS mean_days,
       quantile_cont(days::DOUBLE, 0.5) AS median_days, count(*) FILTER (WHERE days > 30) / count(*) AS late_share
FROM d WHERE days >= 0 GROUP BY branch_id
"""


def staff_monthly_workload(issued: DataFrame, employees: DataFrame) -> DataFrame:
    """Loans per staff account and month, with the account's share of its branch's loans that month.

    Counts are aggregated per (account, month) first; branch totals come
    from those counts, so the kiosk account is one row per month throughout.
    """
    loans = distinct_loans(issued.select("issued_id", "issued_emp_id", "issued_date")
                           .filter(F.col("issued_date").isNotNull()))
    per_account = (loans_by_branch(loans, employees)
                   .groupBy("branch_id", F.col("issued_emp_id").alias("emp_id"),
                            month_start("issued_date").alias("month"))
                   .agg(F.count(F.lit(1)).alias("loans")))
    totals = per_account.groupBy("branch_id", "month").agg(F.sum("loans").alias("_branch_loans"))
    return (per_account.join(totals, ["branch_id", "month"])
            .select("branch_id", "emp_id", "month", "loans",
                    (F.col("loans") / F.col("_branch_loans")).alias("branch_share")))


STAFF_MONTHLY_WORKLOAD_SQL = """
WITH l AS (SELECT DISTINCT i.issued_id, i.issued_emp_id, i.issued_date, e.branch_id FROM issued_status i
           JOIN employees e ON e.emp_id = i.issued_emp_id WHERE e.branch_id IS NOT NULL AND i.issued_date IS NOT NULL),
a AS (SELECT branch_id, issued_emp_id AS emp_id, date_trunc('month', issued_date)::DATE AS month, count(*) AS loans
      FROM l GROUP BY ALL)
SELECT branch_id, emp_id, month, loans, loans / sum(loans) OVER (PARTITION BY branch_id, month) AS branch_share FROM a
"""
