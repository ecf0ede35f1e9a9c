"""Reports compared with their reference SQL run by DuckDB on the same tables."""

import pytest

from shelfwise.operators import integrity
from shelfwise.plans import history, jobs, reports

from .oracle import duck_rows, same_rows

CASES = {
    "member_fines": (jobs.member_fines, history.MEMBER_FINES_SQL),
    "branch_stock_turnover": (jobs.branch_stock_turnover, history.BRANCH_STOCK_TURNOVER_SQL),
    "overlapping_loans": (jobs.overlapping_loans, history.OVERLAPPING_LOANS_SQL),
    "member_retention": (jobs.member_retention, history.MEMBER_RETENTION_SQL),
    "entity_counts": (jobs.entity_counts, reports.ENTITY_COUNTS_SQL),
    "distinct_positions": (jobs.distinct_positions, reports.DISTINCT_POSITIONS_SQL),
    "headcount_rollup": (jobs.headcount_rollup, reports.HEADCOUNT_ROLLUP_SQL),
    "average_salary": (jobs.average_salary, reports.AVERAGE_SALARY_SQL),
    "employee_roster": (jobs.employee_roster, reports.EMPLOYEE_ROSTER_SQL),
    "employees_with_manager": (jobs.employees_with_manager, reports.EMPLOYEES_WITH_MANAGER_SQL),
    "top_employees": (jobs.top_employees, reports.TOP_EMPLOYEES_SQL),
    "branch_staff_summary": (jobs.branch_staff_summary, reports.BRANCH_STAFF_SUMMARY_SQL),
    "branches_managed_by": (jobs.branches_managed_by, reports.BRANCHES_MANAGED_BY_SQL),
    "branch_performance": (jobs.branch_performance, reports.BRANCH_PERFORMANCE_SQL),
    "branch_monthly_activity": (jobs.branch_monthly_activity, reports.BRANCH_MONTHLY_ACTIVITY_SQL),
    "registration_range": (jobs.registration_range, reports.REGISTRATION_RANGE_SQL),
    "long_term_members": (jobs.long_term_members, reports.LONG_TERM_MEMBERS_SQL),
    "prior_year_members": (jobs.prior_year_members, reports.PRIOR_YEAR_MEMBERS_SQL),
    "repeat_borrowers": (jobs.repeat_borrowers, reports.REPEAT_BORROWERS_SQL),
    "active_members": (jobs.active_members, reports.ACTIVE_MEMBERS_SQL),
    "inactive_members": (jobs.inactive_members, reports.INACTIVE_MEMBERS_SQL),
    "overdue_loans": (jobs.overdue_loans, reports.OVERDUE_LOANS_SQL),
    "member_activity": (jobs.member_activity, reports.MEMBER_ACTIVITY_SQL),
    "average_price": (jobs.average_price, reports.AVERAGE_PRICE_SQL),
    "average_price_excluding_outliers": (jobs.average_price_excluding_outliers,
                                         reports.AVERAGE_PRICE_EXCLUDING_OUTLIERS_SQL),
    "median_price": (jobs.median_price, reports.MEDIAN_PRICE_SQL),
    "high_rental_books": (jobs.high_rental_books, reports.HIGH_RENTAL_BOOKS_SQL),
    "distinct_categories": (jobs.distinct_categories, reports.DISTINCT_CATEGORIES_SQL),
    "category_count": (jobs.category_count, reports.CATEGORY_COUNT_SQL),
    "books_per_category": (jobs.books_per_category, reports.BOOKS_PER_CATEGORY_SQL),
    "catalog_value_by_category": (jobs.catalog_value_by_category, reports.CATALOG_VALUE_BY_CATEGORY_SQL),
    "top_categories": (jobs.top_categories, reports.TOP_CATEGORIES_SQL),
    "category_demand": (jobs.category_demand, reports.CATEGORY_DEMAND_SQL),
    "return_time_by_branch": (jobs.return_time_by_branch, reports.RETURN_TIME_BY_BRANCH_SQL),
    "staff_monthly_workload": (jobs.staff_monthly_workload, reports.STAFF_MONTHLY_WORKLOAD_SQL),
    "titles_containing": (jobs.titles_containing, reports.TITLES_CONTAINING_SQL),
    "books_issued_by_employee": (jobs.books_issued_by_employee, reports.BOOKS_ISSUED_BY_EMPLOYEE_SQL),
    "book_issues_summary": (jobs.book_issues_summary, reports.BOOK_ISSUES_SUMMARY_SQL),
    "unreturned_books": (jobs.unreturned_books, reports.UNRETURNED_BOOKS_SQL),
    "loan_revenue_by_category": (jobs.loan_revenue_by_category, reports.LOAN_REVENUE_BY_CATEGORY_SQL),
    "loan_duration_by_category": (jobs.loan_duration_by_category, reports.LOAN_DURATION_BY_CATEGORY_SQL),
    "top_books_per_category": (jobs.top_books_per_category, reports.TOP_BOOKS_PER_CATEGORY_SQL),
    "monthly_loan_trend": (jobs.monthly_loan_trend, reports.MONTHLY_LOAN_TREND_SQL),
    "overdue_by_branch": (jobs.overdue_by_branch, reports.OVERDUE_BY_BRANCH_SQL),
    "future_dated_rows": (jobs.future_dated_rows, reports.FUTURE_DATED_ROWS_SQL),
    "iqr_fences": (jobs.iqr_fences, reports.IQR_FENCES_SQL),
    "price_outliers": (jobs.price_outliers, reports.PRICE_OUTLIERS_SQL),
    "salary_outliers": (jobs.salary_outliers, reports.SALARY_OUTLIERS_SQL),
    "null_profile": (jobs.null_profile, integrity.NULL_PROFILE_SQL),
    "duplicate_keys": (jobs.duplicate_keys, integrity.DUPLICATE_KEYS_SQL),
    "id_pattern_violations": (jobs.id_pattern_violations, integrity.ID_PATTERN_VIOLATIONS_SQL),
    "status_domain_violations": (jobs.status_domain_violations, integrity.STATUS_DOMAIN_VIOLATIONS_SQL),
    "width_violations": (jobs.width_violations, integrity.WIDTH_VIOLATIONS_SQL),
    "orphan_references": (jobs.orphan_references, integrity.ORPHAN_REFERENCES_SQL),
    "integrity_audit": (jobs.integrity_audit, integrity.INTEGRITY_AUDIT_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_dir, name, sf):
    job, sql = CASES[name]
    folder = f"{data_dir}/{sf}"
    df = job(spark, folder)
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    problem = same_rows([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
