"""Runnable jobs: each reads the lending tables of a folder and returns its result.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that the lending
process defines as writing (a saved report, a rewritten table) write their
output under :func:`shelfwise.session.dataset_dir` and return what they
wrote, read back. Report parameters are the defaults of the lending
process: the extract date 2025-01-01, the kiosk account and so on.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.contracts import LENDING_TABLES
from shelfwise.functions.dates import EXTRACT_DATE
from shelfwise.operators import (approx, catalog, changes, desk, graph, integrity, learning, lending, members, referential,
                                 reservations)
from shelfwise.plans import history, reports
from shelfwise.session import dataset_dir
from shelfwise.streaming.desk import DailyDeskActivity, LendingRulesStream, request_stream
from shelfwise.sources import csv, extract
from shelfwise.sources.saved import REPORTS, open_table, register_tables
from shelfwise.sources.sinks import StagedCommit, commit_tables, read_all_committed, read_committed
from shelfwise.sources.tables import Tables, read_table

AS_OF = EXTRACT_DATE
KIOSK_ACCOUNT = "E000000001"


def _saved(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """Save a report as a new committed version: readers never see a half-written table."""
    return _committed(spark, folder, REPORTS, {name: df}, name)


def _committed(spark: SparkSession, folder: str, job: str, tables: dict[str, DataFrame], result: str) -> DataFrame:
    root = dataset_dir(spark, folder, job)
    commit_tables(spark, root, tables)
    return read_committed(spark, root, result)


# ------------------------------------------------------------------ reports

def entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the staff, member and book tables."""
    t = Tables(spark, folder)
    return reports.entity_counts(t["employees"], t["members"], t["books"])


def distinct_positions(spark, folder):
    """Distinct staff positions, a missing position included."""
    return reports.distinct_positions(Tables(spark, folder)["employees"])


def headcount_rollup(spark, folder):
    """Staff per position with a grand total."""
    return reports.headcount_rollup(Tables(spark, folder)["employees"])


def average_salary(spark, folder):
    """Mean staff salary, rounded half up to two places."""
    return reports.average_salary(Tables(spark, folder)["employees"])


def employee_roster(spark, folder):
    """Every staff member's branch, name and position, by branch."""
    return reports.employee_roster(Tables(spark, folder)["employees"])


def employees_with_manager(spark, folder):
    """Staff with their branch's details and the branch manager's name."""
    t = Tables(spark, folder)
    return reports.employees_with_manager(t["employees"], t["branch"])


def top_employees(spark, folder):
    """The three accounts that handled the most loans."""
    t = Tables(spark, folder)
    return reports.top_employees(t["employees"], t["issued_status"], k=3)


def branch_staff_summary(spark, folder):
    """Head count, salary bill and loans per staff member, per branch."""
    t = Tables(spark, folder)
    return reports.branch_staff_summary(t["branch"], t["employees"], t["issued_status"])


def branches_managed_by(spark, folder):
    """Branches run by manager E000000002."""
    return reports.branches_managed_by(Tables(spark, folder)["branch"], "E000000002")


def branch_performance(spark, folder):
    """The branch report, saved as a table."""
    t = Tables(spark, folder)
    df = reports.branch_performance(t["issued_status"], t["return_status"], t["employees"], t["branch"], t["books"])
    return _saved(spark, folder, "branch_performance", df)


def branch_monthly_activity(spark, folder):
    """Loans issued and returns recorded per branch and month."""
    t = Tables(spark, folder)
    return reports.branch_monthly_activity(t["issued_status"], t["return_status"], t["employees"])


def registration_range(spark, folder):
    """First and last member registration dates."""
    return reports.registration_range(Tables(spark, folder)["members"])


def long_term_members(spark, folder):
    """Members registered at least a full year before the extract date."""
    return reports.long_term_members(Tables(spark, folder)["members"], AS_OF)


def prior_year_members(spark, folder):
    """Members registered in an earlier calendar year than the extract date."""
    return reports.prior_year_members(Tables(spark, folder)["members"], AS_OF)


def repeat_borrowers(spark, folder):
    """Members with more than one loan."""
    return reports.repeat_borrowers(Tables(spark, folder)["issued_status"])


def active_members(spark, folder):
    """Members active in the last three calendar months, saved as a table."""
    df = reports.active_members(Tables(spark, folder)["issued_status"], AS_OF, months=2)
    return _saved(spark, folder, "active_members", df)


def inactive_members(spark, folder):
    """Long-standing members who borrowed nothing in the last year."""
    t = Tables(spark, folder)
    return reports.inactive_members(t["members"], t["issued_status"], AS_OF)


def overdue_loans(spark, folder):
    """Loans lasting more than 30 days, to the return or the extract date."""
    t = Tables(spark, folder)
    return reports.overdue_loans(t["issued_status"], t["return_status"], t["members"], t["books"], AS_OF)


def member_activity(spark, folder):
    """Loans, open and overdue loans, first and last issue per member."""
    t = Tables(spark, folder)
    return reports.member_activity(t["members"], t["issued_status"], t["return_status"], t["books"], AS_OF)


def average_price(spark, folder):
    """Mean rental price of all books."""
    return reports.average_price(Tables(spark, folder)["books"])


def average_price_excluding_outliers(spark, folder):
    """Mean rental price without the price outliers."""
    return reports.average_price_excluding_outliers(Tables(spark, folder)["books"])


def median_price(spark, folder):
    """Interpolated median rental price."""
    return reports.median_price(Tables(spark, folder)["books"])


def high_rental_books(spark, folder):
    """Books above the mean price, saved as a table."""
    return _saved(spark, folder, "high_rental_books", reports.high_rental_books(Tables(spark, folder)["books"]))


def distinct_categories(spark, folder):
    """Distinct categories, a missing category included."""
    return reports.distinct_categories(Tables(spark, folder)["books"])


def category_count(spark, folder):
    """Number of distinct categories."""
    return reports.category_count(Tables(spark, folder)["books"])


def books_per_category(spark, folder):
    """Copies per category."""
    return reports.books_per_category(Tables(spark, folder)["books"])


def catalog_value_by_category(spark, folder):
    """Sum of catalog prices per category."""
    return reports.catalog_value_by_category(Tables(spark, folder)["books"])


def category_demand(spark, folder):
    """Copies, loans per copy and share on loan per category."""
    t = Tables(spark, folder)
    return reports.category_demand(t["issued_status"], t["return_status"], t["books"])


def top_categories(spark, folder):
    """The three categories with the highest rounded mean price."""
    return reports.top_categories(Tables(spark, folder)["books"], k=3)


def titles_containing(spark, folder):
    """Books whose title contains 'Almanac'."""
    return reports.titles_containing(Tables(spark, folder)["books"], "Almanac")


def books_issued_by_employee(spark, folder):
    """Titles of every loan the self-service kiosk handled."""
    t = Tables(spark, folder)
    return reports.books_issued_by_employee(t["issued_status"], t["books"], KIOSK_ACCOUNT)


def book_issues_summary(spark, folder):
    """Loans per lent copy, saved as a table."""
    t = Tables(spark, folder)
    return _saved(spark, folder, "book_issues_summary", reports.book_issues_summary(t["issued_status"], t["books"]))


def unreturned_books(spark, folder):
    """Loans without a return, with the title lent."""
    t = Tables(spark, folder)
    return reports.unreturned_books(t["issued_status"], t["return_status"], t["books"])


def loan_revenue_by_category(spark, folder):
    """Loans and rental revenue earned per category."""
    t = Tables(spark, folder)
    return reports.loan_revenue_by_category(t["issued_status"], t["books"])


def loan_duration_by_category(spark, folder):
    """Count, mean, median and longest loan length per category."""
    t = Tables(spark, folder)
    return reports.loan_duration_by_category(t["issued_status"], t["return_status"], t["books"])


def top_books_per_category(spark, folder):
    """The five most lent copies of each category."""
    t = Tables(spark, folder)
    return reports.top_books_per_category(t["issued_status"], t["books"], k=5)


def monthly_loan_trend(spark, folder):
    """Loans, borrowers and returns per month."""
    t = Tables(spark, folder)
    return reports.monthly_loan_trend(t["issued_status"], t["return_status"])


def return_time_by_branch(spark, folder):
    """Returned loans, days to return and late share per branch."""
    t = Tables(spark, folder)
    return reports.return_time_by_branch(t["issued_status"], t["return_status"], t["employees"])


def staff_monthly_workload(spark, folder):
    """Loans per staff account and month, with the share of the branch's loans."""
    t = Tables(spark, folder)
    return reports.staff_monthly_workload(t["issued_status"], t["employees"])


def overdue_by_branch(spark, folder):
    """Open loans over 30 days old per branch, with the oldest issue date."""
    t = Tables(spark, folder)
    return reports.overdue_by_branch(t["issued_status"], t["return_status"], t["employees"], AS_OF)


def future_dated_rows(spark, folder):
    """Loans and registrations dated after the extract date."""
    t = Tables(spark, folder)
    return reports.future_dated_rows(t["issued_status"], t["members"], AS_OF)


def iqr_fences(spark, folder):
    """Quartiles and outlier fences of book prices and salaries."""
    t = Tables(spark, folder)
    return reports.iqr_fence_table(t["books"], t["employees"])


def price_outliers(spark, folder):
    """Books priced outside the interquartile fences."""
    return reports.price_outliers(Tables(spark, folder)["books"])


def salary_outliers(spark, folder):
    """Staff paid outside the interquartile fences."""
    return reports.salary_outliers(Tables(spark, folder)["employees"])


def null_profile(spark, folder):
    """Null count of every column of the six lending tables."""
    return integrity.null_profile(Tables(spark, folder))


def member_fines(spark, folder):
    """Fines, payments and what is outstanding per member; payments without a loan are kept aside."""
    t = Tables(spark, folder)
    payments = read_table(spark, folder, "fine_payments")
    fines = history.member_fines(t["issued_status"], t["return_status"], payments, AS_OF)
    return _committed(spark, folder, "member_fines", {
        "member_fines": fines, "unmatched_payments": history.unmatched_payments(payments, t["issued_status"])}, "member_fines")


def branch_stock_turnover(spark, folder):
    """Loans per copy held, per branch and month."""
    t = Tables(spark, folder)
    return history.branch_stock_turnover(t["issued_status"], t["employees"], read_table(spark, folder, "copy_placements"))


def overlapping_loans(spark, folder):
    """Loans made while earlier loans of the same copy were still out."""
    t = Tables(spark, folder)
    return history.overlapping_loans(t["issued_status"], t["return_status"])


def member_retention(spark, folder):
    """Share of each registration year's members who borrowed in each later year."""
    t = Tables(spark, folder)
    return history.member_retention(t["members"], t["issued_status"])


def refresh_report_tables(spark, folder):
    """The four saved report tables rebuilt and replaced together; returns their sizes."""
    t = Tables(spark, folder)
    tables = {
        "active_members": reports.active_members(t["issued_status"], AS_OF, months=2),
        "high_rental_books": reports.high_rental_books(t["books"]),
        "book_issues_summary": reports.book_issues_summary(t["issued_status"], t["books"]),
        "branch_performance": reports.branch_performance(t["issued_status"], t["return_status"], t["employees"], t["branch"],
                                                         t["books"]),
    }
    commit_tables(spark, dataset_dir(spark, folder, REPORTS), tables)
    register_tables(spark, folder, tables)
    return _union_all([spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(name).alias("table_name"), "row_count") for name in tables])


# ------------------------------------------------------------------ checks

def duplicate_keys(spark, folder):
    """Primary-key values stored more than once."""
    return integrity.duplicate_keys(Tables(spark, folder))


def id_pattern_violations(spark, folder):
    """Identifiers that are not their prefix plus the declared digits."""
    return integrity.id_pattern_violations(Tables(spark, folder))


def status_domain_violations(spark, folder):
    """Books whose status is neither 'yes' nor 'no'."""
    return integrity.status_domain_violations(Tables(spark, folder)["books"])


def width_violations(spark, folder):
    """Text longer than its declared width."""
    return integrity.width_violations(Tables(spark, folder))


def orphan_references(spark, folder):
    """References that name no existing parent."""
    return integrity.orphan_references(Tables(spark, folder))


def integrity_audit(spark, folder):
    """Every check on all six tables: detail rows written, violations summarised."""
    # staff and branches refer to each other; the checks are one lazy plan over all six
    # tables, so both are read in full before any check of either is decided
    details = integrity.integrity_details(Tables(spark, folder))
    root = dataset_dir(spark, folder, "integrity_audit")
    commit_tables(spark, root, {f"violations_{rule}": df for rule, df in details.items()})
    written = {rule: read_committed(spark, root, f"violations_{rule}") for rule in details}
    return integrity.integrity_summary(written)


def status_mismatches(spark, folder):
    """Books whose status disagrees with their loan history."""
    t = Tables(spark, folder)
    return lending.status_mismatches(t["books"], t["issued_status"], t["return_status"])


def return_isbn_mismatches(spark, folder):
    """Returns carrying another ISBN than their loan."""
    t = Tables(spark, folder)
    return lending.return_isbn_mismatches(t["return_status"], t["issued_status"])


def returns_before_issue(spark, folder):
    """Returns dated before their loan."""
    t = Tables(spark, folder)
    return lending.returns_before_issue(t["return_status"], t["issued_status"])


# ------------------------------------------------------------------ changes

def update_member_address(spark, folder):
    """Give member C000000003 a new address; the members table is rewritten."""
    members = Tables(spark, folder)["members"]
    new = changes.update_where(members, F.col("member_id") == F.lit("C000000003"),
                               {"member_address": F.lit("77 Quarry Ln, Saltford")})
    return _committed(spark, folder, "update_member_address", {"members": new}, "members")


def preview_open_loan_purge(spark, folder):
    """Loan rows a purge of open loans issued before 2020 would remove; nothing is written."""
    t = Tables(spark, folder)
    returned = t["return_status"].select("issued_id")
    old = t["issued_status"].filter(F.col("issued_date") < F.lit(dt.date(2020, 1, 1)))
    # the purge only removes rows, so the change is those rows themselves
    return (old.join(returned, "issued_id", "left_anti")
            .select(F.lit("removed").alias("change"), *t["issued_status"].columns))


def delete_employees_set_null(spark, folder):
    """Delete accounts E000000002 and E000000003 and clear references to them."""
    t = Tables(spark, folder)
    log, new = referential.delete_employees_set_null(t["employees"], t["branch"], t["issued_status"],
                                                     ["E000000002", "E000000003"])
    return _committed(spark, folder, "delete_employees_set_null", {**new, "change_log": log}, "change_log")


def rename_employee_ids(spark, folder):
    """Rename accounts E000000001 and E000000002 and carry the ids to branches and loans."""
    t = Tables(spark, folder)
    log, new = referential.rename_employee_ids(t["employees"], t["branch"], t["issued_status"],
                                               {"E000000001": "E909999991", "E000000002": "E909999992"})
    return _committed(spark, folder, "rename_employee_ids", {**new, "change_log": log}, "change_log")


def restricted_loan_deletes(spark, folder):
    """Loans issued in December 2024 that returns still refer to."""
    t = Tables(spark, folder)
    issued = t["issued_status"]
    candidates = issued.filter(F.col("issued_date").between(F.lit(dt.date(2024, 12, 1)), F.lit(dt.date(2024, 12, 31))))
    return referential.restricted_loan_deletes(candidates, t["return_status"])


# ------------------------------------------------------------------ lending rules

def admit_issue_batch(spark, folder):
    """Admit the desk's issue requests; loans and books are written together."""
    t = Tables(spark, folder)
    loans, books = lending.admit_issue_batch(t["loan_events"], t["books"])
    return _committed(spark, folder, "admit_issue_batch", {"issued_status_appended": loans, "books": books},
                      "issued_status_appended")


def reject_issue_batch(spark, folder):
    """Messages for issue requests whose copy is on loan."""
    t = Tables(spark, folder)
    return lending.reject_issue_batch(t["loan_events"], t["books"])


def admit_return_batch(spark, folder):
    """Admit the desk's return requests; returns and books are written together."""
    t = Tables(spark, folder)
    returns, books = lending.admit_return_batch(t["loan_events"], t["books"])
    return _committed(spark, folder, "admit_return_batch", {"return_status_appended": returns, "books": books},
                      "return_status_appended")


def reject_return_batch(spark, folder):
    """Messages for return requests whose copy is not on loan."""
    t = Tables(spark, folder)
    return lending.reject_return_batch(t["loan_events"], t["books"])


def process_returns(spark, folder):
    """The return procedure over the desk's return requests, all or nothing."""
    t = Tables(spark, folder)
    outcome, new = lending.process_returns(t["loan_events"], t["books"], t["return_status"], t["issued_status"])
    return _committed(spark, folder, "process_returns", {**new, "outcome": outcome}, "outcome")


def replay_loan_events(spark, folder):
    """Decide every desk request in arrival order; final availability is written."""
    t = Tables(spark, folder)
    commit = StagedCommit(spark, dataset_dir(spark, folder, "replay_loan_events"))
    decisions = commit.write("decisions", lending.replay_loan_events(t["loan_events"], t["books"]))
    commit.write("books", lending.apply_statuses(t["books"], lending.final_availability(decisions)))
    commit.finish()
    return decisions


def post_desk_requests(spark, folder):
    """Loans and returns of all accepted desk requests appended, books updated; returns every copy's loans.

    Posting again replaces what the last run appended, so no request counts twice.
    """
    job = "post_desk_requests"
    t = Tables(spark, folder)
    commit = StagedCommit(spark, dataset_dir(spark, folder, job))
    decided = commit.write("decisions", lending.decide_requests(t["loan_events"], t["books"]))
    accepted = decided.filter(F.col("decision") == "accepted")
    commit.write("issued_status_appended", lending.as_loans(accepted.filter(F.col("kind") == lending.ISSUE)))
    commit.write("return_status_appended", lending.as_returns(accepted.filter(F.col("kind") == lending.RETURN)))
    commit.write("books", lending.apply_statuses(t["books"], lending.final_availability(decided)))
    commit.finish()
    return lending.loans_of_copies(*[open_table(spark, folder, name, job)
                                     for name in ("books", "issued_status", "return_status")])


def reservation_queue(spark, folder):
    """Desk requests that would have waited for a copy, and the return that served each."""
    t = Tables(spark, folder)
    return reservations.reservation_queue(t["loan_events"], t["books"])


def reconcile_availability(spark, folder):
    """Recompute every copy's status from its loans; books are rewritten."""
    t = Tables(spark, folder)
    commit = StagedCommit(spark, dataset_dir(spark, folder, "reconcile_availability"))
    states = commit.write("availability", lending.reconcile_availability(t["books"], t["issued_status"], t["return_status"]))
    commit.write("books", lending.apply_statuses(t["books"], states.select("isbn", F.col("status_after").alias("status"))))
    commit.finish()
    return states


def backfill_return_isbn(spark, folder):
    """Return ISBNs set from their loans; the return table is rewritten."""
    t = Tables(spark, folder)
    filled = lending.backfill_return_isbn(t["return_status"], t["issued_status"])
    return _committed(spark, folder, "backfill_return_isbn", {"return_status": filled}, "return_status")


def post_load_repair(spark, folder):
    """Title commas, return ISBNs and availability repaired; returns and books rewritten."""
    t = Tables(spark, folder)
    books, filled = lending.post_load_repair(t["books"], t["issued_status"], t["return_status"])
    return _committed(spark, folder, "post_load_repair", {"return_status": filled, "books": books}, "books")


def never_returned_audit(spark, folder):
    """Loans whose copy no return names, with the copy details."""
    t = Tables(spark, folder)
    return lending.never_returned_audit(t["issued_status"], t["return_status"], t["books"])


# ------------------------------------------------------------------ loads

def _judge_waiting(spark: SparkSession, staged: StagedCommit, waiting: DataFrame, kind: extract.ExtractKind) -> DataFrame:
    """Lines of all loads so far, the waiting ones included, judged together and written.

    A row that comes again in a later file loads once, and one that contradicts
    an earlier row is withdrawn on both sides. Each file is parsed once.
    """
    name = f"{kind.table}_lines"
    new = staged.write(name, extract.typed_lines(waiting, kind))
    earlier = read_all_committed(spark, staged.root, name, new.schema)
    return staged.write(f"{kind.table}_judged", extract.mark_conflicts(earlier.unionByName(new), kind))


def _begin_load(spark: SparkSession, folder: str, job: str, kinds: list[extract.ExtractKind]) -> StagedCommit:
    """The commit of a load. The tables that it appends are created first, typed and empty, as an earlier commit."""
    root = dataset_dir(spark, folder, job)
    csv.create_tables(spark, root, [k.contract for k in kinds], "_appended")
    return StagedCommit(spark, root)


def _append_waiting(spark: SparkSession, t: Tables, commit: StagedCommit, kinds: list[extract.ExtractKind]
                    ) -> tuple[DataFrame, dict[str, DataFrame], dict[str, DataFrame]]:
    """Loads the waiting files of ``kinds``: all files so far, and per table its judged lines and loaded rows.

    Loaded rows are written as ``<table>_appended``, which :func:`open_table` reads
    together with the stored ones; members are merged instead: new ids inserted,
    known ids replaced. A file already loaded is never parsed again. Nothing counts
    before ``commit`` is finished, so a stop before that leaves nothing behind.
    """
    done = read_all_committed(spark, commit.root, "loaded_files", "file_name string")
    ours = F.lit(False)
    for kind in kinds:
        ours = ours | F.col("file_name").startswith(kind.prefix)
    waiting = t["extract_lines"].filter(ours).join(done, "file_name", "left_anti")
    files = done.unionByName(commit.write("loaded_files", waiting.select("file_name").distinct()))

    def load(kind: extract.ExtractKind) -> tuple[DataFrame, DataFrame]:
        judged = _judge_waiting(spark, commit, waiting, kind)
        rows = commit.write(f"{kind.table}_appended", extract.loaded_rows(judged, kind))
        if kind is extract.MEMBER_FILES:
            commit.write("members", changes.upsert(t["members"], rows, "member_id"))
        return judged, rows

    # the kinds of file are independent: their jobs run concurrently
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        found = dict(zip([k.table for k in kinds], pool.map(load, kinds)))
    commit.write("bad_lines", _union_all([extract.bad_lines(judged) for judged, _ in found.values()]))
    return files, {k: judged for k, (judged, _) in found.items()}, {k: rows for k, (_, rows) in found.items()}


def _load_kind(spark: SparkSession, folder: str, kind: extract.ExtractKind) -> DataFrame:
    """Load the waiting files of one kind; returns every row loaded so far from such files."""
    commit = _begin_load(spark, folder, f"load_{kind.table}_files", [kind])
    _, _, loaded = _append_waiting(spark, Tables(spark, folder), commit, [kind])
    commit.finish()
    return loaded[kind.table].select(*kind.columns)


def load_book_files(spark, folder):
    """Books from the waiting CSV files, title commas restored, bad lines set aside."""
    return _load_kind(spark, folder, extract.BOOK_FILES)


def load_member_files(spark, folder):
    """Members from the waiting CSV files, both date layouts read, bad lines set aside."""
    return _load_kind(spark, folder, extract.MEMBER_FILES)


def load_loan_files(spark, folder):
    """Loans from the waiting CSV files, file-only title dropped, bad lines set aside."""
    return _load_kind(spark, folder, extract.LOAN_FILES)


def load_return_files(spark, folder):
    """Returns from the waiting CSV files, file-only title dropped, bad lines set aside."""
    return _load_kind(spark, folder, extract.RETURN_FILES)


def load_extract_files(spark, folder):
    """The whole load: every waiting file typed and checked, four tables written together.

    Each kind of file is parsed once and its judged lines written once;
    loaded rows, bad lines and the per-file report are projections of that
    table. Key and reference checks cover the loaded rows against the stored
    tables. Returns the per-file report of every load so far.
    """
    t = Tables(spark, folder)
    commit = _begin_load(spark, folder, "load_extract_files", extract.KINDS)
    files, judged, loaded = _append_waiting(spark, t, commit, extract.KINDS)
    commit.write("load_checks", integrity.check_loaded_rows(t, loaded))
    report = commit.write("file_report", _union_all([extract.kind_report(files, judged[k.table], k) for k in extract.KINDS]))
    commit.finish()
    return report


def post_extract_files(spark, folder):
    """Stored tables brought up to date with all waiting CSV files; returns every copy's loans.

    A loaded row whose key is already stored is refused and kept aside, and each
    copy's status follows from its loans, new ones included.
    """
    job = "post_extract_files"
    t = Tables(spark, folder)
    commit = _begin_load(spark, folder, job, extract.KINDS)
    _, _, loaded = _append_waiting(spark, t, commit, extract.KINDS)
    after, refused = {}, []
    for kind in (extract.BOOK_FILES, extract.LOAN_FILES, extract.RETURN_FILES):
        rows, key = loaded[kind.table], kind.contract.key
        stored = t[kind.table].select(key).distinct()
        refused.append(rows.join(stored, key, "left_semi").select(
            F.lit(kind.table).alias("table_name"), F.to_json(F.struct(*rows.columns)).alias("row"), F.lit("key is stored").alias("reason")))
        after[kind.table] = t[kind.table].unionByName(rows.join(stored, key, "left_anti"), allowMissingColumns=True)
    commit.write("refused_rows", _union_all(refused))
    loans, returns = (commit.write(name, after[name]) for name in ("issued_status", "return_status"))
    states = lending.reconcile_availability(after["books"], loans, returns)
    commit.write("books", lending.apply_statuses(after["books"], states.select("isbn", F.col("status_after").alias("status"))))
    commit.finish()
    return lending.loans_of_copies(*[open_table(spark, folder, name, job) for name in ("books", "issued_status", "return_status")])


def clean_catalog(spark, folder):
    """One spelling per category and a valid status for every copy; books are rewritten, returns what changed."""
    t = Tables(spark, folder)
    commit = StagedCommit(spark, dataset_dir(spark, folder, "clean_catalog"))
    changed = commit.write("changes", catalog.catalog_changes(t["books"], t["issued_status"], t["return_status"]))
    commit.write("books", catalog.apply_changes(t["books"], changed))
    commit.finish()
    return changed


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_member_files(spark, folder):
    """Members upserted from the waiting member files; the members table is rewritten."""
    t = Tables(spark, folder)
    loaded, bad, _ = extract.load_rows(t["extract_lines"], extract.MEMBER_FILES)
    merged = changes.upsert(t["members"], loaded, "member_id")
    return _committed(spark, folder, "merge_member_files", {"members": merged, "bad_lines": bad}, "members")


def load_table_files(spark, folder):
    """All six lending tables from CSV files (<folder>/<table>.csv); reports what arrived per column."""
    job = "load_table_files"
    root = dataset_dir(spark, folder, job)
    csv.create_tables(spark, root)
    commit = StagedCommit(spark, root)

    def load(contract):
        lines = commit.write(f"{contract.name}_lines", csv.read_lines(spark, f"{folder}/{contract.name}.csv", contract))
        commit.write(contract.name, csv.loaded_rows(lines, contract))
        return csv.bad_lines(lines, contract)

    with ThreadPoolExecutor(max_workers=len(LENDING_TABLES)) as pool:
        bad = list(pool.map(load, LENDING_TABLES.values()))
    commit.write("bad_lines", _union_all(bad))
    commit.finish()
    return _union_all([csv.column_report(open_table(spark, folder, name, job), contract)
                       for name, contract in LENDING_TABLES.items()])


# ------------------------------------------------------------------ request log, members, graph

def distinct_requests(spark, folder):
    """The desk request log without redelivered copies, late arrivals flagged."""
    return desk.distinct_requests(Tables(spark, folder)["loan_events"])


def duplicate_member_candidates(spark, folder):
    """Members registered more than once under the same name and address."""
    return members.duplicate_member_candidates(Tables(spark, folder)["members"])


def merge_duplicate_members(spark, folder):
    """Double registrations merged; members and loans are rewritten together."""
    t = Tables(spark, folder)
    commit = StagedCommit(spark, dataset_dir(spark, folder, "merge_duplicate_members"))
    merged = commit.write("merged_members", members.merged_members(t["members"]))
    commit.write("members", t["members"].join(merged, "member_id", "left_anti").select(*t["members"].columns))
    commit.write("issued_status", members.carry_loans(t["issued_status"], merged))
    moved = commit.write("moved_loans", members.moved_loans(t["issued_status"], merged))
    commit.finish()
    return moved


def approx_distinct_borrowers_by_branch(spark, folder):
    """Estimated distinct borrowers per branch."""
    t = Tables(spark, folder)
    return approx.approx_distinct_borrowers_by_branch(t["issued_status"], t["employees"])


def approx_price_quartiles(spark, folder):
    """Quartiles of rental price from a quantile sketch."""
    return approx.approx_price_quartiles(Tables(spark, folder)["books"])


def approx_top_requested_books(spark, folder):
    """The twenty most requested copies."""
    return approx.top_requested_books(Tables(spark, folder)["loan_events"], k=20)


def co_borrowing_groups(spark, folder):
    """Copies grouped into communities linked by shared borrowers."""
    t = Tables(spark, folder)
    return graph.co_borrowing_groups(t["issued_status"], t["books"])


# ------------------------------------------------------------------ streams

def _stream_dirs(spark: SparkSession, folder: str, job: str) -> tuple[str, str]:
    """Output of a stream and, beside it, its checkpoint: the same in every session, so restarts resume."""
    out = dataset_dir(spark, folder, job)
    return out, f"{out}-checkpoint"


def _stored_requests(spark: SparkSession, folder: str) -> DataFrame:
    # a pattern, because a stream takes a plain path for a folder and the table may be a single file
    return request_stream(spark, f"{folder.rstrip('/')}/loan_events.parque[t]")


def _run_lending_stream(spark: SparkSession, folder: str, job_name: str) -> LendingRulesStream:
    out, ckpt = _stream_dirs(spark, folder, job_name)
    job = LendingRulesStream(spark, out, ckpt)
    query = job.start(_stored_requests(spark, folder), lambda: read_table(spark, folder, "books"))
    query.awaitTermination()
    return job


def stream_loan_events(spark, folder):
    """The lending rules over the desk requests read as a stream; decisions read back."""
    return _run_lending_stream(spark, folder, "stream_loan_events").decisions()


def stream_rejection_alerts(spark, folder):
    """Rejection messages of the streaming lending rules."""
    return _run_lending_stream(spark, folder, "stream_rejection_alerts").alerts()


def stream_daily_desk_activity(spark, folder):
    """Distinct desk requests per day and kind, counted as a stream."""
    out, ckpt = _stream_dirs(spark, folder, "stream_daily_desk_activity")
    job = DailyDeskActivity(spark, out, ckpt)
    for query in job.start(_stored_requests(spark, folder)):
        query.awaitTermination()
    return job.result()


# ------------------------------------------------------------------ learned models

def late_return_risk(spark, folder):
    """Open loans scored with the learned risk of running past 30 days."""
    t = Tables(spark, folder)
    return learning.late_return_risk(t["issued_status"], t["return_status"], t["members"], t["books"],
                                     t["employees"], AS_OF)


def late_return_model_quality(spark, folder):
    """Held-out accuracy and ROC area of the late-return model."""
    t = Tables(spark, folder)
    return learning.late_return_model_quality(t["issued_status"], t["return_status"], t["members"], t["books"],
                                              t["employees"])


def book_recommendations(spark, folder):
    """Five suggestions per member from category affinity and copy popularity."""
    t = Tables(spark, folder)
    return learning.book_recommendations(t["issued_status"], t["books"], t["members"], k=5)


# ------------------------------------------------------------------ end to end

def build_lending_database(spark, folder):
    """Load, repair, validate and report in one atomic build; returns the written tables' sizes."""
    from shelfwise.plans.build import build_lending_database as build
    return build(spark, Tables(spark, folder), dataset_dir(spark, folder, "build_lending_database"), AS_OF)


# Reference SQL (DuckDB) for the change jobs above, with their parameters.

UPDATE_MEMBER_ADDRESS_SQL = """
SELECT member_id, member_name,
       CASE WHEN member_id = 'C000000003' THEN '77 Quarry Ln, Saltford' ELSE member_address END AS member_address,
       reg_date FROM members
"""

PREVIEW_OPEN_LOAN_PURGE_SQL = """
SELECT 'removed' AS change, i.* FROM issued_status i WHERE i.issued_date < DATE '2020-01-01'
AND NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)
"""

DELETE_EMPLOYEES_SET_NULL_SQL = """
WITH d AS (SELECT DISTINCT emp_id FROM employees WHERE emp_id IN ('E000000002', 'E000000003'))
SELECT 'employees' AS table_name, emp_id AS row_key, 'deleted' AS change, NULL::VARCHAR AS column_name, emp_id AS old_value
FROM employees WHERE emp_id IN (SELECT emp_id FROM d)
UNION ALL SELECT 'branch', branch_id, 'set_null', 'manager_id', manager_id FROM branch WHERE manager_id IN (SELECT emp_id FROM d)
UNION ALL SELECT DISTINCT 'issued_status', issued_id, 'set_null', 'issued_emp_id', issued_emp_id FROM issued_status
WHERE issued_emp_id IN (SELECT emp_id FROM d)
"""

RENAME_EMPLOYEE_IDS_SQL = """
WITH m(old_id, new_id) AS (VALUES ('E000000001', 'E909999991'), ('E000000002', 'E909999992'))
SELECT 'employees' AS table_name, emp_id AS row_key, 'emp_id' AS column_name, old_id AS old_value, new_id AS new_value
FROM employees JOIN m ON emp_id = old_id
UNION ALL SELECT 'branch', branch_id, 'manager_id', old_id, new_id FROM branch JOIN m ON manager_id = old_id
UNION ALL SELECT DISTINCT 'issued_status', issued_id, 'issued_emp_id', old_id, new_id FROM issued_status
JOIN m ON issued_emp_id = old_id
"""

RESTRICTED_LOAN_DELETES_SQL = """
SELECT c.issued_id, count(*) AS returns
FROM (SELECT DISTINCT issued_id FROM issued_status WHERE issued_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31') c
JOIN return_status r ON r.issued_id = c.issued_id GROUP BY c.issued_id
"""
