"""Lending rules, checks and change jobs compared with reference SQL run by DuckDB."""

import pytest

from shelfwise.operators import catalog, desk, graph, learning, lending, members
from shelfwise.streaming import desk as desk_stream
from shelfwise.plans import jobs
from shelfwise.sources import extract

from .oracle import duck_rows, same_rows

CASES = {
    "admit_issue_batch": (jobs.admit_issue_batch, lending.ADMIT_ISSUE_BATCH_SQL),
    "reject_issue_batch": (jobs.reject_issue_batch, lending.REJECT_ISSUE_BATCH_SQL),
    "admit_return_batch": (jobs.admit_return_batch, lending.ADMIT_RETURN_BATCH_SQL),
    "reject_return_batch": (jobs.reject_return_batch, lending.REJECT_RETURN_BATCH_SQL),
    "replay_loan_events": (jobs.replay_loan_events, lending.REPLAY_LOAN_EVENTS_SQL),
    "reconcile_availability": (jobs.reconcile_availability, lending.RECONCILE_AVAILABILITY_SQL),
    "status_mismatches": (jobs.status_mismatches, lending.STATUS_MISMATCHES_SQL),
    "backfill_return_isbn": (jobs.backfill_return_isbn, lending.BACKFILL_RETURN_ISBN_SQL),
    "post_load_repair": (jobs.post_load_repair, lending.POST_LOAD_REPAIR_SQL),
    "never_returned_audit": (jobs.never_returned_audit, lending.NEVER_RETURNED_AUDIT_SQL),
    "return_isbn_mismatches": (jobs.return_isbn_mismatches, lending.RETURN_ISBN_MISMATCHES_SQL),
    "returns_before_issue": (jobs.returns_before_issue, lending.RETURNS_BEFORE_ISSUE_SQL),
    "distinct_requests": (jobs.distinct_requests, desk.DISTINCT_REQUESTS_SQL),
    "update_member_address": (jobs.update_member_address, jobs.UPDATE_MEMBER_ADDRESS_SQL),
    "preview_open_loan_purge": (jobs.preview_open_loan_purge, jobs.PREVIEW_OPEN_LOAN_PURGE_SQL),
    "delete_employees_set_null": (jobs.delete_employees_set_null, jobs.DELETE_EMPLOYEES_SET_NULL_SQL),
    "rename_employee_ids": (jobs.rename_employee_ids, jobs.RENAME_EMPLOYEE_IDS_SQL),
    "restricted_loan_deletes": (jobs.restricted_loan_deletes, jobs.RESTRICTED_LOAN_DELETES_SQL),
    "stream_loan_events": (jobs.stream_loan_events, lending.REPLAY_LOAN_EVENTS_SQL),
    "stream_rejection_alerts": (jobs.stream_rejection_alerts, lending.STREAM_REJECTION_ALERTS_SQL),
    "stream_daily_desk_activity": (jobs.stream_daily_desk_activity, desk_stream.STREAM_DAILY_DESK_ACTIVITY_SQL),
    "book_recommendations": (jobs.book_recommendations, learning.BOOK_RECOMMENDATIONS_SQL),
    "co_borrowing_groups": (jobs.co_borrowing_groups, graph.CO_BORROWING_GROUPS_SQL),
    "post_desk_requests": (jobs.post_desk_requests, lending.POST_DESK_REQUESTS_SQL),
    "merge_duplicate_members": (jobs.merge_duplicate_members, members.MERGE_DUPLICATE_MEMBERS_SQL),
    "clean_catalog": (jobs.clean_catalog, catalog.CLEAN_CATALOG_SQL),
    "post_extract_files": (jobs.post_extract_files, extract.POST_EXTRACT_FILES_SQL),
    "duplicate_member_candidates": (jobs.duplicate_member_candidates, members.DUPLICATE_MEMBER_CANDIDATES_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, sf):
    job, sql = CASES[name]
    folder = f"{data_dir}/{sf}"
    df = job(spark, folder)
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    problem = same_rows([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
