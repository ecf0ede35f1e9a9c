"""Where jobs keep their output."""

import pytest

from shelfwise.session import dataset_dir

WRITING_JOBS = [
    "active_members",
    "admit_return_batch",
    "admit_issue_batch",
    "branch_performance",
    "backfill_return_isbn",
    "build_lending_database",
    "clean_catalog",
    "book_issues_summary",
    "delete_employees_set_null",
    "high_rental_books",
    "load_book_files",
    "integrity_audit",
    "load_extract_files",
    "load_loan_files",
    "load_return_files",
    "load_member_files",
    "load_table_files",
    "merge_duplicate_members",
    "member_fines",
    "merge_member_files",
    "post_desk_requests",
    "post_extract_files",
]


@pytest.mark.parametrize("job", WRITING_JOBS)
def test_output_goes_to_the_warehouse_on_a_cluster(spark, monkeypatch, job):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    assert warehouse.startswith("file:")
    folder = dataset_dir(spark, "/data/lending", job)
    assert folder.startswith(f"{warehouse.rstrip('/')}/shelfwise/") and folder.endswith(f"/{job}")
