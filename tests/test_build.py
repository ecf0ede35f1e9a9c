"""The end-to-end build: every table committed together, sizes consistent with its inputs."""

import tempfile

from shelfwise.plans.build import build_lending_database
from shelfwise.sources import extract
from shelfwise.sources.sinks import read_committed
from shelfwise.sources.tables import Tables


def test_build_commits_consistent_tables(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    root = tempfile.mkdtemp(prefix="build-test-")
    first = {r.table_name: r.row_count for r in build_lending_database(spark, t, root).collect()}
    loaded = {k.table: extract.load_rows(t["extract_lines"], k)[0].count() for k in extract.KINDS}
    assert first["books"] == t["books"].count() + loaded["books"]
    assert first["issued_status"] == t["issued_status"].count() + loaded["issued_status"]
    assert first["return_status"] == t["return_status"].count() + loaded["return_status"]
    assert t["members"].count() <= first["members"] <= t["members"].count() + loaded["members"]
    assert {"integrity_audit", "branch_performance", "active_members", "high_rental_books",
            "book_issues_summary", "bad_lines"} <= set(first)
    books = read_committed(spark, root, "books")
    assert books.filter(books.book_title.contains(";")).count() == 0
    again = {r.table_name: r.row_count for r in build_lending_database(spark, t, root).collect()}
    assert again == first
