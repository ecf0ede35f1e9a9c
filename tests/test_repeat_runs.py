"""Jobs run again: later files, restarts in a new process, missing values and empty tables."""

import datetime as dt
import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from shelfwise.contracts import LOAN_EVENTS_SCHEMA
from shelfwise.operators import lending
from shelfwise.plans import jobs, reports
from shelfwise.streaming.desk import DailyDeskActivity, request_stream

LINES = "line_id long, file_name string, line_no int, line string"
HEADER = '"isbn","book_title","category","rental_price","status","author","publisher"'


def _book(isbn, price):
    return f'"{isbn}","Made-up title","Poetry","{price}","yes","A. Nobody","Nowhere Press"'


def test_later_files_are_judged_with_the_earlier_ones(spark):
    folder = tempfile.mkdtemp(prefix="loads-")

    def arrive(name, *books):
        lines = [(i, name, i + 1, text) for i, text in enumerate([HEADER, *books])]
        spark.createDataFrame(lines, LINES).coalesce(1).write.mode("append").parquet(f"{folder}/extract_lines.parquet")

    arrive("books_1.csv", _book("A", "5.00"), _book("B", "6.00"), _book("C", "5.005"))
    assert sorted(r.isbn for r in jobs.load_book_files(spark, folder).collect()) == ["A", "B"]
    # the same row again, one that contradicts the first file, and a new one
    arrive("books_2.csv", _book("A", "5.00"), _book("B", "7.00"), _book("D", "8.00"))
    assert sorted(r.isbn for r in jobs.load_book_files(spark, folder).collect()) == ["A", "D"]
    assert sorted(r.isbn for r in jobs.load_book_files(spark, folder).collect()) == ["A", "D"]


STREAM = """
import sys
from shelfwise.plans import jobs
from shelfwise.session import build_session
spark = build_session(master="local[2]", conf={"spark.sql.warehouse.dir": sys.argv[2], "spark.sql.shuffle.partitions": "2"})
print("SEQS", sorted(r.seq for r in jobs.stream_loan_events(spark, sys.argv[1]).collect()))
print("ALERTS", jobs.stream_rejection_alerts(spark, sys.argv[1]).count())
"""


def test_streams_resume_in_a_new_process(spark):
    folder, warehouse = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="warehouse-")
    spark.createDataFrame([("A", "yes")], "isbn string, status string").write.parquet(f"{folder}/books.parquet")

    def arrive(*seqs):
        rows = [(s, dt.datetime(2025, 1, 1, 9, s), "issue", f"IS{s:012d}", f"B{s}", "C1", "E1", None) for s in seqs]
        spark.createDataFrame(rows, LOAN_EVENTS_SCHEMA).write.mode("append").parquet(f"{folder}/loan_events.parquet")

    def run():
        env = os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(jobs.__file__))) + "/.."}
        out = subprocess.run([sys.executable, "-c", STREAM, folder, warehouse], env=env, capture_output=True, text=True)
        return [line for line in out.stdout.splitlines() if line[:4] in ("SEQS", "ALER")] or out.stderr[-2000:]

    arrive(1, 2, 3)
    assert run() == ["SEQS [1, 2, 3]", "ALERTS 0"]
    arrive(3, 4)  # one request comes again
    assert run() == ["SEQS [1, 2, 3, 4]", "ALERTS 0"]


def test_requests_of_an_unfinished_day_are_counted(spark):
    folder = tempfile.mkdtemp(prefix="desk-")

    def arrive(seq, when):
        row = [(seq, when, "issue", f"IS{seq:012d}", "A", "C1", "E1", None)]
        spark.createDataFrame(row, LOAN_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        for query in job.start(request_stream(spark, f"{folder}/in")):
            query.awaitTermination()

    job = DailyDeskActivity(spark, f"{folder}/out", f"{folder}/checkpoint")
    arrive(1, dt.datetime(2025, 1, 1, 9))
    arrive(2, dt.datetime(2025, 1, 3, 21))
    arrive(3, dt.datetime(2025, 1, 1, 10))  # less than two days after its day ended
    assert {(r.day.day, r.requests) for r in job.result().collect()} == {(1, 2), (3, 1)}


def test_returns_without_a_loan_id_are_recorded_and_unknown_ones_stop_the_batch(spark):
    books = spark.createDataFrame([(f"B{i}", "no") for i in range(30)], "isbn string, status string")
    issued = spark.createDataFrame([("IS000000000001",)], "issued_id string")
    returns = spark.createDataFrame([], "return_id string, issued_id string, return_date date, return_book_isbn string")

    def batch(loans):
        rows = [(i, dt.datetime(2025, 2, 1), "return", f"RS{i:012d}", f"B{i}", None, None, x) for i, x in enumerate(loans)]
        return spark.createDataFrame(rows, LOAN_EVENTS_SCHEMA)

    _, new = lending.process_returns(batch([None, "IS000000000001"]), books, returns, issued)
    assert new["return_status"].count() == 2
    try:
        lending.process_returns(batch(["IS000000000009"] * 25), books, returns, issued)
        raise AssertionError("the batch should be refused")
    except lending.ConstraintViolation as refused:
        assert refused.failures.count() == 25


def test_headcount_of_an_empty_table_has_its_total(spark):
    staff = spark.createDataFrame([("E1", "Clerk"), ("E2", None), ("E3", "Clerk")], "emp_id string, position string")
    rows = lambda df: sorted(tuple(r) for r in reports.headcount_rollup(df).collect())
    assert rows(staff) == [("Clerk", 2, False), ("total employees", 1, False), ("total employees", 3, True)]
    assert rows(staff.filter(F.lit(False))) == [("total employees", 0, True)]
