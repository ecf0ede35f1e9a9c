"""Fines, overlaps, turnover, retention and reservations on small tables with expected rows."""

import datetime as dt
import random
from collections import deque
from decimal import Decimal

from shelfwise.contracts import LOAN_EVENTS_SCHEMA
from shelfwise.operators.reservations import reservation_queue
from shelfwise.plans import history

DAY = dt.date
ISSUED = "issued_id string, issued_member_id string, issued_date date, issued_book_isbn string, issued_emp_id string"
RETURNS = "return_id string, issued_id string, return_date date"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_fines_with_refunds_copies_and_open_loans(spark):
    issued = spark.createDataFrame([("L1", "A", DAY(2024, 1, 1), "x", "E"), ("L1", "A", DAY(2024, 1, 1), "x", "E"),
                                    ("L2", None, DAY(2024, 12, 1), "x", "E"), ("L3", "B", None, "x", "E"),
                                    ("L4", "C", DAY(2024, 12, 31), "x", "E")], ISSUED)
    returns = spark.createDataFrame([("R1", "L1", DAY(2024, 2, 10)), ("R2", "L1", DAY(2024, 3, 1)), ("R3", None, None)], RETURNS)
    payments = spark.createDataFrame(
        [(1, "L1", None, Decimal("7.00")), (1, "L1", None, Decimal("7.00")), (2, "L1", None, Decimal("-1.00")),
         (3, "L3", None, None), (4, "L9", None, Decimal("2.00")), (5, None, None, Decimal("3.00"))],
        "payment_id long, issued_id string, paid_on date, amount decimal(8,2)")
    fines = history.member_fines(issued, returns, payments, DAY(2025, 1, 1))
    assert rows(fines) == [("A", 1, Decimal("5.00"), Decimal("6.00"), Decimal("-1.00")),
                           ("B", 0, Decimal("0.00"), Decimal("0.00"), Decimal("0.00")),
                           (None, 1, Decimal("0.50"), Decimal("0.00"), Decimal("0.50"))]
    assert [r[1] for r in rows(history.unmatched_payments(payments, issued).select("issued_id", "payment_id"))] == [4, 5]


def test_overlaps_with_equal_days_and_early_returns(spark):
    issued = spark.createDataFrame([
        ("L1", "A", DAY(2024, 1, 1), "x", "E"), ("L2", "A", DAY(2024, 1, 10), "x", "E"), ("L3", "A", DAY(2024, 1, 10), "x", "E"),
        ("L4", "A", DAY(2024, 2, 1), "x", "E"), ("L5", "A", DAY(2024, 2, 2), "x", "E"), ("L6", "A", DAY(2024, 2, 2), None, "E")], ISSUED)
    returns = spark.createDataFrame([("R1", "L1", DAY(2024, 1, 10)), ("R2", "L3", DAY(2024, 2, 1)),
                                     ("R4", "L4", DAY(2024, 1, 1))], RETURNS)
    found = history.overlapping_loans(issued, returns).select("issued_id", "still_out")
    assert rows(found) == [("L3", 1), ("L4", 1), ("L5", 1)]  # L2 never came back


def test_turnover_counts_the_last_placement_of_a_month(spark):
    issued = spark.createDataFrame([("L1", "A", DAY(2016, 2, 3), "x", "E1"), ("L2", "A", DAY(2016, 2, 3), "x", "E2")], ISSUED)
    staff = spark.createDataFrame([("E1", "B001"), ("E2", None)], "emp_id string, branch_id string")
    placed = spark.createDataFrame([(1, "x", "B001", DAY(2015, 5, 1)), (3, "x", "B002", DAY(2016, 2, 29)),
                                    (2, "x", "B001", DAY(2016, 2, 29)), (4, "x", None, DAY(2016, 4, 1)),
                                    (5, None, "B003", DAY(2016, 1, 1)), (6, "y", "B003", None)],
                                   "placement_id long, isbn string, branch_id string, placed_on date")
    assert rows(history.branch_stock_turnover(issued, staff, placed)) == [
        ("B001", DAY(2016, 1, 1), 0, 1, 0.0), ("B001", DAY(2016, 2, 1), 1, 0, None),
        ("B002", DAY(2016, 2, 1), 0, 1, 0.0), ("B002", DAY(2016, 3, 1), 0, 1, 0.0)]


def test_retention_counts_a_member_once_a_year(spark):
    members = spark.createDataFrame([("A", DAY(2020, 1, 1)), ("B", DAY(2020, 5, 1)), ("C", None)], "member_id string, reg_date date")
    issued = spark.createDataFrame([(f"L{i}", m, DAY(y, 3, 1), "x", "E") for i, (m, y) in enumerate(
        [("A", 2019), ("A", 2021), ("A", 2021), ("B", 2021), ("B", 2022), ("C", 2022), (None, 2022)])], ISSUED)
    assert rows(history.member_retention(members, issued)) == [(2020, 2021, 2, 2, 1.0), (2020, 2022, 2, 1, 0.5)]


def replayed_queue(events, books):
    """The same queue, one request after another."""
    state, queues, waits = dict(books), {}, {}
    for seq, kind, isbn in sorted(set(events)):
        if kind not in ("issue", "return") or state.get(isbn) not in ("yes", "no"):
            continue
        queue = queues.setdefault(isbn, deque())
        if kind == "issue":
            if state[isbn] == "yes":
                state[isbn] = "no"
            else:
                queue.append(seq)
                waits[seq] = [len(queue), None]
        elif queue:
            waits[queue.popleft()][1] = seq
        else:
            state[isbn] = "yes"
    return sorted((seq, *wait) for seq, wait in waits.items())


def test_reservations_match_a_replay(spark):
    random.seed(5)
    books = [("a", "yes"), ("b", "no"), ("c", "Yes"), ("d", None)]
    kinds = ["issue", "issue", "return", "return", "Return ", None]
    events = [(seq, random.choice(kinds), random.choice(["a", "a", "a", "b", "c", "d", "e", None])) for seq in range(600)]
    events += events[::50]  # delivered twice
    table = spark.createDataFrame([(s, dt.datetime(2025, 1, 1), k, f"IS{s}", i, "C1", "E1", None) for s, k, i in events],
                                  LOAN_EVENTS_SCHEMA)
    stock = spark.createDataFrame(books, "isbn string, status string")
    for width in (7, 1 << 16):  # many buckets, one bucket
        found = reservation_queue(table, stock, width).select("seq", "position", "served_seq")
        assert sorted(map(tuple, found.collect())) == replayed_queue(events, books)
