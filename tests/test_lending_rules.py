"""Lending rules against plain one-at-a-time loops, on made-up and stored rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.contracts import LOAN_EVENTS_SCHEMA
from shelfwise.operators import lending
from shelfwise.sources.tables import Tables


def sequential_replay(events, books):
    """Decide requests strictly one after another, as a desk clerk would."""
    status = {b["isbn"]: b["status"] for b in books}
    state = {}
    seen = set()
    out = {}
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["seq"] in seen:
            continue
        seen.add(e["seq"])
        kind, isbn = e["kind"], e["isbn"]
        if kind not in ("issue", "return"):
            out[e["seq"]] = ("rejected", "bad_kind")
        elif isbn is None or isbn not in status:
            out[e["seq"]] = ("rejected", "unknown_book")
        elif isbn not in state and status[isbn] not in ("yes", "no"):
            out[e["seq"]] = ("rejected", "no_status")
        else:
            on_loan = state.get(isbn, status[isbn] == "no")
            if kind == "issue":
                out[e["seq"]] = ("rejected", "not_available") if on_loan else ("accepted", None)
                state[isbn] = True
            else:
                out[e["seq"]] = ("accepted", None) if on_loan else ("rejected", "not_borrowed")
                state[isbn] = False
    return out


def _event(seq, kind, isbn, ts=None):
    ts = ts or dt.datetime(2025, 1, 1) + dt.timedelta(minutes=seq)
    return (seq, ts, kind, f"R{seq}", isbn, None, None, None)


@pytest.fixture
def small(spark):
    # made-up copies and desk requests for the test
    books = spark.createDataFrame(
        [("A", "t", "c", None, "yes", "a", "p"), ("B", "t", "c", None, "no", "a", "p"),
         ("C", "t", "c", None, "Yes", "a", "p"), ("D", "t", "c", None, None, "a", "p")],
        "isbn string, book_title string, category string, rental_price decimal(6,2), status string, "
        "author string, publisher string")
    rows = [_event(1, "issue", "A"), _event(2, "issue", "A"), _event(3, "return", "A"), _event(3, "return", "A"),
            _event(4, "return", "B"), _event(5, "return", "B"), _event(6, "ISSUE", "A"), _event(7, "issue", "C"),
            _event(8, "issue", "Z"), _event(9, "issue", None), _event(10, None, "A"), _event(11, "return", "D"),
            _event(12, "issue", "A")]
    return books, spark.createDataFrame(rows, LOAN_EVENTS_SCHEMA)


def test_replay_small(small):
    books, events = small
    got = {r.seq: (r.decision, r.reason) for r in lending.replay_loan_events(events, books, width=4).collect()}
    expected = sequential_replay([r.asDict() for r in events.collect()], [r.asDict() for r in books.collect()])
    assert got == expected
    assert got[2] == ("rejected", "not_available") and got[5] == ("rejected", "not_borrowed")
    assert got[6] == ("rejected", "bad_kind") and got[7] == ("rejected", "no_status")
    assert got[8] == ("rejected", "unknown_book") and got[12] == ("accepted", None)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("width", [1000, 1 << 22])
def test_replay_equals_sequential_loop(spark, data_dir, sf, width):
    t = Tables(spark, f"{data_dir}/{sf}")
    got = {r.seq: (r.decision, r.reason) for r in lending.replay_loan_events(t["loan_events"], t["books"], width).collect()}
    expected = sequential_replay([r.asDict() for r in t["loan_events"].collect()],
                                 [r.asDict() for r in t["books"].select("isbn", "status").collect()])
    assert got == expected


def test_batch_admission_judges_against_stored_status(small):
    books, events = small
    loans, new_books = lending.admit_issue_batch(events, books)
    assert sorted(r.issued_id for r in loans.collect()) == ["R1", "R12", "R2"]
    assert {r.isbn: r.status for r in new_books.collect()}["A"] == "no"
    rejected = lending.reject_issue_batch(events, books).collect()
    assert rejected == []
    returns, after = lending.admit_return_batch(events, books)
    assert sorted(r.return_id for r in returns.collect()) == ["R4", "R5"]
    assert {r.isbn: r.status for r in after.collect()}["B"] == "yes"
    msgs = {r.request_id: r.message for r in lending.reject_return_batch(events, books).collect()}
    assert msgs == {"R3": "Cannot insert book A, it hasn't been borrowed"}


def test_process_returns_all_or_nothing(spark, small):
    books, events = small
    issued = spark.createDataFrame([("IS000000000001", "M", None, dt.date(2024, 1, 1), "B", "E")],
                                   "issued_id string, issued_member_id string, issued_book_name string, "
                                   "issued_date date, issued_book_isbn string, issued_emp_id string")
    returns = spark.createDataFrame([], "return_id string, issued_id string, return_book_name string, "
                                        "return_date date, return_book_isbn string")
    with pytest.raises(lending.ConstraintViolation, match="2 admitted returns"):
        lending.process_returns(events, books, returns, issued)
    good = spark.createDataFrame(
        [(20, dt.datetime(2025, 2, 1), "return", "RS000000000020", "B", None, None, "IS000000000001"),
         (21, dt.datetime(2025, 2, 2), "return", "RS000000000021", "A", None, None, "IS000000000001")],
        LOAN_EVENTS_SCHEMA)
    outcome, new = lending.process_returns(good, books, returns, issued)
    assert {r.request_id: r.outcome for r in outcome.collect()} == {"RS000000000020": "recorded",
                                                                    "RS000000000021": "rejected"}
    assert [r.return_id for r in new["return_status"].collect()] == ["RS000000000020"]
    assert {r.isbn: r.status for r in new["books"].collect()} == {"A": "yes", "B": "yes", "C": "Yes", "D": None}


def test_reconcile_is_idempotent(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    once = lending.reconcile_availability(t["books"], t["issued_status"], t["return_status"])
    books2 = lending.apply_statuses(t["books"], once.select("isbn", F.col("status_after").alias("status")))
    twice = lending.reconcile_availability(books2, t["issued_status"], t["return_status"])
    assert twice.filter(F.col("status_before") != F.col("status_after")).count() == 0


def test_backfill_is_idempotent_and_keeps_rows(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    once = lending.backfill_return_isbn(t["return_status"], t["issued_status"])
    twice = lending.backfill_return_isbn(once, t["issued_status"])
    assert once.count() == t["return_status"].count()
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_requests_move_once_to_be_decided(spark, small, capsys):
    books, events = small
    decided = lending.decide_requests(events, books, width=4)
    decided.explain(mode="formatted")
    moves = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part.partition("\n")[0]]
    assert [part for part in moves if "member_id" in part] == [part for part in moves if "event_ts" in part]
    assert sum("member_id" in part for part in moves) == 1
    # the many requests of one copy are dealt to several tasks
    assert all("hashpartitioning(isbn#" in part and "_bucket#" in part for part in moves if "member_id" in part)


def test_copies_of_requests_and_odd_rows_are_decided_once(spark):
    # made-up copies and requests: each request delivered up to three times, copies and kinds missing or unknown
    books = spark.createDataFrame([("A", "yes"), ("B", "no"), ("C", None), ("D", "")], "isbn string, status string")
    kinds, copies = ["issue", "return", "return", "issue", "Issue", None], ["A", "A", "B", "A", None, "C", "Z", "D"]
    rows = [_event(seq, kinds[seq * 7 % 6], copies[seq * 5 % 8]) for seq in range(1, 60) for _ in range(1 + seq % 3)]
    expected = sequential_replay([{"seq": r[0], "kind": r[2], "isbn": r[4]} for r in rows], [r.asDict() for r in books.collect()])
    for width in (1, 10, 1 << 16):
        got = lending.decide_requests(spark.createDataFrame(rows, LOAN_EVENTS_SCHEMA), books, width).collect()
        assert len(got) == len(expected) and {r.seq: (r.decision, r.reason) for r in got} == expected


def test_post_load_repair_joins_returns_and_loans_once(spark, capsys):
    # made-up copies, loans and returns: a loan delivered twice, one returned twice, returns without a known loan, missing ids
    books = spark.createDataFrame([(c, f"{c}; or not", "odd") for c in "ABCDEFG"], "isbn string, book_title string, status string")
    issued = spark.createDataFrame([("1", "A"), ("1", "A"), ("2", "B"), ("3", "C"), ("4", None), ("5", "D"), ("6", "D"), ("7", "G")],
                                   "issued_id string, issued_book_isbn string")
    returns = spark.createDataFrame([("a", "1", "F"), ("b", "1", None), ("c", None, "C"), ("d", "4", "B"), ("e", "5", "D"),
                                     ("f", "9", "E"), ("g", None, None), ("g", None, None)],
                                    "return_id string, issued_id string, return_book_isbn string")
    repaired, filled = lending.post_load_repair(books, issued, returns)
    assert {r.isbn: r.status for r in repaired.collect()} == {"A": "yes", "B": "no", "C": "odd", "D": "yes", "E": "odd", "F": "odd", "G": "no"}
    assert {r.book_title for r in repaired.collect()} == {f"{c}, or not" for c in "ABCDEFG"}
    assert sorted(map(tuple, filled.collect()), key=str) == [
        ("a", "1", "A"), ("b", "1", "A"), ("c", None, "C"), ("d", "4", None), ("e", "5", "D"), ("f", "9", "E"),
        ("g", None, None), ("g", None, None)]
    capsys.readouterr()
    filled.explain()
    assert "Join" not in capsys.readouterr().out
    repaired.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("Join") == 1  # the copies and their new status


@pytest.mark.parametrize("width", [700, 1 << 22])
def test_distinct_requests_any_bucket_width(spark, data_dir, width):
    from shelfwise.operators import desk

    from .oracle import duck_rows, same_rows
    folder = f"{data_dir}/odd"
    got = desk.distinct_requests(Tables(spark, folder)["loan_events"], width=width)
    cols, expected = duck_rows(folder, desk.DISTINCT_REQUESTS_SQL)
    assert got.columns == cols
    assert same_rows([tuple(r) for r in got.collect()], expected) is None
