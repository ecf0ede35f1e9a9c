"""Learned models checked by held-out accuracy on made-up loan histories with a known pattern."""

import datetime as dt
import random
from decimal import Decimal

from shelfwise.operators import learning

ISSUED = ("issued_id string, issued_member_id string, issued_book_name string, issued_date date, "
          "issued_book_isbn string, issued_emp_id string")
RETURNS = "return_id string, issued_id string, return_book_name string, return_date date, return_book_isbn string"
BOOKS = ("isbn string, book_title string, category string, rental_price decimal(6,2), status string, "
         "author string, publisher string")


def _world(spark, n_loans=1500, seed=3):
    # made-up library: 'Slow' copies come back after about two months, 'Fast' ones within days
    rnd = random.Random(seed)
    books = [(f"S{i}", "t", "Slow", Decimal("5.00"), "yes", "a", "p") for i in range(20)] + \
            [(f"F{i}", "t", "Fast", Decimal("5.00"), "yes", "a", "p") for i in range(20)]
    members = [(f"C{i}", "n", "a", dt.date(2015, 1, 1)) for i in range(100)]
    employees = [("E1", "x", "Clerk", 1, "B1")]
    loans, returns, held_out = [], [], {}
    for i in range(n_loans):
        isbn = rnd.choice(books)[0]
        day = dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randrange(1500))
        loans.append((f"L{i}", rnd.choice(members)[0], None, day, isbn, "E1"))
        length = rnd.randrange(45, 90) if isbn.startswith("S") else rnd.randrange(1, 20)
        if i % 5 == 0:
            held_out[f"L{i}"] = length > 30
        else:
            returns.append((f"R{i}", f"L{i}", None, day + dt.timedelta(days=length), None))
    return (spark.createDataFrame(loans, ISSUED), spark.createDataFrame(returns, RETURNS),
            spark.createDataFrame(members, "member_id string, member_name string, member_address string, reg_date date"),
            spark.createDataFrame(books, BOOKS),
            spark.createDataFrame(employees, "emp_id string, emp_name string, position string, salary int, branch_id string"),
            held_out)


def test_late_return_risk_held_out_accuracy(spark):
    issued, returns, members, books, employees, held_out = _world(spark)
    scored = learning.late_return_risk(issued, returns, members, books, employees, dt.date(2025, 1, 1))
    got = {r.issued_id: r.predicted_late for r in scored.collect()}
    assert set(got) == set(held_out)
    accuracy = sum(got[k] == v for k, v in held_out.items()) / len(held_out)
    assert accuracy >= 0.95


def test_late_return_risk_scores_stored_features(spark, capsys):
    issued, returns, members, books, employees, _ = _world(spark, 100)
    learning.late_return_risk(issued, returns, members, books, employees, dt.date(2025, 1, 1)).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Join" not in plan and "Exchange" not in plan


def brute_force_recommendations(loans, books, members, k):
    """Score every (member, unborrowed copy) pair and keep the top k per member; the most lent first where all score 0."""
    from collections import Counter
    category = {b[0]: (b[2] if b[2] is not None else "(none)") for b in books}
    pairs = Counter()
    for loan_id, member, _, _, isbn, _ in {l for l in loans}:
        if member is not None and isbn in category:
            pairs[(member, isbn)] += 1
    pop = Counter()
    aff = Counter()
    for (m, isbn), n in pairs.items():
        pop[isbn] += n
        aff[(m, category[isbn])] += n
    out = {}
    for m in members:
        scored = [(aff[(m, category[isbn])] * pop[isbn], isbn) for isbn in pop if (m, isbn) not in pairs]
        scored.sort(key=lambda c: (-c[0], 0 if c[0] else -pop[c[1]], c[1]))
        out[m] = [(isbn, score) for score, isbn in scored[:k]]
    return out


def test_borrowing_moves_loans_once(spark, capsys):
    issued, _, _, books, _, _ = _world(spark, 100)
    learning.borrowing_matrix(issued, books).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # the loans and the copies


def test_recommendations_match_brute_force(spark):
    # made-up borrowing with ties, a missing category and a member who read most of a category
    rnd = random.Random(11)
    books = [(f"B{i:02d}", "t", ["X", "Y", None][i % 3], Decimal("5.00"), "yes", "a", "p") for i in range(24)]
    loans = []
    for i in range(300):
        loans.append((f"L{i}", f"M{rnd.randrange(12)}", None, dt.date(2020, 1, 1), f"B{rnd.randrange(24):02d}", "E"))
    loans += [(f"H{i}", "M99", None, dt.date(2020, 1, 1), f"B{i:02d}", "E") for i in range(0, 21, 3)]
    loans += [("L0", loans[0][1], None, dt.date(2020, 1, 1), loans[0][4], "E")]  # a delivered copy
    members = [(f"M{i}", "n", "a", dt.date(2015, 1, 1)) for i in list(range(12)) + [99, 100]]  # the last one is new
    got_rows = learning.book_recommendations(
        spark.createDataFrame(loans, ISSUED), spark.createDataFrame(books, BOOKS),
        spark.createDataFrame(members, "member_id string, member_name string, member_address string, reg_date date"),
        k=4).collect()
    got = {}
    for r in sorted(got_rows, key=lambda r: (r.member_id, r.rank)):
        got.setdefault(r.member_id, []).append((r.isbn, r.score))
    assert got == brute_force_recommendations(loans, books, [m[0] for m in members], 4)
    # lists that start too short for the keenest reader grow until they hold enough new copies
    short = learning.book_recommendations(
        spark.createDataFrame(loans, ISSUED), spark.createDataFrame(books, BOOKS),
        spark.createDataFrame(members, "member_id string, member_name string, member_address string, reg_date date"),
        k=4, depth=1).collect()
    assert sorted(short) == sorted(got_rows)


def test_recommendations_stay_in_taste_and_find_held_out(spark):
    # made-up borrowing: two groups of members, each reading one category
    rnd = random.Random(5)
    books = [(f"X{i:02d}", "t", "X", Decimal("5.00"), "yes", "a", "p") for i in range(15)] + \
            [(f"Y{i:02d}", "t", "Y", Decimal("5.00"), "yes", "a", "p") for i in range(15)]
    members, loans, hidden = [], [], {}
    n = 0
    for g in ("X", "Y"):
        for m in range(30):
            mid = f"{g}m{m}"
            members.append((mid, "n", "a", dt.date(2015, 1, 1)))
            picks = rnd.sample(range(15), 6)
            hidden[mid] = f"{g}{picks[0]:02d}"
            for p in picks[1:]:
                loans.append((f"L{n}", mid, None, dt.date(2020, 1, 1), f"{g}{p:02d}", "E1"))
                n += 1
    recs = learning.book_recommendations(
        spark.createDataFrame(loans, ISSUED), spark.createDataFrame(books, BOOKS),
        spark.createDataFrame(members, "member_id string, member_name string, member_address string, reg_date date"),
        k=5).collect()
    borrowed = {(l[1], l[4]) for l in loans}
    assert all(r.isbn[0] == r.member_id[0] for r in recs)
    assert not any((r.member_id, r.isbn) in borrowed for r in recs)
    assert {r.member_id for r in recs} == {m[0] for m in members}


def test_recommendations_match_brute_force_on_stored_tables(spark, data_dir):
    from shelfwise.sources.tables import Tables
    t = Tables(spark, f"{data_dir}/sf0.001")
    loans = [tuple(r) for r in t["issued_status"].select("issued_id", "issued_member_id", "issued_book_name",
                                                         "issued_date", "issued_book_isbn", "issued_emp_id").collect()]
    books = [tuple(r) for r in t["books"].collect()]
    got = {}
    rows = learning.book_recommendations(t["issued_status"], t["books"], t["members"], k=5).collect()
    for r in sorted(rows, key=lambda r: (r.member_id, r.rank)):
        got.setdefault(r.member_id, []).append((r.isbn, r.score))
    members = {r.member_id for r in t["members"].collect()}
    assert got == brute_force_recommendations(loans, books, members, 5)


def test_model_quality_trains_on_stored_features(spark, capsys, monkeypatch):
    fit = learning.fit_late_return_model
    monkeypatch.setattr(learning, "fit_late_return_model", lambda training: (training.explain(), fit(training))[1])
    issued, returns, members, books, employees, _ = _world(spark, 300)
    learning.late_return_model_quality(issued, returns, members, books, employees)
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Join" not in plan and "Exchange" not in plan


def test_model_quality_on_a_learnable_world(spark):
    issued, returns, members, books, employees, _ = _world(spark)
    q = learning.late_return_model_quality(issued, returns, members, books, employees).first()
    assert q.training_loans + q.holdout_loans == returns.count()
    assert q.accuracy >= 0.95 and q.auc >= 0.95
    assert 0.3 < q.late_share < 0.7


def test_only_open_loans_keep_their_ids_among_features(spark):
    issued, returns, members, books, employees, open_loans = _world(spark, 100)
    rows = learning.loan_features(issued, returns, members, books, employees).collect()
    assert len(rows) == 100 and {r.issued_id for r in rows if not r.returned} == set(open_loans)
    assert all(r.issued_member_id and r.issued_book_isbn for r in rows if not r.returned)
    assert not any(r.issued_id or r.issued_member_id or r.issued_book_isbn for r in rows if r.returned)
    assert all(r.price == 5.0 and r.member_loans > 0 and r.tenure_days > 0 for r in rows)
