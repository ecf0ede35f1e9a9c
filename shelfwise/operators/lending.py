"""Lending rules: issuing and returning copies, and keeping availability true.

A copy (one ISBN) is available when its status is 'yes' and on loan when it
is 'no'. Batch jobs judge every request of a batch against the status stored
before the batch; ``replay_loan_events`` decides requests one after another
in arrival order. Neither needs a loop: after any valid issue request the
copy is on loan and after any valid return it is available, whether or not
the request itself was accepted. So a request is accepted exactly when its
kind differs from the previous valid request for the same copy (or, for the
first one, from what the stored status implies).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_date
from shelfwise.functions.scans import DEFAULT_WIDTH, previous_value
from shelfwise.functions.text import matches_id
from shelfwise.operators.loans import distinct_loans
from shelfwise.sources.sinks import stored

ISSUE, RETURN = "issue", "return"
AVAILABLE, ON_LOAN = "yes", "no"


class ConstraintViolation(ValueError):
    """A batch that breaks a constraint, so none of it is written; ``failures`` holds every offending row."""

    def __init__(self, message: str, failures: DataFrame):
        super().__init__(message)
        self.failures = failures


def request_batch(events: DataFrame, kind: str) -> DataFrame:
    """Desk requests of one kind (exact text), one row per ``seq`` (rows sharing a seq are copies)."""
    return events.filter(F.col("kind") == F.lit(kind)).distinct()


def _with_stored_status(batch: DataFrame, books: DataFrame) -> DataFrame:
    b = books.select(F.col("isbn").alias("_isbn"), F.col("status").alias("_status"))
    return batch.join(b, batch["isbn"] == b["_isbn"], "left").drop("_isbn")


def as_loans(requests: DataFrame) -> DataFrame:
    """The loans that issue requests ask for."""
    return requests.select(F.col("request_id").alias("issued_id"), F.col("member_id").alias("issued_member_id"),
                           utc_date("event_ts").alias("issued_date"), F.col("isbn").alias("issued_book_isbn"),
                           F.col("emp_id").alias("issued_emp_id"))


def as_returns(requests: DataFrame) -> DataFrame:
    """The returns that return requests ask for."""
    return requests.select(F.col("request_id").alias("return_id"), "issued_id", utc_date("event_ts").alias("return_date"),
                           F.col("isbn").alias("return_book_isbn"))


def issue_message(isbn: Column) -> Column:
    return F.concat(F.lit("Cannot insert book "), isbn)


def return_message(isbn: Column) -> Column:
    return F.concat(F.lit("Cannot insert book "), isbn, F.lit(", it hasn't been borrowed"))


def _set_status(books: DataFrame, isbns: DataFrame, status: str) -> DataFrame:
    """Books with ``status`` set on the copies listed in ``isbns`` (column ``isbn``)."""
    hit = isbns.select(F.col("isbn").alias("_hit")).distinct()
    j = books.join(hit, books["isbn"] == hit["_hit"], "left")
    return j.withColumn("status", F.when(F.col("_hit").isNotNull(), F.lit(status)).otherwise(F.col("status"))) \
            .select(*books.columns)


def admit_issue_batch(events: DataFrame, books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loans admitted from a batch of issue requests, and the books with those copies on loan.

    Two requests for one available copy are both admitted; unknown copies and
    odd statuses are dropped silently.
    """
    judged = _with_stored_status(request_batch(events, ISSUE), books)
    admitted = judged.filter(F.col("_status") == AVAILABLE)
    return as_loans(admitted), _set_status(books, admitted.select("isbn"), ON_LOAN)


def reject_issue_batch(events: DataFrame, books: DataFrame) -> DataFrame:
    """One message per issue request whose copy is already on loan."""
    judged = _with_stored_status(request_batch(events, ISSUE), books)
    return judged.filter(F.col("_status") == ON_LOAN).select("request_id", "isbn",
                                                             issue_message(F.col("isbn")).alias("message"))


def admit_return_batch(events: DataFrame, books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns admitted from a batch of return requests, and the books with those copies available.

    The loan a request names is not checked against its ISBN.
    """
    judged = _with_stored_status(request_batch(events, RETURN), books)
    admitted = judged.filter(F.col("_status") == ON_LOAN)
    return as_returns(admitted), _set_status(books, admitted.select("isbn"), AVAILABLE)


def reject_return_batch(events: DataFrame, books: DataFrame) -> DataFrame:
    """One message per return request whose copy was not on loan."""
    judged = _with_stored_status(request_batch(events, RETURN), books)
    return judged.filter(F.col("_status") == AVAILABLE).select("request_id", "isbn",
                                                               return_message(F.col("isbn")).alias("message"))


def process_returns(events: DataFrame, books: DataFrame, returns: DataFrame, issued: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The return procedure on a batch: all or nothing.

    Admitted returns (as :func:`admit_return_batch`) must have a return id
    unique among stored and admitted returns, both ids of the declared
    pattern, an existing loan where a loan id is given, and an ISBN naming a
    book. If any fails, :class:`ConstraintViolation` is raised with all
    failures as a DataFrame, and nothing is returned to write. Otherwise the
    outcome of every request, and the new return and book tables: every
    copy named in the batch is set available, as the procedure does.
    """
    batch = request_batch(events, RETURN)
    judged = _with_stored_status(batch, books)
    admitted = judged.filter(F.col("_status") == ON_LOAN)
    new_returns = as_returns(admitted)

    stored_ids = returns.select(F.col("return_id").alias("_rid"))
    id_counts = new_returns.groupBy("return_id").agg(F.count(F.lit(1)).alias("_n"))
    loans = issued.select(F.col("issued_id").alias("_loan")).distinct()
    checked = (new_returns.join(id_counts, "return_id", "left")
               .join(stored_ids, F.col("return_id") == F.col("_rid"), "left")
               .join(loans, F.col("issued_id") == F.col("_loan"), "left"))
    reasons = F.array_compact(F.array(
        F.when((F.col("_n") > 1) | F.col("_rid").isNotNull(), F.lit("return_id not unique")),
        F.when(~F.coalesce(matches_id("return_id", "RS", 12), F.lit(False)), F.lit("return_id pattern")),
        F.when(F.col("issued_id").isNotNull() & ~matches_id("issued_id", "IS", 12), F.lit("issued_id pattern")),
        F.when(F.col("issued_id").isNotNull() & F.col("_loan").isNull(), F.lit("issued_id names no loan")),
    ))
    failures = checked.select("return_id", "issued_id", reasons.alias("reasons")).filter(F.size("reasons") > 0)
    total = failures.count()
    if total:
        raise ConstraintViolation(f"{total} admitted returns break constraints, nothing written", failures)

    outcome = judged.select("request_id", "isbn",
                            F.when(F.col("_status") == ON_LOAN, F.lit("recorded"))
                            .otherwise(F.lit("rejected")).alias("outcome"))
    all_returns = returns.unionByName(new_returns, allowMissingColumns=True).select(*returns.columns)
    named_books = batch.filter(F.col("isbn").isNotNull()).select("isbn")
    return outcome, {"return_status": all_returns, "books": _set_status(books, named_books, AVAILABLE)}


def decide_requests(events: DataFrame, books: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Decide each desk request as the rules would one at a time, in ``seq`` order.

    Returns the requests, one row per ``seq``, with ``decision`` and ``reason``.

    Invalid requests are rejected first and change nothing: a kind other
    than exactly 'issue' or 'return' ('bad_kind'), an unknown or missing
    copy ('unknown_book'), a stored status other than 'yes'/'no'
    ('no_status'). A valid request is accepted when its kind differs from
    the previous valid request's for the same copy; before the first one, a
    'yes' copy behaves as if last returned and a 'no' copy as if last issued.

    The previous request per copy comes from a bucketed scan
    (:func:`shelfwise.functions.scans.previous_value`), so a copy that draws a
    large share of all requests is still spread over many tasks. Whether a copy
    is known and has a status holds for all its requests, so only their kind
    matters there, and books meet one row per copy and bucket, not the requests.
    """
    b = books.filter(F.col("isbn").isNotNull()).select("isbn", F.col("status").alias("_status"), F.lit(True).alias("_known"))
    known_kind = F.coalesce(F.col("kind").isin(ISSUE, RETURN), F.lit(False))
    scanned = previous_value(events, ["isbn"], "seq", "kind", "_prev_kind", width, where=known_kind, about=b)
    invalid = (F.when(~known_kind, F.lit("bad_kind"))
               .when(F.col("_known").isNull(), F.lit("unknown_book"))
               .when(~F.coalesce(F.col("_status").isin(AVAILABLE, ON_LOAN), F.lit(False)), F.lit("no_status")))
    scanned = scanned.withColumn("_invalid", invalid)
    before = F.coalesce(F.col("_prev_kind"),
                        F.when(F.col("_status") == AVAILABLE, F.lit(RETURN)).otherwise(F.lit(ISSUE)))
    accepted = F.col("_invalid").isNull() & (F.col("kind") != before)
    reason = (F.when(F.col("_invalid").isNotNull(), F.col("_invalid"))
              .when(accepted, F.lit(None).cast("string"))
              .when(F.col("kind") == ISSUE, F.lit("not_available"))
              .otherwise(F.lit("not_borrowed")))
    return scanned.select(*events.columns, F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("decision"),
                          reason.alias("reason"))


def replay_loan_events(events: DataFrame, books: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """The decisions of :func:`decide_requests` with the columns that name each request."""
    return decide_requests(events, books, width).select("seq", "request_id", "isbn", "kind", "decision", "reason")


def loans_of_copies(books: DataFrame, issued: DataFrame, returns: DataFrame) -> DataFrame:
    """Status, loans, open loans and latest issue date of every copy; those never lent have counts of 0."""
    loans = distinct_loans(issued.select("issued_id", "issued_book_isbn", "issued_date")).filter(
        F.col("issued_book_isbn").isNotNull())
    returned = returns.filter(F.col("issued_id").isNotNull()).select("issued_id").distinct().withColumn("_back", F.lit(True))
    counts = (loans.join(returned, "issued_id", "left").groupBy(F.col("issued_book_isbn").alias("isbn"))
              .agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("_back").isNull()).alias("open_loans"),
                   F.max("issued_date").alias("last_issued")))
    return (books.select("isbn", "status").join(counts, "isbn", "left")
            .fillna(0, ["loans", "open_loans"]).select("isbn", "status", "loans", "open_loans", "last_issued"))


def final_availability(decisions: DataFrame) -> DataFrame:
    """Status per copy after the valid requests of a replay: the last valid kind decides."""
    valid = decisions.filter(F.col("reason").isNull() | F.col("reason").isin("not_available", "not_borrowed"))
    last = valid.groupBy("isbn").agg(F.max_by("kind", "seq").alias("_last"))
    return last.select("isbn", F.when(F.col("_last") == ISSUE, F.lit(ON_LOAN)).otherwise(F.lit(AVAILABLE))
                       .alias("status"))


def apply_statuses(books: DataFrame, statuses: DataFrame) -> DataFrame:
    """Books with the status of each copy listed in ``statuses`` (isbn, status)."""
    s = statuses.select(F.col("isbn").alias("_isbn"), F.col("status").alias("_new"))
    j = books.join(s, books["isbn"] == s["_isbn"], "left")
    return j.withColumn("status", F.coalesce("_new", "status")).select(*books.columns)


def _loan_state_per_book(issued: DataFrame, returns: DataFrame) -> DataFrame:
    """Per lent ISBN: number of open loans (loans no return names by issued_id)."""
    loans = distinct_loans(issued.select("issued_id", "issued_book_isbn")).filter(
        F.col("issued_book_isbn").isNotNull())
    returned = returns.select(F.col("issued_id").alias("_rid")).filter(F.col("_rid").isNotNull()).distinct()
    j = loans.join(returned, loans["issued_id"] == returned["_rid"], "left")
    return j.groupBy("issued_book_isbn").agg(F.count_if(F.col("_rid").isNull()).alias("open_loans"))


def reconcile_availability(books: DataFrame, issued: DataFrame, returns: DataFrame) -> DataFrame:
    """Status recomputed from loan history: 'no' with an open loan, 'yes' when all are closed.

    Copies never lent keep their stored status. One row per book.
    """
    state = _loan_state_per_book(issued, returns)
    j = books.select("isbn", "status").join(state, books["isbn"] == state["issued_book_isbn"], "left")
    after = (F.when(F.col("open_loans") > 0, F.lit(ON_LOAN))
             .when(F.col("open_loans").isNotNull(), F.lit(AVAILABLE))
             .otherwise(F.col("status")))
    return j.select("isbn", F.col("status").alias("status_before"), after.alias("status_after"))


def status_mismatches(books: DataFrame, issued: DataFrame, returns: DataFrame) -> DataFrame:
    """Lent books whose stored status is not exactly what their loan history implies."""
    state = _loan_state_per_book(issued, returns)
    j = books.select("isbn", "status").join(state, books["isbn"] == state["issued_book_isbn"], "inner")
    expected = F.when(F.col("open_loans") > 0, F.lit(ON_LOAN)).otherwise(F.lit(AVAILABLE))
    return (j.withColumn("expected_status", expected)
             .filter(~F.col("status").eqNullSafe(F.col("expected_status")))
             .select("isbn", F.col("status").alias("stored_status"), "expected_status",
                     F.col("open_loans").cast("long")))


def backfill_return_isbn(returns: DataFrame, issued: DataFrame, found: str | None = None) -> DataFrame:
    """Each return's ISBN set from the loan it closes, overwriting (even with null).

    Returns whose loan id is null or names no loan keep their value. The row
    count is preserved: loans are made unique by id before the join. ``found``
    names an extra column that says whether the loan exists.
    """
    loans = distinct_loans(issued.select("issued_id", "issued_book_isbn")).select(
        F.col("issued_id").alias("_loan"), F.col("issued_book_isbn").alias("_isbn"), F.lit(True).alias("_m"))
    j = returns.join(loans, returns["issued_id"] == loans["_loan"], "left")
    return (j.withColumn("return_book_isbn", F.when(F.col("_m").isNotNull(), F.col("_isbn"))
                         .otherwise(F.col("return_book_isbn")))
             .select(*returns.columns, *([F.col("_m").isNotNull().alias(found)] if found else [])))


def restore_title_commas(books: DataFrame) -> DataFrame:
    """Titles with every ';' turned back into ',' (commas were masked in the extract)."""
    return books.withColumn("book_title", F.replace(F.col("book_title"), F.lit(";"), F.lit(",")))


def post_load_repair(books: DataFrame, issued: DataFrame, returns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair after a load: title commas, return ISBNs, then the two ISBN-matched status updates.

    First 'no' for every lent copy that no (backfilled) return names by ISBN;
    then 'yes' for every copy named by a return whose loan exists, which
    wins. Returns the repaired books and the backfilled returns.
    """
    # returns and loans meet once: the repaired returns and what they say of each copy are read from the stored result
    filled = stored(backfill_return_isbn(returns, issued, found="_closes"), "filled-returns")
    lent, named, closed = 1, 2, 3
    signs = issued.select(F.col("issued_book_isbn").alias("isbn"), F.lit(lent).alias("sign")).unionByName(
        filled.select(F.col("return_book_isbn").alias("isbn"), F.when(F.col("_closes"), closed).otherwise(named).alias("sign")))
    # the strongest sign decides; a copy that only a return without a loan names keeps its status
    strongest = signs.filter("isbn IS NOT NULL").groupBy("isbn").agg(F.max("sign").alias("sign"))
    status = F.when(F.col("sign") == closed, AVAILABLE).when(F.col("sign") == lent, ON_LOAN)
    books = apply_statuses(restore_title_commas(books), strongest.select("isbn", status.alias("status")))
    return books, filled.drop("_closes")


def never_returned_audit(issued: DataFrame, returns: DataFrame, books: DataFrame) -> DataFrame:
    """Loans whose copy no (backfilled) return names by ISBN, with the copy's columns."""
    filled = backfill_return_isbn(returns, issued)
    named = filled.select(F.col("return_book_isbn").alias("_named")).filter(F.col("_named").isNotNull()).distinct()
    loans = distinct_loans(issued.select("issued_id", "issued_member_id", "issued_date", "issued_book_isbn",
                                         "issued_emp_id"))
    b = books.select(F.col("isbn").alias("_isbn"), "book_title", "category", "rental_price", "status",
                     "author", "publisher")
    return (loans.join(named, loans["issued_book_isbn"] == named["_named"], "left_anti")
                 .join(b, loans["issued_book_isbn"] == b["_isbn"], "inner").drop("_isbn"))


def return_isbn_mismatches(returns: DataFrame, issued: DataFrame) -> DataFrame:
    """Returns whose ISBN differs from that of the loan they close (a null loan ISBN differs)."""
    loans = distinct_loans(issued.select("issued_id", "issued_book_isbn")).select(
        F.col("issued_id").alias("_loan"), F.col("issued_book_isbn").alias("loan_book_isbn"))
    r = returns.select("return_id", "issued_id", "return_book_isbn").filter(F.col("return_book_isbn").isNotNull())
    return (r.join(loans, r["issued_id"] == loans["_loan"], "inner")
             .filter(~F.col("return_book_isbn").eqNullSafe(F.col("loan_book_isbn")))
             .select("return_id", "issued_id", "return_book_isbn", "loan_book_isbn"))


def returns_before_issue(returns: DataFrame, issued: DataFrame) -> DataFrame:
    """Returns dated before their loan was issued, with how many days early."""
    loans = distinct_loans(issued.select("issued_id", "issued_date").filter(F.col("issued_date").isNotNull()))
    loans = loans.select(F.col("issued_id").alias("_loan"), "issued_date")
    r = returns.select("return_id", "issued_id", "return_date").filter(F.col("return_date").isNotNull())
    return (r.join(loans, r["issued_id"] == loans["_loan"], "inner")
             .filter(F.col("return_date") < F.col("issued_date"))
             .select("return_id", "issued_id", "issued_date", "return_date",
                     F.datediff("issued_date", "return_date").cast("int").alias("days_early")))


# Reference SQL (DuckDB) over the stored tables, for the same rules with the
# desk requests of ``loan_events`` as the batch.

_BATCH_SQL = """WITH q AS (SELECT DISTINCT ON (seq) * FROM loan_events WHERE kind = '{kind}' ORDER BY seq),
j AS (SELECT q.*, b.status AS stored FROM q JOIN books b ON b.isbn = q.isbn)"""

ADMIT_ISSUE_BATCH_SQL = _BATCH_SQL.format(kind="issue") + """
SELECT request_id AS issued_id, member_id AS issued_member_id, CAST(timezone('UTC', event_ts) AS DATE) AS issued_date,
       isbn AS issued_book_isbn, emp_id AS issued_emp_id FROM j WHERE stored = 'yes'
"""

REJECT_ISSUE_BATCH_SQL = _BATCH_SQL.format(kind="issue") + """
SELECT request_id, isbn, 'Cannot insert book ' || isbn AS message FROM j WHERE stored = 'no'
"""

ADMIT_RETURN_BATCH_SQL = _BATCH_SQL.format(kind="return") + """
SELECT request_id AS return_id, issued_id, CAST(timezone('UTC', event_ts) AS DATE) AS return_date,
       isbn AS return_book_isbn FROM j WHERE stored = 'no'
"""

REJECT_RETURN_BATCH_SQL = _BATCH_SQL.format(kind="return") + """
SELECT request_id, isbn, 'Cannot insert book ' || isbn || ', it hasn''t been borrowed' AS message
FROM j WHERE stored = 'yes'
"""

REPLAY_LOAN_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM loan_events ORDER BY seq),
j AS (SELECT e.seq, e.request_id, e.isbn, e.kind, b.isbn AS known, b.status FROM e LEFT JOIN books b ON b.isbn = e.isbn),
v AS (SELECT *, CASE WHEN kind IS NULL OR kind NOT IN ('issue', 'return') THEN 'bad_kind'
                     WHEN known IS NULL THEN 'unknown_book'
                     WHEN status IS NULL OR status NOT IN ('yes', 'no') THEN 'no_status' END AS invalid FROM j),
p AS (SELECT *, coalesce(lag(kind) OVER (PARTITION BY isbn ORDER BY seq),
                         CASE WHEN status = 'yes' THEN 'return' ELSE 'issue' END) AS before FROM v WHERE invalid IS NULL)
SELECT seq, request_id, isbn, kind, CASE WHEN kind <> before THEN 'accepted' ELSE 'rejected' END AS decision,
       CASE WHEN kind <> before THEN NULL WHEN kind = 'issue' THEN 'not_available' ELSE 'not_borrowed' END AS reason
FROM p
UNION ALL SELECT seq, request_id, isbn, kind, 'rejected', invalid FROM v WHERE invalid IS NOT NULL
"""

POST_DESK_REQUESTS_SQL = f"""
WITH d AS ({REPLAY_LOAN_EVENTS_SQL}),
a AS (SELECT DISTINCT e.* FROM loan_events e JOIN d ON d.seq = e.seq WHERE d.decision = 'accepted'),
i AS (SELECT issued_id, issued_book_isbn, issued_date FROM issued_status
      UNION SELECT request_id, isbn, CAST(timezone('UTC', event_ts) AS DATE) FROM a WHERE kind = 'issue'),
r AS (SELECT issued_id FROM return_status UNION SELECT issued_id FROM a WHERE kind = 'return'),
last AS (SELECT isbn, arg_max(kind, seq) AS kind FROM d
         WHERE coalesce(reason, '') NOT IN ('bad_kind', 'unknown_book', 'no_status') GROUP BY isbn)
SELECT b.isbn, CASE last.kind WHEN 'issue' THEN 'no' WHEN 'return' THEN 'yes' ELSE b.status END AS status,
       (SELECT count(*) FROM i WHERE i.issued_book_isbn = b.isbn) AS loans,
       (SELECT count(*) FROM i WHERE i.issued_book_isbn = b.isbn
        AND NOT EXISTS (SELECT 1 FROM r WHERE r.issued_id = i.issued_id)) AS open_loans,
       (SELECT max(issued_date) FROM i WHERE i.issued_book_isbn = b.isbn) AS last_issued
FROM books b LEFT JOIN last ON last.isbn = b.isbn
"""

_LOAN_STATE_SQL = """WITH l AS (SELECT DISTINCT issued_id, issued_book_isbn FROM issued_status WHERE issued_book_isbn IS NOT NULL),
s AS (SELECT l.issued_book_isbn AS isbn,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id)) AS open_loans
      FROM l GROUP BY 1)"""

RECONCILE_AVAILABILITY_SQL = _LOAN_STATE_SQL + """
SELECT b.isbn, b.status AS status_before,
       CASE WHEN s.open_loans > 0 THEN 'no' WHEN s.isbn IS NOT NULL THEN 'yes' ELSE b.status END AS status_after
FROM books b LEFT JOIN s ON s.isbn = b.isbn
"""

STATUS_MISMATCHES_SQL = _LOAN_STATE_SQL + """
SELECT b.isbn, b.status AS stored_status, CASE WHEN s.open_loans > 0 THEN 'no' ELSE 'yes' END AS expected_status,
       s.open_loans::BIGINT AS open_loans
FROM books b JOIN s ON s.isbn = b.isbn
WHERE b.status IS DISTINCT FROM (CASE WHEN s.open_loans > 0 THEN 'no' ELSE 'yes' END)
"""

_BACKFILL_SQL = """WITH l AS (SELECT DISTINCT issued_id, issued_book_isbn FROM issued_status),
f AS (SELECT r.return_id, r.issued_id, r.return_book_name, r.return_date,
             CASE WHEN l.issued_id IS NOT NULL THEN l.issued_book_isbn ELSE r.return_book_isbn END AS return_book_isbn
      FROM return_status r LEFT JOIN l ON l.issued_id = r.issued_id)"""

BACKFILL_RETURN_ISBN_SQL = _BACKFILL_SQL + "\nSELECT * FROM f"

POST_LOAD_REPAIR_SQL = _BACKFILL_SQL + """,
to_no AS (SELECT DISTINCT issued_book_isbn AS isbn FROM l WHERE issued_book_isbn IS NOT NULL
          AND issued_book_isbn NOT IN (SELECT return_book_isbn FROM f WHERE return_book_isbn IS NOT NULL)),
to_yes AS (SELECT DISTINCT return_book_isbn AS isbn FROM f WHERE return_book_isbn IS NOT NULL
           AND issued_id IN (SELECT issued_id FROM l))
SELECT b.isbn, replace(b.book_title, ';', ',') AS book_title, b.category, b.rental_price,
       CASE WHEN b.isbn IN (SELECT isbn FROM to_yes) THEN 'yes' WHEN b.isbn IN (SELECT isbn FROM to_no) THEN 'no'
            ELSE b.status END AS status, b.author, b.publisher
FROM books b
"""

NEVER_RETURNED_AUDIT_SQL = _BACKFILL_SQL + """
SELECT DISTINCT i.issued_id, i.issued_member_id, i.issued_date, i.issued_book_isbn, i.issued_emp_id,
       b.book_title, b.category, b.rental_price, b.status, b.author, b.publisher
FROM issued_status i JOIN books b ON b.isbn = i.issued_book_isbn
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.return_book_isbn = i.issued_book_isbn)
"""

RETURN_ISBN_MISMATCHES_SQL = """
WITH l AS (SELECT DISTINCT issued_id, issued_book_isbn FROM issued_status)
SELECT r.return_id, r.issued_id, r.return_book_isbn, l.issued_book_isbn AS loan_book_isbn
FROM return_status r JOIN l ON l.issued_id = r.issued_id
WHERE r.return_book_isbn IS NOT NULL AND r.return_book_isbn IS DISTINCT FROM l.issued_book_isbn
"""

RETURNS_BEFORE_ISSUE_SQL = """
WITH l AS (SELECT DISTINCT issued_id, issued_date FROM issued_status)
SELECT r.return_id, r.issued_id, l.issued_date, r.return_date,
       date_diff('day', r.return_date, l.issued_date)::INTEGER AS days_early
FROM return_status r JOIN l ON l.issued_id = r.issued_id WHERE r.return_date < l.issued_date
"""

STREAM_REJECTION_ALERTS_SQL = f"""
WITH r AS ({REPLAY_LOAN_EVENTS_SQL})
SELECT seq, request_id, isbn,
       CASE WHEN reason = 'not_available' THEN 'Cannot insert book ' || isbn
            ELSE 'Cannot insert book ' || isbn || ', it hasn''t been borrowed' END AS message
FROM r WHERE reason IN ('not_available', 'not_borrowed')
"""
