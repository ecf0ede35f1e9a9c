"""The desk request log: redelivered copies and requests that arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.scans import DEFAULT_WIDTH, max_before

EVENT_COLUMNS = ["seq", "event_ts", "kind", "request_id", "isbn", "member_id", "emp_id", "issued_id"]


def distinct_requests(events: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per ``seq`` with its number of stored copies and a lateness flag.

    A request is late when some request with a smaller ``seq`` carries a
    later ``event_ts``. That is a prefix maximum over the whole log; it is
    computed bucket by bucket (see :func:`shelfwise.functions.scans.max_before`)
    so no task holds the whole log.
    """
    # rows sharing a seq are complete copies: grouping on every column is one group per seq
    per_seq = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    flagged = max_before(per_seq, "seq", "event_ts", "_latest_before", width)
    late = F.coalesce(F.col("_latest_before") > F.col("event_ts"), F.lit(False))
    return flagged.select(*EVENT_COLUMNS, "copies", late.alias("is_late"))


DISTINCT_REQUESTS_SQL = """
WITH s AS (SELECT seq, any_value(event_ts) AS event_ts, any_value(kind) AS kind, any_value(request_id) AS request_id,
                  any_value(isbn) AS isbn, any_value(member_id) AS member_id, any_value(emp_id) AS emp_id,
                  any_value(issued_id) AS issued_id, count(*) AS copies FROM loan_events GROUP BY seq)
SELECT seq, event_ts, kind, request_id, isbn, member_id, emp_id, issued_id, copies,
       coalesce(max(event_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > event_ts,
                false) AS is_late
FROM s
"""
