"""Date helpers. Report dates are explicit arguments, never the wall clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Date the lending extracts were taken; reports default to it.
EXTRACT_DATE = dt.date(2025, 1, 1)


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return EXTRACT_DATE
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_lit(value: dt.date | str | None) -> Column:
    """A date literal, so the optimizer folds it and pushes comparisons to the scan."""
    return F.lit(as_date(value))


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz")))
