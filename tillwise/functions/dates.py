"""Date and time expressions.  All timestamps are zone-less
(``timestamp_ntz``), so no session time zone can move a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TS_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def calendar_days(end: Column | str, start: Column | str) -> Column:
    """Number of calendar dates from ``start``'s date to ``end``'s date:
    23:59 to 00:01 the next day is 1."""
    return F.datediff(_c(end).cast("date"), _c(start).cast("date"))


def plus_one_day(ts: Column | str) -> Column:
    """Timestamp plus exactly one day, time of day kept."""
    return _c(ts) + F.expr("INTERVAL 1 DAY")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month at 00:00:00, zone-less."""
    return F.trunc(_c(ts).cast("date"), "month").cast("timestamp_ntz")


def parse_timestamp_text(text: Column | str) -> Column:
    """``YYYY-MM-DD hh:mm:ss`` text as a timestamp; anything else, including
    impossible dates, is NULL rather than an error."""
    t = _c(text)
    return F.when(t.rlike(_TS_TEXT), t.try_cast("timestamp_ntz"))
