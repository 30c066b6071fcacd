"""Parsing the feeds' month-first reading time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit year, one space, hour:minutes; month, day and hour
# may carry a leading zero, minutes always have two digits.
READING_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"


def parse_reading_time(text: str | Column = "date") -> Column:
    """``M/d/yyyy H:mm`` text to a zone-free timestamp, NULL when unparseable.

    The text is checked against the layout first, then its parts are put in
    the order of a ``timestamp_ntz`` text. ``try_cast`` yields
    NULL for impossible values (February 30, month 13, hour 24, minute 60).
    No session time zone is involved, so a wall-clock time that falls in a
    daylight-saving gap is kept as written.
    """
    col = F.col(text) if isinstance(text, str) else text
    ordered = F.regexp_replace(col, READING_TIME_PATTERN, "$3-$1-$2 $4:$5")
    return F.when(col.rlike(READING_TIME_PATTERN), ordered.try_cast("timestamp_ntz"))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``, computed on wall-clock
    times (no session time zone, so daylight-saving changes do not shift it)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(3.6e9)
