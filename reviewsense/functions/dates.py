"""Strict review timestamp parsing, and calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly yyyy-MM-dd HH:mm:ss with in-range clock fields; calendar validity
# (month 13, February 30) is left to try_make_timestamp.
_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def parse_review_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; null when it does not match.

    Date-only values, fractional seconds, other layouts, impossible calendar
    values and null all give null. The instant does not depend on the
    session time zone.
    """
    t = F.col(text) if isinstance(text, str) else text
    # length guard: Java's '$' also matches before a final line break
    matches = (F.length(t) == 19) & t.rlike(_LAYOUT)

    def field(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    parsed = F.try_make_timestamp(
        field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), field(18, 2),
        F.lit("UTC"),
    )
    return F.when(matches, parsed)


def utc_month(time: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    t = F.col(time) if isinstance(time, str) else time
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(t) / 86400).cast("int"))
    return F.trunc(day, "month")
