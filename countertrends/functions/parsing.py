"""Lenient parsing of counter text.

Counter feeds arrive as CSV text: counters may read ``n/a``, ``-``, ``1.0``,
`` 12`` or overflow 64 bits, and report times may be empty or impossible.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report times look like 2020-02-24T18:00:00 (no zone; only the day matters).
REPORT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def int_or_zero(c: Column | str) -> Column:
    """A 64-bit integer when the text is a sign and digits that fit, else 0."""
    col = F.col(c) if isinstance(c, str) else c
    parsed = F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))
    return F.coalesce(parsed, F.lit(0).cast("bigint"))


def report_day(c: Column | str) -> Column:
    """The calendar day of a valid ``yyyy-MM-ddTHH:mm:ss`` text, else NULL.

    The time of day is checked by pattern and the date by a strict parse,
    so February 30 is rejected; no time zone is involved.
    """
    col = F.col(c) if isinstance(c, str) else c
    day = F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")
    return F.when(col.rlike(REPORT_TIME_PATTERN), day)


def is_header_copy(columns: list[str] | tuple[str, ...]) -> Column:
    """True for a row whose every listed field equals its own column name.

    Concatenated CSV files leave such copies of the header line among the
    data rows.  The comparison is exact (case-sensitive, no trimming).
    """
    checks = [F.coalesce(F.col(c) == F.lit(c), F.lit(False)) for c in columns]
    return reduce(lambda a, b: a & b, checks)
