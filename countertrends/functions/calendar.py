"""Calendar keys: ISO weeks and calendar months.

Weeks are ISO weeks (Monday first).  The label is ``W`` and the unpadded
week number, which carries no year, so grouping uses the Monday
(``week_start``) and keeps the label as a display column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week; plain date arithmetic, no time zone."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def week_label(day: Column | str) -> Column:
    return F.concat(F.lit("W"), F.weekofyear(_col(day)).cast("string"))


def month_start(day: Column | str) -> Column:
    return F.trunc(_col(day), "month")
