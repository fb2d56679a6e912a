"""Cumulative counters to daily increments.

``calendar_delta`` subtracts the value of the previous *calendar* day when
that day is present, and otherwise passes the cumulative value through (so
after a gap the next present day carries its whole cumulative value).
Negative results are kept.

It is an equi-join of the table with a copy shifted by one day, on the keys
and the day.  Joining on (keys, day) spreads even a single huge area over
all tasks, where a ``lag`` window partitioned by the keys would put that
area in one task.  The table must hold one row per (keys, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_delta(df: DataFrame, keys, day: str, measures, suffix: str = "_inc") -> DataFrame:
    keys = list(keys)
    previous = df.select(*[F.col(k).alias(f"_prev_key_{k}") for k in keys],
                         F.date_add(F.col(day), 1).alias("_prev_day"),
                         *[F.col(m).alias(f"_prev_{m}") for m in measures])
    # Null-safe equality infers no extra filter on the shifted side, so both
    # sides stay the same subplan and its exchange is computed once.
    on = [df[k].eqNullSafe(previous[f"_prev_key_{k}"]) for k in keys]
    on.append(df[day].eqNullSafe(previous["_prev_day"]))
    joined = df.join(previous, on, "left")
    deltas = [(F.col(m) - F.coalesce(F.col(f"_prev_{m}"), F.lit(0))).alias(m + suffix)
              for m in measures]
    return joined.select(*df.columns, *deltas)
