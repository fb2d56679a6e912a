"""Weekly statistics of daily counts.

Two definitions are supported:

* ``truncated`` — the mean is ``floor(sum / days)`` widened to double and
  the deviation is ``sqrt(sum((v - mean)^2) / days)`` around that
  truncated mean (the published continent report),
* ``exact`` — the arithmetic mean and the population deviation.

Both are computed from exact integer sums (count, sum, sum of squares in
DECIMAL(38,0)), so they are independent of summation order and combine
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countertrends.functions.calendar import week_label, week_start
from countertrends.operators.trends import sum_sql
from countertrends.sources.panel import DateAxis

_DEC = "DECIMAL(38,0)"


def _finish(n: Column, s: Column, ss: Column, mode: str) -> tuple[Column, Column]:
    """(avg_value, dev_std) from count, sum and sum of squares."""
    n_dec, s_dec = n.cast(_DEC), s.cast(_DEC)
    if mode == "truncated":
        mean = ((s_dec - F.pmod(s_dec, n_dec)) / n_dec).cast("bigint").cast(_DEC)
        squares = ss - F.lit(2).cast(_DEC) * mean * s_dec + n_dec * mean * mean
        return mean.cast("double"), F.sqrt(squares.cast("double") / n.cast("double"))
    if mode == "exact":
        spread = n_dec * ss - s_dec * s_dec
        return (s.cast("double") / n.cast("double"),
                F.sqrt(spread.cast("double") / (n.cast("double") * n.cast("double"))))
    raise ValueError(f"unknown statistics mode {mode!r}")


def weekly_stats(df: DataFrame, keys, day: str = "day", value: str = "total",
                 mode: str = "truncated", with_days: bool = False) -> DataFrame:
    """Per ``keys`` and ISO week: max, min, mean and deviation of ``value``.

    Columns: keys..., week_start, week, max_value, min_value, avg_value,
    dev_std (and days when ``with_days``).
    """
    v = F.col(value)
    grouped = (df.withColumn("week_start", week_start(day))
               .groupBy(*keys, "week_start")
               .agg(F.max(v).alias("max_value"), F.min(v).alias("min_value"),
                    F.count(v).alias("days"), F.sum(v).alias("_s"),
                    F.sum(v.cast(_DEC) * v.cast(_DEC)).alias("_ss")))
    avg, dev = _finish(F.col("days"), F.col("_s"), F.col("_ss"), mode)
    out = [*keys, "week_start", week_label("week_start").alias("week"),
           F.col("max_value").cast("bigint"), F.col("min_value").cast("bigint"),
           avg.alias("avg_value"), dev.alias("dev_std")]
    if with_days:
        out.append(F.col("days").cast("bigint"))
    return grouped.select(*out)


def series_weekly_stats(series: DataFrame, axis: DateAxis, keys, values: str = "daily") -> DataFrame:
    """``weekly_stats`` in ``exact`` mode with days, for rows that hold all their days in array ``values``.

    Each row has its weeks to itself, so nothing is grouped or shuffled.  A
    row is repeated for each week first, and then cuts that week's days out.
    """
    weeks = ", ".join(f"named_struct('week_start', DATE'{span.start.isoformat()}', '_pos', {span.pos}, 'days', {span.length}L)"
                      for span in axis.weeks())
    of_week = (series.select(*keys, values, F.expr(f"inline(array({weeks}))"))
               .select(*keys, "week_start", "days", F.slice(values, F.col("_pos") + 1, F.col("days").cast("int")).alias("_days"))
               .select("*", F.array_max("_days").alias("max_value"), F.array_min("_days").alias("min_value"),
                       F.expr(sum_sql("_days")).alias("_s")))
    # n * sum(v^2) - sum(v)^2 of up to seven values below 2^28 fits into 64 bits.
    spread = F.expr(f"""if(max_value < {2 ** 28} AND min_value > -{2 ** 28},
        CAST(days * aggregate(_days, 0L, (acc, v) -> acc + v * v) - _s * _s AS DOUBLE),
        CAST(days * aggregate(_days, CAST(0 AS {_DEC}), (acc, v) -> acc + CAST(v AS {_DEC}) * CAST(v AS {_DEC}))
             - CAST(_s AS {_DEC}) * CAST(_s AS {_DEC}) AS DOUBLE))""")
    days = F.col("days").cast("double")
    return of_week.select(*keys, "week_start", week_label("week_start").alias("week"), "max_value", "min_value",
                          (F.col("_s").cast("double") / days).alias("avg_value"), F.sqrt(spread / (days * days)).alias("dev_std"), "days")
