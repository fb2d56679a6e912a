"""Least-squares trends of daily counts.

The slope of ``y`` against positions ``0..n-1`` is
``(n*Sxy - Sx*Sy) / (n*Sxx - Sx^2)``.  ``Sy`` and ``Sxy`` are exact
integer sums, the numerator is formed in DECIMAL(38,0), and one double
division follows, so the result does not depend on summation order or
partitioning (``regr_slope`` would accumulate in floating point).
With ``x = 0..n-1`` the x-sums are constants of ``n``.

The per-month expressions over the whole date axis are written as one SQL
expression each, so building them costs one call into the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countertrends.sources.panel import DateAxis, Span

DEC = "DECIMAL(38,0)"


def sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0L, (acc, v) -> acc + v)"


def slope_sql(y: str, n: int) -> str:
    """SQL for the slope of array ``y`` (n elements) against 0..n-1; NULL if n < 2."""
    return slope_of_sums_sql(sum_sql(y), sum_sql(f"transform({y}, (v, i) -> v * CAST(i AS BIGINT))"), n)


def slope_of_sums_sql(sy: str, sxy: str, n: int) -> str:
    """SQL for the slope of n values with the sums ``Sy`` and ``Sxy``; NULL if n < 2."""
    if n < 2:
        return "CAST(NULL AS DOUBLE)"
    sx = n * (n - 1) // 2
    sxx = (n - 1) * n * (2 * n - 1) // 6
    den = n * sxx - sx * sx
    num = f"CAST({n} AS {DEC}) * CAST({sxy} AS {DEC}) - CAST({sx} AS {DEC}) * CAST({sy} AS {DEC})"
    return f"CAST({num} AS DOUBLE) / {float(den)!r}D"


def span_days(span: Span) -> list[str]:
    """SQL for each day of ``span``, to be used within ``inline_spans_sql``."""
    return [f"_y[{span.pos + i}]" for i in range(span.length)]


def span_slope_sql(span: Span) -> str:
    """SQL for the slope of the days of ``span``, to be used within ``inline_spans_sql``."""
    days = span_days(span)
    weighted = " + ".join(f"{i}L * {day}" for i, day in enumerate(days))
    return slope_of_sums_sql(f"({' + '.join(days)})", f"({weighted})", span.length)


def inline_spans_sql(values: str, structs: list[str]) -> str:
    """SQL that gives one row for each of ``structs``, which read array ``values`` as ``_y``.

    A slice would copy the whole array for every span.  Within the lambda,
    Spark evaluates the long expression as it is instead of compiling it.
    """
    return f"inline(flatten(transform(array({values}), _y -> array({', '.join(structs)}))))"


def series_trend(series: DataFrame, axis: DateAxis, keys=("state", "country"),
                 values: str = "daily") -> DataFrame:
    """Whole-series slope per area: ``keys..., slope``."""
    return series.select(*keys, F.expr(slope_sql(values, axis.size)).alias("slope"))


def monthly_trend(series: DataFrame, axis: DateAxis, keys=("state", "country"),
                  values: str = "daily") -> DataFrame:
    """Slope per (area, calendar month) of the daily counts in that month.

    Daily values are taken over the whole series first, so a month's first
    day is measured from the previous month's last day.  x is the day order
    within the month.  One row per area and month, NULL slope when the
    month has fewer than two panel days.
    """
    months = []
    for span in axis.months():
        months.append(f"named_struct('month_start', DATE'{span.start.isoformat()}', "
                      f"'month', {span.start.month}, 'days', {span.length}, "
                      f"'slope', {span_slope_sql(span)})")
    return (series.select(*keys, F.expr(inline_spans_sql(values, months)))
            .select("month_start", "month", *keys, "days", "slope"))


def weekly_trend(series: DataFrame, axis: DateAxis, keys=("state", "country"),
                 values: str = "daily") -> DataFrame:
    """Slope per (area, ISO week) of the daily counts in that week.

    Like ``monthly_trend`` with weeks as the slices: daily values come from
    the whole series, x is the day order within the week, NULL when the
    week has fewer than two panel days.
    """
    weeks = []
    for span in axis.weeks():
        weeks.append(f"named_struct('week_start', DATE'{span.start.isoformat()}', "
                     f"'days', {span.length}, 'slope', {span_slope_sql(span)})")
    return (series.select(*keys, F.expr(inline_spans_sql(values, weeks)))
            .select("week_start", *keys, "days", "slope"))
