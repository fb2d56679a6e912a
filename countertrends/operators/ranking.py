"""Top-k rankings.

A global top-k becomes ``TakeOrderedAndProject`` (each task keeps its own
k best, one task merges ``k * tasks`` rows); a top-k per group becomes a
``WindowGroupLimit`` that trims every group to k rows before the shuffle,
so neither sorts or moves the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 1024


def trend_order() -> list:
    """Steepest first, ties by state then country (code points of the normalised text)."""
    return [F.col("slope").desc(), F.col("state").asc(), F.col("country").asc()]


def top_k(df: DataFrame, k: int, order=None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (default: trend order) with their 1-based rank."""
    order = order or trend_order()
    top = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group, k: int, order=None,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order`` (default: trend order) with their rank."""
    order = order or trend_order()
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)


def contenders(trends: DataFrame, group: str, k: int) -> DataFrame:
    """The rows of ``trends`` whose slope can be among the ``k`` steepest of their ``group``.

    The areas are dealt into ``BINS`` bins.  The k-th greatest of a group's
    bin maxima is a slope that at least k areas reach, so rows below it
    drop out before anything is sorted.  ``trends`` is read twice and should
    be a written table.
    """
    bins = (trends.groupBy(group, F.pmod(F.xxhash64("state", "country"), F.lit(max(BINS, 4 * k))).alias("_bin"))
            .agg(F.max("slope").alias("_most")))
    bounds = bins.groupBy(F.col(group).alias("_group")).agg(
        F.get(F.sort_array(F.collect_list("_most"), asc=False), F.lit(k - 1)).alias("_bound"))
    reached = F.col("_bound").isNull() | (F.col("slope") >= F.col("_bound"))
    # One row per group.
    return trends.join(F.broadcast(bounds), (F.col(group) == F.col("_group")) & reached).select(*trends.columns)


def top_trends(trends: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` steepest non-null slopes: rank, state, country, slope."""
    ranked = top_k(trends.filter(F.col("slope").isNotNull()), k)
    return ranked.select(F.col("rank").cast("int"), "state", "country", "slope")


def top_trends_per_month(monthly: DataFrame, k: int = 50) -> DataFrame:
    """Per month, the ``k`` steepest non-null slopes with their rank."""
    ranked = top_k_per_group(monthly.filter(F.col("slope").isNotNull()), ["month_start"], k)
    return ranked.select("month_start", "month", F.col("rank").cast("int"), "state", "country",
                         "slope")


def top_trends_per_week(weekly: DataFrame, k: int = 50) -> DataFrame:
    """Per ISO week, the ``k`` steepest non-null slopes with their rank."""
    ranked = top_k_per_group(weekly.filter(F.col("slope").isNotNull()), ["week_start"], k)
    return ranked.select("week_start", "week", F.col("rank").cast("int"), "state", "country", "slope")
