"""Continent reports: the steepest-trend areas summed per continent.

The ranking is taken before the lookup join, so an area whose country has
no continent still uses one of the top slots and then drops out (it is not
replaced by the next area).  A country listed under two continents counts
in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countertrends.functions.calendar import week_label, week_start
from countertrends.functions.names import area_key, normalize_name
from countertrends.operators.arrays import sum_by_position
from countertrends.operators.joins import join_bounded
from countertrends.operators.ranking import top_k
from countertrends.operators.ranking import top_trends as rank_top_trends
from countertrends.operators.stats import weekly_stats
from countertrends.operators.trends import series_trend, slope_sql
from countertrends.plans.panel import TOP_TRENDS, panel_series, read_panel
from countertrends.sources.panel import DateAxis
from countertrends.sources.regions import load_regions as normalise_regions
from countertrends.sources.results import read_result, write_result
from countertrends.sources.tables import COUNTRY_CONTINENT, read_table
from countertrends.session import new_run_dir

CONTINENT_STATS_SCHEMA = ("continent string, week_start date, week string, max_value bigint, "
                          "min_value bigint, avg_value double, dev_std double")


def read_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalise_regions(read_table(spark, tables_dir, COUNTRY_CONTINENT))


def load_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup with normalised names, one row per distinct pair."""
    return read_regions(spark, tables_dir)


def with_continent(top: DataFrame, regions: DataFrame) -> DataFrame:
    """Ranked areas joined to their continents on the normalised country."""
    return (top.join(regions, "country", "inner")
            .select("rank", "state", "country", "continent", "slope"))


def continent_totals(matched: DataFrame, axis: DateAxis) -> DataFrame:
    """Per continent and panel day: summed daily counts and contributing areas."""
    sums = sum_by_position(matched, ["continent"], "daily")
    return sums.select("continent", axis.day_col(F.col("pos")).alias("day"), "total", "areas")


def top_trends_with_continent(spark: SparkSession, tables_dir: str, k: int = TOP_TRENDS) -> DataFrame:
    """The k steepest areas with their continents; unmatched areas drop after using a slot."""
    series, axis = panel_series(spark, tables_dir)
    top = rank_top_trends(series_trend(series, axis), k)
    return with_continent(top, read_regions(spark, tables_dir))


def _top_continent_totals(spark: SparkSession, tables_dir: str, k: int) -> DataFrame:
    series, axis = panel_series(spark, tables_dir)
    # The ranked areas take their days along, so the panel is not read again for them.
    trends = series.select("state", "country", "daily", F.expr(slope_sql("daily", axis.size)).alias("slope"))
    top = top_k(trends.where(F.col("slope").isNotNull()), k)
    return continent_totals(join_bounded(top, read_regions(spark, tables_dir), ["country"], null_safe=True), axis)


def continent_daily_totals(spark: SparkSession, tables_dir: str, k: int = TOP_TRENDS) -> DataFrame:
    """Per continent and day, the summed daily counts of its matched top-k areas."""
    return _top_continent_totals(spark, tables_dir, k)


def continent_weekly_stats_frame(spark: SparkSession, tables_dir: str, k: int = TOP_TRENDS,
                                 mode: str = "truncated") -> DataFrame:
    """Weekly max, min, mean and deviation of the continent daily totals."""
    totals = _top_continent_totals(spark, tables_dir, k)
    return weekly_stats(totals, ["continent"], "day", "total", mode=mode, with_days=(mode == "exact"))


def continent_weekly_stats(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                           k: int = TOP_TRENDS) -> DataFrame:
    """The continent report: computed, written as a headerless CSV result
    (refusing an existing folder), and returned as read back."""
    path = out_path or new_run_dir(spark, "continent_weekly_stats")
    write_result(continent_weekly_stats_frame(spark, tables_dir, k), path)
    return read_result(spark, path, CONTINENT_STATS_SCHEMA)


def continent_weekly_stats_exact(spark: SparkSession, tables_dir: str, k: int = TOP_TRENDS) -> DataFrame:
    """The continent weekly statistics with the exact mean and population deviation."""
    return continent_weekly_stats_frame(spark, tables_dir, k, mode="exact")


def continent_weekly_stats_all_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The truncated continent statistics over every matched area (no top cut)."""
    series, axis = panel_series(spark, tables_dir)
    matched = series.select("country", "daily").join(read_regions(spark, tables_dir), "country", "inner")
    totals = continent_totals(matched, axis)
    return weekly_stats(totals, ["continent"], "day", "total", mode="truncated")


def unmatched_panel_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised panel countries that no lookup name matches."""
    raw = read_panel(spark, tables_dir)
    names = read_regions(spark, tables_dir).select("country").distinct()
    keyed = raw.select(normalize_name("country").alias("country"),
                       area_key("state", "country").alias("state"))
    return (keyed.join(names, "country", "left_anti")
            .groupBy("country")
            .agg(F.count_distinct("state").alias("areas"), F.count(F.lit(1)).alias("rows")))


def result_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the continent statistics as a headerless CSV folder and read them back."""
    return continent_weekly_stats(spark, tables_dir)


def weekly_situation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per week, their running total and relative change: world, continents and countries.

    Areas are summed per country and week first.  Each of those few rows
    then counts for the world, its country and each of its continents.
    """
    series, axis = panel_series(spark, tables_dir)
    weeks = (sum_by_position(series, ["country"], "daily")
             .groupBy("country", week_start(axis.day_col(F.col("pos"))).alias("week_start"))
             .agg(F.sum("total").alias("cases")))
    continents = read_regions(spark, tables_dir).groupBy("country").agg(F.collect_set("continent").alias("_continents"))
    groups = F.concat(
        F.array(F.struct(F.lit("world").alias("level"), F.lit("world").alias("name")),
                F.struct(F.lit("country").alias("level"), F.col("country").alias("name"))),
        F.transform(F.coalesce("_continents", F.array().cast("array<string>")),
                    lambda name: F.struct(F.lit("continent").alias("level"), name.alias("name"))))
    totals = (weeks.join(continents, "country", "left").select("week_start", "cases", F.inline(groups))
              .groupBy("level", "name", "week_start").agg(F.sum("cases").alias("new_cases")))
    by_week = Window.partitionBy("level", "name").orderBy("week_start")
    before = F.lag("new_cases").over(by_week)
    return totals.select(
        "level", "name", "week_start", week_label("week_start").alias("week"), "new_cases",
        F.sum("new_cases").over(by_week).alias("total_cases"),
        F.when(before != 0, (F.col("new_cases") - before) / before).alias("change"))
