"""Reports on the wide case panel: loading, daily counts, trends, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countertrends.operators.arrays import sum_by_position
from countertrends.operators.materialize import materialize
from countertrends.operators.ranking import contenders
from countertrends.operators.ranking import top_trends as rank_top_trends
from countertrends.operators.ranking import top_trends_per_month as rank_top_trends_per_month
from countertrends.operators.ranking import top_trends_per_week as rank_top_trends_per_week
from countertrends.operators.stats import series_weekly_stats
from countertrends.functions.calendar import week_label
from countertrends.operators.trends import monthly_trend, series_trend, weekly_trend
from countertrends.sources import panel as P
from countertrends.sources.tables import CASE_PANEL, read_table

TOP_TRENDS = 100
TOP_TRENDS_PER_MONTH = 50
TOP_TRENDS_PER_WEEK = 50


def read_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CASE_PANEL)


def panel_series(spark: SparkSession, tables_dir: str, validate: bool = False):
    """The merged area series and the date axis of the panel."""
    raw = read_panel(spark, tables_dir)
    return P.load_panel(raw, validate=validate), P.date_axis(raw)


def panel_date_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per date column of the panel, with its calendar keys."""
    return P.date_axis_table(spark, P.date_labels(read_panel(spark, tables_dir)))


def months_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months covered by the panel's date columns and their day counts."""
    return P.months_table(spark, P.date_labels(read_panel(spark, tables_dir)))


def validate_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and cell violations; an empty result means the panel may be loaded."""
    return P.panel_violations(read_panel(spark, tables_dir))


def panel_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised areas and how many raw rows each one merges."""
    return P.panel_entities(read_panel(spark, tables_dir))


def panel_cumulative_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged cumulative value per area and panel day (the panel unpivoted)."""
    series, axis = panel_series(spark, tables_dir)
    return P.cumulative_long(series, axis)


def panel_daily_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts per area and day; a fall in the cumulative series counts as zero."""
    series, axis = panel_series(spark, tables_dir)
    return P.daily_long(series, axis)


def panel_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an area's cumulative count fell, with the fall the daily series hides."""
    series, axis = panel_series(spark, tables_dir)
    return P.corrections(series, axis)


def state_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of each area's daily counts over the whole date span."""
    series, axis = panel_series(spark, tables_dir)
    return series_trend(series, axis)


def monthly_state_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of each area's daily counts within each calendar month."""
    series, axis = panel_series(spark, tables_dir)
    return monthly_trend(series, axis)


def top_trends(spark: SparkSession, tables_dir: str, k: int = TOP_TRENDS) -> DataFrame:
    series, axis = panel_series(spark, tables_dir)
    return rank_top_trends(series_trend(series, axis), k)


def top_trends_per_month(spark: SparkSession, tables_dir: str,
                         k: int = TOP_TRENDS_PER_MONTH) -> DataFrame:
    series, axis = panel_series(spark, tables_dir)
    return rank_top_trends_per_month(monthly_trend(series, axis), k)


def country_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised country and panel day, the summed daily counts of its areas."""
    series, axis = panel_series(spark, tables_dir)
    totals = sum_by_position(series, ["country"], "daily")
    return totals.select("country", axis.day_col(F.col("pos")).alias("day"), "total", "areas")


def state_weekly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and ISO week: max, min, mean and population deviation of daily counts."""
    series, axis = panel_series(spark, tables_dir)
    return series_weekly_stats(series, axis, ["state", "country"])


def weekly_state_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of each area's daily counts within each ISO week."""
    series, axis = panel_series(spark, tables_dir)
    trends = weekly_trend(series, axis)
    return trends.select("week_start", week_label("week_start").alias("week"), "state", "country",
                         "days", "slope")


def top_trends_per_week(spark: SparkSession, tables_dir: str, k: int = TOP_TRENDS_PER_WEEK) -> DataFrame:
    """The k areas with the steepest trend of daily counts in each ISO week."""
    weekly = materialize(weekly_state_trends(spark, tables_dir).where(F.col("slope").isNotNull()), "weekly-trends")
    return rank_top_trends_per_week(contenders(weekly, "week_start", k), k)


def country_doubling_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and day, how many days ago its cumulative cases were last at most half as many.

    Each country's totals are gathered into one array, as long as the date
    axis, and every day looks back in it.
    """
    series, axis = panel_series(spark, tables_dir)
    totals = (sum_by_position(series, ["country"], "cumulative").groupBy("country")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("_days"))
              .select("country", F.expr("transform(_days, d -> d.total)").alias("_totals")))
    halved = "array_max(transform(slice(_totals, 1, pos), (t, i) -> if(t <= cumulative div 2, i, null)))"
    return (totals.select("country", "_totals", F.posexplode("_totals").alias("pos", "cumulative"))
            .where("cumulative > 0")
            .select("country", axis.day_col(F.col("pos")).alias("day"), "cumulative",
                    (F.col("pos") - F.expr(halved)).cast("int").alias("doubling_days")))
