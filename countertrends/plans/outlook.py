"""Where cases are rising, what next week may bring, and which rankings to trust."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countertrends.functions.calendar import week_label
from countertrends.functions.names import area_key, normalize_name
from countertrends.operators.arrays import sum_by_position
from countertrends.operators.materialize import materialize
from countertrends.operators.ordinal import with_ordinal
from countertrends.operators.ranking import trend_order
from countertrends.operators.trends import slope_of_sums_sql, slope_sql, sum_sql
from countertrends.plans.panel import TOP_TRENDS, panel_series, read_panel
from countertrends.sources import panel as P

FIT_DAYS = 14
RECENT_DAYS = 14
NEARBY_KM = 200
EARTH_KM = 6371


def country_growth_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's unbroken periods in which its seven-day cases exceeded those of a week earlier."""
    series, axis = panel_series(spark, tables_dir)
    # A country has one row per panel day, so these windows are bounded by the date axis.
    by_day = Window.partitionBy("country").orderBy("pos")
    days = (sum_by_position(series, ["country"], "daily")
            .withColumn("cases", F.sum("total").over(by_day.rowsBetween(-6, 0)))
            .withColumn("before", F.lag("cases", 7).over(by_day)))
    rising = days.where((F.col("pos") >= 13) & (F.col("cases") > F.col("before")))
    runs = rising.withColumn("run", F.col("pos") - F.row_number().over(by_day)).groupBy("country", "run").agg(
        F.min("pos").alias("start"), F.max("pos").alias("end"), F.sum("total").alias("new_cases"),
        F.min_by("before", "pos").alias("level_before"), F.max("cases").alias("peak"),
        F.max_by("pos", F.struct("cases", -F.col("pos"))).alias("peak_pos"))
    return runs.select(
        "country", axis.day_col(F.col("start")).alias("start_day"), axis.day_col(F.col("end")).alias("end_day"),
        (F.col("end") - F.col("start") + 1).cast("int").alias("days"), "new_cases", "level_before", "peak",
        axis.day_col(F.col("peak_pos")).alias("peak_day"), (F.col("end") == axis.size - 1).alias("ongoing"))


def forecast_sql(days: str) -> str:
    """SQL for the sum over the next seven days of the line fitted to the ``FIT_DAYS`` values of array ``days``.

    Days below zero count as zero.  All terms share one denominator, so the
    sum is exact up to one final division.
    """
    n, dec = FIT_DAYS, "DECIMAL(38,0)"
    sx, sxx = n * (n - 1) // 2, (n - 1) * n * (2 * n - 1) // 6
    den = n * sxx - sx * sx
    total = f"CAST({sum_sql(days)} AS {dec})"
    products = sum_sql(f"transform({days}, (v, i) -> v * CAST(i AS BIGINT))")
    rise = f"(CAST({n} AS {dec}) * CAST({products} AS {dec}) - CAST({sx} AS {dec}) * {total})"
    terms = [f"CAST(greatest({2 * den} * {total} + {n * (2 * x - n + 1)} * {rise}, 0) AS DOUBLE)" for x in range(n, n + 7)]
    return f"({' + '.join(terms)}) / {float(2 * n * den)!r}D"


def weekly_case_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and week, the new cases forecast from the two weeks before it, beside the actual ones."""
    series, axis = panel_series(spark, tables_dir)
    # One array per country, as long as the date axis.
    totals = (sum_by_position(series, ["country"], "daily").groupBy("country")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("_days"))
              .select("country", F.expr("transform(_days, d -> d.total)").alias("_totals")))
    starts = F.filter(F.sequence(F.lit(FIT_DAYS), F.lit(axis.size)), lambda pos: F.weekday(axis.day_col(pos)) == 0)
    weeks = totals.select("country", "_totals", F.explode(starts).alias("pos")).withColumn(
        "_fit", F.expr(f"slice(_totals, pos - {FIT_DAYS - 1}, {FIT_DAYS})"))
    start = axis.day_col(F.col("pos"))
    return weeks.select(
        "country", start.alias("week_start"), week_label(start).alias("week"), F.expr(forecast_sql("_fit")).alias("forecast"),
        F.expr(sum_sql("slice(_fit, -7, 7)")).alias("last_week"),
        F.expr(f"if(pos + 7 <= {axis.size}, {sum_sql('slice(_totals, pos + 1, 7)')}, null)").alias("actual"))


def settled_trend_ranking(spark: SparkSession, tables_dir: str, k: int = TOP_TRENDS) -> DataFrame:
    """The k steepest areas as reported, and as they would be without cases that later reports took back.

    An area's settled count on a day is its smallest cumulative count from
    that day on.
    """
    series, axis = panel_series(spark, tables_dir)
    n = axis.size
    # From the last day back: the least count so far, and the sum of these settled counts.
    settled = ("aggregate(reverse(cumulative), named_struct('least', cumulative[0], 'total', 0L, 'first', true), "
               "(a, v) -> named_struct('least', if(a.first, v, least(a.least, v)), "
               "'total', a.total + if(a.first, v, least(a.least, v)), 'first', false)).total")
    # Daily counts with the settled counts s as their running sums have Sy = s[n-1] and Sxy = n * s[n-1] - sum(s).
    last = f"cumulative[{n - 1}]"
    falls = sum_sql("transform(cumulative, (v, i) -> greatest(coalesce(get(cumulative, i - 1), v) - v, 0L))")
    slopes = series.select(
        "state", "country", F.expr(slope_sql("daily", n)).alias("slope"),
        F.expr(slope_of_sums_sql(last, f"({n}L * {last} - {settled})", n)).alias("settled_slope"), F.expr(falls).alias("withdrawn"))
    # Sorting reads its input twice.
    ranked = with_ordinal(materialize(slopes, "slopes"), trend_order(), "_place")
    settled_order = [F.col("settled_slope").desc(), *trend_order()[1:]]
    return (with_ordinal(ranked, settled_order, "_settled_place")
            .where((F.col("_place") < k) | (F.col("_settled_place") < k))
            .select("state", "country", (F.col("_place") + 1).alias("rank"), (F.col("_settled_place") + 1).alias("settled_rank"),
                    "slope", "settled_slope", "withdrawn"))


def recent_sites(panel: DataFrame) -> DataFrame:
    """Distinct places with a usable position, and their cases in the last ``RECENT_DAYS`` days."""
    labels = P.date_labels(panel)
    last = ", ".join(f"`{label}`" for label in labels[-RECENT_DAYS - 1:])
    usable = ("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)")
    recent = sum_sql("transform(_last, (v, i) -> greatest(v - coalesce(get(_last, i - 1), v), 0L))")
    return (panel.distinct().where(usable)
            .select(area_key("state", "country").alias("state"), normalize_name("country").alias("country"), "lat", "lon",
                    F.expr(f"array({last})").alias("_last"))
            .groupBy("state", "country", "lat", "lon").agg(F.sum(F.expr(recent)).alias("own_cases")))


def _cell(lat: Column, lon: Column) -> list[Column]:
    """The cube of ``NEARBY_KM`` that a place lies in; places within that distance are in touching cubes."""
    x, y = F.cos(F.radians(lat)) * F.cos(F.radians(lon)), F.cos(F.radians(lat)) * F.sin(F.radians(lon))
    return [F.floor(c * EARTH_KM / NEARBY_KM) for c in (x, y, F.sin(F.radians(lat)))]


def nearby_outbreaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each place, the other places within ``NEARBY_KM`` and their recent cases.

    Places at one position are summed first, so only distinct positions in
    touching cubes are compared.
    """
    sites = recent_sites(read_panel(spark, tables_dir))
    spots = sites.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("sites"), F.sum("own_cases").alias("cases"))
    x, y, z = _cell(F.col("lat"), F.col("lon"))
    placed = spots.select("*", x.alias("x"), y.alias("y"), z.alias("z"))
    around = placed
    for axis in ("x", "y", "z"):
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    near = around.select(F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "sites", "cases", "x", "y", "z")
    apart = F.expr("pow(sin(radians(lat2 - lat) / 2), 2) + cos(radians(lat)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon) / 2), 2)")
    sums = (placed.drop("sites", "cases").join(near, ["x", "y", "z"])
            .where(2 * EARTH_KM * F.asin(F.sqrt(F.least(apart, F.lit(1.0)))) <= NEARBY_KM)
            .groupBy("lat", "lon").agg(F.sum("sites").alias("_sites"), F.sum("cases").alias("_cases")))
    return sites.join(sums, ["lat", "lon"]).select(
        "state", "country", "lat", "lon", "own_cases", (F.col("_sites") - 1).alias("nearby_sites"),
        (F.col("_cases") - F.col("own_cases")).alias("nearby_cases"))
