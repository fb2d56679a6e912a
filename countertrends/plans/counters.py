"""Counter-feed reports: parsing, current reports, increments and weekly means.

Per (area, day) the feed may hold exact repeats and later revisions; the
current report is the one received last, ties going to the larger healed,
then the larger swabs.  Increments are measured from the previous calendar
day when that day was reported, otherwise the cumulative value passes
through; negative increments are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countertrends.functions.calendar import week_label, week_start
from countertrends.operators.deltas import calendar_delta
from countertrends.operators.joins import join_bounded
from countertrends.operators.latest import latest_per_key
from countertrends.session import new_run_dir
from countertrends.sources import counters as C
from countertrends.sources.results import read_result, write_result
from countertrends.sources.tables import COUNTER_FEED, read_table

LATEST_ORDER = ("received_at", "healed", "swabs")
WEEKLY_MEANS_SCHEMA = ("area string, week_start date, week string, healed double, swabs double, "
                       "days bigint")
LATEST_SCHEMA = ("area string, day date, healed bigint, swabs bigint, received_at timestamp, "
                 "reports bigint")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COUNTER_FEED)


# -- DataFrame-level steps ---------------------------------------------------

def latest_reports(counters: DataFrame) -> DataFrame:
    """One current report per (area, day) with the number of reports seen."""
    latest = latest_per_key(counters, ["area", "day"], LATEST_ORDER, count_col="reports")
    return latest.select("area", "day", "healed", "swabs", "received_at", "reports")


def daily_increments(latest: DataFrame) -> DataFrame:
    """area, day, healed, swabs and their calendar-day increments."""
    resolved = latest.select("area", "day", "healed", "swabs")
    return calendar_delta(resolved, ["area"], "day", ["healed", "swabs"])


def weekly_means(increments: DataFrame, keys=("area",)) -> DataFrame:
    """Mean increments per ``keys`` and ISO week over the days present."""
    keys = list(keys)
    return (increments.withColumn("week_start", week_start("day"))
            .groupBy(*keys, "week_start")
            .agg(F.avg("healed_inc").alias("healed"), F.avg("swabs_inc").alias("swabs"),
                 F.count(F.lit(1)).alias("days"))
            .select(*keys, "week_start", week_label("week_start").alias("week"),
                    "healed", "swabs", "days"))


def weekly_totals(increments: DataFrame) -> DataFrame:
    return (increments.withColumn("week_start", week_start("day"))
            .groupBy("area", "week_start")
            .agg(F.sum("healed_inc").alias("healed"), F.sum("swabs_inc").alias("swabs"),
                 F.count(F.lit(1)).alias("days"))
            .select("area", "week_start", week_label("week_start").alias("week"),
                    "healed", "swabs", "days"))


def national_increments(latest: DataFrame) -> DataFrame:
    """All areas' current cumulative values summed per day, then differenced.

    The per-day sum is a partial aggregate, so the shuffle carries one row
    per day and task; the differencing works on one row per day.
    """
    per_day = latest.groupBy("day").agg(F.sum("healed").alias("healed"), F.sum("swabs").alias("swabs"))
    return calendar_delta(per_day, [], "day", ["healed", "swabs"])


def weekly_counter_means_frame(feed: DataFrame) -> DataFrame:
    return weekly_means(daily_increments(latest_reports(C.load_counters(feed))))


# -- reports -----------------------------------------------------------------

def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without the header-line copies that concatenated files leave behind."""
    return C.drop_header_rows(read_feed(spark, tables_dir))


def quarantine_counter_rows(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Rows set apart because their report time is not a valid timestamp.

    They are written unchanged to their own Parquet table, apart from the
    loaded rows, and returned as written.
    """
    feed = read_feed(spark, tables_dir)
    path = out_path or new_run_dir(spark, "quarantine")
    C.quarantine_rows(feed).write.mode("errorifexists").parquet(path)
    return spark.read.schema(feed.schema).parquet(path)


def load_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily rows (area, day, healed, swabs, received_at); bad counter text reads as 0."""
    return C.load_counters(read_feed(spark, tables_dir))


def counter_feed_latest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The merged feed, written as a Parquet table sorted by (area, day) and read back."""
    path = out_path or new_run_dir(spark, "counter_feed_latest")
    latest = latest_reports(C.load_counters(read_feed(spark, tables_dir)))
    latest.sortWithinPartitions("area", "day").write.mode("errorifexists").parquet(path)
    return spark.read.schema(LATEST_SCHEMA).parquet(path)


def counter_daily_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current report per area and day with its increments from the previous calendar day."""
    return daily_increments(latest_reports(C.load_counters(read_feed(spark, tables_dir))))


def weekly_counter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed increments per area and ISO week, with the number of days reported."""
    return weekly_totals(counter_daily_increments(spark, tables_dir))


def weekly_counter_means(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The weekly means report, written as a headerless CSV result and read back."""
    path = out_path or new_run_dir(spark, "weekly_counter_means")
    write_result(weekly_counter_means_frame(read_feed(spark, tables_dir)), path)
    return read_result(spark, path, WEEKLY_MEANS_SCHEMA)


def national_weekly_counter_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mean increments of all areas' counters summed per day."""
    latest = latest_reports(C.load_counters(read_feed(spark, tables_dir)))
    return weekly_means(national_increments(latest), keys=())


def stage_counter_feed(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Keep report time, recoveries and swabs as text; write CSV with a header; read back."""
    path = out_path or new_run_dir(spark, "stage_counter_feed")
    C.write_staged(C.project_staged(read_feed(spark, tables_dir)), path)
    return C.read_staged(spark, path)


def reporting_gaps(latest: DataFrame) -> DataFrame:
    """Per area: first and last report day, days reported, missing days and gap runs.

    A gap run starts after a reported day whose next calendar day is not
    reported (and that is not the last day).  It is found with an anti-join
    against the one-day-shifted days, so no window holds a whole area.
    """
    days = latest.select("area", "day")
    following = days.select("area", F.date_sub("day", 1).alias("day"))
    before_gap = join_bounded(days, following, ["area", "day"], "left_anti", null_safe=True)
    spans = days.groupBy("area").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                     F.count(F.lit(1)).alias("days"))
    runs = before_gap.groupBy("area").agg(F.count(F.lit(1)).alias("_ends"))
    return (join_bounded(spans, runs, "area", "left", null_safe=True)
            .select("area", "first_day", "last_day", "days",
                    (F.datediff("last_day", "first_day") + 1 - F.col("days")).cast("bigint").alias("missing_days"),
                    (F.coalesce(F.col("_ends"), F.lit(0)) - 1).cast("bigint").alias("gaps")))


def counter_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing report days per area, which make the next day's increment carry a whole value."""
    return reporting_gaps(latest_reports(C.load_counters(read_feed(spark, tables_dir))))


def outbreak_indicators(feed: DataFrame) -> DataFrame:
    """Per area and ISO week, what changed since the area's last report of an earlier week.

    Cumulative counters are compared at the last report of each week, so
    missing days between two reports don't matter.  The window runs over
    one row per week.
    """
    counters = C.load_counters(feed, more=C.INDICATOR_COLUMNS)
    latest = latest_per_key(counters, ["area", "day"], (*LATEST_ORDER, *C.INDICATOR_COLUMNS), count_col=None)
    measures = ["healed", "swabs", *C.INDICATOR_COLUMNS]
    weeks = (latest.groupBy("area", week_start("day").alias("week_start"))
             .agg(F.max_by(F.struct(*measures), "day").alias("last")).select("area", "week_start", "last.*"))
    by_week = Window.partitionBy("area").orderBy("week_start")
    new = [(F.col(m) - F.lag(m, 1, 0).over(by_week)).alias(f"new_{m}") for m in ("cases", "deaths", "healed", "swabs")]
    return weeks.select("*", *new).select(
        "area", "week_start", week_label("week_start").alias("week"), "new_cases", "new_deaths", "new_healed", "new_swabs",
        F.when(F.col("new_swabs") > 0, F.col("new_cases") / F.col("new_swabs")).alias("positivity"),
        (F.col("cases") - F.col("deaths") - F.col("healed")).alias("active"), "hospital")


def weekly_outbreak_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases, deaths, recoveries and swabs, test positivity, active cases and patients per area and week."""
    return outbreak_indicators(read_feed(spark, tables_dir))


def first_weekly_means(counters: DataFrame) -> DataFrame:
    """The weekly means as they stood when each week had just ended (Monday 00:00 UTC).

    Each report is placed in its own week, and a Sunday's report also in
    the week after, whose Monday is measured from it.  Only reports that
    had arrived by the end of that week count there.
    """
    own = week_start("day")
    used_in = F.when(F.dayofweek("day") == 1, F.array(own, F.date_add(own, 7))).otherwise(F.array(own))
    placed = counters.withColumn("in_week", F.explode(used_in))
    week_end = F.unix_date(F.date_add("in_week", 7)).cast("bigint") * 86_400_000_000
    known = placed.where(F.unix_micros("received_at") < week_end)
    latest = latest_per_key(known, ["area", "in_week", "day"], LATEST_ORDER, count_col=None)
    increments = calendar_delta(latest.drop("received_at"), ["area", "in_week"], "day", ["healed", "swabs"])
    return weekly_means(increments.where(F.col("day") >= F.col("in_week")))


def first_vs_final_weekly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's first publishable means beside the final ones, after late and revised reports."""
    counters = C.load_counters(read_feed(spark, tables_dir))
    final = weekly_means(daily_increments(latest_reports(counters)))
    first = first_weekly_means(counters)
    figures = ["healed", "swabs", "days"]
    final = final.select("area", "week_start", "week", *[F.col(c).alias(f"final_{c}") for c in figures])
    first = first.select(F.col("area").alias("_area"), F.col("week_start").alias("_week"),
                         *[F.col(c).alias(f"first_{c}") for c in figures])
    same = F.col("area").eqNullSafe(F.col("_area")) & (F.col("week_start") == F.col("_week"))
    return final.join(first, same, "left").select(
        "area", "week_start", "week", "first_healed", "first_swabs", F.coalesce("first_days", F.lit(0)).alias("first_days"),
        "final_healed", "final_swabs", "final_days")


def weekly_means_versions(counters: DataFrame) -> DataFrame:
    """The weekly means as of each Monday (``run``) that had new reports for them.

    A report belongs to its own week, and a Sunday's also to the week after,
    whose Monday is measured from it.  Only the runs that a week's own
    reports fall into are computed, from the reports known by then.
    """
    own = week_start("day")
    used_in = F.when(F.dayofweek("day") == 1, F.array(own, F.date_add(own, 7))).otherwise(F.array(own))
    received = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    placed = counters.withColumn("in_week", F.explode(used_in)).withColumn("known", F.date_add(week_start(received), 7))
    # One report per day and run is enough; this also drops exact repeats.
    placed = latest_per_key(placed, ["area", "in_week", "day", "known"], LATEST_ORDER, count_col=None)
    runs = placed.select(F.col("area").alias("_area"), F.col("in_week").alias("_week"), F.col("known").alias("run")).distinct()
    same = F.col("area").eqNullSafe(F.col("_area")) & (F.col("in_week") == F.col("_week")) & (F.col("known") <= F.col("run"))
    latest = latest_per_key(placed.join(runs, same), ["area", "run", "in_week", "day"], LATEST_ORDER, count_col=None)
    increments = calendar_delta(latest.drop("received_at"), ["area", "run", "in_week"], "day", ["healed", "swabs"])
    return weekly_means(increments.where(F.col("day") >= F.col("in_week")), keys=("run", "area"))


def weekly_means_revisions(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The weekly means that were new or changed in each Monday's run, written with a folder per run."""
    by_run = Window.partitionBy("area", "week_start").orderBy("run")
    figures = F.struct("healed", "swabs", "days")
    versions = weekly_means_versions(C.load_counters(read_feed(spark, tables_dir))).withColumn("_before", F.lag(figures).over(by_run))
    revised = versions.where(~F.col("_before").eqNullSafe(figures)).select(
        "run", "area", "week_start", "week", F.when(F.col("_before").isNull(), "new").otherwise("changed").alias("change"),
        "healed", "swabs", "days")
    path = out_path or new_run_dir(spark, "weekly_means_revisions")
    revised.hint("rebalance", F.col("run")).write.mode("errorifexists").partitionBy("run").parquet(path)
    return spark.read.schema(revised.schema).parquet(path).select(*revised.columns)
