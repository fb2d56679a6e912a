"""The counter feed as a stream.

``latest_stream`` keeps the current report per (area, day) as a streaming
aggregation (``max(struct(received_at, healed, swabs))`` and a report
count), so rows that arrive days late or revise a day still win where
they should.  The state is checkpointed with the query; every micro-batch
emits the keys it changed with their full values and upserts them into a
keyed table (see ``keyed_table``), so stopping and restarting from the
checkpoint neither loses nor double-counts reports.

``weekly_means_stream`` also keeps the weekly means per area up to date: a
changed day changes its own increment and the next day's, so the weeks of
both days are recomputed from the current-report table for the affected
areas only.

Both tables get a snapshot every ``COMPACT_EVERY`` batches, so refreshing
weeks and reading results don't slow down with the age of the stream.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countertrends.functions.calendar import week_start
from countertrends.operators.joins import join_bounded
from countertrends.plans import counters as CN
from countertrends.session import new_run_dir
from countertrends.sources import counters as C
from countertrends.sources.tables import COUNTER_FEED
from countertrends.streaming import keyed_table

LATEST_VALUES = "area string, day date, healed bigint, swabs bigint, received_at timestamp, reports bigint"
# The current-report table is laid out by ISO week of the day.
LATEST_LAYOUT = "week date"
WEEKLY_VALUES = "area string, week_start date, week string, healed double, swabs double, days bigint"
COMPACT_EVERY = 100


def feed_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed files arriving in ``folder`` as a stream (a topic source can replace it)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feed table as a stream source."""
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{COUNTER_FEED}.parquet").schema
    # The pattern matches the table as one file and as a folder of part files.
    return feed_stream(spark, f"{tables_dir.rstrip('/')}/{COUNTER_FEED}.parque[t]", schema)


def latest_updates(feed: DataFrame) -> DataFrame:
    """Streaming aggregation: current report and report count per (area, day)."""
    counters = C.load_counters(feed)
    grouped = counters.groupBy("area", "day").agg(
        F.max(F.struct(*CN.LATEST_ORDER)).alias("_best"), F.count(F.lit(1)).alias("reports"))
    return grouped.select("area", "day", *[F.col("_best")[c].alias(c) for c in CN.LATEST_ORDER],
                          "reports")


def start_latest(feed: DataFrame, table: str, checkpoint: str, weekly_table: str | None = None,
                 trigger: dict | None = None, compact_every: int = COMPACT_EVERY):
    """Start the upserting query; returns the ``StreamingQuery``."""
    spark = feed.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            keyed_table.compact(spark, table, ["area", "day"], LATEST_VALUES, batch_id, layout=LATEST_LAYOUT)
            if weekly_table:
                keyed_table.compact(spark, weekly_table, ["area", "week_start"], WEEKLY_VALUES, batch_id)
        changed = batch.select("area", "day", "healed", "swabs", "received_at", "reports")
        # The refresh reads the written rows, as each use of ``batch`` runs the aggregation again.
        written = keyed_table.write_batch(changed.withColumn("week", week_start("day")), table, batch_id,
                                          partition_by="week")
        if weekly_table:
            _refresh_weeks(spark, written, table, weekly_table, batch_id)

    writer = (latest_updates(feed).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _refresh_weeks(spark: SparkSession, changed: DataFrame, table: str, weekly_table: str,
                   batch_id: int) -> None:
    """Recompute the weeks touched by changed days (the day itself and the next day)."""
    touched = (changed.select("area", F.explode(F.array(F.col("day"), F.date_add("day", 1))).alias("day"))
               .select("area", week_start("day").alias("week_start")).distinct())
    weeks = {row["week_start"] for row in touched.select("week_start").distinct().collect()}
    if not weeks:
        return
    # The touched weeks need their own days and the day before each week;
    # the table is laid out by week, so all other weeks are left unread.
    before = {week - timedelta(days=7) for week in weeks}
    last_days = [week - timedelta(days=1) for week in weeks]
    days = F.col("week").isin(weeks | before) & (F.col("week").isin(weeks) | F.col("day").isin(last_days))
    current = keyed_table.read_current(spark, table, ["area", "day"], LATEST_VALUES, where=days,
                                       layout=LATEST_LAYOUT)
    affected = join_bounded(current, touched.select("area").distinct(), "area", "left_semi", null_safe=True)
    means = CN.weekly_means(CN.daily_increments(affected))
    refreshed = join_bounded(means, touched, ["area", "week_start"], "left_semi", null_safe=True)
    keyed_table.write_batch(refreshed, weekly_table, batch_id)


def run_latest_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      with_weeks: bool = False):
    base = out_dir or new_run_dir(spark, "counter-stream")
    query = start_latest(table_stream(spark, tables_dir), f"{base}/latest", f"{base}/checkpoint",
                         f"{base}/weekly" if with_weeks else None)
    query.awaitTermination()
    return base


def counter_feed_latest_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current report per (area, day) after the whole feed was streamed."""
    base = run_latest_stream(spark, tables_dir, out_dir)
    return keyed_table.read_current(spark, f"{base}/latest", ["area", "day"], LATEST_VALUES,
                                    layout=LATEST_LAYOUT)


def weekly_counter_means_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly means per area after the whole feed was streamed."""
    base = run_latest_stream(spark, tables_dir, out_dir, with_weeks=True)
    return keyed_table.read_current(spark, f"{base}/weekly", ["area", "week_start"], WEEKLY_VALUES)
