"""Running the four reports, and exporting their results.

``run_all_reports`` writes the weekly counter means, the continent weekly
statistics and the Lloyd and library monthly clusters, each as its own
headerless CSV folder that must not exist yet.  The exports read those
folders back: as text lines, as topic messages keyed by the line's
position within its result, or as documents with named fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countertrends.operators.ordinal import with_ordinal
from countertrends.plans import clusters as CL
from countertrends.plans import continents as CO
from countertrends.plans import counters as CN
from countertrends.plans.panel import read_panel
from countertrends.session import new_run_dir, work_dir
from countertrends.sources import panel as P
from countertrends.sources import sinks
from countertrends.sources.results import read_lines, read_result, to_line, write_result

RESULT_TOPIC = "hbase1"
REPORTS = ("weekly_counter_means", "continent_weekly_stats", "monthly_trend_clusters",
           "monthly_trend_clusters_ml")
SCHEMAS = {
    "weekly_counter_means": CN.WEEKLY_MEANS_SCHEMA,
    "continent_weekly_stats": CO.CONTINENT_STATS_SCHEMA,
    "monthly_trend_clusters": CL.CLUSTERS_SCHEMA,
    "monthly_trend_clusters_ml": CL.CLUSTERS_SCHEMA,
}
DOCUMENT_FIELDS = {
    "weekly_counter_means": {"area": "Area", "week_start": "WeekStart", "week": "Week",
                             "healed": "Healed", "swabs": "Swabs", "days": "Days"},
    "continent_weekly_stats": {"continent": "Continent", "week_start": "WeekStart", "week": "Week",
                               "max_value": "MaxValue", "min_value": "MinValue", "avg_value": "Avg",
                               "dev_std": "DevStd"},
    "monthly_trend_clusters": {"month_start": "MonthStart", "month": "Month", "state": "State",
                               "country": "Country", "cluster": "Cluster"},
}
DOCUMENT_SCHEMAS = {
    "weekly_counter_means": "Area string, WeekStart date, Week string, Healed double, Swabs double, Days bigint",
    "continent_weekly_stats": ("Continent string, WeekStart date, Week string, MaxValue bigint, "
                               "MinValue bigint, Avg double, DevStd double"),
    "monthly_trend_clusters": "MonthStart date, Month int, State string, Country string, Cluster int",
}


def report_frames(spark: SparkSession, tables_dir: str, top_points=None) -> dict[str, DataFrame]:
    """The four results; both cluster reports use one written table of top points."""
    top_points = top_points or CL.written_top_points(spark, tables_dir)
    return {
        "weekly_counter_means": CN.weekly_counter_means_frame(CN.read_feed(spark, tables_dir)),
        "continent_weekly_stats": CO.continent_weekly_stats_frame(spark, tables_dir),
        "monthly_trend_clusters": CL.monthly_trend_clusters_frame(spark, tables_dir, top_points),
        "monthly_trend_clusters_ml": CL.monthly_trend_clusters_ml(spark, tables_dir, written=top_points),
    }


def write_reports(spark: SparkSession, tables_dir: str, out_dir: str,
                  validate_panel: bool = True, top_points=None) -> dict[str, str]:
    """Write the four results under ``out_dir``; an existing folder fails the run."""
    if validate_panel:
        P.require_valid(read_panel(spark, tables_dir))
    folders = {}
    for name, frame in report_frames(spark, tables_dir, top_points).items():
        folders[name] = f"{out_dir.rstrip('/')}/{name}"
        write_result(frame, folders[name])
    return folders


def run_all_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry point: write the four reports and return (result, rows written)."""
    folders = write_reports(spark, tables_dir, out_dir or new_run_dir(spark, "reports"))
    counts = [(name, read_result(spark, path, SCHEMAS[name]).count()) for name, path in folders.items()]
    return spark.createDataFrame(counts, "result string, rows bigint")


def result_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The written result folders read back as text lines tagged with their result."""
    folders = write_reports(spark, tables_dir, out_dir or new_run_dir(spark, "reports"))
    return read_lines(spark, folders)


def result_messages(spark: SparkSession, top_points: DataFrame, folders: dict[str, str]) -> DataFrame:
    """One message per result line: key = position in key-column order, value = the line.

    ``top_points`` has the ranks that order the cluster results.
    """
    ranks = top_points.select("month_start", "state", "country", "rank")
    frames = []
    for name, path in folders.items():
        rows = read_result(spark, path, SCHEMAS[name])
        columns = rows.columns
        if name.startswith("monthly_trend_clusters"):
            rows = rows.join(ranks, ["month_start", "state", "country"], "left")
            order = [F.col("month_start").asc(), F.col("rank").asc(), F.col("state").asc(),
                     F.col("country").asc()]
        elif name == "weekly_counter_means":
            order = [F.col("area").asc(), F.col("week_start").asc()]
        else:
            order = [F.col("continent").asc(), F.col("week_start").asc()]
        keyed = with_ordinal(rows, order, "_pos")
        frames.append(keyed.select(F.lit(name).alias("source"), F.lit(RESULT_TOPIC).alias("topic"),
                                   F.col("_pos").cast("string").alias("key"),
                                   to_line(columns).alias("value")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def publish_results_to_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Publish every result line to the topic and return the messages sent."""
    base = out_dir or new_run_dir(spark, "publish")
    P.require_valid(read_panel(spark, tables_dir))
    top_points = CL.written_top_points(spark, tables_dir)
    folders = write_reports(spark, tables_dir, f"{base}/results", validate_panel=False, top_points=top_points)
    messages = result_messages(spark, top_points[0], folders)
    sent = f"{base}/messages"
    messages.write.mode("errorifexists").parquet(f"{base}/outbox")
    outbox = spark.read.parquet(f"{base}/outbox")
    sinks.publish(outbox, sent, fmt, options)
    return outbox.select("source", "topic", "key", "value")


def export_documents(spark: SparkSession, result_path: str, name: str, collection: str,
                     fmt: str = "json", options: dict | None = None) -> DataFrame:
    """Append one document per result line to ``collection``; return the documents appended.

    ``fmt`` and ``options`` name the document store's connector; the default
    appends JSON lines to a folder.
    """
    docs = sinks.to_documents(read_result(spark, result_path, SCHEMAS[name]), DOCUMENT_FIELDS[name])
    sinks.append_documents(docs, collection, fmt, options)
    return docs


def _export(spark: SparkSession, tables_dir: str, name: str, writer) -> DataFrame:
    """Compute a result and append it to the one collection that all runs share."""
    result = f"{new_run_dir(spark, f'export-{name}')}/{name}"
    writer(spark, tables_dir, result)
    return export_documents(spark, result, name, f"{work_dir(spark)}/collections/{name}")


def export_counter_means_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "weekly_counter_means", CN.weekly_counter_means)


def export_continent_stats_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "continent_weekly_stats", CO.continent_weekly_stats)


def export_trend_cluster_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "monthly_trend_clusters", CL.monthly_trend_clusters)
