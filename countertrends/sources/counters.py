"""The raw counter feed: one text row per area report.

Columns are the feed's own (Italian) names; all measures are cumulative
text.  ``load_counters`` is the boundary to typed rows (area, day,
healed, swabs, received_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countertrends.functions.parsing import int_or_zero, is_header_copy, report_day

# Text columns of the feed, in file order.
FEED_TEXT_COLUMNS = (
    "data", "stato", "ricoverati", "deceduti", "totale_casi", "dimessi_guariti", "tamponi", "note",
)
# Further counters, by the names that reports give them.
INDICATOR_COLUMNS = {"cases": "totale_casi", "deaths": "deceduti", "hospital": "ricoverati"}
# Columns kept when staging the feed for the counter reports.
STAGED_COLUMNS = ("data", "dimessi_guariti", "tamponi")


def read_feed_csv(spark, path: str) -> DataFrame:
    """Raw feed CSV files (header line, quoted fields, notes over several lines).

    All fields are text.  Files without a ``received_at`` column take the
    modification time of the file they came from, so reports in later
    files win over earlier ones for the same area and day.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("inferSchema", False).csv(path))
    if "received_at" in raw.columns:
        return raw.withColumn("received_at", F.col("received_at").cast("timestamp"))
    return raw.withColumn("received_at", F.col("_metadata.file_modification_time"))


def drop_header_rows(feed: DataFrame, columns=FEED_TEXT_COLUMNS) -> DataFrame:
    """Every row except copies of the header line; repeated rows are kept."""
    return feed.filter(~is_header_copy(columns))


def quarantine_rows(feed: DataFrame, columns=FEED_TEXT_COLUMNS, time_col: str = "data") -> DataFrame:
    """Non-header rows whose report time is missing or not a valid timestamp."""
    return drop_header_rows(feed, columns).filter(report_day(time_col).isNull())


def load_counters(feed: DataFrame, columns=FEED_TEXT_COLUMNS, more: dict[str, str] | None = None) -> DataFrame:
    """Typed rows ``area, day, healed, swabs, received_at``, then ``more`` counters by name and text column.

    Header copies and rows without a valid report time are dropped; counter
    text that is not a 64-bit integer reads as 0.  Repeats are kept.
    """
    return (drop_header_rows(feed, columns)
            .select(F.col("stato").alias("area"),
                    report_day("data").alias("day"),
                    int_or_zero("dimessi_guariti").alias("healed"),
                    int_or_zero("tamponi").alias("swabs"),
                    F.col("received_at"),
                    *[int_or_zero(text).alias(name) for name, text in (more or {}).items()])
            .filter(F.col("day").isNotNull()))


def project_staged(feed: DataFrame) -> DataFrame:
    """The three staged columns, unchanged text."""
    return feed.select(*STAGED_COLUMNS)


def write_staged(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header line; fields are quoted when needed.

    ``escape='"'`` doubles embedded quotes (RFC 4180), white space around
    a field is kept (the writer would trim it by default), and
    ``multiLine`` on read-back restores fields holding newlines.
    """
    (df.write.mode("errorifexists")
       .option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_staged(spark, path: str, columns=STAGED_COLUMNS) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("mode", "FAILFAST").csv(path))
