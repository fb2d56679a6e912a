"""The wide case panel: one row per published area, one column per day.

The first four columns are state, country and two coordinates; every
column after them is a cumulative count under a ``d_yyyy_MM_dd`` label.
The date axis is read from the schema (no data pass), and the panel is
loaded into *area series*: one row per normalised (state, country) with the
merged cumulative counts and the clamped daily counts as arrays in date
order.  Keeping the days in an array lets every later step (differences,
trends, weekly and monthly statistics) run as per-row expressions with no
shuffle or sort; long outputs are produced with ``posexplode`` at the end.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countertrends.functions.calendar import month_start, week_label, week_start
from countertrends.functions.names import area_key, is_country_level, normalize_name, scrub_commas
from countertrends.operators.joins import join_bounded
from countertrends.operators.materialize import materialize

FIRST_DATE_COLUMN = 4
LABEL_PATTERN = re.compile(r"d_([0-9]{4})_([0-9]{2})_([0-9]{2})")
# CSV feeds label their days M/d/yy or M/d/yyyy.
SLASH_LABEL_PATTERN = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})")


def parse_label(label: str) -> dt.date | None:
    """The day of a label ``d_yyyy_MM_dd``, or None."""
    match = LABEL_PATTERN.fullmatch(label)
    try:
        return dt.date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def _csv_label(label: str) -> str:
    match = SLASH_LABEL_PATTERN.fullmatch(label)
    if not match:
        return label
    month, day, year = map(int, match.groups())
    return f"d_{year + 2000 if year < 100 else year}_{month:02}_{day:02}"


@dataclass(frozen=True)
class Span:
    """A run of consecutive date positions sharing a calendar key."""
    start: dt.date      # Monday of the week, or first day of the month
    pos: int            # first zero-based date position in the run
    length: int         # number of panel days in the run


@dataclass(frozen=True)
class DateAxis:
    """The panel's date columns; position ``i`` is ``first_day + i``."""
    labels: tuple[str, ...]
    first_day: dt.date

    @classmethod
    def from_labels(cls, labels) -> DateAxis:
        labels = tuple(labels)
        problems = label_problems(labels)
        if problems:
            raise ValueError(f"panel date columns are not consecutive days: {problems[:5]}")
        return cls(labels, parse_label(labels[0]))

    @property
    def size(self) -> int:
        return len(self.labels)

    def day(self, pos: int) -> dt.date:
        return self.first_day + dt.timedelta(days=pos)

    def _spans(self, key) -> list[Span]:
        spans: list[Span] = []
        for pos in range(self.size):
            start = key(self.day(pos))
            if spans and spans[-1].start == start:
                last = spans[-1]
                spans[-1] = Span(last.start, last.pos, last.length + 1)
            else:
                spans.append(Span(start, pos, 1))
        return spans

    def months(self) -> list[Span]:
        return self._spans(lambda d: d.replace(day=1))

    def weeks(self) -> list[Span]:
        return self._spans(lambda d: d - dt.timedelta(days=d.weekday()))

    def day_col(self, pos) -> F.Column:
        """The date of a position column or expression."""
        return F.date_add(F.lit(self.first_day), pos)


def date_labels(panel: DataFrame, first_date_col: int = FIRST_DATE_COLUMN) -> list[str]:
    return panel.columns[first_date_col:]


def read_panel_csv(spark, path: str) -> DataFrame:
    """A wide panel CSV with a header; quoted fields may hold commas.

    Every field is read as text.  The loader casts the day columns to
    64-bit integers with ANSI rules, so a cell that is not a whole number
    fails the load instead of turning into a wrong count.  Day labels like
    1/30/20 become d_2020_01_30.
    """
    panel = (spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
             .option("mode", "FAILFAST").csv(path))
    return panel.toDF(*map(_csv_label, panel.columns))


def stage_panel_csv(panel: DataFrame, path: str, name_columns=("state", "country")) -> None:
    """Write the panel as CSV with a header, commas in the name fields scrubbed.

    Only the name columns change; the folder must not exist yet.
    """
    scrubbed = panel.select(*[scrub_commas(f"`{c}`").alias(c) if c in name_columns else F.col(f"`{c}`")
                              for c in panel.columns])
    (scrubbed.write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def label_problems(labels) -> list[str]:
    """Labels that are not a valid date or not the day after their left neighbour."""
    problems, previous = [], None
    for label in labels:
        day = parse_label(label)
        if day is None or (previous is not None and day != previous + dt.timedelta(days=1)):
            problems.append(label)
        previous = day
    return problems


def date_axis(panel: DataFrame, first_date_col: int = FIRST_DATE_COLUMN) -> DateAxis:
    return DateAxis.from_labels(date_labels(panel, first_date_col))


def date_axis_table(spark, labels) -> DataFrame:
    """One row per date column: pos, label, day, ISO week, month, day of month.

    Dates are parsed from the labels by Spark; the rows depend only on the
    column names.
    """
    labels = list(labels)
    label = F.expr(f"element_at({_label_array_sql(labels)}, CAST(id + 1 AS INT))")
    day = F.try_to_date(F.regexp_extract("label", r"^d_([0-9]{4}_[0-9]{2}_[0-9]{2})\z", 1), "yyyy_MM_dd")
    return (spark.range(len(labels), numPartitions=1)
            .select(F.col("id").cast("int").alias("pos"), label.alias("label"))
            .withColumn("day", day)
            .select("pos", "label", "day",
                    week_label("day").alias("week"),
                    week_start("day").alias("week_start"),
                    F.month("day").alias("month"),
                    month_start("day").alias("month_start"),
                    F.dayofmonth("day").alias("day_of_month")))


def months_table(spark, labels) -> DataFrame:
    """Calendar months (with their year) covered by the date columns."""
    return (date_axis_table(spark, labels)
            .groupBy("month_start")
            .agg(F.first("month").alias("month"), F.count(F.lit(1)).cast("int").alias("days"))
            .select("month_start", "month", "days"))


def _label_array_sql(labels) -> str:
    return "array(" + ", ".join("'" + x.replace("'", "''") + "'" for x in labels) + ")"


def _date_array(labels) -> F.Column:
    """The date columns packed into one array<bigint>, built as one SQL expression."""
    return F.expr("array(" + ", ".join(f"CAST(`{x}` AS BIGINT)" for x in labels) + ")")


def panel_violations(panel: DataFrame, first_date_col: int = FIRST_DATE_COLUMN) -> DataFrame:
    """Problems that make the panel unfit to load.

    ``label`` rows come from the column names; ``cell`` rows are null or
    negative counts, one per bad cell, with the row's raw state and country.
    """
    spark = panel.sparkSession
    labels = date_labels(panel, first_date_col)
    schema = "kind string, label string, state string, country string, value bigint"
    bad_labels = spark.createDataFrame(
        [("label", x, None, None, None) for x in label_problems(labels)], schema)
    cells = F.arrays_zip(F.expr(_label_array_sql(labels)).alias("label"),
                         _date_array(labels).alias("value"))
    bad = F.filter(cells, lambda c: c["value"].isNull() | (c["value"] < 0))
    found = (panel.select("state", "country", bad.alias("_bad"))
             .filter(F.size("_bad") > 0)
             .select("state", "country", F.explode("_bad").alias("_cell"))
             .select(F.lit("cell").alias("kind"), F.col("_cell.label").alias("label"),
                     "state", "country", F.col("_cell.value").alias("value")))
    return bad_labels.unionByName(found)


def _keyed(panel: DataFrame, labels, first_date_col: int) -> DataFrame:
    """Every input row: its area key, its raw fields (``_id_...``) and the packed days."""
    raw = [F.col(f"`{c}`").alias(f"_id_{i}") for i, c in enumerate(panel.columns[:first_date_col])]
    counts = F.transform(_date_array(labels), lambda count: F.when(count >= 0, count).otherwise(
        F.raise_error("a panel cell is null or negative; panel_violations lists such cells").cast("bigint")))
    return panel.select(area_key("state", "country").alias("state"), normalize_name("country").alias("country"),
                        is_country_level("state").alias("_country_level"), *raw, counts.alias("_cum"))


def merge_areas(panel: DataFrame, first_date_col: int = FIRST_DATE_COLUMN) -> DataFrame:
    """Area series: one row per normalised (state, country).

    The date columns are packed into one array right after the scan.
    Identical input rows count once, and distinct rows with the same key are
    summed per date.  A first pass over the name columns alone finds the
    areas that have several rows.  Only the rows of these are shuffled, by
    hash aggregates that combine them map-side; the rows of all other areas
    keep their arrays and stay where they were read.

    Columns: state, country, distinct_rows, country_level,
    cumulative array<bigint>, daily array<bigint>; ``daily`` is the first
    cumulative value, then ``max(0, cumulative - previous cumulative)``
    (measured from the raw previous value, also after a fall).
    """
    labels = date_labels(panel, first_date_col)
    n = DateAxis.from_labels(labels).size
    key = ["state", "country"]
    names = panel.select(area_key("state", "country").alias("state"), normalize_name("country").alias("country"))
    repeated = materialize(names.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(*key),
                           "repeated-areas")
    areas = repeated.count()
    rows = _keyed(panel, labels, first_date_col)
    series = (join_bounded(rows, repeated, key, "left_anti", row_bound=areas, null_safe=True)
              .select(*key, F.lit(1).cast("bigint").alias("distinct_rows"),
                      F.col("_country_level").alias("country_level"), F.col("_cum").alias("cumulative")))
    if areas:
        # One sum per date column: a row's days stay together, so an area takes one entry per task.
        sums = F.expr("array(" + ", ".join(f"sum(_cum[{i}])" for i in range(n)) + ")")
        series = series.unionByName(
            join_bounded(rows, repeated, key, "left_semi", row_bound=areas, null_safe=True).distinct()
            .groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows"), F.max("_country_level").alias("country_level"),
                               sums.alias("cumulative")))
    previous = F.concat(F.array(F.lit(None).cast("bigint")), F.slice("cumulative", 1, n - 1))
    daily = F.zip_with("cumulative", previous, lambda c, p: F.when(p.isNull(), c).otherwise(
        F.greatest(c - p, F.lit(0).cast("bigint"))))
    return series.withColumn("daily", daily)


def require_valid(panel: DataFrame, first_date_col: int = FIRST_DATE_COLUMN) -> None:
    """Raise ValueError if ``panel_violations`` finds anything."""
    bad = panel_violations(panel, first_date_col)
    if not bad.isEmpty():
        sample = [tuple(r) for r in bad.limit(5).collect()]
        raise ValueError(f"panel has invalid labels or cells, e.g. {sample}")


def load_panel(panel: DataFrame, first_date_col: int = FIRST_DATE_COLUMN,
               validate: bool = True) -> DataFrame:
    """``merge_areas`` behind ``panel_violations``: a bad panel fails the load."""
    if validate:
        require_valid(panel, first_date_col)
    return merge_areas(panel, first_date_col)


def panel_entities(panel: DataFrame, first_date_col: int = FIRST_DATE_COLUMN) -> DataFrame:
    """Distinct areas with raw_rows (repeats included), distinct_rows and country_level."""
    labels = date_labels(panel, first_date_col)
    raw = (panel.select(area_key("state", "country").alias("state"), normalize_name("country").alias("country"))
           .groupBy("state", "country").agg(F.count(F.lit(1)).alias("raw_rows")))
    distinct = (_keyed(panel, labels, first_date_col).distinct().groupBy("state", "country")
                .agg(F.count(F.lit(1)).alias("distinct_rows"), F.max("_country_level").alias("country_level")))
    return join_bounded(raw, distinct, ["state", "country"], null_safe=True).select(
        "state", "country", "raw_rows", "distinct_rows", "country_level")


def cumulative_long(series: DataFrame, axis: DateAxis) -> DataFrame:
    """One row per (state, country, day) with the merged cumulative value."""
    return (series.select("state", "country", F.posexplode("cumulative").alias("pos", "cumulative"))
            .select("state", "country", axis.day_col(F.col("pos")).alias("day"),
                    F.col("pos").cast("int").alias("pos"), "cumulative"))


def daily_long(series: DataFrame, axis: DateAxis) -> DataFrame:
    """One row per (state, country, day) with the clamped daily count."""
    return (series.select("state", "country", F.posexplode("daily").alias("pos", "daily"))
            .select("state", "country", axis.day_col(F.col("pos")).alias("day"),
                    F.col("pos").cast("int").alias("pos"), "daily"))


def corrections(series: DataFrame, axis: DateAxis) -> DataFrame:
    """Days on which an area's merged cumulative count fell, and by how much."""
    n = axis.size
    steps = F.arrays_zip(F.sequence(F.lit(1), F.lit(n - 1)).alias("pos"),
                         F.slice("cumulative", 1, n - 1).alias("previous"),
                         F.slice("cumulative", 2, n - 1).alias("current"))
    falls = F.filter(steps, lambda s: s["current"] < s["previous"])
    return (series.select("state", "country", falls.alias("_falls"))
            .filter(F.size("_falls") > 0)
            .select("state", "country", F.explode("_falls").alias("_f"))
            .select("state", "country", axis.day_col(F.col("_f.pos")).alias("day"),
                    F.col("_f.previous").alias("previous"), F.col("_f.current").alias("current"))
            .withColumn("fall", F.col("previous") - F.col("current")))
