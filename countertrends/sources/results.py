"""Result folders: headerless CSV, one line per result row.

Results are written with ``errorifexists`` so a report never overwrites an
earlier one, and read back with an explicit schema (names and types are
not stored in the files).  Dates are ``yyyy-MM-dd`` and doubles use Java's
shortest round-trip text, so a write and read-back gives the same values.
Empty text is written as ``""`` and null as nothing; quotes are doubled, and
a quoted text may hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# An unquoted empty field is null; no text equals this mark.
_READ = {"header": False, "mode": "FAILFAST", "multiLine": True, "escape": '"', "nullValue": "\x00"}


def write_result(df: DataFrame, path: str) -> None:
    (df.write.mode("errorifexists").option("header", False)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("escape", '"')
       .csv(path))


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**_READ).csv(path)


def read_lines(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Lines of several result folders, tagged ``source`` with the result's name."""
    frames = [spark.read.text(path).select(F.lit(name).alias("source"), F.col("value"))
              for name, path in folders.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def to_line(columns) -> F.Column:
    """A row's columns joined by commas as they are: no quoting, no trimming, NULL as empty text."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
