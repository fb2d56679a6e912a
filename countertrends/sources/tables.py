"""Access to the input tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASE_PANEL = "case_panel"
COUNTRY_CONTINENT = "country_continent"
COUNTER_FEED = "counter_feed"
TOPIC_MESSAGES = "topic_messages"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))
