"""Sinks for published results: topic messages, documents and wide-column cells.

The writers take the connector format and its options from the caller
(``kafka`` for a broker, a document-store or wide-column connector for the
stores).  Without such connectors the same records are written as Parquet
or JSON folders, which is also what the tests use.  Errors are never
swallowed: a failed write fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_FAMILY = "c"
CELL_QUALIFIER = "pCol"


def publish(messages: DataFrame, path_or_topic: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Send ``topic, key, value`` rows.  With ``fmt='kafka'`` each row is one message."""
    writer = messages.select("topic", "key", "value").write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("errorifexists").save(path_or_topic)


def to_documents(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Rename result columns to document field names (``column -> Field``)."""
    return df.select(*[F.col(c).alias(f) for c, f in fields.items()])


def append_documents(docs: DataFrame, collection: str, fmt: str = "json", options: dict | None = None) -> None:
    """Append one document per row to a collection (a folder for ``json``)."""
    docs.write.format(fmt).options(**(options or {})).mode("append").save(collection)


def to_cells(messages: DataFrame, family: str = CELL_FAMILY, qualifier: str = CELL_QUALIFIER) -> DataFrame:
    """One cell per message: row key ``topic:partition:offset``, the value unchanged."""
    row_key = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"),
                          F.col("offset").cast("string"))
    return messages.select(row_key.alias("row_key"), F.lit(family).alias("family"),
                           F.lit(qualifier).alias("qualifier"), F.col("value"))


def put_cells(cells: DataFrame, table: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write one cell per row to a table of the wide-column store (a folder for ``parquet``)."""
    cells.write.format(fmt).options(**(options or {})).mode("append").save(table)
