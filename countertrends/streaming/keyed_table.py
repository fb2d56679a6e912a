"""A keyed table that streaming jobs upsert into, batch by batch.

Every micro-batch appends its rows to ``<table>/batch=<id>``.  Rows carry
the full current value of their key (streaming aggregations in ``update``
mode emit whole values, not deltas), and a batch replayed after a failure
emits the same rows again, so reading the table takes, per key, the row of
the highest batch id: a replay only adds identical copies, and nothing is
ever deleted.

``compact`` writes a snapshot of all rows that are current before a batch.
It counts once it is listed beside the table, which happens after it is
complete, so stopping at any point loses nothing.  Readers take the newest
listed snapshot and only the batches after it.

Format and options of the files are the caller's.  A connector with native
upserts (a wide-column store, a table format with MERGE) can replace this
folder layout without changing the jobs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"
_LISTED = "last_batch bigint, path string"


def write_batch(rows: DataFrame, table: str, batch_id: int, partition_by: str | None = None,
                fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Write one batch's rows and read them back; ``partition_by`` lays them out by that column too."""
    if partition_by:
        # One file per folder and batch, but several for a large folder.
        writer = rows.hint("rebalance", F.col(partition_by)).write.mode("append").partitionBy(partition_by)
    else:
        writer = rows.write.mode("append")
    path = f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    writer.format(fmt).options(**(options or {})).save(path)
    return rows.sparkSession.read.format(fmt).options(**(options or {})).schema(rows.schema).load(path)


def newest_snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """The last batch in the newest complete snapshot, and its path."""
    try:
        listed = spark.read.schema(_LISTED).parquet(f"{table.rstrip('/')}.snapshots")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = listed.orderBy(F.desc("last_batch"), "path").first()
    return tuple(newest) if newest else None


def _stored_rows(spark: SparkSession, table: str, schema: str, layout: str | None, fmt: str, options: dict | None) -> DataFrame:
    """All rows since the newest snapshot, and those in it."""
    reader = spark.read.format(fmt).options(**(options or {})).schema(
        f"{schema}{f', {layout}' if layout else ''}, {BATCH_COLUMN} bigint")
    rows, snapshot = reader.load(table), newest_snapshot(spark, table)
    if snapshot:
        rows = rows.where(F.col(BATCH_COLUMN) > snapshot[0]).unionByName(reader.load(snapshot[1]))
    return rows


def compact(spark: SparkSession, table: str, keys, schema: str, before: int, layout: str | None = None,
            order=(BATCH_COLUMN,), fmt: str = "parquet", options: dict | None = None) -> None:
    """Write a snapshot of the rows that are current in the batches ``before`` that one."""
    rows = _stored_rows(spark, table, schema, layout, fmt, options).where(F.col(BATCH_COLUMN) < before)
    current = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("_row")).select("_row.*")
    path = f"{table.rstrip('/')}.snapshot-{before - 1}-{uuid.uuid4().hex}"
    writer = current.write.format(fmt).options(**(options or {}))
    (writer.partitionBy(layout.split()[0]) if layout else writer).save(path)
    spark.createDataFrame([(before - 1, path)], _LISTED).write.mode("append").parquet(f"{table.rstrip('/')}.snapshots")


def read_current(spark: SparkSession, table: str, keys, schema: str, where=None,
                 layout: str | None = None, order=(BATCH_COLUMN,), fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The current row per key: the one written by the latest batch, or the largest in the columns ``order``.

    ``where`` (a Column) restricts the keys read; a condition on the
    ``layout`` column (a partition column given as ``"name type"``)
    prunes whole folders.  The layout column is not returned.
    """
    keys = list(keys)
    rows = _stored_rows(spark, table, schema, layout, fmt, options)
    if where is not None:
        rows = rows.filter(where)
    hidden = {BATCH_COLUMN, layout.split()[0]} if layout else {BATCH_COLUMN}
    values = [c for c in rows.columns if c not in keys and c not in hidden]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])
