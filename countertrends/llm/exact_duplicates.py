"""Exact duplicates by grouping equal texts, written as an index of buckets.

The index maps each distinct text to the row that stays.  Grouping by the
text finds the copies, and rows are looked up by key and SHA-256; buckets
only lay the index out on shared files.  A text's 64-bit hash is its key,
and the leading bits of the key choose its bucket.  The
directory starts with one bucket and doubles wherever a bucket holds more
than ``bucket_entries`` texts, so buckets stay of even size however many
texts there are.

Copies collapse before they are shuffled: the tasks that read the texts
already combine equal ones, so a text that fills a third of the table
leaves each of them as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countertrends.operators.materialize import materialize

BUCKET_ENTRIES = 100_000
DIRECTORY_BITS = 16


def bucket_directory(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES,
                     bits: int = DIRECTORY_BITS) -> DataFrame:
    """The directory of an extendible-hash index: ``cell`` to ``bucket``.

    ``keys`` has a bigint column ``key``.  A cell is the first ``bits`` bits
    of a key.  Its bucket is the shortest prefix of the cell that holds at
    most ``bucket_entries`` distinct keys, or the cell itself.  There are
    2 ** ``bits`` rows at most.
    """
    cells = (keys.select("key").distinct()
             .groupBy(F.shiftrightunsigned("key", 64 - bits).cast("int").alias("cell"))
             .agg(F.count(F.lit(1)).alias("entries")))
    doubled = (cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
               .withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)")))
    held = F.sum("entries").over(Window.partitionBy("depth", "prefix"))
    depth = F.coalesce(F.min(F.when(F.col("held") <= bucket_entries, F.col("depth"))), F.lit(bits))
    return (doubled.withColumn("held", held).groupBy("cell").agg(depth.alias("depth"))
            .select("cell", F.expr(f"shiftleft(shiftright(cell, {bits} - depth), {bits} - depth)").alias("bucket")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (hex digest of the text in
    UTF-8).  A null text equals an empty one.  Rows that share the largest
    id all stay.  A row without an id never stays, unless its whole group
    has none.  Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text"))
    directory = bucket_directory(rows, bucket_entries)
    entries = (rows.withColumn("cell", F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).cast("int"))
               .join(F.broadcast(directory), "cell")
               .groupBy("bucket", "key", "text")
               .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    index = materialize(entries.repartition("bucket").sortWithinPartitions("bucket", "key"), "text-index")
    return (rows.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"))
            .join(index.drop("bucket"), ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
