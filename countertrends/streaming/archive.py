"""An archive of all topics, complete enough to send the same messages again.

Messages are stored as text that survives any file format: topic, key and
value in base64 behind ``=``, which keeps empty text apart from null, and
the timestamp in microseconds.  The archive is a keyed table, so a
redelivered message or a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countertrends.session import new_run_dir
from countertrends.streaming import keyed_table
from countertrends.streaming.relay import COMPACT_EVERY, topic_stream

POSITION = ["topic", "partition", "offset"]
STORED = "topic string, partition int, offset bigint, key string, value string, micros bigint"


def _stored(text: str) -> Column:
    return F.concat(F.lit("="), F.base64(F.col(text).cast("binary"))).alias(text)


def _restored(text: str) -> Column:
    return F.unbase64(F.substring(text, 2, 2**31 - 1)).cast("string").alias(text)


def start_archive(messages: DataFrame, archive: str, checkpoint: str, fmt: str = "parquet", options: dict | None = None,
                  trigger: dict | None = None, compact_every: int = COMPACT_EVERY):
    """Archive every message of the stream in files of format ``fmt``; returns the ``StreamingQuery``."""
    def put(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            keyed_table.compact(batch.sparkSession, archive, POSITION, STORED, batch_id, fmt=fmt, options=options)
        keyed_table.write_batch(batch.dropDuplicates(POSITION), archive, batch_id, fmt=fmt, options=options)

    rows = messages.select(_stored("topic"), "partition", "offset", _stored("key"), _stored("value"),
                           F.unix_micros("timestamp").alias("micros"))
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(put)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_archive(spark: SparkSession, archive: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The archived messages as delivered, one per topic, partition and offset."""
    rows = keyed_table.read_current(spark, archive, POSITION, STORED, fmt=fmt, options=options)
    return rows.select(_restored("topic"), "partition", "offset", _restored("key"), _restored("value"),
                       F.timestamp_micros("micros").alias("timestamp"))


def archive_and_replay_topics(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              fmt: str = "json", options: dict | None = None) -> DataFrame:
    """Archive the stored topics as a stream and read the archive back for replay."""
    base = out_dir or new_run_dir(spark, "archive")
    start_archive(topic_stream(spark, tables_dir), f"{base}/messages", f"{base}/checkpoint", fmt, options).awaitTermination()
    return read_archive(spark, f"{base}/messages", fmt, options)
