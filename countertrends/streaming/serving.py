"""The latest published figures, kept up to date while result messages arrive.

Every micro-batch appends, for each subject in it, its newest message to a
keyed table.  Readers take the newest message per subject over all batches
by its own timestamp, so late messages, redeliveries and replayed batches
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countertrends.plans.messages import OUTPUT_FIELDS, decode_messages
from countertrends.session import new_run_dir
from countertrends.streaming import keyed_table
from countertrends.streaming.relay import topic_stream

KEY = ["kind", "subject"]
FIGURES = [name for name, _ in OUTPUT_FIELDS]
# Of two messages with the same timestamp, the higher offset and then the higher partition wins.
ORDER = ["published", "offset", "partition"]
ROWS = ("kind string, subject string, " + ", ".join(f"{name} {kind}" for name, kind in OUTPUT_FIELDS)
        + ", published timestamp, offset bigint, partition int")
COMPACT_EVERY = 100


def newest_figures(messages: DataFrame) -> DataFrame:
    """The newest valid message per kind and subject: its week, continent and week, or month and state."""
    subject = (F.when(F.col("kind") == "weekly", F.col("week"))
               .when(F.col("kind") == "continent", F.concat_ws(",", "continent", "week"))
               .otherwise(F.concat_ws(",", "month", "state")))
    decoded = (decode_messages(messages, keep=("timestamp",)).where("kind != 'invalid'")
               .withColumn("subject", subject).withColumnRenamed("timestamp", "published"))
    newest = decoded.groupBy(*KEY).agg(F.max_by(F.struct(*FIGURES, *ORDER), F.struct(*ORDER)).alias("_row"))
    return newest.select(*KEY, "_row.*")


def start_serving(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                  compact_every: int = COMPACT_EVERY):
    """Start the upserting query, with a snapshot every ``compact_every`` batches; returns the ``StreamingQuery``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            keyed_table.compact(batch.sparkSession, table, KEY, ROWS, batch_id, order=ORDER)
        keyed_table.write_batch(newest_figures(batch), table, batch_id)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_serving(spark: SparkSession, table: str) -> DataFrame:
    """One row per kind and subject, with the figures published last."""
    return keyed_table.read_current(spark, table, KEY, ROWS, order=ORDER).select(*KEY, *FIGURES, "published")


def latest_published_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The serving table after the whole stored topic was streamed."""
    base = out_dir or new_run_dir(spark, "serving")
    start_serving(topic_stream(spark, tables_dir), f"{base}/figures", f"{base}/checkpoint").awaitTermination()
    return read_serving(spark, f"{base}/figures")
