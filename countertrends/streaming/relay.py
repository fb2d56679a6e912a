"""Relay: continuously copy result-topic messages into a wide-column store.

The relay is stateless.  Messages of the result topic with a value become
one cell each (row key ``topic:partition:offset``, family ``c``, qualifier
``pCol``, the value unchanged).  Every micro-batch is written with its
batch id (a replay adds identical copies), and the store keeps one cell per row key: a
redelivered message writes the same row key again, which overwrites it.
Progress is checkpointed, so a restart continues without loss or
duplicate cells.  The caller names the store's format and options.  Every
``COMPACT_EVERY`` batches the store gets a snapshot, so reading it doesn't
slow down with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countertrends.session import new_run_dir
from countertrends.sources.sinks import to_cells
from countertrends.sources.tables import TOPIC_MESSAGES
from countertrends.streaming import keyed_table

RESULT_TOPIC = "hbase1"
STORE_TABLE = "t"
COMPACT_EVERY = 100
CELL_VALUES = "row_key string, family string, qualifier string, value string"


def message_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Message files arriving in ``folder`` as a stream.

    On a broker, ``spark.readStream.format('kafka')`` with the topic
    subscribed gives the same columns (topic, partition, offset, key,
    value, timestamp) once key and value are cast to strings.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{TOPIC_MESSAGES}.parquet").schema
    # The pattern matches the table as one file and as a folder of part files.
    return message_stream(spark, f"{tables_dir.rstrip('/')}/{TOPIC_MESSAGES}.parque[t]", schema)


def cells(messages: DataFrame, topic: str = RESULT_TOPIC) -> DataFrame:
    kept = messages.filter((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
    return to_cells(kept)


def start_relay(messages: DataFrame, store: str, checkpoint: str, trigger: dict | None = None,
                fmt: str = "parquet", options: dict | None = None, compact_every: int = COMPACT_EVERY):
    """Start the relay into a store of format ``fmt``; returns the ``StreamingQuery``."""
    def put(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            keyed_table.compact(batch.sparkSession, store, ["row_key"], CELL_VALUES, batch_id, fmt=fmt, options=options)
        # Redeliveries inside one batch collapse here, across batches on read.
        keyed_table.write_batch(batch.dropDuplicates(["row_key"]), store, batch_id, fmt=fmt, options=options)

    writer = (cells(messages).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(put))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_store(spark: SparkSession, store: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    return keyed_table.read_current(spark, store, ["row_key"], CELL_VALUES, fmt=fmt, options=options)


def relay_topic_to_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Relay the whole stored topic into store table ``t`` and return its cells."""
    base = out_dir or new_run_dir(spark, "relay")
    store = f"{base}/{STORE_TABLE}"
    start_relay(topic_stream(spark, tables_dir), store, f"{base}/checkpoint").awaitTermination()
    return read_store(spark, store)
