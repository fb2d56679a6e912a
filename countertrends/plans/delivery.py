"""Delivering results and topic messages to their stores, and checking what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countertrends.operators.materialize import materialize
from countertrends.plans import clusters, continents, counters, exports
from countertrends.session import new_run_dir
from countertrends.sources import sinks
from countertrends.sources.tables import TOPIC_MESSAGES, read_table
from countertrends.streaming import relay

DELIVERED = {
    "weekly_counter_means": counters.weekly_counter_means,
    "continent_weekly_stats": continents.continent_weekly_stats,
    "monthly_trend_clusters": clusters.monthly_trend_clusters,
}


def compare_records(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: records ``sent`` and ``stored``, those ``missing`` and those ``unexpected``.

    Records are equal if all their values are; each copy counts.
    """
    both = sent.select(F.struct(*sent.columns).alias("record"), F.lit(1).alias("out"), F.lit(0).alias("back")).union(
        stored.select(F.struct(*sent.columns).alias("record"), F.lit(0).alias("out"), F.lit(1).alias("back")))
    counts = both.groupBy("record").agg(F.sum("out").alias("out"), F.sum("back").alias("back"))
    totals = {"sent": F.col("out"), "stored": F.col("back"), "missing": F.greatest(F.col("out") - F.col("back"), F.lit(0)),
              "unexpected": F.greatest(F.col("back") - F.col("out"), F.lit(0))}
    return counts.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name) for name, n in totals.items()])


def deliver_and_verify_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               document_format: str = "json", document_options: dict | None = None,
                               cell_format: str = "parquet", cell_options: dict | None = None) -> DataFrame:
    """Fill both stores, read them back, and count what is missing or unexpected per store and source."""
    base = out_dir or new_run_dir(spark, "delivery")

    def stored(sent: DataFrame, place: str, fmt: str, options: dict | None) -> DataFrame:
        return spark.read.format(fmt).schema(sent.schema).options(**(options or {})).load(place)

    found = []
    for name, write in DELIVERED.items():
        result, collection = f"{base}/results/{name}", f"{base}/documents/{name}"
        write(spark, tables_dir, result)
        sent = exports.export_documents(spark, result, name, collection, document_format, document_options)
        found.append(("documents", name, compare_records(sent, stored(sent, collection, document_format, document_options))))
    # A redelivered message is the same cell again.
    sent = materialize(relay.cells(read_table(spark, tables_dir, TOPIC_MESSAGES)).dropDuplicates(["row_key"]), "cells")
    table = f"{base}/cells/{relay.STORE_TABLE}"
    sinks.put_cells(sent, table, cell_format, cell_options)
    found.append(("cells", relay.RESULT_TOPIC, compare_records(sent, stored(sent, table, cell_format, cell_options))))
    return reduce(DataFrame.union, [
        counts.select(F.lit(store).alias("store"), F.lit(source).alias("source"), "*") for store, source, counts in found])
