"""Reports on the result topic: decoding messages and auditing delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countertrends.sources.tables import TOPIC_MESSAGES, read_table

RESULT_TOPIC = "hbase1"
WEEK_PATTERN = r"^W[0-9]+\z"
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Offsets per block for the running-maximum scan of the delivery audit.
AUDIT_BLOCK = 1 << 16

# Fields of the three line layouts: (name, type, pattern).
WEEKLY_FIELDS = (("week", "string", WEEK_PATTERN), ("healed", "double", DOUBLE_PATTERN),
                 ("swabs", "double", DOUBLE_PATTERN), ("days", "bigint", INT_PATTERN))
CONTINENT_FIELDS = (("continent", "string", None), ("week", "string", WEEK_PATTERN),
                    ("max_value", "bigint", INT_PATTERN), ("min_value", "bigint", INT_PATTERN),
                    ("avg_value", "double", DOUBLE_PATTERN), ("dev_std", "double", DOUBLE_PATTERN))
CLUSTER_FIELDS = (("month", "int", INT_PATTERN), ("state", "string", None),
                  ("cluster", "int", INT_PATTERN))
LAYOUTS = (("weekly", WEEKLY_FIELDS), ("continent", CONTINENT_FIELDS), ("cluster", CLUSTER_FIELDS))
OUTPUT_FIELDS = (("week", "string"), ("healed", "double"), ("swabs", "double"), ("days", "bigint"),
                 ("continent", "string"), ("max_value", "bigint"), ("min_value", "bigint"),
                 ("avg_value", "double"), ("dev_std", "double"), ("month", "int"),
                 ("state", "string"), ("cluster", "int"))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TOPIC_MESSAGES)


def _typed(text: F.Column, dtype: str, pattern: str | None) -> F.Column:
    if pattern is None:
        return text
    if dtype == "string":
        return F.when(text.rlike(pattern), text)
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def decode_messages(messages: DataFrame, topic: str = RESULT_TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per distinct (partition, offset) of ``topic``.

    The value is split on every comma (no quoting or trimming); 4, 6 and 3
    fields are the weekly, continent and cluster layouts.  A wrong field
    count or an unparseable field gives kind ``invalid`` with no fields.
    Columns named in ``keep`` are passed through.
    """
    fields = F.split(F.col("value"), ",", -1)
    unique = (messages.filter((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
              .dropDuplicates(["partition", "offset"])
              .select("partition", "offset", *keep, fields.alias("_f")))
    parsed = {}
    kind = F.lit("invalid")
    for name, layout in LAYOUTS:
        values = {f: _typed(F.col("_f")[i], t, p) for i, (f, t, p) in enumerate(layout)}
        ok = (F.size("_f") == len(layout))
        for v in values.values():
            ok = ok & v.isNotNull()
        parsed[name] = (ok, values)
    for name, (ok, _) in reversed(parsed.items()):
        kind = F.when(ok, F.lit(name)).otherwise(kind)
    with_kind = unique.withColumn("kind", kind)
    out = []
    for field, dtype in OUTPUT_FIELDS:
        value = F.lit(None).cast(dtype)
        for name, (_, values) in parsed.items():
            if field in values:
                value = F.when(F.col("kind") == name, values[field].cast(dtype)).otherwise(value)
        out.append(value.alias(field))
    return with_kind.select("partition", "offset", *keep, "kind", *out)


def delivery_audit(messages: DataFrame, block: int = AUDIT_BLOCK) -> DataFrame:
    """Per (topic, partition): counts, redeliveries, offset range and gaps,
    late timestamps and null keys or values.

    ``late`` needs a running maximum of timestamps in offset order.  It is
    computed in two levels so no task holds a whole partition: the maximum
    of every block of ``block`` offsets, a running maximum over the (few)
    blocks, and a running maximum inside each block.
    """
    tp = ["topic", "partition"]
    counts = messages.groupBy(*tp).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))
    # Rows equal in (topic, partition, offset) are copies: keep one timestamp.
    offsets = (messages.groupBy(*tp, "offset").agg(F.max("timestamp").alias("ts"))
               .withColumn("_block", F.floor(F.col("offset") / F.lit(block))))
    blocks = offsets.groupBy(*tp, "_block").agg(F.max("ts").alias("_block_max"))
    earlier_blocks = Window.partitionBy(*tp).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*tp, "_block", F.max("_block_max").over(earlier_blocks).alias("_before_block"))
    inside = Window.partitionBy(*tp, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    late = (offsets.withColumn("_before_in_block", F.max("ts").over(inside))
            .join(blocks, [*tp, "_block"], "inner")
            .withColumn("_before", F.greatest("_before_in_block", "_before_block"))
            .groupBy(*tp)
            .agg(F.count(F.when(F.col("ts") < F.col("_before"), 1)).alias("late")))
    return (counts.join(late, tp, "left")
            .select(*tp, "messages", "distinct_offsets",
                    (F.col("messages") - F.col("distinct_offsets")).alias("redelivered"),
                    "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("gaps"),
                    F.coalesce(F.col("late"), F.lit(0)).cast("bigint").alias("late"),
                    "null_keys", "null_values"))


def decode_result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result messages on the topic parsed back into typed rows of their layouts."""
    return decode_messages(read_messages(spark, tables_dir))


def topic_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: counts, redeliveries, offset gaps, late timestamps, null keys and values."""
    return delivery_audit(read_messages(spark, tables_dir))
