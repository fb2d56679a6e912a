"""Aggregates over fixed-length per-row arrays (one element per panel day)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_position(df: DataFrame, keys, values: str, count_col: str = "areas") -> DataFrame:
    """Per ``keys`` and array position: the summed element and the row count.

    The arrays are exploded and aggregated on (keys, pos).  The partial
    aggregate combines rows map-side, so a key holding a large share of the
    rows (one country, one continent) shuffles at most one row per position
    and task.  Columns: keys..., pos, total, count_col.
    """
    keys = list(keys)
    return (df.select(*keys, F.posexplode(values).alias("pos", "_v"))
            .groupBy(*keys, "pos")
            .agg(F.sum("_v").alias("total"), F.count(F.lit(1)).alias(count_col)))
