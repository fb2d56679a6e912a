"""One current row per key out of repeated and revised reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, order, count_col: str | None = "reports") -> DataFrame:
    """Per key, the row that is largest in ``order`` (lexicographically).

    ``max(struct(order...))`` is an ordinary aggregate, so it combines
    map-side: a key with millions of reports still shuffles one row per
    task.  With ``count_col`` the number of input rows per key is added.
    """
    keys, order = list(keys), list(order)
    aggs = [F.max(F.struct(*order)).alias("_best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = df.groupBy(*keys).agg(*aggs)
    return grouped.select(*keys, *[F.col("_best")[c].alias(c) for c in order],
                          *([count_col] if count_col else []))
