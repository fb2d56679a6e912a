"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countertrends.operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``a`` and ``b``: each linked node and the smallest node that it can reach.

    ``links`` has two id columns ``a`` and ``b``, in either order.  The
    smallest node of each component is left out of ``a``.  Each round links
    every node's larger neighbours, and then its smaller ones, to the
    smallest neighbour, until the links are stars.  Each round's links are
    written to the checkpoint folder; only their count and a checksum reach
    the driver.
    """
    before = None
    while True:
        both = links.select("a", "b").union(links.select("b", "a")).where("a != b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(smaller.union(least).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
