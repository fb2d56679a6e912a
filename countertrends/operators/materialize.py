"""Cutting lineage with tables written to the session's checkpoint folder.

Iterative jobs (k-means rounds) and plans that must see one fixed
evaluation of a nondeterministic step write an intermediate table under
``spark.checkpoint.dir`` (shared storage on a cluster) and read it back.
A lost executor then only recomputes from that table, and the plan of the
next step does not grow with the number of rounds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from countertrends.session import checkpoint_dir


def materialize(df: DataFrame, name: str = "step", partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    With ``partition_by``, later filters on that column read its folders only.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
    written = spark.read.schema(df.schema).parquet(path)
    return written.select(*df.columns) if partition_by else written
