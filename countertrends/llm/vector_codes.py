"""Vectors as short codes: product quantisation in integers.

Vectors are cut into equal parts.  Each part position has a codebook, and a
vector's code lists the nearest entry of each.  Codebooks are refined by
rounds of assignment and averaging.  Only the sums for each entry travel
between tasks, and only the codebooks (``entries`` vectors) reach the
driver.  All arithmetic is in integers, so results don't depend on the order
of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from countertrends.llm.metric_tree import MetricTree

SCALE = 1024


def finite_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, the columns ``carry`` and ``vector`` of the rows whose vector has neither null, NaN nor infinite components."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), *carry, F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def _whole(vectors: np.ndarray) -> np.ndarray:
    """Components in 1024ths, rounded down; the largest are cut so that a squared distance fits in 64 bits."""
    limit = isqrt((2**63 - 1) // max(vectors.shape[1], 1)) // 2
    return np.clip(np.floor(vectors * SCALE), -limit, limit).astype(np.int64)


def _matrix(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have ``width`` components, and these rows as integers."""
    column = batch.column("vector")
    fits = pc.equal(pc.list_value_length(column), width)
    values = column.filter(fits).flatten().to_numpy(zero_copy_only=False)
    return fits.to_numpy(zero_copy_only=False), _whole(values.reshape(-1, width))


def _nearest(trees: list[MetricTree], vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the vectors' parts, their entries and squared distances."""
    for tree, part in zip(trees, np.split(vectors, len(trees), axis=1)):
        yield part, *tree.nearest(part)


def _refined(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean of the parts nearest to it, rounded down."""
    parts, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [MetricTree(book) for book in books]
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, size), np.int64)
        for batch in batches:
            for i, (part, index, _) in enumerate(_nearest(trees, _matrix(batch, parts * size)[1])):
                counts[i] += np.bincount(index, minlength=entries)
                order = np.argsort(index)
                used, first = np.unique(index[order], return_index=True)
                sums[i, used] += np.add.reduceat(part[order], first) if len(used) else 0
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), *map(pa.array, np.ascontiguousarray(sums[part, entry].T))],
            ["part", "entry", "n", *[f"s{i}" for i in range(size)]])

    names = ["n", *[f"s{i}" for i in range(size)]]
    totals = (rows.select("vector").mapInArrow(add, "part bigint, entry bigint, " + ", ".join(f"{c} bigint" for c in names))
              .groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names]))
    refined = books.copy()
    for part, entry, n, *sums in totals.toLocalIterator():
        refined[part, entry] = [total // n for total in sums]
    return refined


def learn_codebooks(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks of ``finite_vectors``: part, entry, component.

    They start as the parts of the ``entries`` vectors with the smallest ids.
    """
    first = [np.array([r["vector"]]) for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()]
    if not first or first[0].shape[1] % parts:
        return np.zeros((parts, 0, 0), np.int64)
    alike = np.concatenate([v for v in first if v.shape == first[0].shape])
    books = np.stack(np.split(_whole(alike), parts, axis=1))
    for _ in range(rounds):
        books = _refined(rows, books)
    return books


def encode_vectors(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``finite_vectors`` with ``codes`` (an entry for each part) and ``error``, the squared distance in 1024ths, for ``vector``.

    Vectors whose length differs from the codebooks' get nulls.
    """
    parts, entries, size = books.shape
    kept = rows.drop("vector")
    names = kept.columns
    if not entries:
        return kept.select("*", F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("bigint").alias("error"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [MetricTree(book) for book in books]
        for batch in batches:
            fits, vectors = _matrix(batch, parts * size)
            codes, errors = np.zeros((len(batch), parts), np.int32), np.zeros(len(batch), np.int64)
            for i, (_, index, squared) in enumerate(_nearest(trees, vectors)):
                codes[fits, i] = index
                errors[fits] += squared
            lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), parts).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, pc.if_else(pa.array(fits), lists, None), pa.array(errors, mask=~fits)],
                [*names, "codes", "error"])

    return rows.mapInArrow(encode, kept.schema.add("codes", ArrayType(IntegerType())).add("error", LongType()))
