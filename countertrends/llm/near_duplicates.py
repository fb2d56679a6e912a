"""Near-duplicate documents: MinHash coordinates joined through inverted lists.

1. Every document gets 16 MinHash coordinates of its word shingles.
   Documents with the same shingle set form a class, which its smallest id
   stands for from here on.
2. Two documents as similar as asked for agree on at least ``matches``
   coordinates; the chance of fewer is under 1e-5.  So each document is
   posted under its rarest coordinate values only: if two documents agree
   on ``matches`` of 16 values, they meet within the first
   ``16 - matches + 1`` of them, in any order that all documents share.
   Long lists of common values are skipped that way.
3. In each list, the most typical document, whose coordinate values are the
   most widespread, is compared with the others; of these pairs, each
   document's closest is tried first.  After that, only documents that are
   still in different components are compared.  In each list those outside
   its largest component meet all others, so a large group of copies is not
   expanded into pairs.  Parity sketches of the shingle sets rule out pairs
   whose sets are sure to differ too much.
4. A pair that agrees on enough coordinates is a link only if the whole
   shingle sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countertrends.llm.components import connected_components
from countertrends.llm.shingles import parity_sketches, shingle_sets, signatures
from countertrends.llm.texts import pack_texts, text_slices
from countertrends.operators.materialize import materialize

COORDINATES = 16
MISS_CHANCE = 1e-5
_VALUES = [f"c{i}" for i in range(COORDINATES)]
_PARITIES = [f"p{i}" for i in range(8)]


def match_threshold(percent: int) -> int:
    """The most matching coordinates that similar documents reach but for ``MISS_CHANCE``."""
    p, missed = percent / 100, 0.0
    for matches in range(COORDINATES):
        missed += comb(COORDINATES, matches) * p**matches * (1 - p)**(COORDINATES - matches)
        if missed > MISS_CHANCE:
            return max(1, matches)
    return COORDINATES


def document_signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two keys of the shingle set, its parity sketch and the coordinates (null without shingles)."""
    names = ["doc_id", "n_shingles", "key1", "key2", *_PARITIES, *_VALUES]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles bigint, key1 bigint, key2 bigint, " + ", ".join(
        [f"{c} bigint" for c in _PARITIES] + [f"{c} int" for c in _VALUES])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            sets = shingle_sets(texts, words)
            sizes = np.array([len(s) for s in sets])
            some = np.flatnonzero(sizes)
            values, keys = np.zeros((len(sets), COORDINATES), np.int32), np.zeros((2, len(sets)), np.int64)
            parities = np.zeros((len(_PARITIES), len(sets)), np.int64)
            if len(some):
                values[some], keys[:, some] = signatures([sets[i] for i in some], COORDINATES)
                parities[:, some] = parity_sketches([sets[i] for i in some], len(_PARITIES))
            none = sizes == 0
            columns = [pa.array(x, mask=none) for x in (*keys, *parities, *np.ascontiguousarray(values.T))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes.astype(np.int64)), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def inverted_lists(classes: DataFrame, matches: int) -> DataFrame:
    """The documents posted under their rarest shared coordinate values: ``i``, ``value``, ``doc_id``, ``posted`` and ``typical``.

    ``posted`` has a bit for each coordinate that the document is posted
    under.  ``typical`` counts how many documents have its values, summed
    over all coordinates.  The other columns are those of ``classes``.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("value")) for i, c in enumerate(_VALUES)])
    tokens = classes.select("doc_id", F.inline(pairs))
    shared = tokens.groupBy("i", "value").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    own = (tokens.join(shared, ["i", "value"]).groupBy("doc_id")
           .agg(F.sort_array(F.collect_list(F.struct("docs", "i", "value"))).alias("own")))
    # Values that no other document has are the rarest, and take up places too.
    places = F.size("own") - matches + 1
    typical = F.aggregate("own", F.lit(0).cast("bigint"), lambda total, t: total + t["docs"])
    prefixes = own.where(places > 0).select("doc_id", typical.alias("typical"), F.slice("own", F.lit(1), places).alias("own"))
    posted = F.aggregate("own", F.lit(0), lambda bits, t: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1), t["i"])))
    return (prefixes.withColumn("posted", posted).join(classes.select("doc_id", "n", *_PARITIES, *_VALUES), "doc_id")
            .select("doc_id", "posted", "typical", "n", *_PARITIES, *_VALUES, F.inline("own")).drop("docs"))


def _agreeing() -> Column:
    return reduce(add, [(F.col(f"l.{c}") == F.col(f"r.{c}")).cast("int") for c in _VALUES])


def with_partners(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id`` of the texts that can be similar enough to another one, judged by half of the shingles.

    Those among them that no other text has count against every pair.  Too
    many of them rule a text out, whatever its other shingles are.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            sets = shingle_sets(texts, words)
            halves = [s[s % np.uint64(2) == 0] for s in sets]
            at = pa.array(np.repeat(np.arange(len(sets)), [len(half) for half in halves]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(at), pa.array([len(s) for s in sets], pa.int64()).take(at),
                 pa.array((np.concatenate(halves) >> np.uint64(32)).astype(np.uint32).view(np.int32))], ["doc_id", "n", "shingle"])

    seen = docs.mapInArrow(explode, f"doc_id {id_type}, n bigint, shingle int").groupBy("shingle").agg(
        F.count(F.lit(1)).alias("docs"), F.min(F.struct("doc_id", "n")).alias("doc"))
    own = seen.where("docs = 1").groupBy("doc.doc_id").agg(F.count(F.lit(1)).alias("own"), F.min("doc.n").alias("n"))
    alone = own.where(100 * F.col("own") > (100 - percent) * F.col("n"))
    return docs.select("doc_id").join(alone, "doc_id", "left_anti")


def _possible(percent: int, matches: int) -> Column:
    """Whether the sizes, coordinates and parity sketches of two documents leave enough similarity possible."""
    differing = reduce(add, [F.bit_count(F.col(f"l.{c}").bitwiseXOR(F.col(f"r.{c}"))) for c in _PARITIES])
    return (F.expr(f"100 * least(l.n, r.n) >= {percent} * greatest(l.n, r.n)") & (_agreeing() >= matches)
            & ((100 + percent) * differing <= (100 - percent) * (F.col("l.n") + F.col("r.n"))))


def pairs_with_first(lists: DataFrame, percent: int, matches: int) -> DataFrame:
    """Candidate pairs ``a``, ``b`` of each list's most typical document and the others, and on how many coordinates they ``agree``."""
    first = lists.groupBy("i", "value").agg(
        F.min(F.struct((-F.col("typical")).alias("rank"), "doc_id", "n", *_PARITIES, *_VALUES)).alias("first"))
    return (lists.alias("r").join(first.select("i", "value", "first.*").alias("l"), ["i", "value"])
            .where((F.col("l.doc_id") != F.col("r.doc_id")) & _possible(percent, matches))
            .select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b"), _agreeing().alias("agree")).distinct())


def apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose documents are in different components."""
    for side in ("a", "b"):
        root = roots.select(F.col("a").alias(side), F.col("b").alias(f"root_{side}"))
        pairs = pairs.join(root, side, "left").withColumn(f"root_{side}", F.coalesce(f"root_{side}", side))
    return pairs.where("root_a != root_b").select("a", "b")


def in_mixed_lists(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """The lists with documents of several components; ``main`` marks those of the largest one."""
    ids = lists.select("i", "value", "doc_id").join(
        roots.select(F.col("a").alias("doc_id"), F.col("b").alias("root")), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    parts = ids.groupBy("i", "value", "root").agg(F.count(F.lit(1)).alias("docs")).groupBy("i", "value").agg(
        F.max(F.struct("docs", "root")).alias("most"), F.count(F.lit(1)).alias("parts"))
    mixed = ids.join(parts.where("parts > 1"), ["i", "value"]).select("i", "value", "doc_id", "root", (F.col("root") == F.col("most.root")).alias("main"))
    return lists.join(mixed, ["i", "value", "doc_id"])


def pairs_across(active: DataFrame, percent: int, matches: int) -> DataFrame:
    """Candidate pairs ``a``, ``b`` of ``in_mixed_lists`` in different components, each from the first list they share."""
    met = reduce(lambda x, y: x.bitwiseOR(y), [
        F.when(F.col(f"l.{c}") == F.col(f"r.{c}"), 1 << i).otherwise(0) for i, c in enumerate(_VALUES)])
    earlier = F.expr("shiftleft(1, l.i) - 1")
    return (active.where("NOT main").alias("l").join(
                active.alias("r"), (F.col("l.i") == F.col("r.i")) & (F.col("l.value") == F.col("r.value"))
                & (F.col("r.main") | (F.col("l.doc_id") < F.col("r.doc_id"))) & (F.col("l.root") != F.col("r.root"))
                & _possible(percent, matches)
                & (met.bitwiseAND(F.col("l.posted")).bitwiseAND(F.col("r.posted")).bitwiseAND(earlier) == 0))
            .select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")))


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets have a similarity of ``percent`` or more.

    Only texts of documents in these pairs move, compressed, to where a
    pair's smaller table of ids is.
    """
    pairs = materialize(pairs, "pairs")
    in_pairs = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    id_type = pairs.schema["a"].dataType.simpleString()
    texts = materialize(docs.join(in_pairs, "doc_id", "left_semi").mapInArrow(
        pack_texts, f"doc_id {id_type}, n_bytes bigint, packed binary"), "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, left in text_slices([batch], "left", size_col="size"):
                right = rows.column("right").to_pylist()
                sizes = dict(zip(left + right, rows.column("left_size").to_pylist() + rows.column("right_size").to_pylist()))
                sets = dict(zip(sizes, shingle_sets([pa.decompress(x, n, "zstd", asbytes=True) for x, n in sizes.items()], words)))
                keep = []
                for x, y in zip(left, right):
                    x, y = sets[x], sets[y]
                    both = len(np.intersect1d(x, y, assume_unique=True)) if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) else 0
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield rows.select(["a", "b"]).filter(pa.array(keep))

    def side(id_col: str, name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(id_col), F.col("n_bytes").alias(f"{name}_size"), F.col("packed").alias(name))

    return (pairs.join(side("b", "right"), "b").join(side("a", "left"), "a")
            .select("a", "b", "left", "right", "left_size", "right_size", (F.col("left_size") + F.col("right_size")).alias("size"))
            .mapInArrow(compare, f"a {id_type}, b {id_type}"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more.  ``component_id`` is the
    smallest id that links lead to, the document's own included, and the
    document with that id is kept.  Null texts and texts without words are
    linked with nothing.  Ids should be unique; rows that share one are
    linked with what any of them is linked with.  A row without an id is
    kept only if no row with one is linked to it.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    matches = match_threshold(percent)
    signed = materialize(document_signatures(docs, words), "signatures")
    classes = (signed.where("n_shingles > 0").groupBy("key1", "key2")
               .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"),
                    *[F.min(c).alias(c) for c in _PARITIES + _VALUES]))
    classes = materialize(classes, "classes")
    lists = materialize(inverted_lists(classes.where("doc_id IS NOT NULL"), matches), "lists")
    near = materialize(pairs_with_first(lists, percent, matches), "near")
    closest = near.groupBy("b").agg(F.max(F.struct("agree", "a")).alias("closest")).select("closest.a", "b")
    roots = connected_components(confirmed(closest, docs, words, percent))
    roots = connected_components(roots.union(confirmed(apart(near, roots), docs, words, percent)))
    active = in_mixed_lists(lists, roots)
    ids = materialize(active.select("doc_id").distinct(), "ids")
    partners = materialize(with_partners(docs.join(ids, "doc_id", "left_semi"), words, percent), "partners")
    active = materialize(active.join(partners.distinct(), "doc_id", "left_semi"), "active")
    roots = connected_components(roots.union(confirmed(pairs_across(active, percent, matches), docs, words, percent)))
    placed = classes.select("key1", "key2", F.col("doc_id").alias("a")).join(roots, "a", "left").select(
        "key1", "key2", F.coalesce("b", "a").alias("root"))
    own = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "key1", "key2").join(placed, ["key1", "key2"], "left")
            .select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")))
