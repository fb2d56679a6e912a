"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the session, the documents that the stage before it kept,
and the folder with the other tables.  All but the last return documents
again, with the same columns.  Each result is written to the checkpoint
folder and read back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countertrends.llm import decontamination, line_dedup, near_duplicates, queries, sentencepieces, toxicity
from countertrends.operators.materialize import materialize
from countertrends.sources.tables import read_table


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is among those that ``rejected`` finds.

    Where ids are missing or repeated, rows get keys of their own first, in
    the order of their ids, so each row is judged by its own text.
    """
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("doc_id IS NULL OR rows > 1")
    if not unclear.isEmpty():
        key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.monotonically_increasing_id().alias("row"))
        keyed = materialize(docs.select(key.alias("doc_id"), F.struct(*docs.columns).alias("own"), "text"), "keyed")
        return _without_ids(keyed, rejected(keyed)).select("own.*")
    return _without_ids(docs, rejected(docs))


def _without_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    ids = materialize(rejected.select(F.col("doc_id").alias("rejected_id")), "rejected")
    return docs.join(ids, docs["doc_id"] == ids["rejected_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return toxicity.without_toxic(docs, queries.learn_toxicity(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that over a twentieth of a source's documents share."""
    cleaned = line_dedup.drop_boilerplate(docs, "source")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles that agree by 80 % or more."""
    return _without(docs, lambda rows: near_duplicates.near_duplicates(rows).where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _without(docs, lambda rows: decontamination.benchmark_overlaps(rows, benchmark).where(
        decontamination.contaminated(F.size("hit_words"), F.col("n_words"))))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    return sentencepieces.sentencepiece_tokens(docs, queries.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
