"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countertrends.llm import (
    decontamination, exact_duplicates, line_dedup, near_duplicates, quality, repeated_passages,
    sentencepieces, token_counts, toxicity, url_filters, vector_codes)
from countertrends.operators.materialize import materialize
from countertrends.sources.tables import read_table

URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which of the documents with the same text stays."""
    return exact_duplicates.exact_duplicates(read_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2,048."""
    return token_counts.token_counts(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the words and items it shares with the benchmark."""
    found = decontamination.benchmark_overlaps(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.size("hit_words").cast("bigint")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        decontamination.contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def page_texts_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of each page, without the lines that its site repeats."""
    pages = read_table(spark, root, "pages").select(
        "page_id", line_dedup.page_host(F.col("url")).alias("host"), line_dedup.html_lines(F.col("html")).alias("text"))
    return line_dedup.drop_boilerplate(pages, "host")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose three-word shingles agree by 85 % or more."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, whose labels no classifier learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def _some(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones whatever the order of the table."""
    return ids.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def learn_quality(spark: SparkSession, root: str) -> quality.NeighbourVote:
    """The quality classifier, from up to 8,192 labelled documents outside the held-out fifth.

    An id with several labels counts with the highest, for each of its documents.
    """
    labels = (read_table(spark, root, "labels").where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .groupBy("doc_id").agg(F.max("quality").alias("label")))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality.fit_quality(docs.join(F.broadcast(_some(labels, quality.MAX_LABELLED)), "doc_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document; 0.3 or more counts as good."""
    scored = quality.quality_scores(read_table(spark, root, "documents"), learn_quality(spark, root))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def learn_toxicity(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The toxicity classifier, from up to 8,000 toxic and 16,000 other documents outside the held-out fifth.

    The class prior is the share of toxic documents among the labelled ones
    outside that fifth.
    """
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    prior = labels.agg(F.avg(F.when(F.col("toxic") == 1, 1.0).when(F.col("toxic") == 0, 0.0))).first()[0] or 0.0
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    toxic = _some(labels.where("doc_id IS NOT NULL AND toxic = 1").select("doc_id").distinct(), toxicity.MAX_TOXIC)
    other = _some(docs.where("doc_id IS NOT NULL").select("doc_id").distinct(), toxicity.MAX_UNLABELLED)
    picked = toxic.withColumn("toxic", F.lit(True)).union(other.withColumn("toxic", F.lit(False)))
    return toxicity.fit_toxicity(materialize(docs.join(F.broadcast(picked), "doc_id").select("text", "toxic"), "texts"), prior)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document; 0.5 or more counts as toxic."""
    scored = toxicity.toxicity_scores(read_table(spark, root, "documents"), learn_toxicity(spark, root))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each document, checked by decoding them."""
    return sentencepieces.sentencepiece_tokens(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of documents before it."""
    found = repeated_passages.without_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes_with_errors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector as four one-byte codes, with its error and that of all vectors with its label."""
    rows = vector_codes.finite_vectors(read_table(spark, root, "embeddings"), carry=("label",))
    books = vector_codes.learn_codebooks(rows)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    coded = materialize(vector_codes.encode_vectors(rows, books).withColumn("code", code), "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filters.judge_urls(read_table(spark, root, "pages"), URL_RULES)
