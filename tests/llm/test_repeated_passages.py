import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from countertrends.llm import repeated_passages
from countertrends.llm.repeated_passages import without_repeats
from rows import by_id, odd_docs


def brute_force(rows, size=50):
    first, found = {}, {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        hit = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if first.setdefault(data[i:i + size], doc_id) < doc_id:
                hit[i:i + size] = b"\1" * size
        spans = sum(h and not (i and hit[i - 1]) for i, h in enumerate(hit))
        found[doc_id] = (doc_id, len(data), sum(hit), spans, bytes(b for b, h in zip(data, hit) if not h))
    return found


def check(docs):
    found = {k: (*r[:4], bytes(r.kept)) for k, r in by_id(without_repeats(docs)).items()}
    assert found == brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_matches_brute_force(spark, data_root):
    check(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").union(
        odd_docs(spark).select(F.col("doc_id") + 5000, "text")))


@pytest.mark.parametrize("group_bytes", [100, 10**6])
def test_shifted_overlapping_passages(spark, monkeypatch, group_bytes):
    # Made-up texts, cut from one long string at random places, a few bytes altered.
    # Groups of 100 bytes make nearly all anchors too common, so that whole windows take their place.
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(repeated_passages, "SAMPLE", 1.0)
    rng = random.Random(8)
    source = "".join(rng.choices("abé ", k=900))
    rows = []
    for i in range(80):
        a = rng.randrange(800)
        text = list(source[a:a + rng.randint(20, 300)] * rng.randint(1, 2))
        text[rng.randrange(len(text))] = "X"
        rows.append((i, "".join(text)))
    rng.shuffle(rows)
    check(spark.createDataFrame(rows, "doc_id bigint, text string"))


def test_empty_table_and_rows_without_id(spark):
    docs = odd_docs(spark)
    assert without_repeats(docs.limit(0)).collect() == []
    assert all(r.n_removed == 0 for r in without_repeats(docs.withColumn("doc_id", F.lit(None).cast("bigint"))).collect())


def test_passage_in_every_document_does_not_fill_one_group(spark, monkeypatch):
    # Made-up texts: random letters around one passage that all of them have.
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(repeated_passages, "SAMPLE", 1.0)
    rng = random.Random(9)
    passage, alphabet = "".join(rng.choices("abcdefgh ", k=200)), "abcdefghijklmnopqrstuvwxyz "
    rows = [(i, "".join(rng.choices(alphabet, k=100)) + passage + "".join(rng.choices(alphabet, k=100))) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    check(docs)
    texts = [text.encode() for _, text in rows]
    common = repeated_passages.common_anchors(docs, sum(map(len, texts)))
    data, most = np.frombuffer(b"".join(texts), np.uint8), []
    for avoid in ([], common):
        anchors, _, _, sizes, at = repeated_passages._fragments(texts, avoid)
        travel = ~repeated_passages._known(np.arange(1000)[np.searchsorted(np.arange(1000) * 400, at, "right") - 1], sizes, data, at)
        most.append(np.bincount(np.unique(anchors, return_inverse=True)[1], sizes * travel).max())
    assert most[0] > 50_000 and most[1] < 20_000


def test_rows_with_one_id_keep_their_own_text(spark):
    # Made-up texts: two rows share id 2, and only one of them repeats the text of id 1.
    first, other, third = ("".join(random.Random(i).choices("abcdefgh ", k=70)) for i in range(3))
    rows = [(1, first), (2, first), (2, other), (2, other), (3, other + third), (None, first)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found) == sorted(
        [(1, first), (2, ""), (2, other), (2, other), (3, third), (0, first)])


def test_packets_stay_as_small_for_large_tables(spark, data_root):
    texts = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").selectExpr("doc_id", "text", "0L AS version").toArrow()
    sizes = []
    for total in (5 * 10**8, 30 * 10**9):
        bins, parts = repeated_passages._layout(total)
        sent = repeated_passages._send(bins, parts, [np.zeros(0, np.uint64)] * 2)(iter(texts.combine_chunks().to_batches()))
        sizes.append(sum(batch.nbytes for batch in sent))
    assert sizes[0] < sizes[1] < 1.05 * sizes[0]
