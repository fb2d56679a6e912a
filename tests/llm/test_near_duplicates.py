import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from countertrends.llm.components import connected_components
from countertrends.llm.near_duplicates import match_threshold, near_duplicates
from countertrends.llm.shingles import parity_sketches
from rows import by_id, odd_docs


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        parts = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            x, y = sets[a], sets[b]
            if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (d, len(sets[d]), find(d), find(d) == d) for d in ids}


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_matches_all_pairs(spark, data_root, words, percent):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").union(
        odd_docs(spark).select(F.col("doc_id") + 5000, "text"))
    found = {k: tuple(r) for k, r in by_id(near_duplicates(docs, words, percent)).items()}
    assert found == brute_force(docs.collect(), words, percent)


def test_chains_of_edited_copies(spark):
    # Each made-up text differs from the one before by one word, so only neighbours are near.
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    rows = []
    for i in range(60):
        words[rng.randrange(120)] = f"n{i}"
        rows.append((i, " ".join(words)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {k: tuple(r) for k, r in by_id(near_duplicates(docs, 3, 85)).items()}
    assert found == brute_force(rows, 3, 85)


def test_empty_table_and_rows_without_id(spark):
    docs = odd_docs(spark)
    assert near_duplicates(docs.limit(0)).collect() == []
    unnamed = docs.select(F.lit(None).cast("bigint").alias("doc_id"), "text")
    assert all(r.kept for r in near_duplicates(unnamed).collect())


def test_components_of_a_long_path(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.a, r.b) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 200)}


def test_match_threshold():
    assert match_threshold(100) == 16 and 5 <= match_threshold(80) <= match_threshold(85) <= 7


def test_parity_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    sets = [np.unique(np.concatenate((base[cut:], rng.integers(0, 2**63, cut, dtype=np.uint64)))) for cut in (0, 1, 5, 40, 399)]
    sketches = parity_sketches(sets, 8).view(np.uint64)
    for i, x in enumerate(sets):
        for j, y in enumerate(sets):
            bits = int(np.bitwise_count(sketches[:, i] ^ sketches[:, j]).sum())
            assert bits <= len(np.setxor1d(x, y)) and (bits > 0) == (i != j)
