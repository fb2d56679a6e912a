import hashlib
import random
import re

from countertrends.llm import decontamination, queries
from countertrends.llm.decontamination import ItemAutomaton, benchmark_overlaps, split_words
from rows import by_id, odd_docs


def brute_force(words, items, window):
    hits, found = set(), set()
    for item_id, item in items:
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in windows:
                hits.update(range(i, i + size))
                found.add(item_id)
    return hits, found


def test_automaton_matches_brute_force():
    rng = random.Random(3)
    for _ in range(400):
        letters = [b"a", b"b", b"c"][:rng.randint(1, 3)]
        items = [(str(i), rng.choices(letters, k=rng.randint(0, 9))) for i in range(rng.randint(0, 5))]
        words = rng.choices([*letters, b"z"], k=40)
        window = rng.randint(1, 5)
        assert ItemAutomaton(items, window).find(words) == brute_force(words, items, window)


def test_words():
    text = "Été-x_Y2  A"
    assert split_words(text.encode()) == [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))]


def test_overlaps_and_cut_text(spark, monkeypatch):
    items = spark.createDataFrame([(1, "the cat sat"), (2, "on the mat the cat"), (3, None), (None, "one two"), (4, "!")],
                                  "item_id bigint, text string")
    docs = odd_docs(spark)
    once = by_id(benchmark_overlaps(docs, items, window=3))
    assert once[7].cut_text == "." and once[7].item_ids == ["1", "2"] and once[7].n_words == 9
    assert once[5].item_ids == [""] and once[5].cut_text == ""
    assert once[1].n_words == 0 and once[0].hit_words == []
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1)  # every item in a block of its own
    assert by_id(benchmark_overlaps(docs, items, window=3)) == once


def test_empty_tables(spark):
    docs = odd_docs(spark)
    assert all(not r.hit_words for r in benchmark_overlaps(docs, docs.limit(0).withColumnRenamed("doc_id", "item_id")).collect())
    assert benchmark_overlaps(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []


def test_query_matches_brute_force(spark, scratch_dir):
    # Made-up documents, some with passages of made-up benchmark items.
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(200)]
    items = [(f"item-{i}", " ".join(rng.choices(vocabulary, k=rng.choice([0, 2, 13, 20, 30])))) for i in range(30)]
    docs = [(-1, None), (-2, "")]
    for i in range(80):
        words = rng.choices(vocabulary, k=rng.randint(1, 400))
        passage = rng.choice(items)[1].split()[rng.randint(0, 5):]
        docs.append((i, " ".join(words + passage * (i % 2) + words[:9])))
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    expected = {}
    for doc_id, text in docs:
        words = (text or "").split()
        hits, found = brute_force(words, [(i, t.split()) for i, t in items], 13)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[doc_id] = (doc_id, len(words), len(hits), len(found), digest, len(hits) > 0 and 20 * len(hits) >= len(words))
    found = by_id(queries.document_contamination(spark, scratch_dir))
    assert {k: tuple(r) for k, r in found.items()} == expected
    assert len({r.contaminated for r in found.values()}) == 2
