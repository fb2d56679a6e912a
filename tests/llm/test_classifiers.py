import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from countertrends.llm import quality, queries, toxicity
from countertrends.llm.quality import NeighbourVote, fit_quality, pattern_counts, quality_scores
from countertrends.llm.toxicity import ToxicityModel, fit_toxicity, minimise_pu_risk, toxicity_scores, word_pieces
from rows import by_id, odd_docs


@pytest.mark.parametrize("query, label, recall, false_alarms", [
    (queries.document_quality, "quality", 0.98, 0.1), (queries.document_toxicity, "toxic", 0.6, 0.05)])
def test_held_out_documents(spark, data_root, query, label, recall, false_alarms):
    root = f"{data_root}/sf0.1"
    scored = query(spark, root)
    found = scored.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert scored.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    ones = found[label] == 1
    assert found.score.between(0, 1).all()
    assert found.predicted[ones].mean() >= recall and found.predicted[~ones].mean() <= false_alarms


def test_pieces_of_words():
    text, piece = word_pieces([b"Ab-cdef", b"", b"a bcd"])
    assert [(int(t), int(p).to_bytes(5, "big")) for t, p in zip(text, piece)] == [(0, b" cdef"), (0, b"cdef "), (2, b" bcd ")]


def test_risk_tells_toxic_texts_among_unlabelled_ones():
    # Made-up features: the first marks toxic texts, a fifth of the unlabelled ones too.
    rng = np.random.default_rng(2)
    toxic = rng.integers(0, 2, (200, 3)).astype(np.float32)
    unlabelled = rng.integers(0, 2, (1000, 3)).astype(np.float32)
    toxic[:, 0], unlabelled[:, 0] = 1, np.arange(1000) % 5 == 0
    weights = minimise_pu_risk(toxic, unlabelled, 0.2)
    assert weights[0] > 1 and weights[0] > 3 * abs(weights[1:3]).max()


def test_odd_texts_and_no_training_rows(spark):
    docs = odd_docs(spark)
    rng = random.Random(1)
    rows = [(" ".join(rng.choices(["scum", "fool"] if i % 4 == 0 else ["good", "day", "sun"], k=9)), i % 4 == 0) for i in range(400)]
    texts = spark.createDataFrame(rows, "text string, toxic boolean")
    for learned in (texts, texts.limit(0)):
        scores = by_id(toxicity_scores(docs, fit_toxicity(learned, 0.25)))
        assert len(scores) == docs.count() and all(0 <= r.score < 0.5 for r in scores.values())
        label = learned.select("text", F.col("toxic").cast("int").alias("label"))
        scores = by_id(quality_scores(docs, fit_quality(label)))
        assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores.values())


def made_up_texts(count, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choices(rng.choice(["ab ", "aB1, ", "x-y;Z\n", "word day "]), k=rng.randint(0, 80))) for _ in range(count)]


def test_vote_matches_brute_force():
    texts = [text.encode() for text in made_up_texts(120)]
    labels = np.arange(90) % 3 == 0
    model = NeighbourVote.fit(pattern_counts(texts[:90]), labels)
    latent = [row * model.weights / max(np.linalg.norm(row * model.weights), 1e-9) @ model.axes for row in pattern_counts(texts)]
    for text, own in zip(texts[90:], latent[90:]):
        cosines = [float(own @ v) / max(np.linalg.norm(own), 1e-9) for v in model.vectors]
        least = sorted(cosines)[-quality.NEIGHBOURS]
        if sum(c >= least - 1e-5 for c in cosines) > quality.NEIGHBOURS:
            continue  # which of several equally close texts votes is open
        near = [(max(c, 0), label) for c, label in zip(cosines, labels) if c >= least]
        total = sum(c for c, _ in near)
        expected = sum(c for c, label in near if label) / total if total else labels.mean()
        assert abs(model.vote([text])[0] - expected) < 1e-3


def test_toxicity_score_matches_brute_force():
    pieces = [b" scum", b"scum ", b"fools", b" d\xc3\xa9b"]  # made-up weights for four pieces
    packed = np.array([int.from_bytes(p, "big") for p in pieces], np.uint64)
    order = np.argsort(packed)
    weights = np.array([1.5, -0.5, 2.0, 0.7], np.float32)
    model = ToxicityModel(packed[order], weights[order], 1.0)
    texts = ["", "Scum!", "scums", "fools, fools", "a d\u00e9bris of scum", "no"]
    for text, score in zip(texts, model.scores([t.encode() for t in texts])):
        padded = b" " + bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in text.encode()) + b" "
        margin = sum(w for p, w in zip(pieces, weights) if p in padded) - 1
        assert abs(score - 1 / (1 + np.exp(-margin))) < 1e-6


def test_repeated_ids(spark, scratch_dir, monkeypatch):
    # Made-up tables: each id stands for three documents and two labels, and there are more texts than may be learned from.
    texts = made_up_texts(300)
    docs = [(i % 100, text + " scum" * (i % 100 % 2)) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i % 100, i % 2, i % 2) for i in range(200)] + [(7, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    monkeypatch.setattr(quality, "MAX_LABELLED", 60)
    monkeypatch.setattr(toxicity, "MAX_TOXIC", 50)
    monkeypatch.setattr(toxicity, "MAX_UNLABELLED", 70)
    assert len(queries.learn_quality(spark, scratch_dir).labels) == 60
    for query, model, score in ((queries.document_quality, queries.learn_quality, lambda m, t: m.vote(t)),
                                (queries.document_toxicity, queries.learn_toxicity, lambda m, t: m.scores(t))):
        learned = model(spark, scratch_dir)
        expected = sorted((i, round(float(score(learned, [text.encode()])[0]), 4)) for i, text in docs)
        found = sorted((r.doc_id, round(r.score, 4)) for r in query(spark, scratch_dir).collect())
        assert [i for i, _ in found] == [i for i, _ in expected]
        assert np.allclose([s for _, s in found], [s for _, s in expected], atol=2e-3)
