"""Toxicity learned from confirmed toxic texts and unlabelled ones.

Texts that nobody has judged are not clean texts: a share of them, the
class prior, is toxic too.  The classifier therefore minimises the
non-negative positive-unlabelled risk: what toxic texts add to the loss of
"everything unlabelled is clean" is subtracted, and where that leaves less
than nothing, the step is reversed.

The features are the five-character pieces of words that are much more
frequent in toxic texts than in unlabelled ones.  A text scores over 0.5 if
it is among the prior's share of highest scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countertrends.llm.texts import text_slices

MAX_TOXIC = 8000
MAX_UNLABELLED = 16000
MAX_PIECES = 512
PIECE = 5
LEAST_Z = 6.0

# Letters in lower case, digits and non-ASCII bytes; all others separate words.
_WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                        for b in range(256)], np.uint8)


def word_pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and packed bytes of each piece, word edges included, of all texts."""
    data = _WORD_BYTES[np.frombuffer(b" " + b"  ".join(texts) + b"  ", np.uint8)]
    bounds = np.cumsum([len(text) + 2 for text in texts])
    many = len(data) - PIECE + 1
    if many < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    pieces, inner = np.zeros(many, np.uint64), np.ones(many, bool)
    for i in range(PIECE):
        part = data[i:i + many]
        pieces = (pieces << np.uint64(8)) | part
        if 0 < i < PIECE - 1:
            inner &= part != 32
    at = np.flatnonzero(inner)
    return np.searchsorted(bounds, at, side="right"), pieces[at]


@dataclass
class ToxicityModel:
    """A weight for each of some sorted word pieces, and the margin from which a text is toxic."""

    pieces: np.ndarray
    weights: np.ndarray
    cutoff: float

    def presence(self, texts: list[bytes]) -> np.ndarray:
        found = np.zeros((len(texts), len(self.pieces)), np.float32)
        if len(self.pieces):
            text, piece = word_pieces(texts)
            # A small table of hashes drops most pieces before the exact search.
            known = np.zeros(1 << 20, bool)
            mix = np.uint64(0x9E3779B97F4A7C15)
            known[(self.pieces * mix) >> np.uint64(44)] = True
            maybe = known[(piece * mix) >> np.uint64(44)]
            text, piece = text[maybe], piece[maybe]
            i = np.minimum(np.searchsorted(self.pieces, piece), len(self.pieces) - 1)
            exact = self.pieces[i] == piece
            found[text[exact], i[exact]] = 1
        return found

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return _sigmoid(self.presence(texts) @ self.weights - self.cutoff)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def minimise_pu_risk(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 150, steps: int = 16,
                     rate: float = 0.05, shrink: float = 1e-3) -> np.ndarray:
    """Weights, and last a bias, of a linear classifier; the rows of both arrays are texts."""
    rng = np.random.default_rng(1)
    toxic, unlabelled = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (toxic, unlabelled))
    weights = np.zeros(toxic.shape[1], np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    step = 0
    for _ in range(epochs):
        for i, j in zip(np.array_split(rng.permutation(len(toxic)), steps), np.array_split(rng.permutation(len(unlabelled)), steps)):
            if not len(i) or not len(j):
                continue
            p, u = toxic[i], unlabelled[j]
            on_p, on_u = _sigmoid(p @ weights), _sigmoid(u @ weights)
            clean_risk = -np.log(1 - on_u + 1e-9).mean() + prior * np.log(1 - on_p + 1e-9).mean()
            slope = on_u @ u / len(u) - prior * (on_p @ p) / len(p)
            slope = slope + prior * ((on_p - 1) @ p) / len(p) if clean_risk >= 0 else -slope
            slope[:-1] += shrink * weights[:-1]
            step += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def telling_pieces(texts: DataFrame) -> np.ndarray:
    """The pieces that more ``toxic`` texts hold than unlabelled ones would, by z-score."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, slice_texts in text_slices(batches, "text"):
            text, piece = word_pieces(slice_texts)
            order = np.lexsort((text, piece))
            text, piece = text[order], piece[order]
            first = np.ones(len(piece), bool)
            first[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
            text, piece = text[first], piece[first]
            toxic = np.array(rows.column("toxic").to_pylist(), bool)[text] if len(text) else np.zeros(0, bool)
            found, at = np.unique(piece, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int64)), pa.array(np.bincount(at[toxic], minlength=len(found))),
                 pa.array(np.bincount(at[~toxic], minlength=len(found)))], ["piece", "toxic", "unlabelled"])

    totals = texts.agg(F.count_if("toxic").alias("p"), F.count_if(~F.col("toxic")).alias("u")).first()
    if not totals.p or not totals.u:
        return np.zeros(0, np.uint64)
    usual = (F.col("unlabelled") + 1) / (totals.u + 2)
    z = (F.col("toxic") / totals.p - usual) / F.sqrt(usual * (1 - usual) / totals.p)
    top = (texts.mapInArrow(count, "piece bigint, toxic bigint, unlabelled bigint")
           .groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))
           .withColumn("z", z).where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "piece").limit(MAX_PIECES))
    return np.sort(np.array([r.piece for r in top.select("piece").collect()], np.uint64))


def fit_toxicity(texts: DataFrame, prior: float) -> ToxicityModel:
    """Learn from the columns ``text`` and ``toxic``: true for confirmed texts, false for unlabelled ones.

    ``prior`` is the share of toxic texts among the unlabelled.  The
    features are the ``MAX_PIECES`` most telling pieces of all these texts.
    The weights come from up to ``MAX_TOXIC`` and ``MAX_UNLABELLED`` texts,
    picked by a hash of the features they have.  Without texts of both
    kinds, or pieces that tell them apart, every text scores below 0.5.
    """
    pieces = telling_pieces(texts)
    model = ToxicityModel(pieces, np.zeros(len(pieces), np.float32), 1.0)
    if not len(pieces):
        return model

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, slice_texts in text_slices(batches, "text"):
            found = np.packbits(model.presence(slice_texts) > 0, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in found], pa.binary()), rows.column("toxic")],
                                             ["found", "toxic"])

    features = texts.mapInArrow(find, "found binary, toxic boolean")
    picked = [features.where(kind).orderBy(F.xxhash64("found"), "found").limit(most)
              for kind, most in ((F.col("toxic"), MAX_TOXIC), (~F.col("toxic"), MAX_UNLABELLED))]
    rows = picked[0].union(picked[1]).toArrow().sort_by("found")  # so that equal input gives an equal model
    toxic = np.array(rows.column("toxic").to_pylist(), bool)
    packed = np.frombuffer(b"".join(rows.column("found").to_pylist()), np.uint8).reshape(len(rows), -1)
    found = np.unpackbits(packed, axis=1, count=len(pieces)).astype(np.float32)
    *weights, _ = minimise_pu_risk(found[toxic], found[~toxic], prior)
    model.weights = np.array(weights, np.float32)
    model.cutoff = max(float(np.quantile(found[~toxic] @ model.weights, 1 - prior)), 1e-3)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``; null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sent.value.scores(texts).astype(np.float64))], ["doc_id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(score, f"doc_id {id_type}, score double"))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns, where they lie."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text_col):
            yield rows.filter(pa.array(sent.value.scores(texts) < threshold))

    return docs.mapInArrow(keep, docs.schema)
