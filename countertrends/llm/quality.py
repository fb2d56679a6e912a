"""Text quality by a vote of the nearest labelled texts.

A text is described by the three-character patterns of its layout: letters
count as one character in lower and one in upper case, digits as one, and
white space and punctuation as themselves.  Latent semantic analysis of the
labelled texts' pattern counts gives a vector of 32 numbers for each text.
The labelled vectors are broadcast (8,192 at most), and each document takes
the labels of the 15 closest ones by cosine, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countertrends.llm.texts import text_slices

MAX_LABELLED = 8192
PATTERNS = 2048
DIMENSIONS = 32
NEIGHBOURS = 15
BLOCK_ROWS = 512

_LAYOUT = np.arange(256, dtype=np.uint32)
_LAYOUT[ord("a"):ord("z") + 1] = ord("a")
_LAYOUT[ord("A"):ord("Z") + 1] = ord("A")
_LAYOUT[ord("0"):ord("9") + 1] = ord("0")
_LAYOUT[128:192] = 0  # later bytes of a character
_LAYOUT[192:] = ord("a")


def pattern_counts(texts: list[bytes]) -> np.ndarray:
    """log(1 + count) of each hashed pattern: a row for each text."""
    rows = np.zeros((len(texts), PATTERNS), np.float32)
    for row, text in zip(rows, texts):
        layout = _LAYOUT[np.frombuffer(text, np.uint8)]
        layout = layout[layout > 0]
        if len(layout) > 2:
            patterns = (layout[:-2] << np.uint32(16)) | (layout[1:-1] << np.uint32(8)) | layout[2:]
            row += np.bincount((patterns * np.uint32(2654435761)) >> np.uint32(21), minlength=PATTERNS)
    return np.log1p(rows)


def _unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVote:
    """Labelled latent vectors, and how to get a text's own."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        rows = _unit_rows(counts * weights)
        axes = np.linalg.eigh(rows.T @ rows)[1][:, -DIMENSIONS:].astype(np.float32)
        return cls(weights, axes, _unit_rows(rows @ axes), labels.astype(np.float32))

    def vote(self, texts: list[bytes]) -> np.ndarray:
        """Share of label 1 among the neighbours; its overall share for a text without any."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        nearest = min(NEIGHBOURS, len(self.labels))
        scores = []
        for start in range(0, len(texts), BLOCK_ROWS):
            own = _unit_rows(_unit_rows(pattern_counts(texts[start:start + BLOCK_ROWS]) * self.weights) @ self.axes)
            cosines = own @ self.vectors.T
            found = np.argpartition(cosines, -nearest, axis=1)[:, -nearest:]
            similar = np.maximum(np.take_along_axis(cosines, found, axis=1), 0)
            total = similar.sum(axis=1)
            share = (similar * self.labels[found]).sum(axis=1) / np.maximum(total, 1e-9)
            scores.append(np.where(total > 0, share, self.labels.mean()))
        return np.clip(np.concatenate(scores), 0, 1)


def fit_quality(labelled: DataFrame) -> NeighbourVote:
    """Learn from the columns ``text`` and ``label`` (0 or 1).

    Of more than ``MAX_LABELLED`` rows, that many are learned from, picked
    by a hash of what their texts look like.  Rows without a label are
    ignored, and null texts count as empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            counts = pattern_counts(texts).astype(np.float16)
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in counts], pa.binary()), rows.column("label")],
                                             ["counts", "label"])

    rows = (labelled.where("label IS NOT NULL").select("text", F.col("label").cast("int").alias("label"))
            .mapInArrow(count, "counts binary, label int")
            .orderBy(F.xxhash64("counts"), "counts", "label").limit(MAX_LABELLED).toArrow())
    rows = rows.sort_by([("counts", "ascending"), ("label", "ascending")])  # so that equal input gives an equal model
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.float16).reshape(-1, PATTERNS)
    return NeighbourVote.fit(counts.astype(np.float32), np.array(rows.column("label").to_pylist()))


def quality_scores(docs: DataFrame, model: NeighbourVote, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``; null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sent.value.vote(texts).astype(np.float64))], ["doc_id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(vote, f"doc_id {id_type}, score double"))
