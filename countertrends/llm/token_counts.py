"""Token counts of whole texts, without keeping the tokens.

Texts are cut at spaces and line feeds, where no token of a tokenizer that
drops white space can reach across.  Each batch then encodes only the
strings between the cuts that it has not met before, and adds up their
lengths.  A text without such a cut is encoded whole, so counts are exact.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countertrends.llm.texts import text_slices

ENCODE_BYTES = 1_000_000
REMEMBERED_STRINGS = 400_000
REMEMBERED_CHARS = 32  # longer strings are forgotten after their batch


class TokenCounter:
    """Counts tokens with a ``tokenizers`` file, remembering short strings."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lengths: dict[str, int] = {}

    def _learn(self, strings: set[str]) -> None:
        batch: list[str] = []
        size = 0
        for string in strings:
            batch.append(string)
            size += len(string)
            if size > ENCODE_BYTES:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        self.lengths.update(zip(batch, map(len, encoded)))

    def count(self, texts: list[str]) -> list[int]:
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.lengths) > REMEMBERED_STRINGS:
            self.lengths.clear()
        new = set().union(*parts) - self.lengths.keys()
        self._learn(new)
        counts = [sum(map(self.lengths.__getitem__, p)) for p in parts]
        for string in new:
            if len(string) > REMEMBERED_CHARS:
                del self.lengths[string]
        return counts


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, readable on every
    executor, whose pre-tokenizer drops white space.  No special tokens are
    added; special strings inside a text count as their token.  Null texts
    count as empty.  ``over_limit`` tells whether ``n_tokens > limit``.
    """
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_bytes bigint, n_tokens bigint, over_limit boolean"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_path)
        for rows, texts in text_slices(batches, "text"):
            tokens = counter.count([text.decode() for text in texts])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens])], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(count, schema)
