"""Arrow batches cut into slices of about equal text size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000


def text_slices(batches: Iterator[pa.RecordBatch], text_col: str,
                slice_bytes: int = SLICE_BYTES, size_col: str | None = None) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield (rows, their texts in UTF-8), with up to ``slice_bytes`` of text.

    A text longer than that gets a slice of its own.  Null texts count as
    empty.  Rows keep their order, and every row is yielded once.  For packed
    texts, ``size_col`` has their real sizes.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(text_col).cast(pa.binary()), b"")
        sizes = (batch.column(size_col) if size_col else pc.binary_length(texts)).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > slice_bytes:
                yield batch.slice(start, i - start), texts.slice(start, i - start).to_pylist()
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start), texts.slice(start).to_pylist()


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``n_bytes`` and ``packed``: each text in UTF-8, compressed for its way to other tasks."""
    codec = pa.Codec("zstd", compression_level=3)
    for rows, texts in text_slices(batches, "text"):
        packed = [codec.compress(text, asbytes=True) for text in texts]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(packed, pa.binary())],
            ["doc_id", "n_bytes", "packed"])
