"""Removing byte strings that an earlier document already has.

Two equal windows of 50 bytes contain the same 6-byte strings, so the one
with the smallest hash, their anchor, is the same too.  Neighbouring windows
mostly share an anchor.  Each such run of windows travels as one fragment of
text to the group of its anchor, where all equal windows meet.  A group
holds a few megabytes, and a task works through its groups one by one.

Fragments travel in bins of many groups, and the receiving task splits each
bin.  The packets that cross the network so stay as large, and pack as well,
for tables a hundred times larger.

Of equal fragments read together, only that of the smallest id travels with
its text.  The others are repeats already, so a passage that very many
documents share reaches its group once for each few megabytes of text.

Anchors that a sample finds too common for one group give way to longer
ones, and those to the whole window.  That moves work between groups; the
result is the same whatever the sample holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countertrends.llm.texts import SLICE_BYTES, pack_texts, text_slices
from countertrends.operators.materialize import materialize

WINDOW = 50
ANCHORS = (6, 24, WINDOW)
GROUP_BYTES = 4_000_000
BINS = 384
BIN_BYTES = 1_000_000_000  # beyond BINS of these, there are more bins
SPLIT_BYTES = 8_000_000
PACK_LEVEL = 4
SAMPLE = 0.01
LEAST_SHARE = 1e-7  # of all fragments; so at most ten million anchors of a length are common

PIECE_BYTES = 500_000
BLOCK = 32_768  # positions hashed at a time, so that what is computed stays in the processor's cache

_BYTE = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSE_POWERS = (
    np.cumprod(np.full(BLOCK + WINDOW, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 2**64)))
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on."""
    found = np.empty(max(len(data) - size + 1, 0), np.uint64)
    sums = np.zeros(BLOCK + WINDOW, np.uint64)
    for start in range(0, len(found), BLOCK):
        h = found[start:start + BLOCK]
        read = _BYTE[data[start:start + len(h) + size - 1]]
        read *= _POWERS[:len(read)]
        np.cumsum(read, out=sums[1:len(read) + 1])
        np.subtract(sums[size:size + len(h)], sums[:len(h)], out=h)
        h *= _INVERSE_POWERS[:len(h)]
        h ^= h >> np.uint64(31)
        h *= _MIX
        h ^= h >> np.uint64(29)
    return found


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _heads(values: np.ndarray) -> np.ndarray:
    """Where a series of equal values starts."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _anchors(data: np.ndarray, size: int) -> np.ndarray:
    """For the window from each position on: 32 bits of its anchor's hash, then the anchor's position."""
    found = np.empty(max(len(data) - WINDOW + 1, 0), np.uint64)
    for start in range(0, len(found), BLOCK):
        block = found[start:start + BLOCK]
        anchors = _hashes(data[start:start + len(block) + WINDOW - 1], size)
        anchors &= np.uint64(0xFFFFFFFF00000000)
        anchors |= np.arange(start, start + len(anchors), dtype=np.uint64)  # the leftmost of equal ones wins
        reach, span = 1, WINDOW - size + 1
        while reach < span:
            step = min(reach, span - reach)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            reach += step
        block[:] = anchors
    return found


def _pieces(texts: list[bytes], common: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """What ``_fragments`` finds, for some texts after the other, so that arrays with a number for each byte stay small."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    cuts = np.append(_heads(begins // PIECE_BYTES), len(texts))
    for i, j in zip(cuts[:-1], cuts[1:]):
        own = data[begins[i]:begins[j - 1] + sizes[j - 1]]
        windows = np.maximum(sizes[i:j] - WINDOW + 1, 0)
        starts, text = _ranges(begins[i:j] - begins[i], windows), np.repeat(np.arange(i, j), windows)
        anchor = _anchors(own, ANCHORS[0])[starts]
        at = np.arange(len(starts))
        for size, avoid in zip(ANCHORS[1:], common):
            first = _heads(anchor[at])
            at = at[np.repeat(np.isin(anchor[at[first]] >> np.uint64(32), avoid), np.diff(np.append(first, len(at))))]
            if not len(at):
                break
            anchor[at] = _anchors(own, size)[starts[at]]
        first = _heads(anchor)
        length = np.diff(np.append(first, len(anchor))) + WINDOW - 1
        yield anchor[first] >> np.uint64(32), text[first], starts[first] + begins[i] - begins[text[first]], length, starts[first] + begins[i]


def _fragments(texts: list[bytes], common: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Anchor hash, text number, first byte and size of each fragment, and its first byte in the joined texts.

    ``common`` has the anchor hashes to avoid, for each length but the last.
    """
    return tuple(map(np.concatenate, zip(*_pieces(texts, common))))


def common_anchors(rows: DataFrame, total: int) -> list[np.ndarray]:
    """Hashes of the anchors, for each length but the last, whose fragments would overfill a group."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, "text"):
            avoid: list[np.ndarray] = []
            for i in range(len(ANCHORS) - 1):
                anchors, _, _, sizes, _ = _fragments(texts, avoid)
                values, which = np.unique(anchors, return_inverse=True)
                weights = np.bincount(which, sizes, len(values)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), i)), pa.array(values.astype(np.int64)), pa.array(weights)], ["i", "anchor", "bytes"])
                avoid.append(values)

    most = max(GROUP_BYTES, LEAST_SHARE * 3 * total) * SAMPLE
    found = (rows.sample(SAMPLE, seed=1).mapInArrow(weigh, "i bigint, anchor bigint, bytes bigint")
             .groupBy("i", "anchor").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > most).toPandas())
    return [found["anchor"][found["i"] == i].to_numpy(np.uint64) for i in range(len(ANCHORS) - 1)]


def _known(ids: np.ndarray, sizes: np.ndarray, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which fragments equal one of a smaller id among these."""
    h = _hashes(data, WINDOW)  # the first and the last window cover a whole fragment
    whole = h[at] * _MIX + h[at + sizes - WINDOW] + sizes.astype(np.uint64)
    order = np.lexsort((ids, whole))
    heads = _heads(whole[order])
    known = np.empty(len(ids), bool)
    known[order] = ids[order] > np.repeat(ids[order][heads], np.diff(np.append(heads, len(ids))))
    return known


_FRAGMENT = {"ids": np.int64, "versions": np.int64, "starts": np.int32, "sizes": np.uint8}
_SENT = {**_FRAGMENT, "parts": np.int32}


def _schema(columns: dict[str, type]) -> str:
    return "place bigint, fragments bigint, bytes bigint, " + ", ".join(f"{c} binary" for c in (*columns, "text"))


def _planes(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second ones, and so on, which packs better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes() if values.itemsize > 1 else values.tobytes()


def _joined(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes from each start on, as many as its length says."""
    ends, step = starts + lengths, 10_000
    return np.frombuffer(b"".join([
        b"".join([data[a:b] for a, b in zip(starts[i:i + step].tolist(), ends[i:i + step].tolist())])
        for i in range(0, len(starts), step)]), np.uint8)


def _packets(place: np.ndarray, values: dict[str, np.ndarray], columns: dict[str, type], text: np.ndarray,
             lengths: np.ndarray, level: int) -> pa.RecordBatch:
    """One row for each series of fragments with the same place; ``text`` joins theirs, of these lengths."""
    codec = pa.Codec("zstd", compression_level=level)
    bounds = np.append(_heads(place), len(place))
    ends = np.append(0, np.cumsum(lengths, dtype=np.int64))[bounds]
    arrays = [(values[c].astype(kind), bounds) for c, kind in columns.items()] + [(text, ends)]
    packed = [pa.array([codec.compress(_planes(array[a:b]), asbytes=True) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
              for array, cuts in arrays]
    return pa.RecordBatch.from_arrays(
        [pa.array(place[bounds[:-1]]), pa.array(np.diff(bounds)), pa.array(np.diff(ends)), *packed],
        ["place", "fragments", "bytes", *columns, "text"])


def _layout(total: int) -> tuple[int, int]:
    """The number of bins for ``total`` bytes of text, and of groups in each."""
    fragments = 3 * total  # neighbours overlap, so that they have about three times the text
    bins = max(BINS, fragments // BIN_BYTES)
    return bins, max(1, -(-fragments // (GROUP_BYTES * bins)))


def _send(bins: int, parts: int, common: list[np.ndarray]):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            if sum(map(len, texts)) < WINDOW:
                continue
            anchor, text, start, size, at = _fragments(texts, common)
            if not len(anchor):
                continue
            mixed = anchor * _MIX >> np.uint64(20)
            place = (mixed % np.uint64(bins)).astype(np.int64)
            part = (mixed // np.uint64(bins) % np.uint64(parts)).astype(np.int64)
            ids, versions = (rows.column(c).to_numpy(zero_copy_only=False)[text] for c in ("doc_id", "version"))
            data = b"".join(texts)
            known = _known(ids, size, np.frombuffer(data, np.uint8), at)
            # Known repeats travel in a row of their own, without text.
            place[known], lengths = place[0], np.where(known, 0, size)
            values = {"ids": ids, "versions": versions, "starts": start, "sizes": size, "parts": part}
            order = np.lexsort((part, place, known))
            for some in np.split(order, [np.count_nonzero(~known)]):
                if len(some):
                    yield _packets(place[some], {c: v[some] for c, v in values.items()}, _SENT,
                                   _joined(data, at[some], lengths[some]), lengths[some], PACK_LEVEL)

    return send


def _unpacked(rows: pa.Table, column: str) -> np.ndarray:
    kind, counts = np.dtype(_SENT.get(column, np.uint8)), rows.column("bytes" if column == "text" else "fragments").to_pylist()
    values = [pa.decompress(x, n * kind.itemsize, "zstd", asbytes=True) for x, n in zip(rows.column(column).to_pylist(), counts)]
    if kind.itemsize > 1:
        values = [np.frombuffer(value, np.uint8).reshape(kind.itemsize, -1).T.tobytes() for value in values]
    return np.frombuffer(b"".join(values), kind)


def _split(parts: int):
    """Deal the fragments of whole bins to their groups."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in text_slices(batches, "text", SPLIT_BYTES, "bytes"):
            with_text = pc.greater(rows.column("bytes"), 0)
            yield rows.filter(pc.invert(with_text)).drop_columns(["parts"])
            sent = pa.Table.from_batches([rows.filter(with_text)])
            if len(sent):
                values = {c: _unpacked(sent, c) for c in _SENT}
                place = np.repeat(sent.column("place").to_numpy(), sent.column("fragments").to_numpy()) * parts + values["parts"]
                ends = np.append(0, np.cumsum(values["sizes"], dtype=np.int64))
                # Packets are sorted by part, so what moves are series of fragments.
                first = _heads(place)
                after = np.append(first[1:], len(place))
                order = np.argsort(place[first], kind="stable")
                first, after = first[order], after[order]
                text = _joined(_unpacked(sent, "text").tobytes(), ends[first], ends[after] - ends[first])
                moved = _ranges(first, after - first)
                yield _packets(place[moved], {c: v[moved] for c, v in values.items()}, _FRAGMENT, text, values["sizes"][moved], 1)

    return split


def _stretches(ids: np.ndarray, versions: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """One row for each series of stretches that overlap or touch."""
    apart = (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1]) | (starts[1:] > ends[:-1]) | (starts[1:] < starts[:-1])
    first, last = (np.append(True, apart), np.append(apart, True)) if len(ids) else (slice(0), slice(0))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[first]), pa.array(versions[first]), pa.array(starts[first].astype(np.int32)), pa.array(ends[last].astype(np.int32))],
        ["doc_id", "version", "start", "end"])


def _repeats(rows: pa.Table) -> pa.RecordBatch:
    """The stretches of one group's fragments that documents with smaller ids have too."""
    ids, versions, starts, sizes, data = (_unpacked(rows, column) for column in (*_FRAGMENT, "text"))
    sizes = sizes.astype(np.int64)
    windows = sizes - WINDOW + 1
    fragment = np.repeat(np.arange(len(sizes)), windows)
    h = _hashes(data, WINDOW)[_ranges(np.cumsum(sizes) - sizes, windows)]
    order = np.argsort(h)
    heads = _heads(h[order])
    least = np.minimum.reduceat(ids[fragment[order]], heads)
    earlier = np.empty(len(h), bool)
    earlier[order] = np.repeat(least, np.diff(np.append(heads, len(h)))) < ids[fragment[order]]
    at = np.flatnonzero(earlier)
    begin = _ranges(starts.astype(np.int64), windows)[at]
    return _stretches(ids[fragment[at]], versions[fragment[at]], begin, begin + WINDOW)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Work through rows sorted by group; a group may go on in the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        with_text = pc.greater(batch.column("bytes"), 0)
        known = pa.Table.from_batches([batch.filter(pc.invert(with_text))])
        ids, versions, starts, sizes = (_unpacked(known, column) for column in _FRAGMENT)
        yield _stretches(ids, versions, starts, starts + sizes)
        batch = batch.filter(with_text)
        group = batch.column("place").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                if held and held[-1].column("place")[0].as_py() != group[a]:
                    yield _repeats(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(a, b - a))
    if held:
        yield _repeats(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, packed in text_slices(batches, "packed", size_col="n_bytes"):
        removed, spans, kept = [], [], []
        for data, size, found in zip(packed, rows.column("n_bytes").to_pylist(), rows.column("found").to_pylist()):
            text = pa.decompress(data, size, "zstd", asbytes=True)
            end, parts, n = 0, [], 0
            for stretch in sorted(found or [], key=lambda s: s["start"]):
                if stretch["start"] > end or not n:
                    parts.append(text[end:stretch["start"]])
                    n += 1
                end = max(end, stretch["end"])
            kept.append(b"".join([*parts, text[end:]]))
            removed.append(len(text) - len(kept[-1]))
            spans.append(n)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("n_bytes"), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _with_versions(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``version``: 0, or a hash of the text where several rows have one ``doc_id``."""
    repeated = materialize(rows.groupBy(F.col("doc_id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("rows"))
                           .where("repeated_id IS NOT NULL AND rows > 1").select("repeated_id"), "repeated-ids")
    if repeated.isEmpty():
        return rows.withColumn("version", F.lit(0).cast("bigint"))
    version = F.when(F.col("repeated_id").isNull(), F.lit(0).cast("bigint")).otherwise(F.xxhash64("text"))
    return rows.join(repeated, F.col("doc_id") == F.col("repeated_id"), "left").select("doc_id", "text", version.alias("version"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its text without what documents with smaller ids have.

    Every byte goes that lies in a 50-byte string which also starts in a
    document with a smaller id, in UTF-8.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed stretches) and ``kept``, the bytes
    left; they may start or end within a character.  Ids are integers.  Rows
    with the same id are judged each by its own text, and not against each
    other.  Rows without an id keep their text and take part in no
    comparison; null texts count as empty.
    """
    rows = _with_versions(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bins, parts = _layout(total)
    compared = rows.where("doc_id IS NOT NULL")
    fragments = compared.mapInArrow(_send(bins, parts, common_anchors(compared, total)), _schema(_SENT))
    repeats = (fragments.repartition("place").mapInArrow(_split(parts), _schema(_FRAGMENT)).sortWithinPartitions("place")
               .mapInArrow(_compare, "doc_id bigint, version bigint, start int, end int"))
    found = repeats.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    packed = rows.select(F.struct("doc_id", "version").alias("doc_id"), "text").mapInArrow(
        pack_texts, "doc_id struct<doc_id: bigint, version: bigint>, n_bytes bigint, packed binary")
    return packed.select("doc_id.*", "n_bytes", "packed").join(found, ["doc_id", "version"], "left").select("doc_id", "n_bytes", "packed", "found").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
