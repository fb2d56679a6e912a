"""SentencePiece BPE encoding and decoding of whole batches.

Texts are cut where no piece reaches across: before the first space of each
run of spaces, and around line feeds.  The strings between the cuts that
are new to a task are joined into one text and indexed by a suffix array.
A binary search for every piece of the vocabulary gives the range of its
occurrences.  These edges are laid out by position, and then relaxed: each
string joins the two neighbouring symbols whose edge has the best score,
until no edge fits.  That gives the ids of the SentencePiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countertrends.llm.texts import text_slices

SPACE = "▁"
INDEX_CHARS = 200_000
REMEMBERED_STRINGS = 300_000
REMEMBERED_CHARS = 32  # longer strings are forgotten after their batch
NONE = np.iinfo(np.int32).max


class PieceCodec:
    """Encodes and decodes texts with the pieces of a SentencePiece BPE model file."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.byte_ids = np.full(256, model.unk_id(), np.int32)
        self.bytes_of = [b""] * len(ids)
        normal = []
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                normal.append(i)
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        # Pieces by falling score: a piece's rank is its priority.
        self.ids = np.array(sorted(normal, key=lambda i: -model.get_score(i)), np.int32)
        self.pieces = [model.id_to_piece(int(i)) for i in self.ids]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.pieces):
            raise ValueError("pieces of this model reach across words or lines")
        self.longest = max(map(len, self.pieces))
        self.letters = np.zeros((len(self.pieces), self.longest), np.uint32)
        for row, piece in zip(self.letters, self.pieces):
            row[:len(piece)] = [ord(c) for c in piece]
        self.sizes = np.array([len(piece) for piece in self.pieces])
        # A piece is early if some better piece starts or ends with it: its joins must happen one by one.
        rank = {piece: r for r, piece in enumerate(self.pieces)}
        self.early = np.zeros(len(self.pieces), bool)
        for r, piece in enumerate(self.pieces):
            for i in range(1, len(piece)):
                for part in (piece[:i], piece[i:]):
                    if rank.get(part, -1) > r:
                        self.early[rank[part]] = True
        self.known: dict[str, bytes] = {}

    def _edges(self, codes: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Rank of the piece that starts at a position and has a length, or NONE; ``left`` is the room to the string's end."""
        alphabet = np.unique(codes)
        bits = int(len(alphabet)).bit_length()
        per_key = 63 // bits
        full = np.uint64((1 << bits) - 1)
        padded = np.concatenate((np.searchsorted(alphabet, codes) + 1, np.zeros(self.longest, np.int64))).astype(np.uint64)
        at = np.minimum(np.searchsorted(alphabet, self.letters), len(alphabet) - 1)
        present = (alphabet[at] == self.letters) | (self.letters == 0)
        usable = np.flatnonzero(present.all(axis=1))
        letters, sizes = (at[usable] + 1).astype(np.uint64), self.sizes[usable]
        keys, low, high = [], [], []
        for start in range(0, self.longest, per_key):
            key = np.zeros(len(codes), np.uint64)
            lo, hi = np.zeros(len(usable), np.uint64), np.zeros(len(usable), np.uint64)
            for i in range(start, start + per_key):
                shift = np.uint64(bits)
                inside = i < sizes
                column = letters[:, min(i, self.longest - 1)]
                lo = (lo << shift) | np.where(inside, column, np.uint64(0))
                hi = (hi << shift) | np.where(inside, column, full)
                suffix = padded[i:i + len(codes)] if i < self.longest else np.uint64(0)
                key = (key << shift) | np.where(i < left, suffix, np.uint64(0))
            keys.append(key)
            low.append(lo)
            high.append(hi)
        suffixes = np.lexsort(keys[::-1])
        ordered = [key[suffixes] for key in keys]
        first, last = _bound(ordered, low, False), _bound(ordered, high, True)
        counts = last - first
        which = np.repeat(np.arange(len(usable)), counts)
        places = suffixes[np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts - first, counts)]
        edges = np.full((len(codes), self.longest + 1), NONE, np.int32)
        edges[places, sizes[which]] = usable[which]
        return edges

    def _learn(self, strings: list[str]) -> None:
        lengths = np.array([len(s) for s in strings])
        codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(lengths)
        owner = np.repeat(np.arange(len(strings)), lengths)
        edges = self._edges(codes, ends[owner] - np.arange(len(codes)))
        starts = np.arange(len(codes))  # of the symbols of strings that may still change
        done = []
        while len(starts):
            string = owner[starts]
            after = np.append(starts[1:], 0)
            after = np.where(np.append(string[1:], -1) == string, after, ends[string])
            reach = np.append(after[1:], 0)
            size = np.where(np.append(string[1:], -1) == string, reach - starts, 0)
            rank = np.where((size > 0) & (size <= self.longest), edges[starts, np.clip(size, 0, self.longest)], NONE)
            heads = np.flatnonzero(np.append(True, string[1:] != string[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(starts))))
            finished = best == NONE
            done.append(np.stack([starts[finished], after[finished]]))
            joins = np.flatnonzero((rank == best) & ~finished)
            # Of joins that overlap, every second one from the left; of an early piece, only the first in its string.
            begins = np.append(True, np.diff(joins) > 1) if len(joins) else np.zeros(0, bool)
            run = np.maximum.accumulate(np.where(begins, np.arange(len(joins)), 0)) if len(joins) else joins
            chosen = (np.arange(len(joins)) - run) % 2 == 0
            first = np.append(True, np.diff(string[joins]) > 0) if len(joins) else chosen
            chosen &= first | ~self.early[best[joins]]
            keep = ~finished
            keep[joins[chosen] + 1] = False
            starts = starts[keep]
        start, end = np.concatenate(done, axis=1)
        order = np.argsort(start)
        start, end = start[order], end[order]
        rank = edges[start, end - start]
        ids = np.where(rank == NONE, -1, self.ids[np.where(rank == NONE, 0, rank)]).astype(np.int32)
        bounds = np.searchsorted(start, np.append(0, ends))
        spelled = set(owner[start[ids < 0]].tolist())
        for i, string in enumerate(strings):
            own = ids[bounds[i]:bounds[i + 1]]
            if i in spelled:
                own = np.concatenate([[x] if x >= 0 else self.byte_ids[list(chr(codes[s]).encode())]
                                      for x, s in zip(own, start[bounds[i]:bounds[i + 1]])]).astype(np.int32)
            self.known[string] = own.tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids (int32) of each text, without begin and end."""
        cut = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n").findall
        parts = [cut(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_STRINGS:
            self.known.clear()
        batch, size = [], 0
        new = set().union(*parts) - self.known.keys()
        for string in new:
            batch.append(string)
            size += len(string)
            if size > INDEX_CHARS:
                self._learn(batch)
                batch, size = [], 0
        if batch:
            self._learn(batch)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in parts]
        for string in new:
            if len(string) > REMEMBERED_CHARS:
                del self.known[string]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def _bound(keys: list[np.ndarray], wanted: list[np.ndarray], after_equal: bool) -> np.ndarray:
    """For each wanted key tuple, how many of the sorted key tuples are smaller (or equal, if ``after_equal``)."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]))
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(keys[0]) - 1)
        before, same = np.zeros(len(low), bool), np.ones(len(low), bool)
        for key, want in zip(keys, wanted):
            found = key[middle]
            before |= same & (found < want)
            same &= found == want
        right = (before | same if after_equal else before) & (low < high)
        low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
    return low


def sentencepiece_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``token_ids`` and ``restored``.

    ``restored`` tells whether decoding the ids gives the text back.  It
    fails only for texts with U+2581, which stands for a space.  Null texts
    count as empty and have no tokens.  ``model_path`` must be readable on
    every executor.
    """
    names = ["doc_id", "n_tokens", "token_ids", "restored"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_path)
        for rows, texts in text_slices(batches, "text"):
            texts = [text.decode() for text in texts]
            ids = codec.encode(texts)
            restored = [codec.decode(i.tolist()) == text for i, text in zip(ids, texts)]
            sizes = np.array([len(i) for i in ids])
            tokens = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes), tokens, pa.array(restored)], names)

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"doc_id {id_type}, n_tokens bigint, token_ids array<int>, restored boolean"))
