"""Finding and removing benchmark passages in documents.

The benchmark's items become one suffix automaton over words.  A document's
words stream through it, and the automaton tells at each word how many of
the last words stand together in some item.  A window is 13 consecutive
words of an item, or all words of a shorter item; the words of every window
that occurs in a document are hits.

The benchmark is read in blocks of bounded size, each with an automaton of
its own.  The hits of a block are written before the next one is sent, so
that a task never holds more than one automaton.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countertrends.llm.texts import text_slices
from countertrends.operators.materialize import materialize

WINDOW_WORDS = 13
BLOCK_BYTES = 4_000_000

# Words are runs of a-z, digits and non-ASCII characters, after lower-casing A-Z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        short: dict[int, set[int]] = defaultdict(set)
        for item_id, words in items:
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                self.owners[tuple(words[i:i + size])].add(item_id)
            state = 0
            for word in words:
                state = self._extend(state, word)
        for words in self.owners:
            if len(words) < window:
                state = 0
                for word in words:
                    state = self.step[state][word]
                short[state].add(len(words))
        # Lengths of the short items that end wherever a state is reached.
        self.short: list[tuple[int, ...]] = [()] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.short[state] = (*self.short[self.link[state]], *sorted(short.get(state, ())))

    def _add(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the longest text in ``state`` plus ``word``, cloned if it also holds longer ones."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def find(self, words: list[bytes]) -> tuple[set[int], set[str]]:
        """Positions of the hit words, and the ids of the items whose windows occur."""
        hits: set[int] = set()
        items: set[str] = set()
        step, link, length, short, window = self.step, self.link, self.length, self.short, self.window
        known = step[0]
        state = matched = 0
        for i, word in enumerate(words):
            if word not in known:
                state = matched = 0
                continue
            while word not in step[state]:
                state = link[state]
                matched = length[state]
            state = step[state][word]
            matched += 1
            if matched >= window or short[state]:
                for size in (*short[state], window):
                    if size <= matched:
                        hits.update(range(i - size + 1, i + 1))
                        items |= self.owners[tuple(words[i - size + 1:i + 1])]
        return hits, items


def cut_words(text: str, hits: set[int]) -> str:
    """``text`` without its hit words and what stands between neighbouring ones."""
    kept, end, cutting = [], 0, False
    for i, word in enumerate(_WORD.finditer(text)):
        if (i in hits) != cutting:
            cutting = not cutting
            if cutting:
                kept.append(text[end:word.start()])
            else:
                end = last
        last = word.end()
    kept.append(text[last if cutting else end:])
    return "".join(kept)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit("")))
    for item_id, text in rows.toLocalIterator():
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: what it shares with the benchmark.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (sorted positions of the
    hit words), ``item_ids`` (text ids of the items with occurring windows;
    a null id reads as an empty one) and ``cut_text``, the text without its
    hit passages, or null where there are none.  Null texts and items have
    no words, and a benchmark without words hits nothing.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"doc_id {id_type}, text string, n_words bigint, hit_words array<int>, item_ids array<string>, "
              "cut_text string")
    out = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                      F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("item_ids"))
    context = docs.sparkSession.sparkContext
    sent = None
    for block in _blocks(benchmark, item_col, item_text_col):
        if sent:
            out = materialize(out.select("doc_id", "text", "hit_words", "item_ids"), "benchmark-hits")
            sent.unpersist()
        sent = context.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            automaton = ItemAutomaton([(i, split_words(t.encode())) for i, t in sent.value], window)
            for rows, texts in text_slices(batches, "text"):
                n_words, all_hits, all_items, cut = [], [], [], []
                before = zip(rows.column("hit_words").to_pylist(), rows.column("item_ids").to_pylist())
                for text, (hits_before, items_before) in zip(texts, before):
                    words = split_words(text)
                    hits, items = automaton.find(words)
                    hits.update(hits_before)
                    n_words.append(len(words))
                    all_hits.append(sorted(hits))
                    all_items.append(sorted(items.union(items_before)))
                    cut.append(cut_words(text.decode(), hits) if hits else None)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text"), pa.array(n_words, pa.int64()),
                     pa.array(all_hits, pa.list_(pa.int32())), pa.array(all_items, pa.list_(pa.string())),
                     pa.array(cut, pa.string())],
                    ["doc_id", "text", "n_words", "hit_words", "item_ids", "cut_text"])

        out = out.select("doc_id", "text", "hit_words", "item_ids").mapInArrow(scan, schema)
    return out.drop("text")


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether hit words make up a twentieth of a document or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
