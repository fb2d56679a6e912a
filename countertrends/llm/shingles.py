"""Hashed word shingles of many texts at once.

Words are runs of characters other than ASCII white space, after
lower-casing A-Z.  A shingle is a number of consecutive words; a text with
fewer words has all of them as its one shingle, and a text without words
has none.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_COORDINATE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes (uint64) of each text."""
    clean = [b" ".join(text.lower().split()) for text in texts]
    counts = np.array([text.count(b" ") + 1 if text else 0 for text in clean])
    data = np.frombuffer(b" ".join(text for text in clean if text) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    # With prefix sums of byte * base ** position, any stretch is hashed by one subtraction.
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * powers)))
    shifts = np.cumprod(np.full(len(data), _INVERSE, np.uint64))
    sets, first = [], 0
    for n in counts.tolist():
        many = max(1, n - words + 1) if n else 0
        start = starts[first:first + many]
        end = ends[first + min(n, words) - 1:first + n] if n else start
        sets.append(np.unique(_mixed((prefix[end] - prefix[start]) * shifts[start])))
        first += n
    return sets


def signatures(sets: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """MinHash values (int32, one row per set) and two 64-bit sums that tell sets apart.  No set may be empty."""
    every = np.concatenate(sets)
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    rows = np.empty((len(sets), size), np.int32)
    for i in range(size):
        values = _mixed(every * _COORDINATE[i]) >> np.uint64(33)
        rows[:, i] = np.minimum.reduceat(values, offsets)
    keys = np.stack([np.add.reduceat(every, offsets), np.add.reduceat(_mixed(every), offsets)])
    return rows, keys.view(np.int64)


def parity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """``size`` words of 64 bits (one row per word, one column per set), each bit the parity of the shingles that fall on it.

    The bits in which two sketches differ are at most as many as the
    shingles that only one of the sets has.  No set may be empty.
    """
    every = np.concatenate(sets)
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    bits, word = np.uint64(1) << (every & np.uint64(63)), (every >> np.uint64(6)) % np.uint64(size)
    return np.stack([np.bitwise_xor.reduceat(np.where(word == w, bits, np.uint64(0)), offsets) for w in range(size)]).view(np.int64)
