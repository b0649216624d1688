"""Vectorised word and shingle hashes of whole texts, computed on the bytes of Arrow columns.

Words are maximal runs of characters other than space and the ASCII controls 9 to 13. In
UTF-8 those are single bytes, so words can be found without decoding. A word's hash is a
polynomial over its bytes, taken from one running sum over the text, then scrambled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Bytes of text whose per-byte values are held in memory at a time.
BLOCK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every input bit affects every output bit."""
    x = np.array(x, dtype=np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(n: int, salt: int) -> np.ndarray:
    """``n`` fixed, well-spread odd 64-bit numbers."""
    return scramble(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 32)) | np.uint64(1)


EXACT_CASE = seeds(256, 1)
LOWER_CASE = EXACT_CASE.copy()
LOWER_CASE[65:91] = EXACT_CASE[97:123]
BASE = 0x9E3779B97F4A7C15
PLACES = seeds(SHINGLE_WORDS, 2)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``BLOCK_BYTES``; one longer text is a run of its own.

    Yields the first row's number, the bytes of the run and the row bounds in them. Null
    texts count as empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, side="right")) - 1)
        j = min(j, len(column))
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the number of words before each row bound."""
    inside = ~IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    opens = bounds[bounds < len(data)]
    first[opens] = inside[opens]
    closes = bounds[bounds > 0] - 1
    last[closes] = inside[closes]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """64-bit hash of each word; ``letters`` is ``EXACT_CASE`` or ``LOWER_CASE``."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        size = int(ends[j - 1] - low)
        up, down = _powers(BLOCK_BYTES if size <= BLOCK_BYTES else size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(letters[data[low : low + size]] * up[:size], out=sums[1:])
        s = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[s]) * down[s]
        i = j
    return scramble(out)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hash of every run of five words; fewer words make one shingle, no words none."""
    n = len(words)
    if n == 0:
        return words
    if n < SHINGLE_WORDS:
        return scramble(np.sum(words * PLACES[:n], keepdims=True, dtype=np.uint64) + np.uint64(n))
    total = np.zeros(n - SHINGLE_WORDS + 1, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        total += words[k : n - SHINGLE_WORDS + 1 + k] * PLACES[k]
    return scramble(total)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, letters A to Z taken as lower case."""
    for _, data, bounds in text_slices(column):
        starts, ends, upto = word_spans(data, bounds)
        hashes = word_hashes(data, starts, ends, LOWER_CASE)
        for a, b in zip(upto[:-1], upto[1:]):
            found = np.sort(shingles(hashes[a:b]))
            yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found
