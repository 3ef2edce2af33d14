"""Hashes of words and word windows for many texts at once, with NumPy.

Used inside tasks on the Arrow batches of a column of texts. Words are runs of characters
other than ASCII white space, or of chosen bytes; a window never crosses from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that words consist of, unless told otherwise: all but ASCII white space.
_LETTERS = np.ones(256, bool)
_LETTERS[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
#: Bytes of text that are hashed together; a longer text is hashed by itself.
_SLICE = 2 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int = _BASE) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_LETTER = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Words:
    """The words of some texts.

    ``start`` and ``end``: byte positions in ``data``, the texts' joined bytes. ``first``:
    for each text, the number of words before it; one longer than the texts.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False, letters: np.ndarray = _LETTERS):
        self.data = _LOWER[data] if lower else data
        letter = np.concatenate(([False], letters[data], [False]))
        begins, ends = letter[1:-1] & ~letter[:-2], letter[1:-1] & ~letter[2:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        begins[inner] |= letter[1:-1][inner]
        ends[inner - 1] |= letter[1:-1][inner - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, bounds)

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """64-bit hash of each word."""
        if not len(self):
            return np.zeros(0, np.uint64)
        size = self.end - self.start
        head = np.concatenate(([0], np.cumsum(size)[:-1]))
        at = np.arange(size.sum()) - np.repeat(head, size)
        letters = self.data[np.repeat(self.start, size) + at]
        return mixed(np.add.reduceat(_LETTER[letters] * _powers(int(size.max()))[at], head) + size.astype(np.uint64))

    def window_at(self, size: int) -> np.ndarray:
        """Word numbers at which a window of ``size`` words fits into its text."""
        room = np.repeat(self.first[1:], self.counts()) - np.arange(len(self))
        return np.flatnonzero(room >= size)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive words from each word on; the last ``size - 1`` lack."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for weight, i in zip(_powers(size, 0xD6E8FEB86659FD93), range(size), strict=True):
        total += words[i : i + n] * weight
    return mixed(total)


def slices(texts: pa.Array, lower: bool = False, letters: np.ndarray = _LETTERS) -> Iterator[tuple[int, int, Words]]:
    """``(from, to, words)`` for runs of consecutive texts; null counts as empty."""
    binary = texts.fill_null("").cast(pa.large_binary())
    if not len(binary):
        return
    bounds = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < len(binary):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + _SLICE, "right")) - 1)
        yield begin, end, Words(data[bounds[begin] : bounds[end]], bounds[begin : end + 1] - bounds[begin], lower, letters)
        begin = end
