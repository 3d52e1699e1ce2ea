"""Words of many texts at once, as numpy arrays of byte positions and 64-bit hashes.

Per-word Python loops dominate the cost of text operators on large corpora. These
helpers treat the texts of one Arrow batch as a single byte buffer and find and hash all
words with a few vector operations, so that operators spend their time per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20_240_501)
_BYTE_VALUE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}
_PIECE = 1 << 17

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** [0..n)`` modulo 2**64, kept between calls."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        _POWERS[base] = have = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """All words of a few texts: word ``k`` is ``data[start[k]:end[k]]`` of text ``doc[k]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    """``first[i]`` is the number of the first word of text ``i``; one entry more than texts."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def position(self) -> np.ndarray:
        """Number of each word within its own text."""
        return np.arange(len(self.start)) - np.repeat(self.first[:-1], self.counts)

    def hashes(self, table: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes; ``table`` maps bytes first (e.g. to lower case)."""
        values = _BYTE_VALUE if table is None else _BYTE_VALUE[table]
        out = np.empty(len(self.start), dtype=np.uint64)
        cuts = np.searchsorted(self.start, np.arange(0, len(self.data) + _PIECE, _PIECE))
        for i, j in zip(cuts[:-1], cuts[1:]):  # pieces keep the arrays in the processor's cache
            if i < j:
                base, stop = self.start[i], self.end[j - 1]
                total = np.zeros(stop - base + 1, dtype=np.uint64)
                np.cumsum(values[self.data[base:stop]] * _powers(_BASE, stop - base), out=total[1:])
                at = self.start[i:j] - base
                out[i:j] = (total[self.end[i:j] - base] - total[at]) * _powers(_INVERSE, stop - base)[at]
        return mix(out)


def find_words(texts: list[bytes], separator: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are not separators, in each of the texts."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    gap = separator[data]
    edge = np.flatnonzero(np.diff(gap, prepend=True))
    start, end = edge[0::2], edge[1::2]
    ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts)))
    first = np.concatenate([[0], np.searchsorted(start, ends)])
    return Words(data, start, end, first)


def windows(hashes: np.ndarray, width: int, seed: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive hashes, by its first position."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    factor = np.uint64(_BASE ^ (seed << 1))
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= factor
        out += hashes[k : k + n]
    return mix(out)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def in_blocks(texts: list[bytes], most: int = 1 << 22) -> Iterator[slice]:
    """Runs of texts of about ``most`` bytes each, so that arrays per block stay small.

    A longer single text forms a block of its own.
    """
    begin, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(begin, k)
            begin, size = k, 0
        size += len(text) + 1
    if begin < len(texts):
        yield slice(begin, len(texts))


def kept_text(text: bytes, starts: np.ndarray, removed: np.ndarray) -> bytes:
    """The text without its removed words and the white space behind each of them; ``starts`` are its words' places."""
    edges = np.diff(removed.astype(np.int8), prepend=0)
    leave, resume = starts[edges == 1], starts[edges == -1]
    begins = [0, *resume.tolist()]
    return b"".join(text[a:b] for a, b in zip(begins, [*leave.tolist(), len(text)][: len(begins)]))
