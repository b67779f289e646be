"""Vectorised hashes of words and byte windows of one text.

One cumulative sum over a text gives the 64-bit hash of any of its spans in
constant time: byte ``i`` adds ``value[byte] * base**i`` (modulo 2**64), and a
span's share is shifted back by its start, so equal bytes hash alike wherever
they stand.  Memory is about 24 bytes for each byte of the longest text.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 5
_rng = np.random.Generator(np.random.PCG64(20240229))
_VALUES = _rng.integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n``."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 16)
        for slot, factor in enumerate((_BASE, pow(_BASE, -1, 2 ** 64))):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[slot] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all inputs."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


class SpanHashes:
    """Hashes of spans of one byte string."""

    def __init__(self, raw: bytes):
        self.data = np.frombuffer(raw, np.uint8)
        power, self._inverse = _power_tables(len(raw) + 1)
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * power[:len(raw)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the window of ``length`` bytes at every start."""
        n = len(self.data) - length + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def word_spans(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs without separator bytes."""
    edges = np.flatnonzero(np.diff(~separators[data], prepend=False, append=False))
    return edges[0::2], edges[1::2]


def word_hashes(raw: bytes, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """Hashes of the words of a text in order, ASCII letters lower-cased."""
    spans = SpanHashes(raw.lower())
    return spans.of(*word_spans(spans.data, separators))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text counts as one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n])
    return out
