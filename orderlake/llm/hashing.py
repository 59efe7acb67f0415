"""Hashes of all words, and of all runs of words, of a text as array operations."""

from __future__ import annotations

import re

import numpy as np

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOLS = np.random.default_rng(35).integers(0, 2**64, size=256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C13
_STEP = 1 << 20  # bytes of a text that are taken at a time


class _Powers:
    """The powers of a base modulo 2^64, as many as were ever asked for."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        if n > len(self.known):
            self.known = np.full(1 << n.bit_length(), self.base)
            self.known[0] = 1
            np.multiply.accumulate(self.known, out=self.known)
        return self.known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(pow(_BASE, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number, so that sums of hashes hold no pattern."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text, which ASCII white space parts."""
    found, at = [], 0
    while at < len(text):
        cut = _SPACE.search(text, at + _STEP)
        end = cut.start() if cut else len(text)
        data = np.frombuffer(text, dtype=np.uint8, count=end - at, offset=at)
        inside = np.concatenate(([False], ~_IS_SPACE[data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if len(starts):
            letters = np.flatnonzero(inside[1:-1])
            powers = _UP(int(lengths.max()))
            values = _SYMBOLS[data[letters]] * powers[letters - np.repeat(starts, lengths)]
            found.append(_mix(np.add.reduceat(values, np.cumsum(lengths) - lengths)))
        at = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` words, by their first word."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(words * _UP(len(words)))))
    return _mix((sums[size:] - sums[:-size]) * _DOWN(len(words) - size + 1))
