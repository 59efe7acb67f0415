"""Suffix sorting by induction, with the waiting suffixes in queues on disk.

The text is split at its local minima (LMS positions). Their order, found by
recursion on the names of the pieces between them, induces the order of all
other suffixes: a suffix waits in a priority queue under its first symbol and
its turn of arrival, and on leaving it passes its rank on to the suffix one
position before it. Suffixes leave in bulk, as many at once as cannot overtake
each other, so that each step is an array operation.
"""

from __future__ import annotations

import tempfile

import numpy as np

_IN_MEMORY = 1 << 16  # bytes of a queue's range that wait in memory before they go to disk
_SPREAD = 4  # a text of n symbols has sqrt(n) / _SPREAD ranges


def _order(keys: np.ndarray) -> np.ndarray:
    """A stable sorting order; close keys are sorted by their digits, which takes linear time."""
    if len(keys) > 64:
        low = keys.min()
        if keys.max() - low < 1 << 16:
            keys = (keys - low).astype(np.uint16)
    return np.argsort(keys, kind="stable")


class _Queue:
    """Suffix positions by symbol, first come first served; full ranges of symbols go to disk."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        counts = np.bincount(symbols)
        step = int(_SPREAD * len(symbols) ** 0.5) + 1
        self.range_of = (np.cumsum(counts) - counts) // step
        _, self.range_of = np.unique(self.range_of, return_inverse=True)
        n = int(self.range_of[-1]) + 1 if len(counts) else 0
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(n)]
        self.sizes = [0] * n
        self.files: list = [None] * n

    def push(self, positions: np.ndarray) -> None:
        if not len(positions):
            return
        to = self.range_of[self.symbols[positions]]
        order = _order(to)
        positions, to = positions[order], to[order]
        bounds = [0, *(np.flatnonzero(to[1:] != to[:-1]) + 1).tolist(), len(to)]
        for start, end in zip(bounds, bounds[1:]):
            at = to[start]
            self.waiting[at].append(positions[start:end])
            self.sizes[at] += 8 * (end - start)
            if self.sizes[at] > _IN_MEMORY:
                self.files[at] = self.files[at] or tempfile.TemporaryFile()
                np.concatenate(self.waiting[at]).tofile(self.files[at])
                self.waiting[at], self.sizes[at] = [], 0

    def pop_range(self, at: int) -> np.ndarray:
        parts, file = self.waiting[at], self.files[at]
        if file:
            file.seek(0)
            parts = [np.fromfile(file, dtype=np.int64), *parts]
            file.close()
        self.waiting[at], self.files[at] = [], None
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def _induce(symbols: np.ndarray, wanted: np.ndarray, seeds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Order all ``wanted`` positions by induction from the ordered ``seeds``.

    A position leaves after those of smaller symbols, wanted ones before seeds
    of the same symbol. If its predecessor is wanted, that one queues up.
    """
    queue, seeded = _Queue(symbols), _Queue(symbols)
    queue.push(first)
    seeded.push(seeds)
    passes = np.concatenate([[False], wanted[:-1]])  # positions whose predecessor is wanted
    out = []
    for at in range(len(queue.waiting)):
        mine = [queue.pop_range(at), seeded.pop_range(at)]
        pending = np.concatenate(mine)
        keys = 2 * symbols[pending] + np.repeat([0, 1], [len(m) for m in mine])
        order = _order(keys)
        pending, keys = pending[order], keys[order]
        while len(pending):
            going = np.flatnonzero(passes[pending])
            before = pending[going] - 1
            back = queue.range_of[symbols[before]] == at
            cut = len(pending)
            if back.any():
                # what arrives under a key goes behind all that wait there already, but before larger keys
                arriving = np.minimum.accumulate(2 * symbols[before[back]])
                late = np.maximum(going[back], np.searchsorted(keys, arriving, side="right")).min()
                if late < cut:
                    cut = np.searchsorted(keys, keys[late])
                    leaves = going < cut
                    before, back = before[leaves], back[leaves]
            out.append(pending[:cut][keys[:cut] % 2 == 0])
            queue.push(before[~back])
            pending, keys = pending[cut:], keys[cut:]
            if back.any():
                pending = np.concatenate([pending, before[back]])
                keys = np.concatenate([keys, 2 * symbols[before[back]]])
                order = _order(keys)
                pending, keys = pending[order], keys[order]
    return np.concatenate(out) if out else np.zeros(0, dtype=np.int64)


def _name_pieces(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers for pieces of text in sorted order; equal pieces get equal numbers."""
    lengths = ends - starts
    same = lengths[1:] == lengths[:-1]
    open_, offset = np.flatnonzero(same), 0
    while len(open_):
        differ = symbols[starts[open_] + offset] != symbols[starts[open_ + 1] + offset]
        same[open_[differ]] = False
        offset += 1
        open_ = open_[~differ]
        open_ = open_[lengths[open_] > offset]
    return np.concatenate(([0], np.cumsum(~same)))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (non-negative integers), smallest first.

    The end of the text counts as smaller than every symbol.
    """
    symbols = np.asarray(symbols, dtype=np.int32)
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    # a suffix rises (is smaller than the next one) if its first change of symbol goes up
    change = np.append(np.flatnonzero(symbols[1:] != symbols[:-1]), n - 1)
    up = np.append(symbols[change[:-1]] < symbols[change[:-1] + 1], False)
    rises = np.repeat(up, np.diff(change, prepend=-1))
    minima = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    last = np.array([n - 1])

    def from_seeds(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        falling = _induce(symbols, ~rises, seeds, last)
        flipped = symbols.max() - symbols
        return falling, _induce(flipped, rises, falling[::-1], np.zeros(0, dtype=np.int64))[::-1]

    if len(minima) > 1:
        _, rising = from_seeds(minima[_order(symbols[minima])])
        is_minimum = np.zeros(n, dtype=bool)
        is_minimum[minima] = True
        ordered = rising[is_minimum[rising]]
        number = np.zeros(n, dtype=np.int64)
        number[minima] = np.arange(len(minima))
        ends = np.append(minima[1:] + 1, n)  # a piece holds the first symbol of the next one
        names = _name_pieces(symbols, ordered, ends[number[ordered]])
        if names[-1] + 1 == len(minima):
            minima = ordered
        else:
            reduced = np.empty(len(minima), dtype=np.int64)
            reduced[number[ordered]] = names
            minima = minima[suffix_array(reduced)]
    falling, rising = from_seeds(minima)
    both = np.concatenate([falling, rising])
    keys = 2 * symbols[both] + np.repeat([0, 1], [len(falling), len(rising)])
    return both[_order(keys)]
