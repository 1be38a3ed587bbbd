"""Words, lines and shingles of whole batches of texts as numpy arrays.

A batch of texts is one byte buffer.  Word limits, hashes of words and lines, and
shingles of several words come from a few array operations over that buffer, so no
Python code runs per word.  Words are runs of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Texts are taken in slices of about this many bytes, which stay in the CPU's cache.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CODES_LOWER = _CODES.copy()
_CODES_LOWER[65:91] = _CODES[97:123]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a multiply-xorshift generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(SLICE_BYTES * 2, 1 << int(n + 1).bit_length())
    if size not in _powers:
        if len(_powers) > 1:
            _powers.clear()
        both = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers[size] = (both[0], both[1])
    return _powers[size]


class Texts:
    """The words of a slice of texts.

    ``bounds``: where each text begins in ``data`` (one more entry than texts);
    ``starts``, ``ends``: the bytes of each word; ``first``: each text's first word
    (one more entry than texts).
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1 + column.offset)
        offsets = offsets[column.offset:]
        held = column.buffers()[2]
        self.data = (np.frombuffer(held, np.uint8) if held is not None and held.size
                     else np.zeros(0, np.uint8))[offsets[0]:offsets[-1]]
        self.bounds = offsets - offsets[0]
        inside = ~SPACE[self.data]
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        before[self.bounds] = False
        self.starts = np.flatnonzero(inside & ~before[:-1])
        after = np.zeros(len(inside) + 1, bool)
        after[:-1] = inside
        after[self.bounds] = False
        self.ends = np.flatnonzero(inside & ~after[1:]) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self._codes = _CODES_LOWER if lower else _CODES
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def per_text(self, values: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Sums of ``values`` between consecutive ``limits``."""
        total = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return total[limits[1:]] - total[limits[:-1]]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal ranges have equal hashes."""
        powers, inverse = _power_table(len(self.data))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(self._codes[self.data] * powers[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each run of ``width`` words within a text, and each run's first word."""
        words = self.word_hashes()
        if len(words) < width:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        run = np.zeros(len(words) - width + 1, np.uint64)
        for k in range(width):
            run *= np.uint64(0xD6E8FEB86659FD93)
            run += words[k:len(words) - width + 1 + k]
        fits = np.ones(len(run), bool)
        for k in range(1, width):
            late = self.first[1:-1] - k
            fits[late[(late >= 0) & (late < len(run))]] = False
        at = np.flatnonzero(fits)
        # A text of fewer words than ``width`` holds no run, also between two limits.
        owner = np.searchsorted(self.first, at, side="right") - 1
        whole = at + width <= self.first[owner + 1]
        return mix(run[at[whole]]), at[whole]


def slices(column: pa.Array, most: int = SLICE_BYTES,
           rows: int = 1 << 40) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into slices of about ``most`` bytes and at most ``rows`` texts,
    at least one text each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(column):
        done = int(ends[at - 1]) if at else 0
        upto = min(at + rows, max(at + 1, int(np.searchsorted(ends, done + most, side="right"))))
        yield at, column.slice(at, upto - at)
        at = upto
