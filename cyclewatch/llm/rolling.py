"""Rabin-Karp hashes of byte and word windows, for a whole buffer at once.

With an odd base, every power has an inverse modulo 2**64. The hash of any
window is then a difference of two prefix sums, moved back to the same power.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = {BASE: np.ones(1, np.uint64), pow(BASE, -1, 2**64): np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        steps = np.full(max(count, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:count]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; different inputs stay different."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Rolling:
    """Hashes of any stretches of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])
        self.back = powers(pow(BASE, -1, 2**64), len(values) + 1)

    def each(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` values."""
        return mixed((self.sums[width:] - self.sums[:-width]) * self.back[:len(self.sums) - width])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def of_bytes(buffer: np.ndarray) -> Rolling:
    return Rolling(_BYTES[buffer])


def words(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space."""
    inside = np.zeros(len(buffer) + 2, np.int8)
    inside[1:-1] = ~_SPACE[buffer]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` positions at least one of the stretches covers."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(steps[:length]) > 0
