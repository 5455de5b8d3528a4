"""Rolling hashes over whole arrays, and the smallest hash of every window."""

from __future__ import annotations

import functools

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_BACK = pow(_ODD, -1, 2**64)
#: Powers that a Python worker keeps; longer arrays get their own for as long as they are looked at.
KEPT = 1 << 20


def _power_rows(n: int) -> np.ndarray:
    """The powers of the base and of its inverse, from 0 to n at least."""
    return _kept_powers() if n < KEPT else _powers(n + 1)


def _powers(size: int) -> np.ndarray:
    steps = np.empty((2, size), np.uint64)
    steps[0], steps[1], steps[:, 0] = _ODD, _BACK, 1
    return np.cumprod(steps, axis=1, dtype=np.uint64)


@functools.cache
def _kept_powers() -> np.ndarray:
    return _powers(KEPT)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each hash's information over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Rolling:
    """Hashes of any slices of one array of values (unsigned 64-bit, well spread)."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        up, self._down = _power_rows(n)
        self._sums = np.empty(n + 1, np.uint64)
        self._sums[0] = 0
        np.cumsum(values * up[:n], out=self._sums[1:])

    def every(self, width: int) -> np.ndarray:
        """The hash of each slice of that width."""
        n = len(self._sums) - width
        return mixed((self._sums[width:] - self._sums[:n]) * self._down[:n])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])


def smallest_of_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` hashes, the place of the smallest; of equal ones the rightmost."""
    low = np.uint64(0xFFFFFFFF)
    best = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
    done = 1
    while done < width:
        step = min(done, width - done)
        best = np.minimum(best[:-step], best[step:])
        done += step
    return (low - (best & low)).astype(np.int64)
