"""64-bit names of substrings, and anchors that equal substrings share.

A name is a polynomial hash, so that of any substring follows from two prefix
sums.  An anchor is the place in a window whose short prefix has the lowest
mixed name: windows with equal bytes have theirs at the same place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes that a repeated string has at least.
LEAST = 200

#: Bytes named at an anchor.
SHORT = 32

#: Bytes that all windows of one run have in common; half-way between the two above.
CORE = (LEAST + SHORT) // 2

#: Window starts handled at a time, which bounds memory for very long texts.
_STRETCH = 1 << 19

#: Values of the bytes in names, and in names that serve as a second opinion.
BYTES, OTHER_BYTES = np.random.default_rng(7).integers(1, 1 << 63, (2, 256), np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.array([pow(_BASE, i, 1 << 64) for i in range(1 << 12)], np.uint64)
_INVERSES = np.array([pow(_BASE, -i, 1 << 64) for i in range(1 << 12)], np.uint64)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, extended when a longer text comes."""
    global _POWERS, _INVERSES
    while len(_POWERS) < size:
        n = len(_POWERS)
        step, back = (np.uint64(pow(_BASE, k, 1 << 64)) for k in (n, -n))
        _POWERS = np.concatenate((_POWERS, _POWERS * step))
        _INVERSES = np.concatenate((_INVERSES, _INVERSES * back))
    return _POWERS, _INVERSES


def mixed(names: np.ndarray) -> np.ndarray:
    """Names with their bits spread, for comparing and dealing out."""
    x = (names ^ names >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Names:
    """Names of the substrings of one stretch of bytes."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTES) -> None:
        powers, self.inverses = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Names of the substrings [start, end)."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def all(self, size: int) -> np.ndarray:
        """Names of all substrings of ``size`` bytes."""
        n = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:n]) * self.inverses[:n])


def _window_lows(keys: np.ndarray, width: int) -> np.ndarray:
    """The lowest key of every ``width`` neighbouring ones."""
    blocks = -(-len(keys) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(low, high, core, whole) for runs of windows that share an anchor and a core.

    Every window starting at low..high contains the ``CORE`` bytes named by
    ``core``: those that end with the anchor's bytes, or those that begin there.
    ``whole`` names all bytes of these windows and their place around the
    anchor, so equal values mean that the windows are equal one by one.
    """
    width = LEAST - SHORT + 1
    reach = CORE - SHORT
    for begin in range(0, len(data) - LEAST + 1, _STRETCH):
        names = Names(data[begin : begin + _STRETCH + LEAST - 1])
        short = names.all(SHORT)
        place = np.arange(len(short), dtype=np.uint64)
        lows = _window_lows(short >> np.uint64(24) << np.uint64(24) | place, width)
        at = (lows & np.uint64((1 << 24) - 1)).astype(np.int64)
        early = np.arange(len(at)) <= at - reach
        cuts = np.flatnonzero((np.diff(at) != 0) | np.diff(early)) + 1
        low, high = np.append(0, cuts), np.append(cuts - 1, len(at) - 1)
        at, early = at[low], early[low]
        first = np.where(early, at - reach, at)
        core = names.of(first, first + CORE) ^ early.astype(np.uint64)
        shape = ((at - low) * 256 + high - low).astype(np.uint64)
        yield begin + low, begin + high, core, mixed(names.of(low, high + LEAST) + shape)
