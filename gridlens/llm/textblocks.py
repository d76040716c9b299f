"""Vectorised access to the bytes of many texts at once.

Arrow hands each task its texts as one run of UTF-8 bytes. The helpers here
cut that run into blocks of a few megabytes (a longer text is a block of its
own) and hash words and byte strings inside a block with NumPy, so operators
that look at every word or byte need no Python loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Block:
    """Rows ``first`` to ``last`` of a batch; row i holds ``data[starts[i]:ends[i]]``."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string or binary column into blocks; null counts as empty."""
    if len(column) == 0:
        return
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(at, at[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + 60_000, len(column))
        lo = at[first]
        yield Block(
            first, last, raw[lo : at[last]], at[first:last] - lo, at[first + 1 : last + 1] - lo
        )
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class Hasher:
    """Hashes of arbitrary slices of one sequence, from one running sum."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(Hasher._powers) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("_powers", _BASE), ("_inverse", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(Hasher, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * Hasher._powers[: n - 1], out=self.sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> Hasher:
        return cls(_BYTE_VALUES[data])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * Hasher._inverse[starts]

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends) + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hash of every run of ``width`` items, by its first position."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * Hasher._inverse[:n])


def runs(inside: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True, none crossing a position in ``cuts``."""
    n = len(inside)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = np.zeros(n + 1, bool)
    ends[1:n] = inside[:-1] & ~inside[1:]
    ends[n] = inside[-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts]
    ends[cuts] |= inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is True for the byte values in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for lo, hi in ranges:
        table[lo : hi + 1] = True
    return table
