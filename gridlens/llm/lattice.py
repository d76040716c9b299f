"""Segmentations of words into pieces of a fixed vocabulary.

The lattice of a word has an edge for every substring that is a piece. Words
are handled in bulk: all substrings of bounded length are hashed, joined to
the piece table by equality, and the edges of each word are folded from left
to right, either summing the probability of every segmentation or keeping
the best one.
"""

from __future__ import annotations

import numpy as np

from gridlens.llm.textblocks import mix

#: Longer words are cut into parts of this many characters, which bounds the arrays.
WORD_CHARS = 32
_STEP = np.uint64(0x100000001B3)
_SLOTS = 1 << 20
_SLOT_SHIFT = np.uint64(44)


class PieceTable:
    """Equality lookup from substrings to piece numbers."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces))
        self.size = len(pieces)
        hashes = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            h = 0
            for c in piece:
                h = (h * int(_STEP) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
            hashes[i] = h
        hashes = mix(hashes)
        order = np.argsort(hashes, kind="stable")
        self.hashes = np.append(hashes[order], np.uint64(0))
        self.ids = np.append(order, -1).astype(np.int32)
        slots = (self.hashes[:-1] >> _SLOT_SHIFT).astype(np.int64)
        count = np.bincount(slots, minlength=_SLOTS)
        self.first = np.where(count > 0, np.cumsum(count) - count, self.size).astype(np.int32)
        self.crowded = count > 1
        self.most = int(count.max())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece number by hash, -1 where there is none."""
        hashes = mix(hashes).ravel()
        slots = (hashes >> _SLOT_SHIFT).astype(np.int64)
        at = self.first[slots]
        found = np.where(self.hashes[at] == hashes, self.ids[at], np.int32(-1))
        rest = np.flatnonzero(self.crowded[slots])
        for step in range(1, self.most):
            next_at = np.minimum(at[rest] + step, self.size)
            hit = self.hashes[next_at] == hashes[rest]
            found[rest[hit]] = self.ids[next_at[hit]]
        return found


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of code points, padded with zeros, and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    wide = int(lengths.max(initial=0))
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    grid = np.zeros((len(words), wide), np.uint32)
    grid[np.arange(wide) < lengths[:, None]] = flat
    return grid, lengths


def edges(grid: np.ndarray, table: PieceTable) -> list[np.ndarray]:
    """By length - 1: the piece that starts at each position and has this length, or -1."""
    found, h = [], np.zeros(grid.shape, np.uint64)
    for length in range(1, min(table.longest, grid.shape[1]) + 1):
        n = grid.shape[1] - length + 1
        h = h[:, :n] * _STEP + grid[:, length - 1 :] + np.uint64(1)
        ids = np.full(h.shape, -1, np.int32)
        inside = grid[:, length - 1 :] > 0
        ids[inside] = table.find(h[inside])
        found.append(ids)
    return found


def total_probability(
    found: list[np.ndarray], lengths: np.ndarray, chances: np.ndarray, unknown: float
) -> np.ndarray:
    """Probability of each word under each model, summed over all segmentations.

    ``chances`` has a row for each piece and a column for each model, and a
    last row of zeros for "no piece". A character that is no piece by itself
    has the chance ``unknown``. Returns prefix probabilities by word, position
    and model; the word's own is at its length.
    """
    n, wide = found[0].shape
    reach = np.zeros((n, wide + 1, chances.shape[1]))
    reach[:, 0] = 1
    for end in range(1, wide + 1):
        for length in range(1, min(end, len(found)) + 1):
            piece = found[length - 1][:, end - length]
            if length == 1:
                reach[:, end] = reach[:, end - 1] * np.maximum(chances[piece], unknown)
                continue
            rows = np.flatnonzero(piece >= 0)
            reach[rows, end] += reach[rows, end - length] * chances[piece[rows]]
    return reach


def best_path(
    found: list[np.ndarray], lengths: np.ndarray, scores: np.ndarray, unknown: float
) -> tuple[np.ndarray, np.ndarray]:
    """Length and piece of the last edge on the best path to each position (0 and -1 at 0).

    The best path has the highest sum of scores; of equal sums, the one with
    the shorter last piece. A character that is no piece scores ``unknown``.
    """
    n, wide = found[0].shape
    best = np.full((n, wide + 1), -np.inf)
    best[:, 0] = 0
    last = np.zeros((n, wide + 1), np.int8)
    used = np.full((n, wide + 1), -1, np.int32)
    for end in range(1, wide + 1):
        for length in range(1, min(end, len(found)) + 1):
            piece = found[length - 1][:, end - length]
            if length == 1:
                best[:, end] = best[:, end - 1] + np.where(piece >= 0, scores[piece], unknown)
                last[:, end] = 1
                used[:, end] = piece
                continue
            rows = np.flatnonzero(piece >= 0)
            value = best[rows, end - length] + scores[piece[rows]]
            better = value > best[rows, end]
            rows = rows[better]
            best[rows, end] = value[better]
            last[rows, end] = length
            used[rows, end] = piece[rows]
    return last, used
