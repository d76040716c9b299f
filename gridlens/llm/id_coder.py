"""Compressed blocks of token ids: adaptive context mixing drives a range coder.

A block is cut into up to ``LANES`` stretches of equal length that advance
together, one id each per step, so every step is a handful of NumPy calls.
All stretches share one model, which starts afresh in every block:

* order 0: how often each id has occurred;
* order 1: the id that last followed the previous one;
* order 2: the id that last followed the previous two.

The chance of an id is a mixture of the three. How much the two predictions
count is learned from how often they held where their contexts had been
about as reliable. Decoding repeats the same integer steps.

Block layout, little-endian: ``HEADER`` (magic, number of ids, number of
possible ids, steps, CRC-32 of the ids as unsigned 32-bit integers), then the
number of 32-bit words of each stretch as unsigned 32-bit integers, then the
words of one stretch after another.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDB1"
HEADER = struct.Struct("<4sIIII")
LANES = 4096
LEAST_STEPS = 128
#: Order 0 follows every step at first, then one in so many.
RENEWAL = 8
#: What one occurrence adds to an id's count, and the sum at which all counts are halved.
GAIN = 24
MOST_COUNTED = 1 << 22
PAIR_SLOTS = 1 << 16
#: How reliable a context has been: never seen, or right so many times in a row.
LEVEL_BITS = 3
LEVELS = 1 << LEVEL_BITS
MOST_ODDS = 64
ID_BITS = 20
MOST_KINDS = 1 << ID_BITS
WORD = np.uint64(32)
LEAST_RANGE = np.uint64(1 << 32)
LOW_HALF = np.uint64(0xFFFFFFFF)


class BlockDamaged(ValueError):
    """The bytes are no block of ids, or their checksum does not match."""


class _Memory:
    """The last successor of each context of one order, and how often in a row it was right."""

    def __init__(self, slots: int):
        self.last = np.zeros(slots, np.int64)

    def look_up(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predicted ids, and their levels: 0 if the context is new, else 1 and the times in a row."""
        last = self.last[at]
        return last & (MOST_KINDS - 1), (last >> ID_BITS) & (LEVELS - 1)

    def learn(self, at: np.ndarray, ids: np.ndarray, level: np.ndarray, right: np.ndarray, order: np.ndarray) -> None:
        # The largest order wins, in whatever order NumPy writes.
        level = np.minimum(level * right + 1, LEVELS - 1)
        np.maximum.at(self.last, at, order | (level << ID_BITS) | ids)


class _Mixture:
    """The model of one block. Both directions call ``predict``, then ``learn``, once per step."""

    def __init__(self, n_kinds: int, lanes: int):
        self.n_kinds = n_kinds
        self.counts = np.ones(n_kinds, np.int64)
        self.below = np.zeros(n_kinds + 1, np.int32)
        self._renew()
        self.single, self.pair = _Memory(n_kinds + 1), _Memory(PAIR_SLOTS)
        #: Per pair of levels: how often order 2 held, order 1 alone held, and neither did.
        self.outcomes = np.ones((3, LEVELS * LEVELS), np.int64)
        self.outcomes[2] = 4
        self.previous = np.full(lanes, n_kinds, np.int64)
        self.before = np.full(lanes, n_kinds, np.int64)
        self.step = 0

    def predict(self, lanes: int) -> None:
        """Two predicted ids per stretch with the weight of each, beside the counts of order 0."""
        self.at_single = self.previous[:lanes]
        mixed = self.before[:lanes] * 0x9E3779B1 + self.at_single * 0x85EBCA6B
        self.at_pair = (mixed ^ (mixed >> 17)) & (PAIR_SLOTS - 1)
        self.by_single, self.level_1 = self.single.look_up(self.at_single)
        self.by_pair, self.level_2 = self.pair.look_up(self.at_pair)
        self.level = self.level_2 * LEVELS + self.level_1
        total = int(self.below[-1])
        weights = np.minimum(total * self.outcomes[:2] // self.outcomes[2], MOST_ODDS * total)
        # Nothing can be predicted in a new context.
        weights = weights.reshape(2, LEVELS, LEVELS)
        weights[0, 0] = weights[1, :, 0] = 0
        self.pair_weight, self.single_weight = weights.reshape(2, -1)[:, self.level]
        self.total = total + self.single_weight + self.pair_weight

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's share of ``total`` starts, and its size."""
        start = self.below[ids] + self.single_weight * (self.by_single < ids)
        start += self.pair_weight * (self.by_pair < ids)
        size = self.sizes[ids] + self.single_weight * (self.by_single == ids)
        return start, size + self.pair_weight * (self.by_pair == ids)

    def id_at(self, value: np.ndarray) -> np.ndarray:
        """The id whose interval holds ``value``: take out the weights that lie below it."""
        lower, upper = np.minimum(self.by_single, self.by_pair), np.maximum(self.by_single, self.by_pair)
        weight = np.where(self.by_single < self.by_pair, self.single_weight, self.pair_weight)
        for guess, extra in (lower, weight), (upper, self.single_weight + self.pair_weight - weight):
            # Inside the extra weight the value falls back to the id's own counts.
            least = self.below[guess]
            value = np.where(value >= least, np.maximum(value - extra, least), value)
        return np.searchsorted(self.below, value.astype(np.int32), "right") - 1

    def _renew(self) -> None:
        """Let order 0 follow the ids counted so far."""
        if self.counts.sum() > MOST_COUNTED:
            self.counts = (self.counts + 1) >> 1
        self.sizes = self.counts.astype(np.int32)
        np.cumsum(self.sizes, out=self.below[1:])

    def learn(self, ids: np.ndarray) -> None:
        held_1, held_2 = self.by_single == ids, self.by_pair == ids
        outcome = (2 - (held_1 & (self.level_1 > 0))) * ~(held_2 & (self.level_2 > 0))
        outcome = outcome * LEVELS**2 + self.level
        self.outcomes += np.bincount(outcome, minlength=3 * LEVELS**2).reshape(3, -1)
        order = np.arange(self.step * LANES, self.step * LANES + len(ids)) << (ID_BITS + LEVEL_BITS)
        self.single.learn(self.at_single, ids, self.level_1, held_1, order)
        self.pair.learn(self.at_pair, ids, self.level_2, held_2, order)
        np.add.at(self.counts, ids, GAIN)
        if self.step < RENEWAL or self.step % RENEWAL == 0:
            self._renew()
        self.before[: len(ids)] = self.previous[: len(ids)]
        self.previous[: len(ids)] = ids
        self.step += 1


def _unit(width: np.ndarray, total: np.ndarray) -> np.ndarray:
    """About width / total, and never more. Doubles are quicker than whole numbers here, and as exact everywhere."""
    return (width.astype(np.float64) * (1 - 2.0**-50) / total).astype(np.uint64)


def _layout(n: int) -> tuple[int, int]:
    """Steps, and stretches of that many ids; only the last stretch may be shorter."""
    steps = max(LEAST_STEPS, -(-n // LANES))
    return steps, -(-n // steps)


def encode_block(ids: np.ndarray, n_kinds: int) -> bytes:
    """Compress ids from 0 to ``n_kinds`` - 1."""
    n = len(ids)
    if n and not 0 <= int(ids.min()) <= int(ids.max()) < n_kinds < MOST_KINDS:
        raise ValueError(f"ids must lie in 0 to {n_kinds - 1}")
    checksum = zlib.crc32(ids.astype("<u4").tobytes())
    steps, lanes = _layout(n)
    header = HEADER.pack(MAGIC, n, n_kinds, steps, checksum)
    if not n:
        return header
    padded = np.zeros(steps * lanes, np.int64)
    padded[:n] = ids
    columns = np.ascontiguousarray(padded.reshape(lanes, steps).T)
    full = n - steps * (lanes - 1)
    model = _Mixture(n_kinds, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    # A word may exceed 32 bits by carries, which are passed on at the end.
    words = np.zeros((steps + 2, lanes), np.uint64)
    written = np.zeros(lanes, np.int64)
    every = np.arange(lanes)
    for step in range(steps):
        active = lanes if step < full else lanes - 1
        if not active:
            break
        now = columns[step, :active]
        model.predict(active)
        start, size = model.interval(now)
        unit = _unit(width[:active], model.total)
        moved = low[:active] + unit * start.astype(np.uint64)
        over = np.flatnonzero(moved < low[:active])
        words[written[over] - 1, over] += np.uint64(1)
        low[:active], width[:active] = moved, unit * size.astype(np.uint64)
        short = every[:active][width[:active] < LEAST_RANGE]
        words[written[short], short] = low[short] >> WORD
        written[short] += 1
        low[short] <<= WORD
        width[short] <<= WORD
        model.learn(now)
    # One more word names a number inside the last interval; what follows it reads as zeros.
    last = (low >> WORD) + ((low & LOW_HALF) > 0)
    words[written, every] = last
    written += 1
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> WORD
    words = words.astype("<u4")
    kept = np.arange(len(words))[:, None] < written
    return b"".join([header, written.astype("<u4").tobytes(), words.T[kept.T].tobytes()])


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``BlockDamaged`` unless they match its checksum."""
    if len(block) < HEADER.size:
        raise BlockDamaged("shorter than a header")
    magic, n, n_kinds, steps, checksum = HEADER.unpack_from(block)
    if magic != MAGIC or (n and (_layout(n)[0] != steps or not 0 < n_kinds < MOST_KINDS)):
        raise BlockDamaged("no block of token ids")
    lanes = _layout(n)[1]
    if (len(block) - HEADER.size) % 4 or len(block) < HEADER.size + 4 * lanes:
        raise BlockDamaged("cut short")
    ids = np.zeros((steps, lanes), np.int64)
    if n:
        body = np.frombuffer(block, "<u4", offset=HEADER.size).astype(np.uint64)
        ends = lanes + np.cumsum(body[:lanes].astype(np.int64))
        if ends[-1] != len(body):
            raise BlockDamaged("cut short")
        _decode(ids, n - steps * (lanes - 1), body, ends, n_kinds)
    found = ids.T.reshape(-1)[:n].astype("<u4")
    if zlib.crc32(found.tobytes()) != checksum:
        raise BlockDamaged("checksum does not match")
    return found


def _decode(ids: np.ndarray, full: int, body: np.ndarray, ends: np.ndarray, n_kinds: int) -> None:
    steps, lanes = ids.shape
    at = np.concatenate([[lanes], ends[:-1]])
    every = np.arange(lanes)

    def next_words(lane: np.ndarray) -> np.ndarray:
        here = at[lane]
        at[lane] += 1
        return np.where(here < ends[lane], body[np.minimum(here, len(body) - 1)], np.uint64(0))

    model = _Mixture(n_kinds, lanes)
    # How far the coded number lies above the lower end of the interval reached.
    above = next_words(every) << WORD
    above |= next_words(every)
    width = np.full(lanes, ~np.uint64(0))
    for step in range(steps):
        active = lanes if step < full else lanes - 1
        if not active:
            break
        model.predict(active)
        unit = _unit(width[:active], model.total)
        value = np.minimum((above[:active] // unit).astype(np.int64), model.total - 1)
        now = model.id_at(value)
        start, size = model.interval(now)
        above[:active] -= unit * start.astype(np.uint64)
        width[:active] = unit * size.astype(np.uint64)
        short = every[:active][width[:active] < LEAST_RANGE]
        width[short] <<= WORD
        above[short] = (above[short] << WORD) | next_words(short)
        model.learn(now)
        ids[step, :active] = now
