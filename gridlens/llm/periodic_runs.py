"""Stretches of words that repeat with a period, found on a compressed form of the text.

Texts are compressed with Re-Pair: frequent pairs of neighbouring symbols
become one new symbol, again and again, and what is left of a text is
joined into one balanced tree. Every run of repeated words then lies across
the boundary between the two halves of some symbol. Runs across a boundary are computed once per
symbol, however often it occurs, and carried to all its places. Of what is found
with one period, only the longest intervals stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
BLOCK_BYTES = 4 << 20
#: Pairing stops when it no longer shortens the text by one symbol in so many.
LEAST_GAIN = 50
#: A run of 12 words or more agrees with its copy one period on in this many words before or after a boundary.
GRAM = 3
CHUNK = 1 << 20
_PRIMES = (2_147_483_647, 2_147_483_629)
_BASES = (1_000_003_579, 1_618_033_989)


class _Stretches:
    """Compares stretches of one sequence by two hashes of 31 bits each."""

    _powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        self.sums = []
        for k, (prime, base) in enumerate(zip(_PRIMES, _BASES)):
            powers = _Stretches._powers[k]
            while len(powers) < n:
                step = np.uint64(pow(base, len(powers), prime))
                powers = np.concatenate([powers, powers * step % np.uint64(prime)])
            _Stretches._powers[k] = powers
            terms = (values.astype(np.uint64) + np.uint64(1)) * powers[: n - 1] % np.uint64(prime)
            self.sums.append(np.concatenate([[np.uint64(0)], np.cumsum(terms)]) % np.uint64(prime))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``length`` from ``a`` and, further on, from ``b`` are equal."""
        same = np.ones(len(a), bool)
        for prime, sums, powers in zip(_PRIMES, self.sums, _Stretches._powers):
            p = np.uint64(prime)
            first = (sums[a + length] + p - sums[a]) % p * powers[b - a] % p
            same &= first == (sums[b + length] + p - sums[b]) % p
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """For how many words, up to ``most``, the sequence agrees from a and b on, or before them."""
        sure, most = np.zeros(len(a), np.int64), most.copy()
        while len(open_ := np.flatnonzero(sure < most)):
            # Short agreements are the rule: double the guess first.
            guess = np.minimum(2 * sure[open_] + 1, (sure[open_] + most[open_] + 1) >> 1)
            guess = np.maximum(guess, sure[open_] + 1)
            shift = guess if back else 0
            holds = self.equal(a[open_] - shift, b[open_] - shift, guess)
            sure[open_[holds]] = guess[holds]
            most[open_[~holds]] = guess[~holds] - 1
        return sure


class _Finder:
    """Runs across boundaries in a sequence of words; ``text`` tells which text a word is in."""

    def __init__(self, words: np.ndarray, text: np.ndarray):
        self.n = n = len(words)
        self.stretches = _Stretches(words)
        grams = max(0, n - GRAM + 1)
        key = text[:grams].astype(np.uint64)
        for k in range(GRAM):
            key = (key ^ words[k : grams + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        order = np.argsort(key, kind="stable")
        new = np.ones(grams, bool)
        new[1:] = key[order[1:]] != key[order[:-1]]
        #: Positions by gram and then place; equal grams have equal numbers.
        self.places = np.cumsum(new) * (n + 1) + order
        self.number = np.zeros(n, np.int64)
        self.number[order] = np.cumsum(new)
        #: Nearest places before and after with the same gram.
        self.earlier, self.later = np.full(n, -1), np.full(n, 2 * n)
        same = np.flatnonzero(~new)
        self.earlier[order[same]] = order[same - 1]
        self.later[order[same - 1]] = order[same]

    def across(self, start, middle, end) -> tuple[np.ndarray, ...]:
        """(node, start, end, period) of intervals that repeat around ``middle`` inside a node."""
        found = []
        for anchor in (middle, middle - GRAM):
            inside = (anchor >= start) & (anchor + GRAM <= end)
            at = np.where(inside, anchor, 0)
            hopeful = np.flatnonzero(
                inside & ((self.earlier[at] >= start) | (self.later[at] + GRAM <= end))
            )
            if not len(hopeful):
                continue
            nodes = anchor[hopeful], start[hopeful], end[hopeful]
            # The nearest copies first: further ones inside the same run say nothing new.
            known = []
            for near in (self.later, self.earlier):
                other = near[nodes[0]]
                there = np.flatnonzero((other >= nodes[1]) & (other + GRAM <= nodes[2]))
                run = self._extend(nodes[0][there], other[there], nodes[1][there], nodes[2][there])
                found.append(_long_enough(hopeful[there], *run))
                reached = np.zeros((3, len(hopeful)), np.int64)
                reached[2] = 1
                reached[:, there] = run
                known.append(reached)
            for node, other in self._copies(*nodes):
                one, lo, hi = (x[node] for x in nodes)
                new = (other != one) & (2 * np.abs(other - one) <= hi - lo)
                for reached in known:
                    first, last, period = reached[:, node]
                    new &= (other < first) | (other >= last) | ((other - one) % period != 0)
                run = self._extend(one[new], other[new], lo[new], hi[new])
                found.append(_long_enough(hopeful[node[new]], *run))
        if not found:
            return (np.zeros(0, np.int64),) * 4
        return tuple(map(np.concatenate, zip(*found)))

    def _copies(self, anchor, start, end) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(index, place) of every place inside start and end with the same gram as an anchor."""
        base = self.number[anchor] * (self.n + 1)
        lo = np.searchsorted(self.places, base + start)
        sizes = np.searchsorted(self.places, base + end - GRAM, "right") - lo
        upto = np.concatenate([[0], np.cumsum(sizes)])
        first = 0
        while first < len(anchor):
            last = max(first + 1, int(np.searchsorted(upto, upto[first] + CHUNK, "right")) - 1)
            index = np.repeat(np.arange(first, last), sizes[first:last])
            at = np.arange(upto[first], upto[last]) - upto[index] + lo[index]
            yield index, self.places[at] % (self.n + 1)
            first = last

    def _extend(self, one, other, start, end) -> tuple[np.ndarray, ...]:
        """(start, end, period) of the longest interval in which the distance of two copies is a period."""
        a, b = np.minimum(one, other), np.maximum(one, other)
        after = self.stretches.reach(a, b, end - b, back=False)
        before = self.stretches.reach(a, b, a - start, back=True)
        return a - before, b + after, b - a


def _long_enough(node, start, end, period) -> tuple[np.ndarray, ...]:
    long = end - start >= np.maximum(LEAST_WORDS, 2 * period)
    return node[long], start[long], end[long], period[long]


def _shortest_period(node, start, end, period) -> tuple[np.ndarray, ...]:
    """Of equal intervals of a node, the one with the smallest period."""
    order = np.lexsort((period, end, start, node))
    node, start, end, period = node[order], start[order], end[order], period[order]
    first = np.ones(len(node), bool)
    first[1:] = (node[1:] != node[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return node[first], start[first], end[first], period[first]


def _longest(start, end, period) -> tuple[np.ndarray, ...]:
    """Drop intervals inside another one of the same period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    group = np.cumsum(np.diff(period, prepend=-1) != 0) * (end.max(initial=0) + 1)
    reached = np.maximum.accumulate(end + group)
    stays = np.ones(len(end), bool)
    stays[1:] = (end + group)[1:] > reached[:-1]
    return start[stays], end[stays], period[stays]


def _frequent_pairs(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of disjoint pairs to replace, each more frequent than its neighbours, and their numbers."""
    key = symbols[:-1] * (int(symbols.max()) + 1) + symbols[1:]
    key[text[:-1] != text[1:]] = -1
    order = np.argsort(key)
    new = np.ones(len(key), bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    number = np.cumsum(new) - 1
    counts = np.bincount(number)
    if key[order[0]] < 0:
        counts[0] = 0
    pair = np.empty(len(key), np.int64)
    pair[order] = number
    rank = np.where(counts > 1, counts * len(counts) + np.arange(len(counts)), 0)[pair]
    # In "a a a a" every second pair can be replaced.
    begins = np.ones(len(pair), bool)
    begins[1:] = pair[1:] != pair[:-1]
    place = np.arange(len(pair))
    chosen = (rank > 0) & ((place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0)
    chosen[1:] &= (rank[1:] > rank[:-1]) | ~begins[1:]
    chosen[:-1] &= (rank[:-1] > rank[1:]) | ~begins[1:]
    at = np.flatnonzero(chosen)
    return at, pair[at]


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs in texts laid one after another, in order.

    ``words`` numbers equal words alike, from 0. A run is a stretch of
    ``LEAST_WORDS`` words or more that repeats with its smallest period at
    least twice and cannot be extended. None crosses from one text into the next.
    """
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    finder = _Finder(words, text)
    symbols, starts = words.astype(np.int64), np.arange(len(words) + 1)
    found: list[tuple[np.ndarray, ...]] = []
    pairing = True
    while len(symbols) > 1:
        if pairing:
            at, rule = _frequent_pairs(symbols, text)
            pairing = len(at) * LEAST_GAIN >= len(symbols)
        if not pairing:
            # The balanced tree: every second symbol of each text takes in the next one.
            first = np.flatnonzero(np.diff(text, prepend=-1) != 0)
            place = np.arange(len(text)) - np.repeat(first, np.diff(first, append=len(text)))
            at = np.flatnonzero((place[:-1] % 2 == 0) & (text[:-1] == text[1:]))
            if not len(at):
                break
            rule = np.arange(len(at))
        order = np.argsort(rule, kind="stable")
        head = np.flatnonzero(np.diff(rule[order], prepend=-1) != 0)
        one = at[order[head]]
        runs = _shortest_period(*finder.across(starts[one], starts[one + 1], starts[one + 2]))
        if len(runs[0]):
            # Carry what a symbol holds to all its places.
            node, start, end, period = runs
            times = np.diff(head, append=len(order))[node]
            run = np.repeat(np.arange(len(node)), times)
            nth = np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
            shift = starts[at[order[head[node[run]] + nth]]] - starts[one[node[run]]]
            found.append((start[run] + shift, end[run] + shift, period[run]))
        symbols[at] = int(symbols.max()) + 1 + np.cumsum(np.diff(rule[order], prepend=-1) != 0)[np.argsort(order)]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, text, starts = symbols[stays], text[stays], starts[np.append(stays, True)]
        if pairing:
            symbols = np.unique(symbols, return_inverse=True)[1]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = _longest(*map(np.concatenate, zip(*found)))
    _, start, end, period = _shortest_period(np.zeros(len(start), np.int64), start, end, period)
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of up to ``BLOCK_BYTES``, or one longer text."""
    upto = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = upto[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(upto, before + BLOCK_BYTES, "right")))
        yield texts[first:last]
        first = last


def _describe(texts: pa.Array) -> list[pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    sizes = np.diff(np.concatenate([[0], np.cumsum(real)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()])
    words = flat.filter(pa.array(real))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    number = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    start, end, period = find_runs(number, np.repeat(np.arange(len(texts)), sizes))
    # Words after the first period of a run: count where such stretches open and close.
    depth = np.zeros(len(number) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    kept = np.cumsum(depth)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[bounds]
    collapsed = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.filter(pa.array(kept)))
    owner = np.searchsorted(bounds, start, "right") - 1
    parts = [pa.array(x) for x in (start - bounds[owner], end - start, period)]
    runs = pa.StructArray.from_arrays(parts, ["start", "length", "period"])
    offsets = np.searchsorted(start, bounds).astype(np.int32)
    return [
        pa.array(sizes.astype(np.int64)),
        pa.ListArray.from_arrays(pa.array(offsets), runs),
        pc.binary_join(collapsed, " "),
    ]


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed) of every row.

    Words stand between ASCII white space and are numbered from 0. ``runs``
    lists ``start``, ``length`` and ``period`` of every run, by start and then
    period. ``collapsed`` is the text with one period of each run, its words
    joined by single spaces. A null, empty or blank text has no words and no runs.
    Repeated rows give repeated results, other columns are ignored, and an
    empty table gives no rows.
    """
    names = ["id", "n_words", "runs", "collapsed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _blocks(batch.column(1).fill_null("")):
                ids = batch.column(0)[done : done + len(texts)]
                yield pa.record_batch([ids, *_describe(texts)], names)
                done += len(texts)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    one = "struct<start: long, length: long, period: long>"
    found = rows.mapInArrow(run, f"id {kind}, n_words long, runs array<{one}>, collapsed string")
    return found.withColumnRenamed("id", id_column)
