"""Removal of every byte string of fixed length that occurs more than once in a corpus.

A suffix array finds repeats as neighbours in sorted order. Sorting a suffix
for every byte would move hundreds of times the corpus, so suffixes start only
at anchors: of the short grams in each stretch of ``SPAN`` bytes, the one with
the smallest hash. Equal stretches have the same anchor at the same place.

Suffixes are range-partitioned by their leading bytes with sampled splitters,
sorted in each partition and compared with their neighbours, also across the
partitions' borders. Anchors whose whole surroundings repeat settle all
stretches there at once. Near the ends of a repeat, groups of neighbouring stretches and
then single ones are sorted and compared in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.textblocks import Block, Hasher, blocks, mix
from gridlens.session import discard, materialize

SPAN = 200
GRAM = 40
REACH = SPAN - GRAM
GROUP = 16
_COLUMN = np.uint64(255)
_BLOCK = 1 << 19
SUFFIX = "key long, context long, node long, at int"
#: Text is removed only where both agree: leading bytes with a short hash, and a hash of 64 bits.
WHOLE = ["key", "context"]


def _leading(data: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Sort keys: the first three bytes of each suffix, then a hash of what must be equal."""
    lead = sum(data[at + i].astype(np.uint64) << np.uint64(56 - 8 * i) for i in range(3))
    return (lead | (hashes >> np.uint64(24))).view(np.int64)


def _anchors(block: Block, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Every start of a stretch inside one text, and the anchor of that stretch."""
    grams = hasher.windows(GRAM)
    n = len(grams) - REACH
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The column in the low bits makes the leftmost of equal grams the smallest in its row.
    wide = REACH + 1
    grid = np.full(-(-len(grams) // wide) * wide, np.iinfo(np.uint64).max, np.uint64)
    grid[: len(grams)] = mix(grams) & ~_COLUMN
    grid = grid.reshape(-1, wide) | np.arange(wide, dtype=np.uint64)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    change = np.zeros(n + 1, np.int64)
    long = np.flatnonzero(block.ends - block.starts >= SPAN)
    np.add.at(change, block.starts[long], 1)
    np.add.at(change, np.minimum(block.ends[long] - SPAN + 1, n), -1)
    starts = np.flatnonzero(np.cumsum(change[:n]) > 0)
    # A stretch ends in the row where it starts or in the next one; of equal grams the first row's wins.
    left, right = behind[starts], ahead[starts + REACH]
    first = (left | _COLUMN) <= (right | _COLUMN)
    row = np.where(first, starts, starts + REACH) // wide
    return starts, row * wide + (np.where(first, left, right) & _COLUMN).astype(np.int64)


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
    arrays = [pa.array(c).cast(t) for c, t in zip(columns, types)]
    return pa.record_batch(arrays, ["key", "context", "node", "at"])


def _anchor_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of (node, text): gram key, hash of all stretches around it, node, position."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        nodes = batch.column(0).to_numpy()
        _, first = np.unique(nodes, return_index=True)
        first = np.sort(first[~np.isin(nodes[first], seen)])
        seen = np.concatenate([seen, nodes[first]])  # copies in one task are read once
        nodes = nodes[first]
        for block in blocks(batch.column(1).take(pa.array(first)), _BLOCK):
            hasher = Hasher.of_bytes(block.data)
            _, at = _anchors(block, hasher)
            at = np.unique(at)
            row = np.searchsorted(block.ends, at, "right")
            lo = np.maximum(block.starts[row], at - REACH)
            hi = np.minimum(block.ends[row], at + SPAN)
            around = mix(hasher.slices(lo, hi) + (at - lo).astype(np.uint64)).view(np.int64)
            key = _leading(block.data, at, hasher.slices(at, at + GRAM))
            yield _batch(key, around, nodes[block.first + row], at - block.starts[row])


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Block, np.ndarray]]:
    """From (node, text, positions): nodes and texts in blocks, with positions in the block."""
    for batch in batches:
        nodes, lists = batch.column(0).to_numpy(), batch.column(2)
        for block in blocks(batch.column(1), _BLOCK):
            part = lists.slice(block.first, block.last - block.first)
            shift = np.repeat(block.starts, part.value_lengths().to_numpy())
            yield nodes[block.first : block.last], block, part.flatten().to_numpy() + shift


def _group_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of neighbouring stretches of the listed anchors.

    A group is named by its last start. The gram is what all its stretches
    have in common: if that is unique, so is each of them. The context is
    all they cover: if that repeats, so does each of them.
    """
    for nodes, block, anchors in _wanted(batches):
        hasher = Hasher.of_bytes(block.data)
        starts, at = _anchors(block, hasher)
        mine = np.isin(at, anchors)
        starts, at = starts[mine], at[mine]
        last = np.unique(at - (at - starts) // GROUP * GROUP)
        row = np.searchsorted(block.ends, last, "right")
        lo = np.maximum(block.starts[row], last - GROUP + 1)
        hi = np.minimum(block.ends[row], last + SPAN)
        around = mix(hasher.slices(lo, hi) + (last - lo).astype(np.uint64)).view(np.int64)
        key = _leading(block.data, last, hasher.slices(last, last + SPAN - GROUP + 1))
        yield _batch(key, around, nodes[row], last - block.starts[row])


def _stretch_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every single stretch of the listed groups."""
    for nodes, block, groups in _wanted(batches):
        hasher = Hasher.of_bytes(block.data)
        row = np.repeat(np.searchsorted(block.ends, groups, "right"), GROUP)
        starts = (groups[:, None] - np.arange(GROUP)).ravel()
        inside = (starts >= block.starts[row]) & (starts + SPAN <= block.ends[row])
        starts, row = starts[inside], row[inside]
        whole = hasher.slices(starts, starts + SPAN)
        key = _leading(block.data, starts, whole)
        yield _batch(key, mix(whole).view(np.int64), nodes[row], starts - block.starts[row])


def _compare_neighbours(same: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Mark sorted rows whose first ``same`` columns a neighbour at another place has too.

    Keeps one row back, because its next neighbour may be in the next batch.
    """
    names = ["key", "context", "node", "at"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), np.int64)
        before = None  # the row in front of the held one

        def marked(rows: np.ndarray, after: np.ndarray | None) -> pa.RecordBatch:
            nonlocal before
            around = [rows[:1] if before is None else before, rows, rows[-1:] if after is None else after]
            keys = np.concatenate(around)[:, :same]
            alike = (keys[1:] == keys[:-1]).all(axis=1)
            border = np.zeros(len(rows), bool)
            border[0] = before is None
            border[-1] |= after is None
            alike[0] &= before is not None
            alike[-1] &= after is not None
            before = rows[-1:]
            flags = [alike[:-1] | alike[1:], ~alike[:-1], border]
            arrays = [pa.array(rows[:, i].copy()) for i in range(3)]
            arrays += [pa.array(rows[:, 3].astype(np.int32)), *map(pa.array, flags)]
            return pa.record_batch(arrays, [*names, "repeated", "first", "border"])

        for batch in batches:
            rows = np.column_stack([batch.column(n).to_numpy().astype(np.int64) for n in names])
            rows = np.concatenate([held, rows])
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:, [0, 2, 3]] != rows[:-1, [0, 2, 3]]).any(axis=1)
            rows = rows[new]
            if len(rows) > 1:
                yield marked(rows[:-1], rows[-1:])
            held = rows[-1:]
        if len(held):
            yield marked(held, None)

    return run


def _repeats(suffixes: DataFrame, same: list[str], unique_too: bool) -> DataFrame:
    """Sorted neighbours over the whole corpus; adds ``repeated`` and ``first`` (of equal ``same``)."""
    order = [*same, "node", "at"]
    marked = (
        suffixes.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_compare_neighbours(len(same)), f"{SUFFIX}, repeated boolean, first boolean, border boolean")
    )
    marked = materialize(marked if unique_too else marked.filter("repeated or border"))
    place = F.struct("node", "at")
    borders = (
        marked.filter("border").groupBy(*same).agg(F.min(place).alias("lo"), F.max(place).alias("hi"))
    )
    # Two rows of each partition at most.
    across = F.broadcast(borders.filter("lo != hi").select(*same, F.lit(True).alias("across")))
    repeated = F.col("repeated") | (F.col("border") & F.coalesce("across", F.lit(False)))
    return marked.join(across, same, "left").select(
        "key", "context", "node", "at", repeated.alias("repeated"), "first"
    )


def _settle(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Positions around which everything repeats, and those to look at more closely.

    Suffixes with a unique gram are in neither. Where one gram has several
    contexts, each context is looked at once. ``suffixes`` is used up.
    """
    shared = materialize(_repeats(suffixes, ["key"], unique_too=False).filter("repeated"))
    discard(suffixes)
    turned = shared.select(F.col("context").alias("key"), F.col("key").alias("context"), "node", "at")
    settled = materialize(_repeats(turned, WHOLE, unique_too=True))
    discard(shared)
    open_grams = settled.filter("not repeated").select("context").distinct()
    closer = settled.filter("first or not repeated").join(open_grams, "context", "left_semi")
    return settled.filter("repeated").select("node", "at"), materialize(closer.select("node", "at"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stays of (node, text, starts, ends) without the listed ranges."""
    for batch in batches:
        out = []
        for text, starts, ends in zip(*(batch.column(i) for i in (1, 2, 3))):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            lo = np.maximum(starts.values.to_numpy(), 0)
            hi = np.minimum(ends.values.to_numpy(), len(data))
            change = np.bincount(lo, minlength=len(data) + 1) - np.bincount(hi, minlength=len(data) + 1)
            gone = np.cumsum(change)[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        columns = [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
        yield pa.record_batch([batch.column(0), *columns], ["node", "removed", "spans", "sha"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text without the strings of 200 bytes that start twice or more.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256. All copies
    of a string go, the first included; strings are judged on the input. A
    null text counts as empty; texts below 200 bytes stay whole.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("node"), text.alias("text"))
    whole = materialize(
        texts.select(
            "doc_id", "node", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256")
        )
    )
    nodes = whole.filter(F.col("n_bytes") >= SPAN).groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    long = texts.filter(F.octet_length("text") >= SPAN)
    anchors = materialize(long.select("node", "text").mapInArrow(_anchor_suffixes, SUFFIX))
    settled, closer = _settle(anchors)
    touched = settled.union(closer).select("node").distinct().join(nodes, "node")
    sources = materialize(
        long.join(touched, (long["node"] == touched["node"]) & long["doc_id"].eqNullSafe(touched["first_id"]))
        .select(long["node"], "text", "copies")
        .dropDuplicates(["node"])
    )

    def suffixes_at(places: DataFrame, of: Callable) -> DataFrame:
        listed = places.groupBy("node").agg(F.collect_set("at").alias("places"))
        rows = sources.join(listed, "node").select("node", "text", "places")
        return materialize(rows.mapInArrow(of, SUFFIX))

    settled_groups, edges = _settle(suffixes_at(closer, _group_suffixes))
    single = _repeats(suffixes_at(edges, _stretch_suffixes), WHOLE, unique_too=False).filter("repeated")

    at = F.col("at")
    ranges = settled.select("node", (at - REACH).alias("start"), (at + SPAN).alias("end"))
    ranges = ranges.union(settled_groups.select("node", at - GROUP + 1, at + SPAN))
    ranges = ranges.union(single.select("node", at, at + SPAN))
    ranges = ranges.groupBy("node").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    cut = (
        sources.filter("copies = 1")
        .join(ranges, "node")
        .select("node", "text", "starts", "ends")
        .mapInArrow(_cut, "node long, removed long, spans long, sha string")
    )
    # A text with a copy elsewhere goes as a whole.
    copied = nodes.filter("copies > 1").select("node", F.lit(True).alias("copied"))
    gone = F.coalesce("copied", F.lit(False))
    none = F.lit(0).cast("long")
    return (
        whole.join(copied, "node", "left")
        .join(cut, "node", "left")
        .select(
            "doc_id",
            "n_bytes",
            F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("removed", none)).alias("n_removed"),
            F.when(gone, none + 1).otherwise(F.coalesce("spans", none)).alias("n_spans"),
            F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("sha", "sha256")).alias("kept_sha256"),
        )
    )
