"""Classes of near-duplicate documents, by consistent weighted sampling.

A text is the set of its five-word shingles. A shingle weighs its count times
the mean inverse document frequency of its words, so that passages of common
words count less. Improved consistent weighted sampling draws shingles such
that two texts draw the same one with a probability equal to their weighted
Jaccard similarity. Bands of draws give candidate pairs, whose similarity is
then computed exactly; linked texts form a class.

Equal texts are one node from the start. Inside a bucket, nodes are compared
with a leader first: the text that shares the most draws with others, usually
the original of many copies. Every two nodes of a bucket that are still in
different classes are then compared with each other. At least one of the two
is outside the bucket's largest class, so only those nodes are looked up among
all others. Where a bucket leaves few such pairs, they are listed and joined to
their texts. Otherwise the texts are dealt out in blocks of bounded size, and
each task compares two blocks and returns only links that join classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.textblocks import Block, Hasher, blocks, byte_set, mix, runs
from gridlens.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 10
DRAWS_PER_BAND = 3
#: Up to so many pairs of a bucket are listed; more are compared block by block.
LISTED_PAIRS = 2_500
COMPARED_BYTES = 1 << 20
#: Bytes that a text counts at least when blocks are sized.
ROW_BYTES = 64
WORD_BUCKETS = 1 << 16
_WORD_BYTES = byte_set((48, 57), (65, 90), (97, 122), (128, 255))
_ROW_SHIFT = np.uint64(48)

_GRID = (np.arange(1 << 16) + 0.5) / (1 << 16)
_random = np.random.default_rng(11)
#: Gamma(2, 1) values and their logarithms, looked up by 16 random bits.
_GAMMA = -np.log(_GRID * _random.permutation(_GRID))
_STEP = _GAMMA.astype(np.float32)
_INVERSE_STEP = (1 / _GAMMA).astype(np.float32)
_LOG_LEVEL = np.log(_random.permutation(_GAMMA)).astype(np.float32)
_SHIFT = _GRID.astype(np.float32)
_SEEDS = _random.integers(1, 1 << 63, BANDS * DRAWS_PER_BAND, dtype=np.uint64) | np.uint64(1)


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word."""
    begins, ends = runs(_WORD_BYTES[block.data], block.starts)
    hashes = Hasher.of_bytes(block.data).slices(begins, ends)
    return hashes, np.searchsorted(block.ends, begins, "right")


def _row(keys: np.ndarray) -> np.ndarray:
    return (keys >> _ROW_SHIFT).astype(np.int64)


def shingles(block: Block, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles, with the row in the upper 16 bits and sorted, and their weights.

    A text of fewer than five words has one shingle, of all its words.
    """
    words, row = _words(block)
    hasher = Hasher(words)
    rare = np.concatenate([[0.0], np.cumsum(rarity[(words >> _ROW_SHIFT).astype(np.int64)])])
    first = np.arange(max(0, len(words) - SHINGLE_WORDS + 1))
    first = first[row[first] == row[first + SHINGLE_WORDS - 1]] if len(first) else first
    last = first + SHINGLE_WORDS
    count = np.bincount(row, minlength=len(block.starts))
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    ends = np.cumsum(count)
    first = np.concatenate([first, ends[short] - count[short]]).astype(np.int64)
    last = np.concatenate([last, ends[short]]).astype(np.int64)
    weight = (rare[last] - rare[first]) / np.maximum(last - first, 1)
    key = (row[first].astype(np.uint64) << _ROW_SHIFT) | (hasher.slices(first, last) >> np.uint64(16))
    order = np.argsort(key)
    key = key[order]
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
    times = np.diff(np.append(new, len(key)))
    return key[new], (times * weight[order[new]]).astype(np.float32)


def band_keys(block: Block, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have words, and for each the hash of every band of draws."""
    key, weight = shingles(block, rarity)
    row = _row(key)
    if not len(key):
        return row, np.zeros((0, BANDS), np.int64)
    first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    length = np.diff(np.append(first, len(row)))
    item = mix(key & np.uint64((1 << 48) - 1))
    log_weight = np.log(weight)
    bands = np.zeros((len(first), BANDS), np.uint64)
    for draw, seed in enumerate(_SEEDS):
        bits = item * seed
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0x9E3779B97F4A7C15)
        fields = bits.view(np.uint16).reshape(-1, 4)
        step, shift = _STEP[fields[:, 3]], _SHIFT[fields[:, 2]]
        level = np.floor(log_weight * _INVERSE_STEP[fields[:, 3]] + shift)
        rank = _LOG_LEVEL[fields[:, 1]] - step * (level - shift + 1)
        least = np.repeat(np.minimum.reduceat(rank, first), length)
        at = np.flatnonzero(rank == least)
        at = at[np.searchsorted(at, first)]
        drawn = mix(item[at] + level[at].astype(np.int64).astype(np.uint64) * seed)
        band = draw // DRAWS_PER_BAND
        bands[:, band] = mix(bands[:, band] * np.uint64(31) + drawn + np.uint64(band))
    return row[first], bands.view(np.int64)


def similarities(left: Block, right: Block, rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each row of one block with the same row of the other."""
    n = len(left.starts)
    (a, wa), (b, wb) = shingles(left, rarity), shingles(right, rarity)
    _, ia, ib = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.bincount(_row(a[ia]), np.minimum(wa[ia], wb[ib]), n)
    total = np.bincount(_row(a), wa, n) + np.bincount(_row(b), wb, n) - shared
    return shared / np.maximum(total, 1e-9)


def joining_links(block: Block, asks: np.ndarray, classes: np.ndarray, rarity: np.ndarray, least: float) -> list:
    """Pairs of rows that join different classes, found by comparing rows in ``asks`` with all rows.

    Rows that a found link has joined are not compared again.
    """
    key, weight = shingles(block, rarity)
    row, n = _row(key), len(classes)
    names, item = np.unique(key & np.uint64((1 << 48) - 1), return_inverse=True)
    ends = np.searchsorted(row, np.arange(n), "right")
    total = np.bincount(row, weight, n)
    _, label = np.unique(classes, return_inverse=True)
    mine = np.zeros(len(names), np.float32)
    links = []
    for at in np.flatnonzero(asks):
        own = slice(ends[at - 1] if at else 0, ends[at])
        mine[item[own]] = weight[own]
        shared = np.bincount(row, np.minimum(mine[item], weight), n)
        mine[item[own]] = 0
        alike = shared >= least * np.maximum(total + total[at] - shared, 1e-9)
        joined, first = np.unique(label[alike], return_index=True)
        other = joined != label[at]
        links += [(at, to) for to in np.flatnonzero(alike)[first[other]]]
        label[np.isin(label, joined[other])] = label[at]
    return links


def word_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by word bucket, over all rows of ``texts`` (text).

    Words share 65,536 buckets, which bounds the table for any corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(WORD_BUCKETS, np.int64)
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            for block in blocks(batch.column(0)):
                words, row = _words(block)
                pairs = np.sort((row.astype(np.uint32) << np.uint32(16)) | (words >> _ROW_SHIFT).astype(np.uint32))
                new = np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)]
                seen += np.bincount(pairs[new] & np.uint32(0xFFFF), minlength=WORD_BUCKETS)
        at = np.flatnonzero(seen)
        buckets, counts = np.append(at, -1), np.append(seen[at], rows)
        yield pa.record_batch([pa.array(buckets), pa.array(counts)], ["bucket", "n"])

    counted = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = {r["bucket"]: r["n"] for r in counted.collect()}
    total = found.pop(-1, 0)
    frequency = np.zeros(WORD_BUCKETS)
    frequency[list(found)] = list(found.values())
    return np.log((total + 1) / (frequency + 1)) + 1


def _verified(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """The pairs (a, b) whose texts have at least the similarity ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                left, right = (next(blocks(part.column(c), 1 << 40)) for c in (2, 3))
                alike = pa.array(similarities(left, right, rarity) >= least)
                yield part.select(["a", "b"]).filter(alike)

    both = pairs.join(texts.withColumnsRenamed({"node": "a", "text": "text_a"}), "a")
    both = both.join(texts.withColumnsRenamed({"node": "b", "text": "text_b"}), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _with_leader(state: DataFrame) -> DataFrame:
    """(x, y): the leader of each bucket with every other node there."""
    leaders = state.groupBy("band").agg(F.max_by("node", F.struct("central", "node")).alias("x"))
    return state.join(leaders, "band").filter("node != x").select("x", F.col("node").alias("y"))


def _links_by_block(state: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """Links (a, b) between classes, from comparing the nodes of each bucket block by block.

    ``state`` has band, node, class and main, the largest class of the bucket.
    """
    size = F.greatest(F.octet_length("text"), F.lit(ROW_BYTES)).alias("bytes")
    asks = F.col("class") != F.col("main")
    sized = materialize(state.join(texts.select("node", size), "node").withColumn("asks", asks))
    held = sized.groupBy("band").agg(F.sum("bytes").alias("all"), F.sum(F.expr("if(asks, bytes, 0)")).alias("asking"))
    parts = held.select(
        "band",
        F.ceil(F.col("all") / COMPARED_BYTES).cast("int").alias("blocks"),
        F.ceil(F.col("asking") / COMPARED_BYTES).cast("int").alias("asking_blocks"),
    )
    dealt = sized.join(parts, "band")

    def part(count: str) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(count)), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    found = dealt.select("band", "node", "class", F.lit(False).alias("asks"), part("blocks").alias("i"), every("asking_blocks").alias("j"))
    asking = dealt.filter("asks").select("band", "node", "class", "asks", every("blocks").alias("i"), part("asking_blocks").alias("j"))
    # A node that asks and is found in the same pair of blocks is one row.
    both = found.union(asking).groupBy("band", "i", "j", "node", "class").agg(F.max("asks").alias("asks"))

    def run(table: pa.Table) -> pa.Table:
        nodes, classes, asks = (table[c].to_numpy() for c in ("node", "class", "asks"))
        block = next(blocks(table["text"].combine_chunks(), 1 << 40))
        links = np.array(joining_links(block, asks, classes, rarity, least), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    return both.join(texts, "node").groupBy("band", "i", "j").applyInArrow(run, "a long, b long")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, node, class_id, kept) of every row of ``docs``.

    ``class_id`` is the smallest doc_id among linked texts, and ``kept`` marks
    the row that has it. Equal texts share a ``node``. Texts without words
    are alike only if equal. A null text is a class of its own, with a null
    ``node``. Letter case and punctuation do not matter for similarity.
    """
    node = F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("node")
    rows = docs.select("doc_id", node, F.lower("text").alias("text"))
    rarity = word_rarity(rows.select("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                at, keys = band_keys(block, rarity)
                ends = np.zeros(block.last - block.first + 1, np.int32)
                ends[at + 1] = BANDS
                bands = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(keys.ravel()))
                part = batch.slice(block.first, block.last - block.first)
                yield pa.record_batch([*part.columns[:2], bands], ["doc_id", "node", "bands"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    signed = materialize(rows.mapInArrow(sign, f"doc_id {kind}, node long, bands array<long>"))

    nodes = signed.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")
    )
    members = nodes.select("node", "first_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("node").alias("lo"), F.max("node").alias("hi"), F.count("*").alias("size"))
    members = materialize(members.join(shared.filter("lo != hi").select("band", "size"), "band"))
    wanted = members.select("node", "first_id").distinct()
    texts = materialize(
        rows.join(wanted, (rows["node"] == wanted["node"]) & rows["doc_id"].eqNullSafe(wanted["first_id"]))
        .select(rows["node"], "text")
        .dropDuplicates(["node"])
    )

    # How many draws of other texts a node shares; the original of many copies shares the most.
    central = materialize(members.groupBy("node").agg(F.sum("size").alias("central")))
    members = members.join(central, "node")
    pairs = materialize(_ordered(_with_leader(members)))
    links = materialize(_verified(pairs, texts, rarity, similarity))
    classes = connected_components(links)

    state = members.join(classes, "node", "left").select("band", "node", F.coalesce("component", "node").alias("class"))
    largest = (
        state.groupBy("band", "class").agg(F.count("*").alias("n")).groupBy("band")
        .agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("nodes"))
        .filter("nodes > most")
        .select("band", "main", (F.expr("(nodes - most) * nodes") <= LISTED_PAIRS).alias("listed"))
    )
    state = materialize(state.join(largest, "band"))
    few = state.filter("listed")
    other = few.select("band", F.col("node").alias("y"), F.col("class").alias("class_y"))
    more = few.filter("class != main").join(other, "band").filter("class != class_y")
    more = _ordered(more.select(F.col("node").alias("x"), "y")).join(pairs, ["a", "b"], "left_anti")
    links = links.union(_verified(more, texts, rarity, similarity))
    links = links.union(_links_by_block(state.filter("not listed"), texts, rarity, similarity))
    classes = connected_components(links)

    classed = signed.select("doc_id", "node").join(classes, "node", "left")
    classed = classed.withColumn("class", F.coalesce("component", "node"))
    named = classed.filter("node is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return classed.join(named, "class", "left").select(
        "doc_id",
        "node",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )
