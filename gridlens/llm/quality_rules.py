"""Rule statistics of texts, and an isolation forest over them.

Counts of words, symbols, repeated lines and repeated runs of words describe
each text. Random splits of these statistics isolate unusual rows after few
cuts; a row whose average path is too short is an anomaly. How short is
calibrated on rows labelled good or bad, so that good rows stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.folds import share
from gridlens.llm.textblocks import Block, Hasher, blocks, byte_set, mix, runs
from gridlens.session import materialize

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_SPACE = byte_set((9, 13), (32, 32))
_SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_MARKS = byte_set((33, 47), (58, 64), (91, 96), (123, 126))
_INNER = byte_set((0x80, 0xBF))  # bytes that continue a character
_BY_ROW = np.uint64(0xD6E8FEB86659FD93)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE_COUNTS = ["n_marks", "n_chars"]


def _keyed(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that differ between rows, so that one sort serves all rows."""
    return mix(hashes + rows.astype(np.uint64) * _BY_ROW)


def _within(mask: np.ndarray, block: Block) -> np.ndarray:
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return sums[block.ends] - sums[block.starts]


def rule_counts(block: Block) -> dict[str, np.ndarray]:
    """The statistics of every row of a block."""
    data, n_rows = block.data, len(block.starts)
    inside = ~_SPACE[data]
    begins, ends = runs(inside, block.starts)
    row = np.searchsorted(block.ends, begins, "right")
    chars = ~_INNER[data]
    hasher = Hasher.of_bytes(data)

    line_begins, line_ends = runs(data != 10, block.starts)
    worded = np.searchsorted(begins, line_begins) < np.searchsorted(begins, line_ends)
    line_begins, line_ends = line_begins[worded], line_ends[worded]
    line_row = np.searchsorted(block.ends, line_begins, "right")
    lines = _keyed(hasher.slices(line_begins, line_ends), line_row)
    _, first = np.unique(lines, return_index=True)
    dup_lines = np.bincount(line_row, minlength=n_rows) - np.bincount(line_row[first], minlength=n_rows)

    windows = Hasher(hasher.slices(begins, ends)).windows(WINDOW)
    at = np.flatnonzero(row[: len(windows)] == row[WINDOW - 1 :]) if len(windows) else np.zeros(0, int)
    _, group, size = np.unique(_keyed(windows[at], row[at]), return_inverse=True, return_counts=True)
    repeated = at[size[group] > 1]
    cover = np.bincount(repeated, minlength=len(row) + WINDOW) - np.bincount(
        repeated + WINDOW, minlength=len(row) + WINDOW
    )
    repeats = np.cumsum(cover)[: len(row)] > 0
    return {
        "n_words": np.bincount(row, minlength=n_rows),
        "word_chars": _within(inside & chars, block),
        "n_symbols": _within(_SYMBOLS[data], block),
        "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(row[repeats], minlength=n_rows),
        "n_marks": _within(_MARKS[data], block),
        "n_chars": _within(chars, block),
    }


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, statistics) of every row; a null text has none of anything."""
    names = COUNTS + MORE_COUNTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                counts = rule_counts(block)
                ids = batch.column(0).slice(block.first, block.last - block.first)
                arrays = [pa.array(counts[n].astype(np.int64)) for n in names]
                yield pa.record_batch([ids, *arrays], ["id", *names])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = ", ".join([f"id {kind}", *(f"{n} long" for n in names)])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def _features(counts: np.ndarray) -> np.ndarray:
    """Characters per word, and the shares of symbols and of all marks.

    Repetition and length have fixed rules of their own. As features they
    would set good but long or repetitive texts apart before the odd ones.
    """
    counts = dict(zip(COUNTS + MORE_COUNTS, counts.T))
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["n_chars"], 1)
    return np.column_stack(
        [counts["word_chars"] / words, counts["n_symbols"] / chars, counts["n_marks"] / chars]
    )


def _average_path(n: np.ndarray) -> np.ndarray:
    """Expected path length to isolate one of n rows by random splits."""
    n = np.maximum(n, 1).astype(float)
    harmonic = np.log(np.maximum(n - 1, 1)) + 0.5772156649
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    """Random trees of bounded depth, stored level by level in flat arrays."""

    def __init__(self, rows: np.ndarray, trees: int = 100, sample: int = 64, seed: int = 0):
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(2, sample)))))
        nodes = 2 ** (self.depth + 1) - 1
        self.feature = np.zeros((trees, nodes), np.int8)
        self.split = np.full((trees, nodes), np.inf)
        self.path = np.zeros((trees, nodes))
        self.typical = float(_average_path(np.array([sample]))[0]) or 1.0
        for tree in range(trees):
            self._grow(tree, 0, 0, rows[rng.choice(len(rows), sample, replace=False)], rng)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, rng) -> None:
        varied = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
        if depth == self.depth or not len(varied):
            # Without a split, every row goes left; the leaf's path passes down that side.
            path = depth + float(_average_path(np.array([len(rows)]))[0])
            while node < self.path.shape[1]:
                self.path[tree, node] = path
                node = 2 * node + 1
            return
        feature = rng.choice(varied)
        split = rng.uniform(rows[:, feature].min(), rows[:, feature].max())
        self.feature[tree, node], self.split[tree, node] = feature, split
        left = rows[:, feature] <= split
        self._grow(tree, 2 * node + 1, depth + 1, rows[left], rng)
        self._grow(tree, 2 * node + 2, depth + 1, rows[~left], rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1; 0.5 is an ordinary path."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > split[node])
            total += path[node]
        return 2 ** (-total / len(self.path) / self.typical)


def judge(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, lost: float = 0.002
) -> DataFrame:
    """Statistics of every document, ``base_failed``, ``anomaly`` score and ``kept``.

    Every tree of the forest isolates a few documents, drawn from about
    ``sample`` that pass the fixed rules and are chosen by a hash of the id.
    The threshold loses at most a share ``lost`` of all rows labelled good.
    Without labels only the fixed rules decide. Repeated rows are judged one by one.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    measured = materialize(measure(docs).withColumn("base_failed", failed))
    names = COUNTS + MORE_COUNTS

    passed = measured.filter(~F.col("base_failed"))
    drawn = passed.filter(share(sample, passed.count(), "doc_id")).orderBy("doc_id", *names)
    grown_on = np.array([tuple(r) for r in drawn.select(*names).collect()], float).reshape(-1, len(names))
    forest = IsolationForest(_features(grown_on)) if len(grown_on) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.column_stack([batch.column(n).to_numpy() for n in names]).astype(float)
            scores = forest.score(_features(table)) if forest else np.zeros(len(table))
            yield pa.record_batch([*batch.columns, pa.array(scores)], [*batch.schema.names, "anomaly"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in measured.schema)
    scored = materialize(measured.mapInArrow(run, f"{schema}, anomaly double"), replaces=measured)
    good = labels.filter("quality = 1").select("doc_id").distinct()
    labelled = scored.filter(~F.col("base_failed")).join(good, "doc_id", "left_semi")
    threshold = labelled.agg(F.percentile_approx("anomaly", 1 - lost, 1_000_000)).first()[0]
    usual = F.lit(True) if threshold is None else F.col("anomaly") <= threshold
    return scored.withColumn("kept", ~F.col("base_failed") & usual)
