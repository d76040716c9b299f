"""Short codes for vectors: each part of a vector is replaced by the nearest of a few entries.

Components become integers, so all distances are exact. The entries of each
part are fitted with Lloyd's method. Every vector keeps the entry of each of
its parts with the exact distance to it. When entries have moved, a part whose
own entry stayed where it was compares only the moved entries against that
stored distance; a part whose entry moved looks at all entries again. Of equally
near entries the lower one wins in both cases, so the result is that of
a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from gridlens.session import discard, materialize

#: Larger integer components are refused: sums of their squares would not fit 64 bits.
MOST_COMPONENT = 1 << 24


@dataclass
class VectorCodes:
    """``entries[part, entry]`` holds integers; ``rows`` has one row per usable vector."""

    entries: np.ndarray
    rows: DataFrame


def _whole_numbers(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Usable vectors with components floor(scale * x) in ``_v``."""
    wide = F.transform(column, lambda x: x.cast("double") * scale)
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MOST_COMPONENT))
    rows = vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & usable)
    return rows.withColumn("_v", F.transform(wide, lambda x: F.floor(x).cast("int")))


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as (row, part, component) in doubles, which hold all these integers exactly."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), parts, -1)


def _distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every row to every entry, summed up component by component."""
    total = np.zeros((len(values), len(entries)), np.int64)
    for k in range(values.shape[1]):
        total += ((values[:, k, None] - entries[None, :, k]) ** 2).astype(np.int64)
    return total


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row, the lower one of equals, and its squared distance."""
    far = _distances(values, entries)
    best = far.argmin(axis=1)
    return best, far[np.arange(len(far)), best]


def reassign(
    values: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """``nearest_entries`` for rows whose entry and distance before the move are known."""
    code, distance = code.copy(), distance.copy()
    active = np.flatnonzero(moved)
    if not len(active):
        return code, distance
    lost = moved[code]
    code[lost], distance[lost] = nearest_entries(values[lost], entries)
    stay = np.flatnonzero(~lost)
    if len(stay):
        rival, near = nearest_entries(values[stay], entries[active])
        rival = active[rival]
        wins = (near < distance[stay]) | ((near == distance[stay]) & (rival < code[stay]))
        code[stay[wins]], distance[stay[wins]] = rival[wins], near[wins]
    return code, distance


def _assign(rows: DataFrame, entries: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """Rows with ``_codes`` and ``_distances``; with ``moved``, from those they already have."""
    parts = len(entries)
    kept = [c for c in rows.columns if c not in ("_codes", "_distances")]
    at = {c: i for i, c in enumerate(rows.columns)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch.column(at["_v"]), parts)
            codes = np.zeros((len(values), parts), np.int32)
            far = np.zeros((len(values), parts), np.int64)
            if moved is not None:
                before = batch.column(at["_codes"]).flatten().to_numpy().reshape(codes.shape)
                known = batch.column(at["_distances"]).flatten().to_numpy().reshape(far.shape)
            for p in range(parts):
                if moved is None:
                    codes[:, p], far[:, p] = nearest_entries(values[:, p], entries[p])
                else:
                    codes[:, p], far[:, p] = reassign(
                        values[:, p], entries[p], moved[p], before[:, p], known[:, p]
                    )
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * parts)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.reshape(-1))) for x in (codes, far)]
            columns = [batch.column(at[c]) for c in kept]
            yield pa.record_batch([*columns, *lists], [*kept, "_codes", "_distances"])

    schema = rows.select(kept).schema.add("_codes", ArrayType(IntegerType()))
    schema = schema.add("_distances", ArrayType(LongType()))
    return rows.mapInArrow(run, schema)


def _sums(rows: DataFrame, parts: int, n_entries: int) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """Per part and entry: how many parts are assigned to it, and their componentwise sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = count = None
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch.column(0), parts).astype(np.int64)
            codes = batch.column(1).flatten().to_numpy().reshape(-1, parts)
            if total is None:
                total = np.zeros((parts * n_entries, values.shape[2]), np.int64)
                count = np.zeros(parts * n_entries, np.int64)
            slots = codes + n_entries * np.arange(parts)
            np.add.at(total, slots.reshape(-1), values.reshape(-1, values.shape[2]))
            count += np.bincount(slots.reshape(-1), minlength=len(count))
        if total is not None:
            slot, place = (x.reshape(-1) for x in np.indices(total.shape))
            arrays = [slot, place, total.reshape(-1), np.repeat(count, total.shape[1])]
            yield pa.record_batch([pa.array(x) for x in arrays], ["slot", "place", "total", "n"])

    partial = rows.select("_v", "_codes").mapInArrow(run, "slot long, place long, total long, n long")
    summed = partial.groupBy("slot", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    found: dict[tuple[int, int], tuple[int, list[int]]] = {}
    for r in summed.filter("n > 0").orderBy("slot", "place").collect():  # one row per component of an entry
        found.setdefault(divmod(r.slot, n_entries), (r.n, []))[1].append(r.total)
    return found


def encode_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> VectorCodes:
    """Fit ``n_entries`` entries for each of ``parts`` equal parts, and code every vector.

    Each part starts with that part of the ``n_entries`` vectors of the smallest
    ids; fewer vectors give fewer entries. In each round, parts are assigned to the nearest entry
    and entries move to the rounded-down mean of their parts. ``rows`` keeps
    the columns of ``vectors`` other than the vector and adds ``code`` (one number per part) and
    ``error`` (the summed squared distance, in units of 1 / ``scale``).

    Vectors that are null or empty, hold null or non-finite components, or
    components whose integers reach ``MOST_COMPONENT`` are left out. Repeated rows
    are coded one by one. An empty table gives no entries and no rows. Vectors
    of different lengths, or of a length that ``parts`` does not divide, are an error.
    """
    others = [c for c in vectors.columns if c != vector_column]
    renamed = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]
    whole = _whole_numbers(vectors.withColumn("_x", F.col(vector_column)), "_x", scale)
    rows = materialize(whole.select(*renamed, "_v"))
    key = f"c{others.index(id_column)}"
    first = [r["_v"] for r in rows.orderBy(key, "_v").select("_v").limit(n_entries).collect()]
    lengths = [r.n for r in rows.select(F.size("_v").alias("n")).distinct().limit(2).collect()]
    if len(lengths) > 1 or (lengths and lengths[0] % parts):
        raise ValueError(f"vectors must have one length that {parts} divides, not {lengths}")
    entries = np.array(first, np.int64).reshape(len(first), parts, -1 if first else 0).swapaxes(0, 1)
    moved = None
    for _ in range(rounds if first else 0):
        rows = materialize(_assign(rows, entries, moved), replaces=rows)
        new = entries.copy()
        for (part, entry), (n, total) in _sums(rows, parts, len(first)).items():
            new[part, entry] = [x // n for x in total]
        moved, entries = (new != entries).any(axis=2), new
    found = rows
    if first:
        found = materialize(_assign(rows, entries, moved))
        discard(rows)
        error = F.aggregate("_distances", F.lit(0).cast("long"), lambda a, d: a + d)
    else:
        found = rows.withColumn("_codes", F.array().cast("array<int>"))
        error = F.lit(0).cast("long")
    back = [F.col(f"c{i}").alias(c) for i, c in enumerate(others)]
    return VectorCodes(entries, found.select(*back, F.col("_codes").alias("code"), error.alias("error")))
