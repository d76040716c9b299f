"""Vector codes against a comparison of every part with every entry."""

import math
import random

import numpy as np
import pytest

from gridlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, code string, error int, _v int"


def brute(rows, parts, n_entries, rounds):
    whole = [
        (i, [math.floor(x * 256) for x in v])
        for i, v in rows
        if v and all(x is not None and math.isfinite(x) for x in v)
    ]
    whole.sort()
    values = np.array([v for _, v in whole]).reshape(len(whole), parts, -1)
    entries = values[:n_entries].swapaxes(0, 1).copy()
    for last in range(rounds + 1):
        far = ((values[:, :, None] - entries[None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        for p, e in np.ndindex(entries.shape[:2]) if last < rounds else ():
            mine = values[codes[:, p] == e, p]
            if len(mine):
                entries[p, e] = mine.sum(axis=0) // len(mine)
    return entries, sorted((i, c.tolist(), int(d.min(axis=1).sum())) for (i, _), c, d in zip(whole, codes, far))


def test_codes_equal_a_full_search(spark):
    """Coarse components give many ties; odd rows are left out, repeated rows coded twice."""
    rng = random.Random(4)
    rows = [(i, [rng.randint(-3, 3) / 256 * rng.choice([1, 40]) for _ in range(8)]) for i in range(500)]
    rows += [rows[3], rows[40], (600, None), (601, []), (602, [None] * 8), (603, [0.5] * 7 + [math.nan])]
    rows += [(604, [math.inf] * 8), (605, [0.5] * 7 + [None]), (606, [-0.001] * 8)]
    vectors = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], SCHEMA).withColumnRenamed("code", "label")
    for rounds in (0, 1, 4):
        got = vector_codes.encode_vectors(vectors.drop("error"), parts=4, n_entries=16, rounds=rounds)
        entries, expected = brute(rows, 4, 16, rounds)
        assert (got.entries == entries).all()
        assert sorted((r.vec_id, r.code, r.error) for r in got.rows.collect()) == expected


def test_moved_entries_only():
    """Reassignment after any move equals a full search, ties included."""
    rng = np.random.default_rng(5)
    for _ in range(300):
        values = rng.integers(-4, 5, (40, 2)).astype(float)
        before = rng.integers(-4, 5, (6, 2))
        after = np.where(rng.random((6, 1)) < 0.4, rng.integers(-4, 5, (6, 2)), before)
        known = vector_codes.nearest_entries(values, before)
        moved = (after != before).any(axis=1)
        got = vector_codes.reassign(values, after, moved, *known)
        assert all((a == b).all() for a, b in zip(got, vector_codes.nearest_entries(values, after)))


def test_few_or_unequal_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert vector_codes.encode_vectors(vectors.limit(0)).rows.collect() == []
    got = vector_codes.encode_vectors(vectors, parts=2)
    assert sorted((r.vec_id, r.code, r.error) for r in got.rows.collect()) == [(1, [0, 0], 0), (2, [1, 0], 0)]
    with pytest.raises(ValueError):
        vector_codes.encode_vectors(vectors, parts=16)
