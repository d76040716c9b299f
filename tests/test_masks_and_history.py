"""Cleaned masks, wide rows and cell histories on small boards with known answers."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from gridlens import operators as ops
from gridlens.operators import raster
from gridlens.operators.holes import clean_mask
from gridlens.operators.regions import connected_regions
from gridlens.plans import jobs
from tests.helpers import board_state, boards_df


def group(start, members, steps):
    """All of ``members`` that single steps reach from ``start``."""
    found, todo = {start}, [start]
    while todo:
        r, c = todo.pop()
        for dr, dc in steps:
            place = (r + dr, c + dc)
            if place in members and place not in found:
                found.add(place)
                todo.append(place)
    return found


SIDES = [(0, 1), (1, 0), (0, -1), (-1, 0)]
AROUND = [s for s in itertools.product((-1, 0, 1), repeat=2) if s != (0, 0)]


def brute_mask(cells, n_rows, n_cols, min_size):
    kept = {p for p in cells if len(group(p, cells, AROUND)) >= min_size}
    empty = set(itertools.product(range(n_rows), range(n_cols))) - kept
    edge = {(r, c) for r, c in empty if r in (0, n_rows - 1) or c in (0, n_cols - 1)}
    holes = {p for p in empty if not group(p, empty, SIDES) & edge}
    return {(*p, False) for p in kept} | {(*p, True) for p in holes}


def test_masks_equal_a_flood_fill(spark):
    """Stretches of four columns, so holes cross their edges."""
    rng = random.Random(9)
    boards = {f"b{i}": (rng.randint(1, 14), rng.randint(1, 30)) for i in range(24)}
    cells = {
        b: [p for p in itertools.product(range(n), range(m)) if rng.random() < 0.62] for b, (n, m) in boards.items()
    }
    ring = [(r, c) for r in range(3, 9) for c in range(2, 40) if r in (3, 8) or c in (2, 39)]
    boards |= {"ring": (12, 50), "none": (3, 3), "huge": (1 << 40, 1 << 40)}
    far = 1 << 35
    cells |= {"ring": [*ring, (5, 20), (0, 49)], "huge": [(far + r, far + c) for r, c in ring]}
    state, _ = board_state(spark, boards, cells)
    cleaned = clean_mask(state, span=4)
    got = {b: set() for b in boards}
    for row in cleaned.collect():
        got[row.board_id].add((row.r, row.c, row.filled))
    for b, (n, m) in boards.items():
        if b != "huge":
            assert got[b] == brute_mask(set(map(tuple, cells.get(b, []))), n, m, 4), b
    assert {(r - far, c - far) for r, c, _ in got["huge"]} == {(r, c) for r in range(3, 9) for c in range(2, 40)}
    again = clean_mask(cleaned.join(boards_df(spark, boards), "board_id").drop("filled"), span=4)
    assert {tuple(r) for r in again.select("board_id", "r", "c").collect()} == {
        (b, r, c) for b, places in got.items() for r, c, _ in places
    }
    assert clean_mask(state.limit(0)).collect() == []


def test_regions_across_small_tiles(spark):
    rng = random.Random(10)
    cells = {b: {(rng.randrange(40), rng.randrange(40)) for _ in range(n)} for b, n in (("a", 500), ("b", 900), ("c", 1))}
    state, _ = board_state(spark, dict.fromkeys(cells, (40, 40)), cells)
    got = {(x.board_id, x.r, x.c): (x.region_r, x.region_c, x.region_size) for x in connected_regions(state, tile=8).collect()}
    expected = {}
    for b, places in cells.items():
        for p in places:
            region = group(p, places, AROUND)
            expected[(b, *p)] = (*min(region), len(region))
    assert got == expected


def test_dense_rows_wider_than_a_stretch(spark, monkeypatch):
    """Cells before, at and after the edges of stretches, and stretches without any."""
    monkeypatch.setattr(raster, "COLUMN_CHUNK", 8)
    board = spark.createDataFrame([("w", 3, 45)], "board_id string, n_rows long, n_cols long")
    columns = [0, 7, 8, 16, 23, 24, 44]
    raw = spark.createDataFrame([("w", 1, c, c + 1) for c in columns], "board_id string, r long, c long, v long")
    values = ops.cell_values(raw, board)
    dense = sorted((x.r, x.c, x.v) for x in ops.densify(values, board).collect())
    assert dense == [(r, c, c + 1 if r == 1 and c in columns else 0) for r in range(3) for c in range(45)]
    sums = {(x.r, x.c): x.focal_sum for x in ops.focal_sum(values, board).collect()}
    assert len(sums) == 3 * 45
    for (r, c), total in sums.items():
        assert total == sum(k + 1 for k in columns if abs(k - c) <= 1 and (r, c) != (1, k))


BATCH = "board_id string, r long, c long, v long, loaded_at timestamp_ntz"


def test_history_in_any_order_of_batches(spark, scratch):
    """A late load splits a period, and a value that returns starts a new one."""
    day = [dt.datetime(2026, 3, d) for d in range(1, 8)]
    boards = spark.createDataFrame([("a", 4, 4)], "board_id string, n_rows long, n_cols long")
    batches = {
        1: [("a", 1, 1, 5, day[0]), ("a", 2, 2, 9, day[0]), ("a", 9, 9, 1, day[0])],
        2: [("a", 1, 1, 5, day[4]), ("a", 1, 1, 4, day[4]), ("a", 1, 1, None, day[5])],
        3: [("a", 1, 1, 7, day[2]), ("b", 1, 1, 7, day[2])],
    }
    expected = [
        ("a", 1, 1, day[0], day[2], 5), ("a", 1, 1, day[2], day[4], 7), ("a", 1, 1, day[4], None, 5), ("a", 2, 2, day[0], None, 9)
    ]
    for n, order in enumerate(itertools.permutations(batches)):
        root = f"{scratch}/{n}"
        for i in order:
            batch = spark.createDataFrame(batches[i], BATCH)
            assert jobs.apply_history_batch(spark, root, batch, boards, i)
            assert not jobs.apply_history_batch(spark, root, batch, boards, i)
            if n % 2:  # bring the table up to date after every batch, or once at the end
                jobs.update_history(spark, root)
        jobs.update_history(spark, root)
        history = jobs.read_cell_history(spark, root)
        assert sorted(map(tuple, history.collect()), key=lambda x: x[:4]) == expected
    then = jobs.cells_as_of(history, day[3])
    assert sorted(map(tuple, then.collect())) == [("a", 1, 1, 7), ("a", 2, 2, 9)]


def test_reruns_merge_only_new_weeks(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    jobs.run_cell_history(spark, base, scratch)
    first = jobs.read_cell_history(spark, scratch).agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    jobs.run_cell_history(spark, base, scratch)
    assert jobs.latest_version(spark, f"{scratch}/history") == 1
    assert jobs.read_cell_history(spark, scratch).agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first() == first
