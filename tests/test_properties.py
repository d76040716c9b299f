"""Randomised properties of the neighbourhood operators on small generated boards."""

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens import operators as ops
from gridlens.operators.regions import connected_regions
from gridlens.operators.rules import DILATE, LIFE, MAJORITY, Rule
from gridlens.operators.tiles import tiled_iterate
from tests.helpers import as_sets, board_state, brute_step


@st.composite
def boards(draw):
    n_rows = draw(st.integers(1, 9))
    n_cols = draw(st.integers(1, 9))
    cells = draw(st.sets(st.tuples(st.integers(-1, n_rows), st.integers(-1, n_cols)), max_size=40))
    return n_rows, n_cols, sorted(cells)


RULES = st.sampled_from([LIFE, MAJORITY, DILATE, Rule((1, 8), None), Rule((0, 2), (1, 2))])
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(boards(), RULES)
def test_fused_pass_equals_direct_count(spark, board, rule):
    n_rows, n_cols, cells = board
    state, _ = board_state(spark, {"b": (n_rows, n_cols)}, {"b": cells or [(-5, -5)]})
    got = as_sets(ops.step(state, rule)).get("b", set())
    assert got == brute_step(set(cells), n_rows, n_cols, rule.keep, rule.add)


@SETTINGS
@given(boards(), st.integers(1, 7))
def test_tiled_equals_fused_and_passes_compose(spark, board, k):
    n_rows, n_cols, cells = board
    state, _ = board_state(spark, {"b": (n_rows, n_cols)}, {"b": cells or [(-5, -5)]})
    fused = as_sets(ops.iterate_rule(state, LIFE, k))
    tiled = as_sets(tiled_iterate(state, LIFE, k, tile=4, halo=2))
    assert fused == tiled
    j = k // 2
    assert as_sets(ops.iterate_rule(ops.iterate_rule(state, LIFE, j), LIFE, k - j)) == fused


@SETTINGS
@given(boards())
def test_transposing_commutes_with_a_pass(spark, board):
    n_rows, n_cols, cells = board
    state, _ = board_state(spark, {"b": (n_rows, n_cols)}, {"b": cells or [(-5, -5)]})
    t_state, _ = board_state(spark, {"b": (n_cols, n_rows)}, {"b": [(c, r) for r, c in cells] or [(-5, -5)]})
    a = {(c, r) for r, c in as_sets(ops.step(state, LIFE)).get("b", set())}
    b = as_sets(ops.step(t_state, LIFE)).get("b", set())
    assert a == b


@SETTINGS
@given(boards())
def test_focal_sum_of_ones_is_neighbour_count(spark, board):
    n_rows, n_cols, cells = board
    state, boards_ = board_state(spark, {"b": (n_rows, n_cols)}, {"b": cells or [(-5, -5)]})
    focal = {(r.r, r.c): r.focal_sum for r in ops.focal_sum(state.withColumn("v", F.lit(1).cast("long")), boards_).collect()}
    counts = {(r.r, r.c): r.n for r in ops.neighbor_counts(state).collect()}
    assert {p: v for p, v in focal.items() if v} == counts
    assert len(focal) == n_rows * n_cols


@SETTINGS
@given(boards())
def test_regions_match_union_find(spark, board):
    n_rows, n_cols, cells = board
    state, _ = board_state(spark, {"b": (n_rows, n_cols)}, {"b": cells or [(-5, -5)]})
    live = {(r, c) for r, c in cells if 0 <= r < n_rows and 0 <= c < n_cols}
    parent = {p: p for p in live}

    def find(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for r, c in live:
        for dr in (-1, 0, 1):
            for dc in (-1, 0, 1):
                q = (r + dr, c + dc)
                if q in live:
                    parent[find((r, c))] = find(q)
    members = collections.defaultdict(list)
    for p in live:
        members[find(p)].append(p)
    expected = {p: (*min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {(x.r, x.c): (x.region_r, x.region_c, x.region_size) for x in connected_regions(state).collect()}
    assert got == expected


def test_partitioning_is_irrelevant(spark, data_root):
    import os

    from gridlens.sources import read_table

    base = os.path.join(data_root, "sf0.001")
    b = read_table(spark, base, "boards")
    cells = ops.clean_cells(read_table(spark, base, "board_cells"), b)
    one = as_sets(ops.iterate_rule(cells.coalesce(1), LIFE, 2))
    many = as_sets(ops.iterate_rule(cells.repartition(13), LIFE, 2))
    assert one == many


def test_region_summary_adds_up(spark):
    from gridlens.operators.regions import region_summary

    state, _ = board_state(spark, {"b": (6, 6)}, {"b": [(0, 0), (1, 1), (4, 4), (4, 5), (5, 5)]})
    values = state.withColumn("v", F.col("r") + 1)
    got = sorted(tuple(r) for r in region_summary(connected_regions(state), values).collect())
    assert got == [("b", 0, 0, 2, 0, 1, 0, 1, 3), ("b", 4, 4, 3, 4, 5, 4, 5, 16)]


@SETTINGS
@given(
    boards(),
    st.lists(st.sets(st.tuples(st.integers(-2, 3), st.integers(-2, 3)), min_size=1, max_size=6), min_size=1, max_size=3),
)
def test_shape_placements_match_brute_force(spark, board, shape_sets):
    from gridlens.operators import compare

    n_rows, n_cols, cells = board
    state, _ = board_state(spark, {"b": (n_rows, n_cols)}, {"b": cells or [(-5, -5)]})
    live = {(r, c) for r, c in cells if 0 <= r < n_rows and 0 <= c < n_cols}
    pts = sorted((f"s{i}", r, c) for i, cs in enumerate(shape_sets) for r, c in cs)
    expected = set()
    for i, cs in enumerate(shape_sets):
        for dr in range(-5, n_rows + 5):
            for dc in range(-5, n_cols + 5):
                if all((r + dr, c + dc) in live for r, c in cs):
                    expected.add((f"s{i}", dr, dc))
    by_mask = compare._mask_placements(state, pts, 6, 6)
    by_count = compare._count_placements(state, pts)
    for df in (by_mask, by_count):
        assert {(r.shape_id, r.dr, r.dc) for r in df.collect()} == expected
