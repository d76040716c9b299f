"""The classic five-cell glider and one-pass edge cases under survive-2-3 / born-3."""

import pytest

from gridlens import operators as ops
from gridlens.operators.rules import LIFE
from gridlens.operators.tiles import tiled_iterate
from tests.helpers import as_sets, board_state

SEED = [(0, 1), (1, 2), (2, 0), (2, 1), (2, 2)]

EXPECTED_8X8 = {
    1: {(1, 0), (1, 2), (2, 1), (2, 2), (3, 1)},
    2: {(1, 2), (2, 0), (2, 2), (3, 1), (3, 2)},
    3: {(1, 1), (2, 2), (2, 3), (3, 1), (3, 2)},
    4: {(1, 2), (2, 3), (3, 1), (3, 2), (3, 3)},
    20: {(5, 6), (6, 7), (7, 5), (7, 6), (7, 7)},
    21: {(6, 5), (6, 7), (7, 6), (7, 7)},
    22: {(6, 7), (7, 6), (7, 7)},
    23: {(6, 6), (6, 7), (7, 6), (7, 7)},
}


@pytest.mark.parametrize("passes", sorted(EXPECTED_8X8))
def test_glider_on_8x8(spark, passes):
    state, _ = board_state(spark, {"g": (8, 8)}, {"g": SEED})
    got = as_sets(ops.iterate_rule(state, LIFE, passes)).get("g", set())
    assert got == EXPECTED_8X8[passes]


def test_glider_crosses_16x16_in_52_passes(spark):
    state, _ = board_state(spark, {"g": (16, 16)}, {"g": SEED})
    got = as_sets(tiled_iterate(state, LIFE, 52, tile=8, halo=4))["g"]
    assert got == {(r + 13, c + 13) for r, c in SEED}


def test_block_is_stable_after_collapse(spark):
    state, boards = board_state(spark, {"g": (8, 8)}, {"g": SEED})
    got = {r.board_id: (r.stable_at, r.n_cells) for r in ops.run_until_stable(state, boards, LIFE, 40).collect()}
    assert got == {"g": (23, 4)}


EDGE_CASES = {
    "empty": ((8, 8), [], set()),
    "lone": ((8, 8), [(3, 3)], set()),
    "corner_block": ((8, 8), [(0, 0), (0, 1), (1, 0), (1, 1)], {(0, 0), (0, 1), (1, 0), (1, 1)}),
    "bar": ((8, 8), [(3, 2), (3, 3), (3, 4)], {(2, 3), (3, 3), (4, 3)}),
    "edge_bar": ((8, 8), [(0, 2), (0, 3), (0, 4)], {(0, 3), (1, 3)}),
    "full_3x3": ((3, 3), [(r, c) for r in range(3) for c in range(3)], {(0, 0), (0, 2), (2, 0), (2, 2)}),
    "single_row": ((1, 5), [(0, 1), (0, 2), (0, 3)], {(0, 2)}),
    "out_of_bounds": ((8, 8), [(-1, 2), (-1, 3), (-1, 4)], set()),
}


def test_edge_cases_together(spark):
    boards = {k: v[0] for k, v in EDGE_CASES.items()}
    cells = {k: v[1] for k, v in EDGE_CASES.items() if v[1]}
    state, _ = board_state(spark, boards, cells)
    got = as_sets(ops.step(state, LIFE))
    for name, (_, _, expected) in EDGE_CASES.items():
        assert got.get(name, set()) == expected, name


def test_edge_cases_tiled(spark):
    boards = {k: v[0] for k, v in EDGE_CASES.items()}
    cells = {k: v[1] for k, v in EDGE_CASES.items() if v[1]}
    state, _ = board_state(spark, boards, cells)
    got = as_sets(tiled_iterate(state, LIFE, 1, tile=4, halo=2))
    for name, (_, _, expected) in EDGE_CASES.items():
        assert got.get(name, set()) == expected, name


def test_match_pattern_verdicts(spark):
    # The glider after 20 passes sits in the bottom-right corner of 8x8.
    shapes = spark.createDataFrame([("glider", r, c) for r, c in SEED], "shape_id string, r long, c long")
    state, boards = board_state(
        spark,
        {"g": (8, 8), "empty": (8, 8), "only": (8, 8)},
        {"g": SEED, "only": [(r + 5, c + 5) for r, c in SEED]},
    )
    final = ops.iterate_rule(state.where("board_id = 'g'"), LIFE, 20).unionByName(state.where("board_id != 'g'"))
    rows = {r.board_id: r for r in ops.match_pattern(final, boards, shapes, "glider", "bottom_right").collect()}
    assert rows["g"].is_exact and rows["only"].is_exact
    assert not rows["empty"].is_exact and rows["empty"].n_cells == 0
    top = {r.board_id: r for r in ops.match_pattern(state, boards, shapes, "glider", "top_left").collect()}
    assert top["g"].is_exact and top["g"].n_matched == 5
