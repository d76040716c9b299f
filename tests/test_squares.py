"""Neighbour passes keep one number for each small square of a board, and links of a board are labelled at once."""

import itertools
import os
import random

import pytest

from gridlens import operators as ops
from gridlens.operators import regions
from gridlens.plans import grid_queries
from tests.helpers import board_state

PASSES = [
    "close_gaps",
    "annotate_neighbors",
    "apply_rule",
    "born_died_counts",
    "boundary_cells",
    "classify_cells",
    "despeckle",
    "dilate_cells",
    "erode_cells",
    "find_gaps",
    "hole_cells",
    "isolated_cells",
    "keep_supported",
    "majority_smooth",
    "neighbor_histogram",
    "open_cells",
    "iterate_rule",
]


@pytest.mark.parametrize("name", PASSES)
def test_no_aggregate_by_position(spark, data_root, name):
    """An aggregate by position holds up to nine rows for each cell."""
    result = getattr(grid_queries, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "Aggregate(keys=[" in line]
    columns = [{key.split("#")[0].strip() for key in listed.split(",")} for listed in keys]
    assert "qr#" in plan
    assert not any({"r", "n_rows"} <= c for c in columns)


def test_links_of_large_and_small_boards(spark):
    """A long chain, random links, and boards with more links than one group may hold."""
    rng = random.Random(3)
    chain = [((i, i % 7), (i + 1, (i + 1) % 7)) for i in range(300)]
    places = list(itertools.product(range(30), repeat=2))
    links = {"chain": chain, "random": [tuple(rng.sample(places, 2)) for _ in range(400)], "one": [((5, 5), (2, 9))]}
    rows = [(board, a, b) for board, listed in links.items() for a, b in listed]
    edges = spark.createDataFrame(rows, "board_id string, a struct<r: long, c: long>, b struct<r: long, c: long>")
    expected = {}
    for board, listed in links.items():
        parent = {p: p for link in listed for p in link}
        changed = True
        while changed:
            changed = False
            for a, b in listed:
                low = min(parent[a], parent[b])
                changed |= (parent[a], parent[b]) != (low, low)
                parent[a] = parent[b] = low
        expected |= {(board, *p): low for p, low in parent.items()}
    for most in (1_000_000, 100):
        found = regions.component_labels(edges, group_links=most, tile=8)
        assert {(x.board_id, *x.node): tuple(x.label) for x in found.collect()} == expected


def test_changes_are_counted_once(spark, data_root):
    """The passes are done when their changes are returned, so none is repeated to read them."""
    plan = grid_queries.pass_diff(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan


def test_shapes_of_any_size(spark):
    """Shapes that fill nine rows and columns, and one wider than packed squares can hold."""
    corners = {"near": [(0, 0), (8, 8)], "wide": [(0, 0), (0, 12)], "dot": [(3, 3)]}
    shapes = spark.createDataFrame([(s, *p) for s, ps in corners.items() for p in ps], "shape_id string, r long, c long")
    rng = random.Random(4)
    cells = {(rng.randrange(40), rng.randrange(40)) for _ in range(600)}
    state, _ = board_state(spark, {"b": (40, 40)}, {"b": sorted(cells)})
    census = ops.shape_census(state, shapes)
    assert "ar#" not in census._jdf.queryExecution().executedPlan().toString()
    expected = {s: sum(all((r + a, c + b) in cells for a, b in ps) for r in range(-9, 40) for c in range(-9, 40)) for s, ps in corners.items()}
    assert {x.shape_id: x.n_placements for x in census.collect()} == expected
    assert ops.locate_pattern(state, shapes, "near").count() == expected["near"]
    assert ops.locate_pattern(state, shapes, "wide").count() == expected["wide"]


def test_focal_sums_are_taken_in_squares(spark, data_root):
    plan = grid_queries.focal_sum(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate(keys=[board_id" in line and ", r#" in line and ", c#" in line]
