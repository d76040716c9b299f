"""Grid operators: every function takes and returns DataFrames."""

from gridlens.operators.cells import (
    KEY,
    board_bounds,
    cell_values,
    clean_cells,
    clip,
    edge_cells,
    hot_tiles,
    merge_cells,
    population,
    raw_cell_values,
    repeated_boards,
    tile_rollup,
    top_cells_by_value,
    translate,
    valid_boards,
)
from gridlens.operators.compare import locate_pattern, match_pattern, shape_census, summarize_grids
from gridlens.operators.holes import clean_mask
from gridlens.operators.neighbors import (
    annotate_neighbors,
    boundary_cells,
    expand_neighbors,
    find_gaps,
    hole_cells,
    isolated_cells,
    keep_supported,
    neighbor_counts,
    neighbor_histogram,
    neighbourhood,
)
from gridlens.operators.raster import densify, focal_sum, positions, render_rows
from gridlens.operators.rules import (
    DESPECKLE,
    DILATE,
    ERODE,
    LIFE,
    MAJORITY,
    PRESETS,
    Rule,
    born_died_counts,
    classify_cells,
    iterate_rule,
    morphology,
    pass_diff,
    population_history,
    run_until_stable,
    step,
)

__all__ = [name for name in dir() if not name.startswith("_")]
