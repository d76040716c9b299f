"""Grid analyses over a folder of tables, one function per analysis.

Each function takes ``(spark, base_dir)``, reads the Parquet tables it
needs from ``base_dir`` with declared schemas, cleans the cells and runs one
operator with its default parameters. They are the entry points a
scheduler calls; the operators in :mod:`gridlens.operators` are the
reusable pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import operators as ops
from gridlens.operators.cells import KEY
from gridlens.operators.rules import DESPECKLE, DILATE, ERODE, LIFE, MAJORITY, Rule
from gridlens.sources import read_table, to_cells as bin_rows


def _cells(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    boards = read_table(spark, base_dir, "boards")
    return ops.clean_cells(read_table(spark, base_dir, "board_cells"), boards), boards


def _values(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    boards = read_table(spark, base_dir, "boards")
    return ops.cell_values(read_table(spark, base_dir, "board_cells"), boards), boards


def isolated_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells with no occupied neighbour: outliers on otherwise dense boards."""
    cells, _ = _cells(spark, base_dir)
    return ops.isolated_cells(cells)


def to_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point observations binned into unique cells with their row count."""
    return bin_rows(read_table(spark, base_dir, "grid_points"))


def clip(spark: SparkSession, base_dir: str, rows=None, cols=None) -> DataFrame:
    boards = read_table(spark, base_dir, "boards")
    return ops.clip(read_table(spark, base_dir, "board_cells"), boards, rows, cols)


def translate(spark: SparkSession, base_dir: str, dr: int = 1, dc: int = 0) -> DataFrame:
    return ops.translate(read_table(spark, base_dir, "board_cells").select(*KEY), dr, dc)


def expand_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.expand_neighbors(cells)


def neighbor_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.neighbor_counts(cells)


def annotate_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _values(spark, base_dir)
    return ops.annotate_neighbors(cells, read_table(spark, base_dir, "board_cells").count())


def population(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, boards = _cells(spark, base_dir)
    return ops.population(cells, boards)


def keep_supported(spark: SparkSession, base_dir: str, lo: int = 2, hi: int = 3) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.keep_supported(cells, lo, hi)


def find_gaps(spark: SparkSession, base_dir: str, lo: int = 3, hi: int = 3) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.find_gaps(cells, lo, hi)


def classify_cells(spark: SparkSession, base_dir: str, rule: Rule = LIFE) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.classify_cells(cells, rule)


def apply_rule(spark: SparkSession, base_dir: str, rule: Rule = LIFE) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.step(cells, rule).select(*KEY)


def iterate_rule(spark: SparkSession, base_dir: str, rule: Rule = LIFE, k: int = 4) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.iterate_rule(cells, rule, k).select(*KEY)


def merge_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean cells united with the same cells shifted one row down."""
    cells, _ = _cells(spark, base_dir)
    return ops.merge_cells(cells, ops.translate(cells, 1, 0))


def densify(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, boards = _values(spark, base_dir)
    return ops.densify(cells, boards)


def focal_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, boards = _values(spark, base_dir)
    return ops.focal_sum(cells, boards)


def render_rows(spark: SparkSession, base_dir: str, rows=(0, 7), cols=(0, 7)) -> DataFrame:
    boards = read_table(spark, base_dir, "boards")
    return ops.render_rows(read_table(spark, base_dir, "board_cells"), boards, rows, cols)


def match_pattern(spark: SparkSession, base_dir: str, shape_id: str = "block", anchor: str = "bottom_right") -> DataFrame:
    cells, boards = _cells(spark, base_dir)
    shapes = read_table(spark, base_dir, "shapes")
    return ops.match_pattern(cells, boards, shapes, shape_id, anchor).select(
        "board_id", "n_cells", "n_expected", "n_matched", "is_exact"
    )


def summarize_grids(spark: SparkSession, base_dir: str, shape_id: str = "block") -> DataFrame:
    cells, boards = _cells(spark, base_dir)
    shapes = read_table(spark, base_dir, "shapes")
    return ops.summarize_grids(cells, boards, shapes, shape_id).select(
        "board_id", "n_rows", "n_cols", "n_cells", "is_exact", "record"
    )


def neighbor_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.neighbor_histogram(cells)


def board_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.board_bounds(cells)


def edge_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.edge_cells(cells)


def top_cells_by_value(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    cells, _ = _values(spark, base_dir)
    return ops.top_cells_by_value(cells, k)


def tile_rollup(spark: SparkSession, base_dir: str, tile: int = 16) -> DataFrame:
    cells, _ = _values(spark, base_dir)
    return ops.tile_rollup(cells, tile)


def hot_tiles(spark: SparkSession, base_dir: str, tile: int = 16, k: int = 10) -> DataFrame:
    """The densest tiles of every board."""
    cells, _ = _cells(spark, base_dir)
    return ops.hot_tiles(cells, tile, k)


def repeated_boards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boards that hold the same cells, to spot loads registered twice."""
    cells, _ = _cells(spark, base_dir)
    return ops.repeated_boards(cells)


def pass_diff(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """What each pass of the default rule adds and removes, to watch smoothing converge."""
    cells, _ = _cells(spark, base_dir)
    return ops.pass_diff(cells, LIFE, k)


def despeckle(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.step(cells, DESPECKLE).select(*KEY)


def majority_smooth(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.iterate_rule(cells, MAJORITY, k).select(*KEY)


def dilate_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.step(cells, DILATE).select(*KEY)


def erode_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.step(cells, ERODE).select(*KEY)


def close_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.morphology(cells, DILATE, ERODE).select(*KEY)


def open_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.morphology(cells, ERODE, DILATE).select(*KEY)


def boundary_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.boundary_cells(cells)


def hole_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.hole_cells(cells)


def born_died_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, boards = _cells(spark, base_dir)
    return ops.born_died_counts(cells, boards, LIFE)


def population_history(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    cells, boards = _cells(spark, base_dir)
    return ops.population_history(cells, boards, LIFE, k)


def run_until_stable(spark: SparkSession, base_dir: str, max_passes: int = 100) -> DataFrame:
    cells, boards = _cells(spark, base_dir)
    return ops.run_until_stable(cells, boards, LIFE, max_passes)


def locate_pattern(spark: SparkSession, base_dir: str, shape_id: str = "block") -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.locate_pattern(cells, read_table(spark, base_dir, "shapes"), shape_id)


def shape_census(spark: SparkSession, base_dir: str) -> DataFrame:
    cells, _ = _cells(spark, base_dir)
    return ops.shape_census(cells, read_table(spark, base_dir, "shapes"))


def cell_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    from gridlens.operators.quality import cell_quality_report as report

    return report(read_table(spark, base_dir, "board_cells"), read_table(spark, base_dir, "boards"))


def points_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    from gridlens.operators.quality import points_quality_report as report

    return report(read_table(spark, base_dir, "grid_points"), read_table(spark, base_dir, "boards"))


def board_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    from gridlens.operators.quality import board_validation as report

    return report(read_table(spark, base_dir, "boards"), read_table(spark, base_dir, "board_cells"))


def approx_distinct_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    from gridlens.operators.quality import approx_distinct_cells as estimate

    return estimate(read_table(spark, base_dir, "board_cells"))


def connected_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    from gridlens.operators.regions import connected_regions as label

    cells, _ = _cells(spark, base_dir)
    return label(cells)


def region_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each eight-connected region with its size, bounding box and value sum."""
    from gridlens.operators.regions import connected_regions as label, region_summary as summarize

    cells, _ = _values(spark, base_dir)
    return summarize(label(cells), cells)
