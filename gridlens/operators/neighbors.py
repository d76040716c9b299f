"""Neighbourhood counting on sparse cell tables.

Every operator here is built on one *fused pass*: cells are packed into small
squares, one bit a position (see :mod:`gridlens.operators.squares`), and the
bits around each position yield ``occupied`` and ``n``, the number of its
occupied neighbours. That is one shuffle, with map-side partial aggregation,
and the work follows occupied cells rather than board area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators import squares
from gridlens.operators.cells import EXTENT, KEY, in_bounds
from gridlens.session import spread

# The 3x3 stencil: row and column offsets -1..1, the centre included.
STENCIL = [(dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1)]


def _offsets(include_self: bool) -> F.Column:
    return F.array(
        *[
            F.struct(F.lit(dr).cast("long").alias("dr"), F.lit(dc).cast("long").alias("dc"))
            for dr, dc in STENCIL
            if include_self or (dr, dc) != (0, 0)
        ]
    )


def scatter(cells: DataFrame, include_self: bool = True, carry: list[str] | None = None) -> DataFrame:
    """Emit each cell's in-bounds stencil positions.

    ``cells`` must carry ``n_rows``/``n_cols``. Output: ``board_id, r, c,
    n_rows, n_cols, dr, dc`` plus the ``carry`` columns, where ``(r, c)`` is
    the target position and ``(dr, dc)`` the offset from the source cell.
    """
    carry = carry or []
    exploded = cells.select(*KEY, *EXTENT, *carry, F.inline(_offsets(include_self)))
    return exploded.select(
        "board_id",
        (F.col("r") + F.col("dr")).alias("r"),
        (F.col("c") + F.col("dc")).alias("c"),
        *EXTENT,
        "dr",
        "dc",
        *carry,
    ).where(in_bounds())


def neighbourhood(cells: DataFrame) -> DataFrame:
    """The fused pass: ``board_id, r, c, n_rows, n_cols, occupied, n``.

    One row per in-bounds position that is a cell or has a cell among its
    eight neighbours. ``n`` counts those neighbours (0..8).
    """
    united = squares.send(cells, *EXTENT).groupBy("board_id", *EXTENT, "qr", "qc").agg(F.bit_or("bit").alias("m"))
    return squares.counted(united, *EXTENT).where(in_bounds()).select(*KEY, *EXTENT, "occupied", "n")


def expand_neighbors(cells: DataFrame) -> DataFrame:
    """Each cell's in-bounds neighbour positions with the offset that leads there."""
    return scatter(cells, include_self=False).select(*KEY, "dr", "dc")


def neighbor_counts(cells: DataFrame) -> DataFrame:
    """``n`` for every in-bounds position with at least one occupied neighbour."""
    return neighbourhood(cells).where(F.col("n") >= 1).select(*KEY, "n")


def annotate_neighbors(cells_with_values: DataFrame, n_cells: int | None = None) -> DataFrame:
    """Every cell with its value and neighbour count (0 when isolated).

    ``n_cells`` is about how many cells there are, if known: the number of partitions follows it.
    """
    square = ["board_id", *EXTENT, "qr", "qc"]
    sent = squares.send(cells_with_values, *EXTENT, "v")
    if n_cells is not None:
        sent = spread(sent, 2 * n_cells, *square)  # a cell is sent to fewer than two squares on average
    sent = sent.withColumn("m", F.bit_or("bit").over(Window.partitionBy(*square)))
    i, j = F.col("r") - F.col("qr") * squares.SIDE, F.col("c") - F.col("qc") * squares.SIDE
    near = F.col("m").bitwiseAND(squares.shifted(squares.AROUND, i, j))
    own = sent.where(i.between(0, squares.SIDE - 1) & j.between(0, squares.SIDE - 1) & in_bounds())
    return own.select(*KEY, "v", F.bit_count(near).cast("long").alias("n"))


def isolated_cells(cells: DataFrame) -> DataFrame:
    """Cells with no occupied neighbour."""
    return neighbourhood(cells).where(F.col("occupied") & (F.col("n") == 0)).select(*KEY)


def _check_range(lo: int, hi: int, lowest: int) -> None:
    if not (lowest <= lo <= hi <= 8):
        raise ValueError(f"neighbour range must satisfy {lowest} <= lo <= hi <= 8, got {lo}..{hi}")


def keep_supported(cells: DataFrame, lo: int = 2, hi: int = 3) -> DataFrame:
    """Cells whose neighbour count lies in ``lo..hi``."""
    _check_range(lo, hi, 0)
    return (
        neighbourhood(cells)
        .where(F.col("occupied") & F.col("n").between(lo, hi))
        .select(*KEY)
    )


def find_gaps(cells: DataFrame, lo: int = 3, hi: int = 3) -> DataFrame:
    """Empty in-bounds positions whose neighbour count lies in ``lo..hi`` (``lo >= 1``)."""
    _check_range(lo, hi, 1)
    return (
        neighbourhood(cells)
        .where(~F.col("occupied") & F.col("n").between(lo, hi))
        .select(*KEY, "n")
    )


def neighbor_histogram(cells: DataFrame) -> DataFrame:
    """Per board, how many cells have each neighbour count."""
    return (
        neighbourhood(cells)
        .where("occupied")
        .groupBy("board_id", "n")
        .agg(F.count(F.lit(1)).alias("n_cells"))
    )


def boundary_cells(cells: DataFrame) -> DataFrame:
    """Cells with at least one empty or out-of-extent neighbour, with their count."""
    return (
        neighbourhood(cells)
        .where(F.col("occupied") & (F.col("n") < 8))
        .select(*KEY, "n")
    )


def hole_cells(cells: DataFrame) -> DataFrame:
    """Empty positions whose eight neighbours are all occupied."""
    return neighbourhood(cells).where(~F.col("occupied") & (F.col("n") == 8)).select(*KEY)
