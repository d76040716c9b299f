"""Binning point observations onto board cells.

A point at ``(x, y)`` in cell units lies in cell ``r = floor(x), c =
floor(y)``; ``floor`` rounds toward minus infinity, so ``-0.5`` goes to
row ``-1``. Null, NaN and infinite coordinates cannot be binned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.operators.cells import valid_boards

# Reasons a point is not binned, in the order they are tested.
BAD_COORD = "bad_coord"
UNMATCHED_BOARD = "unmatched_board"
OUT_OF_BOUNDS = "out_of_bounds"
BINNED = "binned"


def finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def _cell_index(col: Column) -> Column:
    return F.floor(col).cast("long")


def to_cells(df: DataFrame, board: str = "board_id", x: str = "x", y: str = "y") -> DataFrame:
    """Bin rows into unique cells: ``board_id, r, c, v`` with ``v`` the row count.

    Every row counts, repeats included; there is no bounds or board check.
    """
    usable = df.where(finite(F.col(x)) & finite(F.col(y)))
    return (
        usable.select(
            F.col(board).alias("board_id"), _cell_index(F.col(x)).alias("r"), _cell_index(F.col(y)).alias("c")
        )
        .groupBy("board_id", "r", "c")
        .agg(F.count(F.lit(1)).alias("v"))
    )


def latest_point_rows(points: DataFrame, key: str = "point_id", order: str = "ingested_at") -> DataFrame:
    """One row per point: the row with the earliest ``order`` value.

    Ties are exact copies. ``min`` over a struct led by ``order`` is an
    ordinary aggregate, so copies collapse map-side and even a point with a
    huge number of redeliveries never gathers its rows in one task.
    """
    others = [c for c in points.columns if c not in (key, order)]
    first = points.groupBy(key).agg(F.min(F.struct(order, *others)).alias("p"))
    return first.select(key, *[F.col(f"p.{c}").alias(c) for c in [order, *others]]).select(*points.columns)


def classify_points(points: DataFrame, boards: DataFrame) -> DataFrame:
    """Add ``r, c`` and ``reason`` (bad_coord, unmatched_board, out_of_bounds, binned)."""
    b = valid_boards(boards).withColumnRenamed("board_id", "_bid")
    with_cell = points.withColumns(
        {
            "r": F.when(finite(F.col("x")), _cell_index(F.col("x"))),
            "c": F.when(finite(F.col("y")), _cell_index(F.col("y"))),
        }
    )
    joined = with_cell.join(b, with_cell["board_id"] == b["_bid"], "left")
    reason = (
        F.when(~(finite(F.col("x")) & finite(F.col("y"))), BAD_COORD)
        .when(F.col("_bid").isNull(), UNMATCHED_BOARD)
        .when(
            (F.col("r") < 0) | (F.col("r") >= F.col("n_rows")) | (F.col("c") < 0) | (F.col("c") >= F.col("n_cols")),
            OUT_OF_BOUNDS,
        )
        .otherwise(BINNED)
    )
    return joined.withColumn("reason", reason).drop("_bid", "n_rows", "n_cols")


def bin_points(classified: DataFrame) -> DataFrame:
    """Binned points per cell: ``board_id, r, c, n_points, weight_sum``."""
    return (
        classified.where(F.col("reason") == BINNED)
        .groupBy("board_id", "r", "c")
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.coalesce(F.sum("weight"), F.lit(0.0)).cast("double").alias("weight_sum"),
        )
    )
