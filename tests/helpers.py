"""Small builders for test boards."""

from __future__ import annotations

import collections

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators.cells import clean_cells


def boards_df(spark: SparkSession, boards: dict[str, tuple[int, int]]) -> DataFrame:
    rows = [(b, n_rows, n_cols) for b, (n_rows, n_cols) in boards.items()]
    return spark.createDataFrame(rows, "board_id string, n_rows long, n_cols long")


def cells_df(spark: SparkSession, cells: dict[str, list[tuple[int, int]]]) -> DataFrame:
    rows = [(b, r, c) for b, pts in cells.items() for r, c in pts]
    return spark.createDataFrame(rows, "board_id string, r long, c long")


def board_state(spark, boards: dict[str, tuple[int, int]], cells: dict[str, list[tuple[int, int]]]):
    b = boards_df(spark, boards)
    return clean_cells(cells_df(spark, cells), b), b


def as_sets(df: DataFrame) -> dict[str, set[tuple[int, int]]]:
    out: dict[str, set[tuple[int, int]]] = collections.defaultdict(set)
    for row in df.select("board_id", "r", "c").collect():
        out[row.board_id].add((row.r, row.c))
    return dict(out)


def brute_step(cells: set[tuple[int, int]], n_rows: int, n_cols: int, keep=(2, 3), add=(3, 3)) -> set[tuple[int, int]]:
    """One synchronous pass by direct counting (a test oracle)."""
    live = {(r, c) for r, c in cells if 0 <= r < n_rows and 0 <= c < n_cols}
    out = set()
    for r in range(n_rows):
        for c in range(n_cols):
            n = sum(
                (r + dr, c + dc) in live for dr in (-1, 0, 1) for dc in (-1, 0, 1) if (dr, dc) != (0, 0)
            )
            if (r, c) in live:
                if keep[0] <= n <= keep[1]:
                    out.add((r, c))
            elif add is not None and add[0] <= n <= add[1]:
                out.add((r, c))
    return out
