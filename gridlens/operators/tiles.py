"""Many neighbour-count passes per shuffle, on bounded board tiles.

The fused pass of :mod:`gridlens.operators.rules` costs one shuffle per
pass. For long runs this module cuts each board into ``tile x tile``
squares and sends every cell to each tile whose square, widened by
``halo`` cells on every side, contains it. One grouped ``applyInPandas``
task per tile then runs up to ``halo`` passes on a dense NumPy array of
``(tile + 2 * halo)^2`` positions. Positions outside the board are masked
to empty; positions outside the array are treated as empty too, which is
wrong only within ``p`` cells of the array edge after ``p`` passes, so the
central ``tile x tile`` square is exact for every ``p <= halo``. Each round
emits those central squares, and the next round re-tiles them.

Every group is bounded by the tile area, whatever the board size, so a
board holding a third of all cells is spread over many tasks. Tiles are
only created where cells are, so sparse boards of any extent cost nothing
for their empty area.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.cells import EXTENT, KEY
from gridlens.operators.rules import LIFE, Rule
from gridlens.session import materialize

TILE = 256
HALO = 64

TILE_OUTPUT = (
    "kind string, board_id string, r long, c long, n_rows long, n_cols long, "
    "j int, changed boolean, same2 boolean, n long"
)


def _replicate(state: DataFrame, tile: int, halo: int) -> DataFrame:
    def span(x: str, extent: str) -> F.Column:
        lo = F.greatest(F.floor((F.col(x) - halo) / tile), F.lit(0))
        hi = F.least(F.floor((F.col(x) + halo) / tile), F.floor((F.col(extent) - 1) / tile))
        return F.sequence(lo.cast("long"), hi.cast("long"))

    return state.select(*KEY, *EXTENT, F.explode(span("r", "n_rows")).alias("ti")).select(
        "*", F.explode(span("c", "n_cols")).alias("tj")
    )


def _tile_runner(rule: Rule, passes: int, tile: int, halo: int, track: bool):
    k0, k1 = rule.keep
    a0, a1 = rule.add if rule.add is not None else (9, 9)
    size = tile + 2 * halo

    # The task function only refers to numpy and pandas, so executors need
    # nothing of this package to run it.
    def neighbours(a: np.ndarray) -> np.ndarray:
        p = np.pad(a, 1).astype(np.int8)
        h, w = a.shape
        return (
            p[0:h, 0:w] + p[0:h, 1 : w + 1] + p[0:h, 2 : w + 2]
            + p[1 : h + 1, 0:w] + p[1 : h + 1, 2 : w + 2]
            + p[2 : h + 2, 0:w] + p[2 : h + 2, 1 : w + 1] + p[2 : h + 2, 2 : w + 2]
        )

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        board_id, ti, tj, n_rows, n_cols = key
        r0, c0 = int(ti) * tile - halo, int(tj) * tile - halo
        rr = pdf["r"].to_numpy() - r0
        cc = pdf["c"].to_numpy() - c0
        # Nothing farther than `passes` cells from a live cell can change, so
        # the passes run on the cells' bounding box widened by that margin.
        top, bottom = max(int(rr.min()) - passes, 0), min(int(rr.max()) + passes + 1, size)
        left, right = max(int(cc.min()) - passes, 0), min(int(cc.max()) + passes + 1, size)
        rows_idx = np.arange(top, bottom) + r0
        cols_idx = np.arange(left, right) + c0
        mask = ((rows_idx >= 0) & (rows_idx < n_rows))[:, None] & ((cols_idx >= 0) & (cols_idx < n_cols))[None, :]
        a = np.zeros((bottom - top, right - left), dtype=bool)
        a[rr - top, cc - left] = True
        # The exact central square, in box coordinates (may be empty).
        i0, i1 = max(halo - top, 0), max(min(halo + tile, bottom) - top, 0)
        j0, j1 = max(halo - left, 0), max(min(halo + tile, right) - left, 0)
        inner = (slice(i0, i1), slice(j0, j1))
        history = [a[inner].copy()] if track else []
        for _ in range(passes):
            n = neighbours(a)
            a = ((a & (n >= k0) & (n <= k1)) | (~a & (n >= a0) & (n <= a1))) & mask
            if track:
                history.append(a[inner].copy())
        ir, ic = np.nonzero(a[inner])
        rr_out = ir.astype(np.int64) + i0 + top + r0
        cc_out = ic.astype(np.int64) + j0 + left + c0
        cells = pd.DataFrame(
            {
                "kind": "cell",
                "board_id": board_id,
                "r": rr_out,
                "c": cc_out,
                "n_rows": n_rows,
                "n_cols": n_cols,
                "j": pd.array([None] * len(rr_out), dtype="Int32"),
                "changed": pd.array([None] * len(rr_out), dtype="boolean"),
                "same2": pd.array([None] * len(rr_out), dtype="boolean"),
                "n": pd.array([None] * len(rr_out), dtype="Int64"),
            }
        )
        if not track:
            return cells
        j = np.arange(passes + 1)
        changed = [bool((history[i + 1] != history[i]).any()) if i < passes else None for i in j]
        same2 = [bool((history[i + 1] == history[i - 1]).all()) if 1 <= i < passes else None for i in j]
        stats = pd.DataFrame(
            {
                "kind": "stat",
                "board_id": board_id,
                "r": pd.array([None] * len(j), dtype="Int64"),
                "c": pd.array([None] * len(j), dtype="Int64"),
                "n_rows": n_rows,
                "n_cols": n_cols,
                "j": j.astype(np.int32),
                "changed": pd.array(changed, dtype="boolean"),
                "same2": pd.array(same2, dtype="boolean"),
                "n": np.array([int(h.sum()) for h in history], dtype=np.int64),
            }
        )
        return pd.concat([cells, stats], ignore_index=True)

    return run


def tile_round(state: DataFrame, rule: Rule, passes: int, tile: int = TILE, halo: int = HALO, track: bool = False) -> DataFrame:
    """Run ``passes <= halo`` passes in one shuffle; see :data:`TILE_OUTPUT` for the rows."""
    if not 1 <= passes <= halo:
        raise ValueError("a round runs between 1 and halo passes")
    if halo >= tile:
        raise ValueError("halo must be smaller than the tile")
    return (
        _replicate(state, tile, halo)
        .groupBy("board_id", "ti", "tj", "n_rows", "n_cols")
        .applyInPandas(_tile_runner(rule, passes, tile, halo, track), TILE_OUTPUT)
    )


def tiled_iterate(state: DataFrame, rule: Rule = LIFE, k: int = 1, tile: int = TILE, halo: int = HALO) -> DataFrame:
    """State after ``k`` passes, ``halo`` passes per shuffle; each round is written to the shared folder."""
    if k < 0:
        raise ValueError("the number of passes must be >= 0")
    state = state.select(*KEY, *EXTENT)
    done = 0
    while done < k:
        p = min(halo, k - done)
        state = materialize(tile_round(state, rule, p, tile, halo).where(F.col("kind") == "cell").select(*KEY, *EXTENT))
        done += p
    return state
