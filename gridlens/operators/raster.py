"""Dense views of sparse boards: every position, 3x3 focal sums, text rows.

Dense output costs ``n_rows * n_cols`` rows per board, so positions are
generated in two steps: first one row per board row and column chunk, which
is hash-repartitioned, then the columns of each chunk. No task ever builds
a whole large board.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators import squares
from gridlens.operators.cells import EXTENT, KEY, in_bounds, valid_boards
from gridlens.session import materialize

# Columns generated per task-level chunk when expanding a board row.
COLUMN_CHUNK = 4096


def _window_bounds(
    boards: DataFrame, rows: tuple[int, int] | None, cols: tuple[int, int] | None
) -> DataFrame:
    """Valid boards with the inclusive window cut to their extent (empty cuts dropped)."""
    b = valid_boards(boards)
    lo_r = F.lit(0).cast("long") if rows is None else F.greatest(F.lit(rows[0]).cast("long"), F.lit(0).cast("long"))
    hi_r = F.col("n_rows") - 1 if rows is None else F.least(F.lit(rows[1]).cast("long"), F.col("n_rows") - 1)
    lo_c = F.lit(0).cast("long") if cols is None else F.greatest(F.lit(cols[0]).cast("long"), F.lit(0).cast("long"))
    hi_c = F.col("n_cols") - 1 if cols is None else F.least(F.lit(cols[1]).cast("long"), F.col("n_cols") - 1)
    return (
        b.select("board_id", "n_rows", "n_cols", lo_r.alias("lo_r"), hi_r.alias("hi_r"), lo_c.alias("lo_c"), hi_c.alias("hi_c"))
        .where((F.col("lo_r") <= F.col("hi_r")) & (F.col("lo_c") <= F.col("hi_c")))
    )


def board_rows(boards: DataFrame, rows: tuple[int, int] | None = None, cols: tuple[int, int] | None = None) -> DataFrame:
    """One row per board row of the cut window: ``board_id, r, lo_c, hi_c``.

    Rows are generated in chunks that are hash-repartitioned first, so a
    board with very many rows is expanded by many tasks.
    """
    chunk = F.lit(COLUMN_CHUNK).cast("long")
    starts = _window_bounds(boards, rows, cols).select(
        "board_id", F.explode(F.sequence("lo_r", "hi_r", chunk)).alias("r0"), "hi_r", "lo_c", "hi_c"
    )
    return starts.repartition("board_id", "r0").select(
        "board_id",
        F.explode(F.sequence(F.col("r0"), F.least(F.col("r0") + chunk - 1, F.col("hi_r")))).alias("r"),
        "lo_c",
        "hi_c",
    )


def positions(boards: DataFrame, rows: tuple[int, int] | None = None, cols: tuple[int, int] | None = None) -> DataFrame:
    """Every position of every valid board (or of a cut window): ``board_id, r, c``."""
    chunk = F.lit(COLUMN_CHUNK).cast("long")
    spans = board_rows(boards, rows, cols).select(
        "board_id",
        "r",
        F.explode(F.sequence(F.col("lo_c"), F.col("hi_c"), chunk)).alias("c0"),
        "hi_c",
    )
    spread = spans.repartition("board_id", "r", "c0")
    return spread.select(
        "board_id",
        "r",
        F.explode(F.sequence(F.col("c0"), F.least(F.col("c0") + chunk - 1, F.col("hi_c")))).alias("c"),
    )


def expand_runs(runs: DataFrame) -> DataFrame:
    """Every position of ``board_id, r, lo, hi`` runs within board rows.

    Runs are cut into chunks that are hash-repartitioned before expansion,
    so even a very long run is spread over tasks.
    """
    chunk = F.lit(COLUMN_CHUNK).cast("long")
    starts = runs.where(F.col("lo") <= F.col("hi")).select(
        "board_id", "r", F.explode(F.sequence("lo", "hi", chunk)).alias("c0"), "hi"
    )
    return starts.repartition("board_id", "r", "c0").select(
        "board_id",
        "r",
        F.explode(F.sequence(F.col("c0"), F.least(F.col("c0") + chunk - 1, F.col("hi")))).alias("c"),
    )


def fill_gaps(sparse: DataFrame, boards: DataFrame, value: str) -> DataFrame:
    """Every in-bounds position: ``sparse``'s value where it has one, else 0.

    ``sparse`` holds unique in-bounds ``board_id, r, c`` rows with ``value``
    (and, if it carries them, the board extent, which saves a join).
    Board rows are cut into stretches of ``COLUMN_CHUNK`` columns, so a very
    wide row is shared by many tasks. Within each stretch, the empty run after
    each sparse position (and the one before the first) is found with a window
    and expanded locally; stretches without any sparse position are
    filled from the board extent. No dense row is ever shuffled.
    """
    if "n_cols" in sparse.columns:
        with_extent = sparse
    else:
        with_extent = sparse.join(valid_boards(boards), "board_id")
    chunk = F.lit(COLUMN_CHUNK).cast("long")
    with_extent = with_extent.select(*KEY, "n_cols", (F.col("c") - F.pmod("c", chunk)).alias("c0"))
    row = Window.partitionBy("board_id", "r", "c0").orderBy("c")
    marked = with_extent.select("*", F.lag("c").over(row).alias("prev_c"), F.lead("c").over(row).alias("next_c"))
    end = F.least("n_cols", F.col("c0") + chunk)
    # Both kinds of runs in one go, so that the sorted rows are used once.
    after = F.struct((F.col("c") + 1).alias("lo"), (F.coalesce("next_c", end) - 1).alias("hi"))
    before = F.struct(F.when(F.col("prev_c").isNull(), F.col("c0")).alias("lo"), (F.col("c") - 1).alias("hi"))
    between = marked.select("board_id", "r", F.inline(F.array(after, before)))
    used = with_extent.select("board_id", "r", "c0").distinct()
    empty = (
        board_rows(boards)
        .select("board_id", "r", F.explode(F.sequence("lo_c", "hi_c", chunk)).alias("c0"), "hi_c")
        .join(used, ["board_id", "r", "c0"], "left_anti")
        .select("board_id", "r", F.col("c0").alias("lo"), F.least(F.col("c0") + chunk - 1, F.col("hi_c")).alias("hi"))
    )
    zeros = expand_runs(between.unionByName(empty)).withColumn(value, F.lit(0).cast("long"))
    return sparse.select(*KEY, value).unionByName(zeros)


def densify(cells_with_values: DataFrame, boards: DataFrame) -> DataFrame:
    """Every in-bounds position with its cell value, 0 where no cell exists."""
    extent = ["n_cols"] if "n_cols" in cells_with_values.columns else []
    return fill_gaps(cells_with_values.select(*KEY, "v", *extent), boards, "v")


def focal_sum(cells_with_values: DataFrame, boards: DataFrame) -> DataFrame:
    """Every in-bounds position with the sum of its eight neighbours' values.

    Cells with a non-zero value go to the small squares that they lie in or
    touch (see :mod:`gridlens.operators.squares`), where the sums are taken;
    the rest of each board is filled with zeros without a shuffle.
    """
    square = ["board_id", *EXTENT, "qr", "qc"]
    sent = squares.send(cells_with_values.where(F.col("v") != 0), *EXTENT, "v")
    # Shuffled before they are collected, so no task holds lists of squares that others hold too.
    united = sent.select(*square, "bit", "v").repartition(*square).groupBy(*square).agg(
        F.bit_or("bit").alias("m"), F.collect_list(F.struct("bit", "v")).alias("cells")
    )
    sums = squares.summed(united, *EXTENT).where((F.col("total") != 0) & in_bounds())
    sums = materialize(sums.select(*KEY, "n_cols", F.col("total").alias("focal_sum")))
    return fill_gaps(sums, boards, "focal_sum")


def _line(cs: Column, lo: Column, hi: Column) -> Column:
    """Text row from a sorted array of occupied columns within ``lo..hi``."""
    dots = F.transform(
        cs,
        lambda x, i: F.concat(
            F.repeat(F.lit("."), (x - F.coalesce(F.get(cs, i - 1), lo - 1) - 1).cast("int")),
            F.lit("X"),
        ),
    )
    last = F.coalesce(F.try_element_at(cs, F.lit(-1)), lo - 1)
    return F.concat(
        F.coalesce(F.array_join(dots, ""), F.lit("")),
        F.repeat(F.lit("."), (hi - last).cast("int")),
    )


def render_rows(
    cells: DataFrame, boards: DataFrame, rows: tuple[int, int] = (0, 7), cols: tuple[int, int] = (0, 7)
) -> DataFrame:
    """One text line per board row of a window: ``X`` occupied, ``.`` empty.

    ``cells`` needs only ``board_id, r, c``; repeats are fine. The window is
    cut to each board's extent; rows without cells are included.
    """
    if rows[0] > rows[1] or cols[0] > cols[1]:
        raise ValueError("window bounds must be ordered")
    frame = board_rows(boards, rows, cols)
    occupied = (
        cells.where(F.col("r").between(rows[0], rows[1]) & F.col("c").between(cols[0], cols[1]))
        .select(*KEY)
        .distinct()
        .groupBy("board_id", "r")
        .agg(F.array_sort(F.collect_list("c")).alias("cs"))
    )
    joined = frame.join(occupied, ["board_id", "r"], "left")
    in_cut = F.filter(F.col("cs"), lambda x: (x >= F.col("lo_c")) & (x <= F.col("hi_c")))
    return joined.select(
        "board_id", "r", _line(F.coalesce(in_cut, F.array().cast("array<bigint>")), F.col("lo_c"), F.col("hi_c")).alias("line")
    )
