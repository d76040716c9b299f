"""Cell tables: cleaning, clipping and per-board summaries.

A *cell table* has one row per occupied position ``(board_id, r, c)``. A
*board table* gives each board's extent ``n_rows`` x ``n_cols``; a position
is in bounds when ``0 <= r < n_rows`` and ``0 <= c < n_cols``. Boards with a
missing or non-positive extent are invalid and take part in nothing.

Cleaned cell tables carry their board's extent in ``n_rows``/``n_cols`` so
that neighbourhood passes never join the board table again. Board ids match
exactly: case and white space count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators import squares
from gridlens.session import materialize, spread

KEY = ["board_id", "r", "c"]
EXTENT = ["n_rows", "n_cols"]

# Positions are dealt to tasks by board and band: diagonal rows of tiles, numbered round and round.
BAND_TILE = 42 * squares.SIDE
BANDS = 64


def in_bounds(r: Column | str = "r", c: Column | str = "c") -> Column:
    r, c = F.col(r) if isinstance(r, str) else r, F.col(c) if isinstance(c, str) else c
    return (r >= 0) & (r < F.col("n_rows")) & (c >= 0) & (c < F.col("n_cols"))


def valid_boards(boards: DataFrame) -> DataFrame:
    """Boards with a usable extent: ``board_id, n_rows, n_cols``."""
    return boards.where(
        F.col("n_rows").isNotNull()
        & F.col("n_cols").isNotNull()
        & (F.col("n_rows") >= 1)
        & (F.col("n_cols") >= 1)
    ).select("board_id", "n_rows", "n_cols")


def _tiles_before(r: Column, c: Column) -> Column:
    return squares.part(r, BAND_TILE) + squares.part(c, BAND_TILE)


def dealt(board_cells: DataFrame, *columns: str) -> DataFrame:
    """Rows at positions that a board can have, in partitions by ``board_id, band``.

    The number of partitions follows the number of rows, and a large board has many
    bands, so a task holds about as much whatever the size of the table or of a board.
    """
    placed = board_cells.where(
        F.col("r").isNotNull() & F.col("c").isNotNull() & (F.col("r") >= 0) & (F.col("c") >= 0)
    )
    band = F.pmod(_tiles_before(F.col("r"), F.col("c")), F.lit(BANDS).cast("long"))
    return spread(placed.select(*columns, band.alias("band")), board_cells.count(), "board_id", "band")


def _with_extent(dealt: DataFrame, boards: DataFrame) -> DataFrame:
    # The join strategy is left to the planner: the board table grows with
    # the data, so it is broadcast only when its measured size allows. Most
    # boards have one band; a large one is joined by many tasks.
    last = F.least(_tiles_before(F.col("n_rows") - 1, F.col("n_cols") - 1), F.lit(BANDS - 1).cast("long"))
    bands = F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("band")
    return dealt.join(valid_boards(boards).select("*", bands), ["board_id", "band"]).where(in_bounds())


def _differs_from_last(columns: list[str], order: list[str]) -> Column:
    """Whether a row of :func:`dealt`, sorted by ``order``, is the first with its values in ``columns``."""
    values = F.struct(*columns)
    return ~F.lag(values).over(Window.partitionBy("board_id", "band").orderBy(*order)).eqNullSafe(values)


def clean_cells(board_cells: DataFrame, boards: DataFrame) -> DataFrame:
    """Distinct in-bounds cells of valid boards, with their extent.

    Columns: ``board_id, r, c, n_rows, n_cols``. Repeated rows and repeated
    keys give one cell. Duplicates are removed before the join, from the same
    sorted rows, so cells are shuffled once.
    """
    if set(EXTENT) <= set(board_cells.columns):
        return board_cells.select(*KEY, *EXTENT)
    new = _differs_from_last(["r", "c"], ["r", "c"])
    distinct = dealt(board_cells, *KEY).withColumn("new", new).where("new")
    return _with_extent(distinct, boards).select(*KEY, *EXTENT)


def raw_cell_values(board_cells: DataFrame) -> DataFrame:
    """``board_id, r, c, v``: per key, the sum of non-null ``v`` over distinct raw rows.

    Exact repeats of a raw row count once; ``v`` is 0 when every value is null.
    Rows with a null coordinate are dropped. No bounds check is made.
    """
    distinct_rows = board_cells.where(F.col("r").isNotNull() & F.col("c").isNotNull()).distinct()
    return distinct_rows.groupBy(*KEY).agg(F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("v"))


def cell_values(board_cells: DataFrame, boards: DataFrame) -> DataFrame:
    """Clean cells with their value: ``board_id, r, c, v, n_rows, n_cols``."""
    if {"v", *EXTENT} <= set(board_cells.columns):
        return board_cells.select(*KEY, "v", *EXTENT)
    columns = board_cells.columns
    order = ["r", "c", *(x for x in columns if x not in KEY)]
    marked = dealt(board_cells, *columns).select(
        *KEY,
        "band",
        F.when(_differs_from_last(columns, order), F.col("v")).alias("v"),
        _differs_from_last(["r", "c"], order).alias("new"),
    )
    same_place = Window.partitionBy("board_id", "band").orderBy("r", "c").rangeBetween(0, 0)
    total = F.coalesce(F.sum("v").over(same_place), F.lit(0)).cast("long")
    return _with_extent(marked.withColumn("v", total).where("new"), boards).select(*KEY, "v", *EXTENT)


def clip(
    board_cells: DataFrame,
    boards: DataFrame,
    rows: tuple[int, int] | None = None,
    cols: tuple[int, int] | None = None,
) -> DataFrame:
    """Distinct cells inside their board's extent and an optional inclusive window."""
    cells = clean_cells(board_cells, boards)
    if rows is not None:
        cells = cells.where(F.col("r").between(rows[0], rows[1]))
    if cols is not None:
        cells = cells.where(F.col("c").between(cols[0], cols[1]))
    return cells.select(*KEY)


def translate(cells: DataFrame, dr: int | Column = 1, dc: int | Column = 0) -> DataFrame:
    """Shift every position by ``(dr, dc)`` without clipping; one row per distinct result."""
    dr = F.lit(dr) if isinstance(dr, int) else dr
    dc = F.lit(dc) if isinstance(dc, int) else dc
    return (
        cells.where(F.col("r").isNotNull() & F.col("c").isNotNull())
        .select(
            "board_id",
            (F.col("r") + dr).cast("long").alias("r"),
            (F.col("c") + dc).cast("long").alias("c"),
        )
        .distinct()
    )


def merge_cells(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set union of two cell tables on the cell key."""
    return a.select(*KEY).unionByName(b.select(*KEY)).distinct()


def population(cells: DataFrame, boards: DataFrame) -> DataFrame:
    """Cells per valid board, 0 for boards without cells: ``board_id, n_cells``."""
    counts = cells.groupBy("board_id").agg(F.count(F.lit(1)).alias("n_cells"))
    return (
        valid_boards(boards)
        .select("board_id")
        .join(counts, "board_id", "left")
        .select("board_id", F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"))
    )


def board_bounds(cells: DataFrame) -> DataFrame:
    """Bounding box and count of each board's cells (boards with cells only)."""
    return cells.groupBy("board_id").agg(
        F.min("r").alias("min_r"),
        F.max("r").alias("max_r"),
        F.min("c").alias("min_c"),
        F.max("c").alias("max_c"),
        F.count(F.lit(1)).alias("n_cells"),
    )


def edge_cells(cells: DataFrame) -> DataFrame:
    """Cells on their board's outer edge. ``cells`` must carry the extent."""
    return cells.where(
        (F.col("r") == 0)
        | (F.col("c") == 0)
        | (F.col("r") == F.col("n_rows") - 1)
        | (F.col("c") == F.col("n_cols") - 1)
    ).select(*KEY)


def top_cells_by_value(cells_with_values: DataFrame, k: int = 10) -> DataFrame:
    """Per board, the ``k`` cells with the largest ``v`` (ties by ``r``, then ``c``).

    The rank filter lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most ``k`` rows per board and a hot
    board never gathers all its cells into one task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = Window.partitionBy("board_id").orderBy(F.col("v").desc(), "r", "c")
    return (
        cells_with_values.select(*KEY, "v")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= k)
        .select("board_id", "rank", "r", "c", "v")
    )


def tile_rollup(cells_with_values: DataFrame, tile: int = 16) -> DataFrame:
    """Cell count and value sum per square tile of side ``tile``."""
    if tile < 1:
        raise ValueError("tile side must be at least 1")
    return (
        cells_with_values.select(
            "board_id",
            F.floor(F.col("r") / tile).cast("long").alias("tr"),
            F.floor(F.col("c") / tile).cast("long").alias("tc"),
            "v",
        )
        .groupBy("board_id", "tr", "tc")
        .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("v").cast("long").alias("v_sum"))
    )


def hot_tiles(cells: DataFrame, tile: int = 16, k: int = 10) -> DataFrame:
    """Per board, the ``k`` tiles of side ``tile`` that hold the most cells, with their rank."""
    if tile < 1 or k < 1:
        raise ValueError("tile side and k must be at least 1")
    tr, tc = (F.floor(F.col(x) / tile).cast("long").alias(f"t{x}") for x in ("r", "c"))
    counts = cells.groupBy("board_id", tr, tc).agg(F.count(F.lit(1)).alias("n_cells"))
    order = Window.partitionBy("board_id").orderBy(F.col("n_cells").desc(), "tr", "tc")
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)
    return ranked.select("board_id", "rank", "tr", "tc", "n_cells")


def repeated_boards(cells: DataFrame) -> DataFrame:
    """Boards with exactly the same cells, in place or shifted as a whole.

    A board is known by its number of cells and two 64-bit checksums of their
    positions relative to its top-left corner, so no two boards are compared
    with each other. ``dr, dc`` is the offset from the first such board.
    """
    corners = cells.groupBy("board_id").agg(F.min("r").alias("r0"), F.min("c").alias("c0"))
    place = [F.col("r") - F.col("r0"), F.col("c") - F.col("c0")]
    boards = materialize(
        cells.join(corners, "board_id")
        .groupBy("board_id", "r0", "c0")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64(F.lit(1), *place)).alias("h1"),
            F.bit_xor(F.xxhash64(F.lit(2), *place)).alias("h2"),
        )
    )
    firsts = boards.groupBy("n", "h1", "h2").agg(
        F.min(F.struct("board_id", "r0", "c0")).alias("first"), F.count(F.lit(1)).alias("n_boards")
    )
    return boards.join(firsts, ["n", "h1", "h2"]).select(
        "board_id",
        F.col("first.board_id").alias("first_board_id"),
        "n_boards",
        (F.col("r0") - F.col("first.r0")).alias("dr"),
        (F.col("c0") - F.col("first.c0")).alias("dc"),
    )
