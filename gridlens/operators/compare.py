"""Comparing boards with expected shapes.

Matching a board with an anchored shape joins cells and shape cells by their
position relative to the anchor, so a shape may have any size. Searching for
shapes anywhere reads the shape table, a small and fixed list of patterns, and
lets each cell test or emit the offsets in it.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.operators import squares
from gridlens.operators.cells import valid_boards


def shape_cells(shapes: DataFrame, shape_id: str | None = None) -> list[tuple[str, int, int]]:
    """The cells of one shape (or all shapes) as ``(shape_id, r, c)``."""
    rows = shapes if shape_id is None else shapes.where(F.col("shape_id") == shape_id)
    got = rows.select("shape_id", "r", "c").distinct().collect()
    if shape_id is not None and not got:
        raise ValueError(f"unknown shape {shape_id!r}")
    return sorted((s, int(r), int(c)) for s, r, c in got)


def _offset_array(cells: list[tuple[str, int, int]]) -> Column:
    return F.array(
        *[
            F.struct(F.lit(s).alias("shape_id"), F.lit(r).cast("long").alias("sr"), F.lit(c).cast("long").alias("sc"))
            for s, r, c in cells
        ]
    )


def match_pattern(cells: DataFrame, boards: DataFrame, shapes: DataFrame, shape_id: str = "block", anchor: str = "bottom_right") -> DataFrame:
    """Per valid board: ``n_cells, n_expected, n_matched, is_exact`` against an anchored shape.

    ``cells`` must carry the extent (see :func:`clean_cells`).
    """
    if anchor not in ("top_left", "bottom_right"):
        raise ValueError("anchor must be top_left or bottom_right")
    shape = shapes.where(F.col("shape_id") == shape_id).select(F.col("r").alias("sr"), F.col("c").alias("sc")).distinct()
    n_expected, max_r, max_c = shape.agg(F.count(F.lit(1)), F.max("sr"), F.max("sc")).first()
    if not n_expected:
        raise ValueError(f"unknown shape {shape_id!r}")
    if anchor == "top_left":
        off_r, off_c = F.lit(0).cast("long"), F.lit(0).cast("long")
    else:
        off_r, off_c = F.col("n_rows") - 1 - max_r, F.col("n_cols") - 1 - max_c
    placed = cells.select("board_id", (F.col("r") - off_r).alias("sr"), (F.col("c") - off_c).alias("sc"))
    per_board = (
        placed.join(shape.withColumn("hit", F.lit(True)), ["sr", "sc"], "left")
        .groupBy("board_id")
        .agg(F.count(F.lit(1)).alias("n_cells"), F.count("hit").alias("n_matched"))
    )
    out = valid_boards(boards).join(per_board, "board_id", "left").select(
        "board_id",
        "n_rows",
        "n_cols",
        F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
        F.lit(n_expected).cast("long").alias("n_expected"),
        F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
    )
    return out.withColumn(
        "is_exact", (F.col("n_cells") == F.col("n_expected")) & (F.col("n_matched") == F.col("n_expected"))
    )


def summarize_grids(cells: DataFrame, boards: DataFrame, shapes: DataFrame, shape_id: str = "block", passes: int | None = None) -> DataFrame:
    """One record per valid board: extent, population, verdict, and the same as JSON text."""
    m = match_pattern(cells, boards, shapes, shape_id, "bottom_right")
    fields = ["board_id", "n_rows", "n_cols"]
    if passes is not None:
        m = m.withColumn("passes", F.lit(passes).cast("long"))
        fields.append("passes")
    fields += ["n_cells", "is_exact"]
    return m.withColumn("record", F.to_json(F.struct(*fields)))


def _placements(cells: DataFrame, shapes_cells: list[tuple[str, int, int]]) -> DataFrame:
    """Candidate offsets ``(shape_id, dr, dc)`` with how many shape cells each matches."""
    emitted = cells.select("board_id", "r", "c", F.inline(_offset_array(shapes_cells)))
    return emitted.select(
        "board_id",
        "shape_id",
        (F.col("r") - F.col("sr")).alias("dr"),
        (F.col("c") - F.col("sc")).alias("dc"),
    ).groupBy("board_id", "shape_id", "dr", "dc").agg(F.count(F.lit(1)).alias("hits"))


def _sizes(shapes_cells: list[tuple[str, int, int]]) -> dict[str, int]:
    sizes: dict[str, int] = {}
    for s, _, _ in shapes_cells:
        sizes[s] = sizes.get(s, 0) + 1
    return sizes


def _count_placements(cells: DataFrame, pts: list[tuple[str, int, int]]) -> DataFrame:
    sizes = _sizes(pts)
    size_col = F.create_map(*[x for s, n in sorted(sizes.items()) for x in (F.lit(s), F.lit(n))])
    return _placements(cells, pts).where(F.col("hits") == size_col[F.col("shape_id")]).select(
        "board_id", "shape_id", "dr", "dc"
    )


# Rows and columns of the largest shape that one square and the three after it hold wherever it starts in the first.
MASK_SIDE = squares.WIDTH + 1


def _mask_planes(cells: DataFrame, pts: list[tuple[str, int, int]]) -> DataFrame:
    """Per square and shape, the positions where full placements start, as bits ``m``.

    Cells are packed into squares, and each square gets those to its right
    and below. Moved by the offset of one cell of a shape, their bits say
    where that cell is occupied; what all cells of the shape have in common
    are its placements. ``r0, c0`` is the corner of the shape's box.
    """
    side = squares.WIDTH
    packed = squares.pack(cells, side)
    steps = [(0, 0), (0, 1), (1, 0), (1, 1)]
    offsets = F.array(*(F.struct(F.lit(a).cast("long").alias("down"), F.lit(b).cast("long").alias("right")) for a, b in steps))
    sent = packed.select("board_id", "qr", "qc", "m", F.inline(offsets))
    sent = sent.select("board_id", (F.col("qr") - F.col("down")).alias("qr"), (F.col("qc") - F.col("right")).alias("qc"), "down", "right", "m")
    near = sent.where("qr >= 0 and qc >= 0").groupBy("board_id", "qr", "qc").agg(
        *(
            F.coalesce(F.bit_or(F.when((F.col("down") == a) & (F.col("right") == b), F.col("m"))), F.lit(0).cast("long")).alias(f"m{a}{b}")
            for a, b in steps
        )
    )
    by_shape: dict[str, list[tuple[int, int]]] = {}
    for shape, r, c in pts:
        by_shape.setdefault(shape, []).append((r, c))
    corners = {shape: (min(r for r, _ in cs), min(c for _, c in cs)) for shape, cs in by_shape.items()}
    moves = {shape: [(r - corners[shape][0], c - corners[shape][1]) for r, c in cs] for shape, cs in by_shape.items()}

    def joined(first: str, second: str, by: int, bits: int, kept: int) -> Column:
        """Bits of ``first`` moved back, followed by those of ``second``; ``kept`` has the places of the former."""
        if by in (0, side):
            return F.col(second if by else first)
        before = F.shiftrightunsigned(first, by * bits).bitwiseAND(squares.bits(kept))
        after = F.shiftleft(second, (side - by) * bits).bitwiseAND(squares.bits(~kept & (1 << 64) - 1))
        return before.bitwiseOR(after)

    key = ["board_id", "qr", "qc"]
    used = sorted({move for listed in moves.values() for move in listed})
    rows = sorted({i for i, _ in used})
    moved = near.select(
        *key, *(joined(f"m0{b}", f"m1{b}", i, side, (1 << side * (side - i)) - 1).alias(f"r{i}{b}") for i in rows for b in (0, 1))
    )
    low = {j: sum(((1 << side - j) - 1) << side * row for row in range(side)) for _, j in used}
    moved = moved.select(*key, *(joined(f"r{i}0", f"r{i}1", j, 1, low[j]).alias(f"p{i}{j}") for i, j in used))
    planes = []
    for shape, listed in sorted(moves.items()):
        plane = functools.reduce(Column.bitwiseAND, (F.col(f"p{i}{j}") for i, j in listed))
        corner = (F.lit(x).cast("long").alias(name) for name, x in zip(("r0", "c0"), corners[shape]))
        planes.append(F.struct(F.lit(shape).alias("shape_id"), *corner, plane.alias("m")))
    return moved.select(*key, F.inline(F.array(*planes))).where("m != 0")


def _mask_placements(cells: DataFrame, pts: list[tuple[str, int, int]], h: int, w: int) -> DataFrame:
    """Placements of shapes of up to ``h`` x ``w`` positions, found through packed squares."""
    if max(h, w) > MASK_SIDE:
        raise ValueError(f"shapes may have up to {MASK_SIDE} rows and columns")
    found = squares.unpack(_mask_planes(cells, pts), "shape_id", "r0", "c0", side=squares.WIDTH)
    return found.select("board_id", "shape_id", (F.col("r") - F.col("r0")).alias("dr"), (F.col("c") - F.col("c0")).alias("dc"))


def _by_size(pts: list[tuple[str, int, int]]) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The cells of shapes that packed squares can find, and those of larger ones."""
    large = set()
    for shape in {s for s, _, _ in pts}:
        places = [(r, c) for s, r, c in pts if s == shape]
        if any(max(x) - min(x) >= MASK_SIDE for x in zip(*places)):
            large.add(shape)
    return [p for p in pts if p[0] not in large], [p for p in pts if p[0] in large]


def locate_pattern(cells: DataFrame, shapes: DataFrame, shape_id: str = "block") -> DataFrame:
    """Every offset at which all cells of the shape are occupied: ``board_id, dr, dc``."""
    small, large = _by_size(shape_cells(shapes, shape_id))
    found = _mask_placements(cells, small, MASK_SIDE, MASK_SIDE) if small else _count_placements(cells, large)
    return found.select("board_id", "dr", "dc")


def shape_census(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per board and shape, the number of full placements (boards with one or more)."""
    small, large = _by_size(shape_cells(shapes))
    counts = _count_placements(cells, large).select("board_id", "shape_id", F.lit(1).alias("n")) if large else None
    if small or not large:
        planes = _mask_planes(cells, small).select("board_id", "shape_id", F.bit_count("m").alias("n"))
        counts = planes.unionByName(counts) if large else planes
    return counts.groupBy("board_id", "shape_id").agg(F.sum("n").cast("long").alias("n_placements"))
