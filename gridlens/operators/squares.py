"""Occupied positions packed into squares: one bit of a number for each position.

A pass over neighbours needs, for each position, which of the eight around it are occupied.
Cells are sent to the squares of 6 x 6 positions that they lie in or touch, and one
aggregation turns each square and the positions right around it into the 64 bits of a
number. A cell is sent to fewer than two squares on average, and a task keeps one number a
square, not one row for each position near a cell.

Row ``i`` and column ``j`` of a square have bit ``8 * i + j``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDE = 6
WIDTH = 8  # a square with one position more on each side
AROUND = 0b111_00000101_00000111  # what surrounds row 1 and column 1


def bits(value: int) -> Column:
    """The 64 bits of a number as a (signed) long."""
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def shifted(value: int, row: Column, column: Column) -> Column:
    """``value`` moved by rows and columns."""
    return F.call_function("shiftleft", bits(value), (row * WIDTH + column).cast("int"))


def part(position: Column, side: int = SIDE) -> Column:
    """The number of the square that a position lies in, exact for any long."""
    return F.call_function("div", position, F.lit(side).cast("long"))


def _table(*rows: dict[str, Column]) -> Column:
    return F.inline(F.array(*(F.struct(*(v.alias(k) for k, v in row.items())) for row in rows)))


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def pack(cells: DataFrame, side: int = SIDE) -> DataFrame:
    """``board_id, qr, qc, m``: the occupied positions of each square of ``side`` rows; repeats count once."""
    qr, qc = part(F.col("r"), side), part(F.col("c"), side)
    bit = shifted(1, F.col("r") - F.col("qr") * side, F.col("c") - F.col("qc") * side)
    placed = cells.select("board_id", qr.alias("qr"), qc.alias("qc"), "r", "c")
    return placed.select("board_id", "qr", "qc", bit.alias("bit")).groupBy("board_id", "qr", "qc").agg(
        F.bit_or("bit").alias("m")
    )


def unpack(squares: DataFrame, *keep: str, side: int = SIDE) -> DataFrame:
    """``board_id, *keep, r, c`` of every position whose bit is set."""
    places = [
        {"i": _long(i), "j": _long(j), "bit": bits(1 << (WIDTH * i + j))} for i in range(side) for j in range(side)
    ]
    opened = squares.select("board_id", *keep, "qr", "qc", "m", _table(*places))
    return opened.where(F.col("m").bitwiseAND(F.col("bit")) != 0).select(
        "board_id", *keep, (F.col("qr") * side + F.col("i")).alias("r"), (F.col("qc") * side + F.col("j")).alias("c")
    )


def send(cells: DataFrame, *keep: str) -> DataFrame:
    """Cells in every square that they lie in or touch: ``board_id, *keep, r, c, qr, qc, bit``."""
    reached = cells.where(F.col("r").between(-1, F.col("n_rows")) & F.col("c").between(-1, F.col("n_cols")))
    reached = reached.select(
        "board_id",
        *keep,
        "r",
        "c",
        *(part(F.col(x) - 1).alias(f"q{x}0") for x in ("r", "c")),
        _table(*({"down": _long(a), "right": _long(b)} for a in (0, 1) for b in (0, 1))),
    )
    qr, qc = F.col("qr0") + F.col("down"), F.col("qc0") + F.col("right")
    reached = reached.where((qr <= part(F.col("r") + 1)) & (qc <= part(F.col("c") + 1)))
    bit = shifted(1, F.col("r") - qr * SIDE + 1, F.col("c") - qc * SIDE + 1)
    return reached.select("board_id", *keep, "r", "c", qr.alias("qr"), qc.alias("qc"), bit.alias("bit"))


def _surrounded(united: DataFrame, *keep: str) -> DataFrame:
    """``board_id, *keep, m, r, c`` of every position that is or touches a cell.

    ``own`` is its bit, and ``near`` has the bits of those around it.
    """
    places = [
        {
            "i": _long(i),
            "j": _long(j),
            "own": bits(1 << (WIDTH * (i + 1) + j + 1)),
            "near": bits(AROUND << (WIDTH * i + j)),
        }
        for i in range(SIDE)
        for j in range(SIDE)
    ]
    r, c = F.col("qr") * SIDE + F.col("i"), F.col("qc") * SIDE + F.col("j")
    opened = united.select("board_id", *keep, "qr", "qc", "m", _table(*places))
    opened = opened.where(F.col("m").bitwiseAND(F.col("own").bitwiseOR(F.col("near"))) != 0)
    return opened.select("board_id", *keep, "m", r.alias("r"), c.alias("c"), "own", "near")


def counted(united: DataFrame, *keep: str) -> DataFrame:
    """``board_id, *keep, r, c, occupied, n`` of every position that is or touches a cell.

    ``united`` holds, for each square, the bits of :func:`send` as ``m``.
    """
    occupied = F.col("m").bitwiseAND(F.col("own")) != 0
    n = F.bit_count(F.col("m").bitwiseAND(F.col("near"))).cast("long")
    return _surrounded(united, *keep).select("board_id", *keep, "r", "c", occupied.alias("occupied"), n.alias("n"))


def summed(united: DataFrame, *keep: str) -> DataFrame:
    """``board_id, *keep, r, c, total``: the values of the cells around every position that is or touches a cell.

    ``united`` also lists the cells of each square as ``cells``, with ``bit`` and ``v``.
    """

    def add(so_far: Column, cell: Column) -> Column:
        return so_far + F.when(cell["bit"].bitwiseAND(F.col("near")) != 0, cell["v"]).otherwise(0)

    total = F.aggregate("cells", _long(0), add)
    return _surrounded(united, *keep, "cells").select("board_id", *keep, "r", "c", total.alias("total"))
