"""Enclosed holes of a board's mask, found without listing its empty positions.

The empty positions of a board row form *gaps* between neighbouring cells.
A gap between two cells of a row is a node; gaps of adjacent rows that share a column are
linked. Positions before the first or after the last cell of a row, rows
without cells, and the first and last row of the board are outside. A hole is a
linked set of gaps that never meets the outside. The number of gaps is
at most the number of cells, however large the board.

To find what lies at a column of another row, each row is cut into stretches
of ``SPAN`` columns. The last cell before a column is looked up within its stretch, and
carried over from earlier stretches by one row per stretch, so a very wide row
is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.cells import KEY
from gridlens.operators.raster import expand_runs
from gridlens.operators.regions import component_labels, connected_regions
from gridlens.session import discard, materialize

SPAN = 4096


def _stretch(column: str, span: int) -> F.Column:
    return F.floor(F.col(column) / span).cast("long").alias("k")


def gaps(cells: DataFrame, span: int = SPAN) -> DataFrame:
    """Per cell that an empty position follows in its row: ``board_id, r, c, next_c``.

    ``next_c`` is the next cell of the row, or null after the last one.
    ``n_rows`` comes along.
    """
    inside = Window.partitionBy("board_id", "r", "k").orderBy("c")
    marked = cells.select(*KEY, "n_rows", "n_cols", _stretch("c", span)).withColumn("next_c", F.lead("c").over(inside))
    first = marked.groupBy("board_id", "r", "k").agg(F.min("c").alias("first_c"))
    following = first.withColumn("after", F.lead("first_c").over(Window.partitionBy("board_id", "r").orderBy("k")))
    whole = marked.join(following.drop("first_c"), ["board_id", "r", "k"])
    whole = whole.withColumn("next_c", F.coalesce("next_c", "after"))
    return whole.where((F.coalesce("next_c", "n_cols") > F.col("c") + 1)).select(*KEY, "n_rows", "next_c")


def last_cells(places: DataFrame, cells: DataFrame, span: int = SPAN) -> DataFrame:
    """``places`` with ``found``: the last cell at or before ``c`` in row ``r``, or null."""
    others = [c for c in places.columns if c not in KEY]
    both = places.select(*KEY, F.struct(*others).alias("place")).unionByName(
        cells.select(*KEY, F.lit(None).cast(places.select(F.struct(*others).alias("p")).schema["p"].dataType).alias("place"))
    )
    cell = F.when(F.col("place").isNull(), F.col("c"))
    both = both.withColumn("k", _stretch("c", span))
    inside = Window.partitionBy("board_id", "r", "k").orderBy("c").rangeBetween(Window.unboundedPreceding, 0)
    near = both.withColumn("found", F.max(cell).over(inside)).where(F.col("place").isNotNull())
    before = Window.partitionBy("board_id", "r").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    earlier = both.groupBy("board_id", "r", "k").agg(F.max(cell).alias("last_c"))
    earlier = earlier.select("board_id", "r", "k", F.max("last_c").over(before).alias("carried"))
    return near.join(earlier, ["board_id", "r", "k"]).select(*KEY, "place.*", F.coalesce("found", "carried").alias("found"))


def enclosed_gaps(cells: DataFrame, span: int = SPAN) -> DataFrame:
    """Gaps that belong to holes: ``board_id, r, lo, hi``, the first and last empty column.

    ``cells`` holds distinct cells with the extent (see :func:`clean_cells`).
    """
    found = materialize(gaps(cells, span))
    start = F.struct(F.col("r").alias("r"), F.col("c").alias("c"))
    edge_row = (F.col("r") == 0) | (F.col("r") == F.col("n_rows") - 1)
    nodes = found.select("board_id", start.alias("node"), (F.col("next_c").isNull() | edge_row).alias("outside"))
    # Two gaps share a column exactly if one of them starts within the other.
    looks = found.select(
        "board_id",
        start.alias("node"),
        F.explode(F.array(F.col("r") - 1, F.col("r") + 1)).alias("r"),
        (F.col("c") + 1).alias("c"),
        "n_rows",
    ).where((F.col("r") >= 0) & (F.col("r") < F.col("n_rows")))
    met = last_cells(looks.drop("n_rows"), cells, span).where(F.col("found").isNull() | (F.col("found") != F.col("c")))
    met = materialize(
        met.select("board_id", "node", F.when(F.col("found").isNotNull(), F.struct("r", F.col("found").alias("c"))).alias("other"))
    )
    links = met.where(F.col("other").isNotNull()).select("board_id", F.col("node").alias("a"), F.col("other").alias("b"))
    labels = component_labels(links)
    open_nodes = nodes.where("outside").select("board_id", "node").unionByName(met.where(F.col("other").isNull()).select("board_id", "node"))
    labelled = nodes.select("board_id", "node").join(labels, ["board_id", "node"], "left").select(
        "board_id", "node", F.coalesce("label", "node").alias("label")
    )
    open_labels = open_nodes.distinct().join(labelled, ["board_id", "node"]).select("board_id", "label").distinct()
    closed = labelled.join(open_labels, ["board_id", "label"], "left_anti").select("board_id", "node.r", "node.c")
    result = materialize(
        found.join(closed, KEY).select("board_id", "r", (F.col("c") + 1).alias("lo"), (F.col("next_c") - 1).alias("hi"))
    )
    for done in (found, met, labels):
        discard(done)
    return result


def clean_mask(cells: DataFrame, min_size: int = 4, span: int = SPAN) -> DataFrame:
    """Drop regions of fewer than ``min_size`` cells, then fill every hole.

    Regions join cells in all eight directions; holes are empty positions
    joined without diagonals that never reach the board's edge. Returns
    ``board_id, r, c, filled``. Cleaning the result again changes nothing.
    """
    regions = connected_regions(cells).where(F.col("region_size") >= min_size).select(*KEY)
    kept = materialize(cells.join(regions, KEY, "left_semi"))
    filled = expand_runs(enclosed_gaps(kept, span)).withColumn("filled", F.lit(True))
    return kept.select(*KEY, F.lit(False).alias("filled")).unionByName(filled.select(*KEY, "filled"))
