"""Eight-connected regions of occupied cells.

Two levels, so that no task ever holds more than one tile:

1. *Within tiles.* Cells are grouped by ``tile x tile`` square; one
   ``applyInPandas`` group per tile links neighbouring cells, giving every
   cell the smallest ``(r, c)`` of its component inside the tile.
2. *Across tiles.* Cells on a tile border are joined with their
   neighbours in other tiles, which yields edges between tile-local
   components. That graph is small (only border components take part), see
   :func:`component_labels`.

A region's label is its smallest ``(r, c)``, compared by ``r`` then ``c``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.cells import KEY
from gridlens.operators.neighbors import STENCIL
from gridlens.operators.squares import part
from gridlens.session import discard, materialize

TILE = 256
LOCAL_OUTPUT = "board_id string, r long, c long, lr long, lc long"


def _joiner():
    # A nested function, so executors need nothing of this package to run it.
    def join(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The smallest number linked to each of ``0..n-1`` by the links ``a[i], b[i]``."""
        label = np.arange(n)
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                return label
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while True:
                after = label[label]
                if np.array_equal(after, label):
                    break
                label = after

    return join


def _local_labeller(tile: int):
    join = _joiner()

    def label(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        board_id, ti, tj = key
        r0, c0 = int(ti) * tile, int(tj) * tile
        # Row-major flat index orders positions by (r, c).
        flat = np.unique((pdf["r"].to_numpy() - r0) * tile + pdf["c"].to_numpy() - c0)
        rr, cc = flat // tile, flat % tile
        numbers = np.full((tile + 1, tile + 2), -1)
        numbers[rr, cc + 1] = np.arange(len(flat))
        ends = [numbers[rr + dr, cc + 1 + dc] for dr, dc in ((0, 1), (1, -1), (1, 0), (1, 1))]
        a = np.concatenate([np.flatnonzero(other >= 0) for other in ends])
        b = np.concatenate([other[other >= 0] for other in ends])
        own = flat[join(len(flat), a, b)]
        return pd.DataFrame(
            {
                "board_id": board_id,
                "r": rr + r0,
                "c": cc + c0,
                "lr": own // tile + r0,
                "lc": own % tile + c0,
            }
        )

    return label


def _node(prefix: str) -> F.Column:
    return F.struct(F.col(f"{prefix}r").alias("r"), F.col(f"{prefix}c").alias("c"))


def _labels_by_rounds(edges: DataFrame) -> DataFrame:
    """Labels of a graph of any size, and the label before the last round.

    Each round takes the smallest label among neighbours and then follows that
    label once, so chains shorten quickly.
    """
    edges = materialize(edges.distinct())
    both = edges.unionByName(edges.select("board_id", F.col("b").alias("a"), F.col("a").alias("b")))
    own = F.col("label").alias("own")
    labels = materialize(both.select("board_id", F.col("a").alias("node")).distinct().withColumn("label", F.col("node")))
    changed = True
    while changed:  # labels only decrease, so this ends
        sent = both.join(labels.select("board_id", F.col("node").alias("b"), "label"), ["board_id", "b"]).select(
            "board_id", F.col("a").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("own")
        )
        proposed = labels.select("board_id", "node", "label", own).unionByName(sent).groupBy("board_id", "node")
        proposed = proposed.agg(F.min("label").alias("label"), F.min("own").alias("own"))
        jump = proposed.select("board_id", F.col("node").alias("label"), F.col("label").alias("label2"))
        following = materialize(
            proposed.join(jump, ["board_id", "label"], "left").select(
                "board_id", "node", F.least("label", F.coalesce("label2", "label")).alias("label"), "own"
            ),
            replaces=labels,
        )
        changed = not following.where(F.col("label") != F.col("own")).isEmpty()
        labels = following
    discard(edges)
    return labels


# Links of a board that one group may hold, and the side of the tiles that larger boards are cut into.
GROUP_LINKS = 1_000_000
LINK_TILE = 512


def _link_labeller():
    join = _joiner()

    def label(pdf: pd.DataFrame) -> pd.DataFrame:
        r = np.concatenate([pdf["ar"].to_numpy(), pdf["br"].to_numpy()])
        c = np.concatenate([pdf["ac"].to_numpy(), pdf["bc"].to_numpy()])
        order = np.lexsort((c, r))
        first = np.ones(len(order), bool)
        first[1:] = (np.diff(r[order]) != 0) | (np.diff(c[order]) != 0)
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(first) - 1
        nodes = order[first]
        found = nodes[join(len(nodes), number[: len(pdf)], number[len(pdf) :])]
        return pd.DataFrame(
            {"board_id": pdf["board_id"].iloc[0], "r": r[nodes], "c": c[nodes], "lr": r[found], "lc": c[found]}
        )

    return label


def component_labels(edges: DataFrame, group_links: int = GROUP_LINKS, tile: int = LINK_TILE) -> DataFrame:
    """``board_id, node, label`` for every end of an edge ``board_id, a, b``.

    The label is the smallest node linked to it. A board of up to
    ``group_links`` links is one group, labelled at once. The links of a larger
    board are labelled within tiles first; only what crosses their borders
    is left for rounds over the whole table.
    """
    links = edges.distinct().select("board_id", *(F.col(f"{x}.{y}").alias(x + y) for x in "ab" for y in "rc"))
    links = materialize(links)
    large = links.groupBy("board_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_links)
    large = materialize(large.select("board_id", F.lit(True).alias("large")))
    links_of = links.join(large, "board_id", "left")
    tr, tc = ((part(F.col(f"a{x}"), tile), part(F.col(f"b{x}"), tile)) for x in "rc")
    crosses = F.col("large").isNotNull() & ((tr[0] != tr[1]) | (tc[0] != tc[1]))
    across = links_of.where(crosses)
    # The ends of a crossing link take part in their tiles as links to themselves.
    ends = across.select("board_id", F.inline(F.array(*(F.struct(F.col(f"{x}r").alias("ar"), F.col(f"{x}c").alias("ac")) for x in "ab"))))
    ends = ends.distinct().select("board_id", "ar", "ac", F.col("ar").alias("br"), F.col("ac").alias("bc"), F.lit(True).alias("large"))
    grouped = links_of.where(~crosses).unionByName(ends).withColumns(
        {name: F.when(F.col("large"), t[0]) for name, t in (("tr", tr), ("tc", tc))}
    )
    found = grouped.groupBy("board_id", "tr", "tc").applyInPandas(
        _link_labeller(), "board_id string, r long, c long, lr long, lc long"
    )
    local = materialize(found.select("board_id", _node("").alias("node"), _node("l").alias("label")))
    if not large.isEmpty():
        left = across.select("board_id", _node("a").alias("a"), _node("b").alias("b"))
        for end in "ab":
            labels = local.select("board_id", F.col("node").alias(end), F.col("label").alias(f"{end}_label"))
            left = left.join(labels, ["board_id", end])
        left = left.select("board_id", F.col("a_label").alias("a"), F.col("b_label").alias("b")).where("a != b")
        whole = _labels_by_rounds(left)
        final = whole.select("board_id", F.col("node").alias("label"), F.col("label").alias("whole"))
        final = local.join(final, ["board_id", "label"], "left")
        local = materialize(final.select("board_id", "node", F.coalesce("whole", "label").alias("label")), replaces=local)
        discard(whole)
    discard(links)
    discard(large)
    return local


def connected_regions(cells: DataFrame, tile: int = TILE) -> DataFrame:
    """``board_id, r, c, region_r, region_c, region_size`` for every cell.

    ``cells`` must carry the extent (see :func:`clean_cells`).
    """
    tiled = cells.select(*KEY).withColumns({"ti": F.floor(F.col("r") / tile), "tj": F.floor(F.col("c") / tile)})
    local = materialize(
        tiled.groupBy("board_id", "ti", "tj").applyInPandas(_local_labeller(tile), LOCAL_OUTPUT)
    )

    # Links between components of neighbouring tiles, from the labelled cells on tile borders.
    border = local.where(
        (F.pmod("r", F.lit(tile)) == 0)
        | (F.pmod("r", F.lit(tile)) == tile - 1)
        | (F.pmod("c", F.lit(tile)) == 0)
        | (F.pmod("c", F.lit(tile)) == tile - 1)
    ).select("board_id", "r", "c", _node("l").alias("a"))
    # Half of the directions reach every pair of neighbours once.
    onward = [(dr, dc) for dr, dc in STENCIL if (dr, dc) > (0, 0)]
    offsets = F.array(*[F.struct(F.lit(dr).cast("long").alias("dr"), F.lit(dc).cast("long").alias("dc")) for dr, dc in onward])
    reach = border.select("board_id", "r", "c", "a", F.inline(offsets)).select(
        "board_id", (F.col("r") + F.col("dr")).alias("r"), (F.col("c") + F.col("dc")).alias("c"), "a"
    )
    edges = reach.join(border.withColumnRenamed("a", "b"), KEY).where(F.col("a") != F.col("b"))
    labels = component_labels(edges.select("board_id", "a", "b"))

    # Sizes are counted per component of a tile first, so no task gets all cells of a large region.
    parts = local.groupBy("board_id", _node("l").alias("node")).agg(F.count(F.lit(1)).alias("n"))
    parts = parts.join(labels, ["board_id", "node"], "left").withColumn("label", F.coalesce("label", "node"))
    sizes = parts.groupBy("board_id", "label").agg(F.sum("n").alias("region_size"))
    regions = parts.drop("n").join(sizes, ["board_id", "label"])
    return local.select(*KEY, _node("l").alias("node")).join(regions, ["board_id", "node"]).select(
        *KEY,
        F.col("label.r").alias("region_r"),
        F.col("label.c").alias("region_c"),
        F.col("region_size").cast("long"),
    )


def region_summary(regions: DataFrame, cells_with_values: DataFrame) -> DataFrame:
    """Per region: size, bounding box and value sum.

    ``regions`` is the output of :func:`connected_regions`; values come from
    :func:`gridlens.operators.cells.cell_values`. One aggregate per region
    key, with partial aggregation, so a huge region is summed map-side.
    """
    joined = regions.join(cells_with_values.select(*KEY, "v"), KEY)
    return joined.groupBy("board_id", "region_r", "region_c").agg(
        F.count(F.lit(1)).alias("region_size"),
        F.min("r").alias("min_r"),
        F.max("r").alias("max_r"),
        F.min("c").alias("min_c"),
        F.max("c").alias("max_c"),
        F.sum("v").cast("long").alias("v_sum"),
    )
