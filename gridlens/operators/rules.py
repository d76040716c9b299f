"""Neighbour-count rules: one synchronous pass, repeated passes, morphology.

A :class:`Rule` keeps an occupied position when its neighbour count is in
``keep`` and fills an empty in-bounds position when the count is in ``add``.
Every pass reads the state before it (a synchronous update) and is one
fused aggregation, so ``k`` passes cost ``k`` shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.cells import EXTENT, KEY, population, valid_boards
from gridlens.operators.neighbors import neighbourhood
from gridlens.session import materialize


@dataclass(frozen=True)
class Rule:
    """Inclusive neighbour-count ranges: ``keep`` for cells, ``add`` for empty positions."""

    keep: tuple[int, int] = (2, 3)
    add: tuple[int, int] | None = (3, 3)

    def __post_init__(self) -> None:
        lo, hi = self.keep
        if not (0 <= lo <= hi <= 8):
            raise ValueError(f"keep range must lie within 0..8, got {lo}..{hi}")
        if self.add is not None:
            lo, hi = self.add
            if not (1 <= lo <= hi <= 8):
                raise ValueError(f"add range must lie within 1..8, got {lo}..{hi}")

    def survives(self) -> F.Column:
        return F.col("occupied") & F.col("n").between(*self.keep)

    def born(self) -> F.Column:
        if self.add is None:
            return F.lit(False)
        return ~F.col("occupied") & F.col("n").between(*self.add)

    def keeps(self) -> F.Column:
        return self.survives() | self.born()


# Named rules. LIFE is the conformance rule (survive on 2-3, born on 3).
LIFE = Rule((2, 3), (3, 3))
DESPECKLE = Rule((1, 8), None)
MAJORITY = Rule((4, 8), (5, 8))
DILATE = Rule((0, 8), (1, 8))
ERODE = Rule((8, 8), None)
PRESETS = {"b3s23": LIFE, "despeckle": DESPECKLE, "majority": MAJORITY, "dilate": DILATE, "erode": ERODE}


def step(state: DataFrame, rule: Rule = LIFE) -> DataFrame:
    """One pass. ``state`` has ``board_id, r, c, n_rows, n_cols``; so does the result."""
    nb = neighbourhood(state)
    return nb.where(rule.keeps()).select(*KEY, *EXTENT)


def classify_cells(state: DataFrame, rule: Rule = LIFE) -> DataFrame:
    """Label positions ``sparse``, ``crowded``, ``kept`` or ``added`` under ``rule``."""
    lo, hi = rule.keep
    label = (
        F.when(F.col("occupied") & (F.col("n") < lo), "sparse")
        .when(F.col("occupied") & (F.col("n") > hi), "crowded")
        .when(F.col("occupied"), "kept")
        .when(rule.born(), "added")
    )
    return (
        neighbourhood(state)
        .select(*KEY, "n", label.alias("label"))
        .where(F.col("label").isNotNull())
    )


def passes(state: DataFrame, rule: Rule, k: int, checkpoint_every: int = 5) -> Iterator[DataFrame]:
    """Yield states 1..k. Lineage is cut with a reliable checkpoint every few passes."""
    if k < 0:
        raise ValueError("the number of passes must be >= 0")
    for i in range(1, k + 1):
        state = step(state, rule)
        if checkpoint_every and i % checkpoint_every == 0 and i < k:
            state = materialize(state)
        yield state


# From this many passes on, iterate on tiles (many passes per shuffle).
TILED_FROM = 8


def iterate_rule(state: DataFrame, rule: Rule = LIFE, k: int = 4, checkpoint_every: int = 5) -> DataFrame:
    """State after ``k`` passes (``k = 0`` returns the input).

    Short runs chain fused passes (one shuffle each, no Python); long runs
    use :func:`gridlens.operators.tiles.tiled_iterate`.
    """
    if k >= TILED_FROM:
        from gridlens.operators.tiles import tiled_iterate

        return tiled_iterate(state, rule, k)
    for state in passes(state, rule, k, checkpoint_every):
        pass
    return state


def born_died_counts(state: DataFrame, boards: DataFrame, rule: Rule = LIFE) -> DataFrame:
    """Per valid board: cells dying of sparseness or crowding, surviving, and born."""
    lo, hi = rule.keep
    occ = F.col("occupied")
    counts = (
        neighbourhood(state)
        .groupBy("board_id")
        .agg(
            F.count_if(occ & (F.col("n") < lo)).alias("n_sparse"),
            F.count_if(occ & (F.col("n") > hi)).alias("n_crowded"),
            F.count_if(rule.survives()).alias("n_kept"),
            F.count_if(rule.born()).alias("n_added"),
        )
    )
    cols = ["n_sparse", "n_crowded", "n_kept", "n_added"]
    return (
        valid_boards(boards)
        .select("board_id")
        .join(counts, "board_id", "left")
        .select("board_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])
    )


def population_history(state: DataFrame, boards: DataFrame, rule: Rule = LIFE, k: int = 4) -> DataFrame:
    """Per valid board and pass ``0..k``, the number of cells."""
    if k < 0:
        raise ValueError("the number of passes must be >= 0")
    frames = [population(state, boards).withColumn("pass", F.lit(0).cast("long"))]
    for i, s in enumerate(passes(state, rule, k), start=1):
        frames.append(population(s, boards).withColumn("pass", F.lit(i).cast("long")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("board_id", "pass", "n_cells")


def pass_diff(state: DataFrame, rule: Rule = LIFE, k: int = 4) -> DataFrame:
    """Positions that appear or disappear in each of ``k`` passes."""
    if k < 0:
        raise ValueError("the number of passes must be >= 0")
    change = F.when(rule.born(), "appeared").when(F.col("occupied") & ~rule.survives(), "disappeared")
    columns = ["board_id", "pass", "r", "c", "change"]
    frames = [state.where(F.lit(False)).select(*KEY, F.lit(0).cast("long").alias("pass"), F.lit("").alias("change"))]
    for i in range(1, k + 1):
        # One pass over neighbours gives both the changes and the next state.
        seen = neighbourhood(state).where(F.col("occupied") | rule.born())
        seen = materialize(seen.select(*KEY, *EXTENT, change.alias("change")))
        frames.append(seen.where(F.col("change").isNotNull()).withColumn("pass", F.lit(i).cast("long")).drop(*EXTENT))
        state = seen.where(F.col("change").isNull() | (F.col("change") == "appeared")).drop("change")
    return _union_all([frame.select(columns) for frame in frames])


def run_until_stable(
    state: DataFrame, boards: DataFrame, rule: Rule = LIFE, max_passes: int = 100, tile: int | None = None, halo: int | None = None
) -> DataFrame:
    """Per valid board, the first pass ``i <= max_passes`` with ``state(i+1) == state(i)``.

    Passes run on bounded tiles, up to ``halo`` per shuffle (see
    :mod:`gridlens.operators.tiles`); every tile reports, for each pass,
    whether its central square changed, whether it equals the state two
    passes back, and its population. Boards combine these with partial
    aggregates. A board is decided at its first unchanged pass (stable) or
    when its whole state repeats with period two (it can never settle, so
    null); decided boards leave the working set. Boards still changing after
    ``max_passes`` get null.
    """
    from gridlens.operators.tiles import HALO, TILE, tile_round

    tile, halo = tile or TILE, halo or HALO
    valid = valid_boards(boards).select("board_id")
    active = materialize(state.select(*KEY, *EXTENT))
    active_boards = materialize(valid)
    decided: list[DataFrame] = []
    base = 0
    while base <= max_passes and not active_boards.isEmpty():
        p = min(halo, max_passes + 1 - base)
        out = materialize(tile_round(active, rule, p, tile, halo, track=True))
        stats = (
            out.where(F.col("kind") == "stat")
            .groupBy("board_id", "j")
            .agg(
                F.bool_or("changed").alias("changed"),
                F.bool_and("same2").alias("same2"),
                F.sum("n").alias("n_cells"),
            )
        )
        # Boards without any tile are empty: unchanged at every pass.
        per_board = active_boards.join(stats, "board_id", "left").select(
            "board_id",
            F.coalesce("j", F.lit(0)).alias("j"),
            F.coalesce("changed", F.lit(False)).alias("changed"),
            F.coalesce("same2", F.lit(False)).alias("same2"),
            F.coalesce("n_cells", F.lit(0)).alias("n_cells"),
        ).where(F.col("j") < p)
        firsts = materialize(
            per_board.groupBy("board_id").agg(
                F.min(F.when(~F.col("changed"), F.col("j"))).alias("settle_j"),
                F.min(F.when(F.col("changed") & F.col("same2"), F.col("j"))).alias("cycle_j"),
                F.min_by("n_cells", F.when(~F.col("changed"), F.col("j"))).alias("settle_n"),
            )
        )
        settles = F.col("settle_j").isNotNull() & (F.col("cycle_j").isNull() | (F.col("settle_j") < F.col("cycle_j")))
        decided.append(
            firsts.where(settles).select(
                "board_id", (F.col("settle_j") + base).cast("long").alias("stable_at"), F.col("settle_n").cast("long").alias("n_cells")
            )
        )
        active_boards = firsts.where(F.col("settle_j").isNull() & F.col("cycle_j").isNull()).select("board_id")
        active = materialize(
            out.where(F.col("kind") == "cell").select(*KEY, *EXTENT).join(active_boards, "board_id", "left_semi")
        )
        base += p
    settled = _union_all(decided) if decided else None
    if settled is None:
        return valid.select("board_id", F.lit(None).cast("long").alias("stable_at"), F.lit(None).cast("long").alias("n_cells"))
    return valid.join(settled, "board_id", "left").select("board_id", "stable_at", "n_cells")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def morphology(state: DataFrame, *rules: Rule) -> DataFrame:
    """Apply rules one pass each, in order (e.g. dilate then erode to close gaps)."""
    for rule in rules:
        state = step(state, rule)
    return state
