"""Batch jobs: read raw tables, clean, compute, and write results.

Every ``run_*`` function reads its inputs from a folder of Parquet tables
with declared schemas and writes its outputs below ``out_dir`` (a folder
every executor can reach). The matching function without the prefix, taking
``(spark, base_dir)``, runs the job into a fresh folder under the session's
shared checkpoint folder and returns the main output read back.

Jobs that iterate save every finished pass as a committed table version,
so a stopped run resumes from its last finished pass with the same result;
the saved state also cuts the plan lineage between passes.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens import operators as ops
from gridlens.functions.replies import REPLY_COLUMNS, mpi_output_rows, parse_replies
from gridlens.functions.requests import typed_requests
from gridlens.functions.timing import durations, mark_times
from gridlens.operators.cells import EXTENT, KEY, dealt, valid_boards
from gridlens.operators.rules import LIFE, Rule
from gridlens.plans import run_queries
from gridlens.session import delete_path, materialize, scratch_path
from gridlens.sources import bin_points, latest_point_rows, read_table
from gridlens.sources.points import classify_points
from gridlens.sources.sinks import (
    committed_versions,
    is_committed,
    latest_version,
    read_version,
    remove_versions,
    uncovered_versions,
    write_version,
)


def _out(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


# --- isolated cells -------------------------------------------------------


def run_isolated_cells(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write every clean cell without an occupied neighbour to ``out_dir/isolated``."""
    boards = read_table(spark, base_dir, "boards")
    cells = ops.clean_cells(read_table(spark, base_dir, "board_cells"), boards)
    path = _out(out_dir, "isolated")
    ops.isolated_cells(cells).write.mode("overwrite").parquet(path)
    return path


def isolated_cells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_isolated_cells(spark, base_dir, scratch_path(spark, "isolated")))


# --- resumable passes -----------------------------------------------------


def resumable_passes(
    spark: SparkSession, start: DataFrame, rule: Rule, k: int, state_root: str, written: list[int] | None = None
) -> DataFrame:
    """State after ``k`` passes, saving each finished pass under ``state_root``.

    Pass ``i`` is committed as version ``i``; a rerun starts from the highest
    committed pass not above ``k``. Passes saved by this call are added to
    ``written``, so that the caller can remove them once its results are saved.
    """
    written = [] if written is None else written
    if k < 0:
        raise ValueError("the number of passes must be >= 0")
    finished = _versions_upto(spark, state_root, k)
    done = finished[-1] if finished else None
    if done is None:
        write_version(start.select(*KEY, *EXTENT), state_root, 0)
        written.append(0)
        done = 0
    state = read_version(spark, state_root, done)
    for i in range(done + 1, k + 1):
        # Dealt again, so that a task's memory does not follow the size of the saved files.
        write_version(ops.step(dealt(state, *KEY, *EXTENT), rule), state_root, i)
        written.append(i)
        state = read_version(spark, state_root, i)
    return state


def _state_root(out_dir: str, job: str, start: DataFrame, rule: Rule) -> str:
    """Folder of the saved passes of one job, rule and input.

    The name holds a checksum of the input rows, so a rerun over other data or
    with another rule starts afresh, and only the same run resumes.
    """
    rows = start.select(F.xxhash64(*KEY, *EXTENT).alias("h"))
    n, mixed = rows.agg(F.count("h"), F.bit_xor("h")).first()
    text = f"{rule!r}|{n}|{mixed}"
    return _out(out_dir, f"state-{job}-{hashlib.sha256(text.encode()).hexdigest()[:16]}")


def _versions_upto(spark: SparkSession, root: str, k: int) -> list[int]:
    return [v for v in committed_versions(spark, root) if v <= k]


def run_smoothing(
    spark: SparkSession, base_dir: str, out_dir: str, rule: Rule = LIFE, k: int = 1
) -> str:
    """Apply ``rule`` ``k`` times; write ``cells`` and per-board ``population``."""
    boards = read_table(spark, base_dir, "boards")
    start = ops.clean_cells(read_table(spark, base_dir, "board_cells"), boards)
    saved, written = _state_root(out_dir, "smoothing", start, rule), []
    final = resumable_passes(spark, start, rule, k, saved, written)
    cells_path = _out(out_dir, "cells")
    final.select(*KEY).write.mode("overwrite").parquet(cells_path)
    ops.population(final, boards).write.mode("overwrite").parquet(_out(out_dir, "population"))
    remove_versions(spark, saved, written)
    return cells_path


def smoothing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_smoothing(spark, base_dir, scratch_path(spark, "smoothing")))


# --- board verdicts -------------------------------------------------------


def run_board_verdict(
    spark: SparkSession, base_dir: str, out_dir: str, k: int = 1, shape_id: str = "block"
) -> str:
    """Run the conformance rule ``k`` times, check the bottom-right shape, write JSON lines."""
    boards = read_table(spark, base_dir, "boards")
    shapes = read_table(spark, base_dir, "shapes")
    start = ops.clean_cells(read_table(spark, base_dir, "board_cells"), boards)
    saved, written = _state_root(out_dir, "verdict", start, LIFE), []
    final = resumable_passes(spark, start, LIFE, k, saved, written)
    m = ops.match_pattern(final, boards, shapes, shape_id, "bottom_right").withColumn(
        "passes", F.lit(k).cast("long")
    )
    result = m.withColumn(
        "record", F.to_json(F.struct("board_id", "n_rows", "n_cols", "passes", "n_cells", "is_exact"))
    ).select("board_id", "n_rows", "n_cols", "passes", "n_cells", "n_expected", "n_matched", "is_exact", "record")
    table = _out(out_dir, "verdicts")
    result.write.mode("overwrite").parquet(table)
    spark.read.parquet(table).select(F.col("record").alias("value")).write.mode("overwrite").text(
        _out(out_dir, "records")
    )
    remove_versions(spark, saved, written)
    return table


def board_verdict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_board_verdict(spark, base_dir, scratch_path(spark, "verdict")))


# --- point binning --------------------------------------------------------


def run_points_binning(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Bin each point's earliest row; quarantine the rest with the reason; overwrite outputs."""
    points = latest_point_rows(read_table(spark, base_dir, "grid_points"))
    classified = classify_points(points, read_table(spark, base_dir, "boards"))
    staged = _out(out_dir, "_classified")
    classified.write.mode("overwrite").parquet(staged)
    classified = spark.read.parquet(staged)
    classified.where(F.col("reason") != "binned").write.mode("overwrite").parquet(_out(out_dir, "quarantine"))
    cells_path = _out(out_dir, "cells")
    bin_points(classified).write.mode("overwrite").parquet(cells_path)
    return cells_path


def points_binning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_points_binning(spark, base_dir, scratch_path(spark, "points")))


# --- raster export --------------------------------------------------------


def run_raster_export(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    rows: tuple[int, int] = (0, 7),
    cols: tuple[int, int] = (0, 7),
) -> str:
    """Write each board's window as text, one file per board with lines in increasing ``r``.

    Lines are first written as a table; the text export then places each
    board in one task (a board contributes at most one line per window row)
    and sorts its lines by ``r``.
    """
    boards = read_table(spark, base_dir, "boards")
    lines = ops.render_rows(read_table(spark, base_dir, "board_cells"), boards, rows, cols)
    table = _out(out_dir, "lines")
    lines.write.mode("overwrite").parquet(table)
    saved = spark.read.parquet(table)
    (
        saved.repartition("board_id")
        .sortWithinPartitions("board_id", "r")
        .select("board_id", F.col("line").alias("value"))
        .write.mode("overwrite")
        .partitionBy("board_id")
        .text(_out(out_dir, "text"))
    )
    return table


def raster_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_raster_export(spark, base_dir, scratch_path(spark, "raster")))


# --- cell upserts ---------------------------------------------------------


def latest_cells(rows: DataFrame) -> DataFrame:
    """Per key, the row with the latest ``loaded_at`` (ties: largest ``v``).

    ``max`` over a struct is commutative, associative and idempotent, so the
    result does not depend on batch order or on a batch being applied twice.
    """
    best = rows.groupBy(*KEY).agg(F.max(F.struct("loaded_at", "v")).alias("b"))
    return best.select(*KEY, F.col("b.v").alias("v"), F.col("b.loaded_at").alias("loaded_at"))


def upsert_rows(board_cells: DataFrame, boards: DataFrame) -> DataFrame:
    """Raw rows eligible for the current-cells table: clean keys with a non-null value."""
    keyed = board_cells.where(F.col("v").isNotNull() & F.col("r").isNotNull() & F.col("c").isNotNull())
    return (
        keyed.join(valid_boards(boards), "board_id")
        .where(ops.cells.in_bounds())
        .select(*KEY, "v", "loaded_at")
    )


def apply_cell_batch(spark: SparkSession, target_root: str, batch: DataFrame, boards: DataFrame, batch_id: int) -> bool:
    """Merge one load batch into the current-cells table; returns False if already applied.

    Only the batch's own latest rows are written. Reading takes the latest row
    per cell over the compacted table and the batches since, so the order of
    batches does not matter, and a batch stopped midway is written again.
    """
    batches = _out(target_root, "batches")
    if is_committed(spark, batches, batch_id):
        return False
    write_version(latest_cells(upsert_rows(batch, boards)), batches, batch_id)
    return True


def _current_cells(spark: SparkSession, target_root: str) -> tuple[DataFrame, int, list[int]]:
    """Current cells, the compacted version they rest on (0: none), and the batches since."""
    table, batches = _out(target_root, "table"), _out(target_root, "batches")
    base = latest_version(spark, table) or 0
    pending = uncovered_versions(spark, batches, by=table)
    parts = [read_version(spark, table, base)] if base else []
    parts += [read_version(spark, batches, *pending)] if pending else []
    if not parts:
        raise ValueError(f"no committed batch under {target_root}")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (latest_cells(rows) if pending else rows), base, pending


def read_current_cells(spark: SparkSession, target_root: str) -> DataFrame:
    return _current_cells(spark, target_root)[0]


def compact_cells(spark: SparkSession, target_root: str) -> None:
    """Fold the batches since the last compaction into a new version of the table.

    Run it every few batches; it keeps reads short. The marker that commits the
    version names the batches in it, so none is lost or read twice after a stop.
    """
    rows, base, pending = _current_cells(spark, target_root)
    if pending:
        write_version(rows, _out(target_root, "table"), base + 1, covers=pending)


def load_batches(raw: DataFrame, applied: list[int]) -> Iterator[tuple[int, DataFrame]]:
    """The raw cells week by week of loading, each with an id made from its week and rows.

    Weeks whose ids are in ``applied`` are skipped. The others are written once,
    one folder per week, so that the raw table is not read again for each of them.
    """
    spark = raw.sparkSession
    dated = raw.withColumn("week", F.date_trunc("week", "loaded_at").cast("date"))
    weeks = dated.groupBy("week").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*KEY, "v", "loaded_at")).alias("rows")
    )
    named = weeks.select("week", F.shiftrightunsigned(F.xxhash64("week", "n", "rows"), 1).alias("batch_id"))
    new = [r for r in named.orderBy("week").collect() if r.batch_id not in set(applied)]
    if not new and not applied:
        yield 0, raw.limit(0)
    if new:
        staged = scratch_path(spark, "load-weeks")
        these = F.lit(False)
        for r in new:
            these |= F.col("week").eqNullSafe(F.lit(r.week))
        dated.where(these).write.partitionBy("week").parquet(staged)
        rows = spark.read.schema(dated.schema).parquet(staged)
        for r in new:
            yield r.batch_id, rows.where(F.col("week").eqNullSafe(F.lit(r.week))).drop("week")
        delete_path(spark, staged)


def run_cells_upsert(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Merge the raw cells week by week of loading, then compact; returns the table's root.

    A batch is named by its week and rows: a rerun skips weeks that have not
    changed and merges those that have received late rows.
    """
    boards, raw = read_table(spark, base_dir, "boards"), read_table(spark, base_dir, "board_cells")
    for batch_id, batch in load_batches(raw, committed_versions(spark, _out(out_dir, "batches"))):
        apply_cell_batch(spark, out_dir, batch, boards, batch_id)
    compact_cells(spark, out_dir)
    return out_dir


def cells_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_current_cells(spark, run_cells_upsert(spark, base_dir, scratch_path(spark, "current")))


# --- cell history ----------------------------------------------------------


def loaded_values(rows: DataFrame) -> DataFrame:
    """The value of each cell at each time it was loaded: the largest of that time."""
    return rows.groupBy(*KEY, "loaded_at").agg(F.max("v").alias("v"))


def history_periods(loads: DataFrame) -> DataFrame:
    """``board_id, r, c, valid_from, valid_to, v``: the times during which a cell kept a value.

    ``loads`` has one row per cell and load time. A load that repeats the value in
    force starts no period. The last period of a cell has no end.
    """
    cell = Window.partitionBy(*KEY).orderBy("loaded_at")
    changed = loads.withColumn("before", F.lag("v").over(cell)).where(~F.col("v").eqNullSafe(F.col("before")))
    return changed.select(
        *KEY, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(cell).alias("valid_to"), "v"
    )


def apply_history_batch(spark: SparkSession, target_root: str, batch: DataFrame, boards: DataFrame, batch_id: int) -> bool:
    """Merge one load batch into the history; returns False if it is already part of it.

    A late batch may split a period, which needs the loads that repeated a
    value. So every load is kept, and batches may come in any order.
    """
    loads = _out(target_root, "loads")
    if is_committed(spark, loads, batch_id):
        return False
    write_version(loaded_values(upsert_rows(batch, boards)), loads, batch_id)
    return True


def update_history(spark: SparkSession, target_root: str) -> None:
    """Bring the history table up to all batches merged so far.

    Only cells in new batches are worked out again; the periods of all others
    are copied as they are.
    """
    loads, table = _out(target_root, "loads"), _out(target_root, "history")
    new = uncovered_versions(spark, loads, by=table)
    if not new:
        return
    rows = loaded_values(read_version(spark, loads, *committed_versions(spark, loads)))
    base = latest_version(spark, table)
    if base is None:
        history = history_periods(rows)
    else:
        touched = read_version(spark, loads, *new).select(*KEY).distinct()
        history = read_version(spark, table, base).join(touched, KEY, "left_anti")
        history = history.unionByName(history_periods(rows.join(touched, KEY, "left_semi")))
    write_version(history, table, (base or 0) + 1, covers=new)


def read_cell_history(spark: SparkSession, target_root: str) -> DataFrame:
    table = _out(target_root, "history")
    return read_version(spark, table, latest_version(spark, table))


def cells_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The cells and values of all boards as they stood at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*KEY, "v")


def run_cell_history(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Merge the raw cells week by week of loading into the history; returns its root."""
    boards, raw = read_table(spark, base_dir, "boards"), read_table(spark, base_dir, "board_cells")
    for batch_id, batch in load_batches(raw, committed_versions(spark, _out(out_dir, "loads"))):
        apply_history_batch(spark, out_dir, batch, boards, batch_id)
    update_history(spark, out_dir)
    return out_dir


def cell_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_cell_history(spark, run_cell_history(spark, base_dir, scratch_path(spark, "history")))


# --- mask cleanup -----------------------------------------------------------


def run_mask_cleanup(spark: SparkSession, base_dir: str, out_dir: str, min_size: int = 4) -> str:
    """Write every board's mask without small regions and holes to ``out_dir/mask``."""
    boards = read_table(spark, base_dir, "boards")
    cells = ops.clean_cells(read_table(spark, base_dir, "board_cells"), boards)
    path = _out(out_dir, "mask")
    ops.clean_mask(materialize(cells), min_size).write.mode("overwrite").parquet(path)
    return path


def mask_cleanup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_mask_cleanup(spark, base_dir, scratch_path(spark, "mask")))


# --- requests, timing, replies, report -------------------------------------


def run_request_intake(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Validate distinct requests; rejects go to ``quarantine``, accepted rows to ``requests``."""
    typed = typed_requests(read_table(spark, base_dir, "run_requests"))
    staged = _out(out_dir, "_validated")
    typed.write.mode("overwrite").parquet(staged)
    typed = spark.read.parquet(staged)
    typed.where(F.col("status") != "ok").write.mode("overwrite").parquet(_out(out_dir, "quarantine"))
    typed.where(F.col("status") == "ok").write.mode("overwrite").parquet(_out(out_dir, "requests"))
    return staged


def request_intake_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_request_intake(spark, base_dir, scratch_path(spark, "intake")))


def run_run_timing(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write per-run durations and, as a side output, the runs missing a mark."""
    d = durations(mark_times(read_table(spark, base_dir, "run_marks"))).select(
        "run_id", "init_us", "comp_us", "finish_us", "total_us", F.col("n_marks").cast("long")
    )
    path = _out(out_dir, "durations")
    d.write.mode("overwrite").parquet(path)
    spark.read.parquet(path).where(F.col("n_marks") < 4).write.mode("overwrite").parquet(_out(out_dir, "incomplete"))
    return path


def run_timing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_run_timing(spark, base_dir, scratch_path(spark, "timing")))


def run_reply_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write typed replies and, as a second table, the parallel engine's per-side lines."""
    parsed = parse_replies(read_table(spark, base_dir, "run_replies"))
    staged = _out(out_dir, "_parsed")
    parsed.write.mode("overwrite").parquet(staged)
    parsed = spark.read.parquet(staged)
    path = _out(out_dir, "replies")
    parsed.select(*REPLY_COLUMNS).write.mode("overwrite").parquet(path)
    mpi_output_rows(parsed).write.mode("overwrite").parquet(_out(out_dir, "mpi_lines"))
    return path


def reply_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_reply_ingest(spark, base_dir, scratch_path(spark, "replies")))


def run_run_report(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    path = _out(out_dir, "report")
    run_queries.run_report(spark, base_dir).write.mode("overwrite").parquet(path)
    return path


def run_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_run_report(spark, base_dir, scratch_path(spark, "report")))


def run_engine_outages(spark: SparkSession, base_dir: str, out_dir: str, min_failed: int = 2) -> str:
    """Write the outages of every engine, for incident reports; a rerun replaces them."""
    path = _out(out_dir, "outages")
    run_queries.engine_outages(spark, base_dir, min_failed).write.mode("overwrite").parquet(path)
    return path


def engine_outages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_engine_outages(spark, base_dir, scratch_path(spark, "outages")))
