"""Batch jobs: resumable passes, idempotent upserts, reruns and text export."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from gridlens import operators as ops
from gridlens.operators.rules import LIFE
from gridlens.plans import jobs
from gridlens.sources import read_table
from gridlens.sources.sinks import committed_versions
from tests.helpers import as_sets


def test_resumable_passes_continue_from_last_finished(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    boards = read_table(spark, base, "boards")
    start = ops.clean_cells(read_table(spark, base, "board_cells"), boards)
    state_root = f"{scratch}/state"
    jobs.resumable_passes(spark, start, LIFE, 2, state_root)
    assert committed_versions(spark, state_root) == [0, 1, 2]
    resumed = jobs.resumable_passes(spark, start, LIFE, 5, state_root)
    assert committed_versions(spark, state_root) == [0, 1, 2, 3, 4, 5]
    assert as_sets(resumed) == as_sets(ops.iterate_rule(start, LIFE, 5))
    again = jobs.resumable_passes(spark, start, LIFE, 3, state_root)
    assert as_sets(again) == as_sets(ops.iterate_rule(start, LIFE, 3))


def test_smoothing_job_writes_cells_and_population(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    path = jobs.run_smoothing(spark, base, scratch, LIFE, 2)
    cells = spark.read.parquet(path)
    pop = {r.board_id: r.n_cells for r in spark.read.parquet(f"{scratch}/population").collect()}
    counts = {r.board_id: r["count"] for r in cells.groupBy("board_id").count().collect()}
    assert all(pop[b] == n for b, n in counts.items())
    assert sum(pop.values()) == cells.count()
    left = [f for _, _, files in os.walk(scratch.removeprefix("file:")) for f in files if f.endswith(".json")]
    assert not left  # a finished run leaves no saved passes


def test_cells_upsert_is_order_free_and_idempotent(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    raw = read_table(spark, base, "board_cells")
    boards = read_table(spark, base, "boards")
    days = sorted(r.d for r in raw.select(F.to_date("loaded_at").alias("d")).distinct().collect())
    batches = [(i, raw.where(F.to_date("loaded_at") == d)) for i, d in enumerate(days[:6])]
    batches.append((99, raw.where(F.to_date("loaded_at") > days[5])))
    random.Random(7).shuffle(batches)
    root = f"{scratch}/current"
    for batch_id, batch in batches:
        assert jobs.apply_cell_batch(spark, root, batch, boards, batch_id)
    batch_id, batch = batches[0]
    assert not jobs.apply_cell_batch(spark, root, batch, boards, batch_id)
    got = sorted(map(tuple, jobs.read_current_cells(spark, root).select("board_id", "r", "c", "v", "loaded_at").collect()))
    expected = sorted(map(tuple, jobs.latest_cells(jobs.upsert_rows(raw, boards)).collect()))
    assert got == expected
    jobs.compact_cells(spark, root)
    late = spark.createDataFrame([expected[0][:3] + (77, dt.datetime(2030, 1, 1))], jobs.read_current_cells(spark, root).schema)
    assert jobs.apply_cell_batch(spark, root, late, boards, 100)
    got = sorted(map(tuple, jobs.read_current_cells(spark, root).select("board_id", "r", "c", "v", "loaded_at").collect()))
    assert got == [expected[0][:3] + (77, dt.datetime(2030, 1, 1)), *expected[1:]]


def test_cells_upsert_ignores_a_batch_without_commit(spark, scratch):
    """A batch whose write stopped before its marker is not read, and is written again."""
    boards = spark.createDataFrame([("a", 9, 9)], "board_id string, n_rows long, n_cols long")
    t = dt.datetime(2026, 3, 1)
    schema = "board_id string, r long, c long, v long, loaded_at timestamp_ntz"
    first, second = (spark.createDataFrame([("a", 1, c, 5, t)], schema) for c in (1, 2))
    jobs.apply_cell_batch(spark, scratch, first, boards, 1)
    second.write.parquet(f"{scratch}/batches/v=000002")
    assert jobs.read_current_cells(spark, scratch).count() == 1
    assert jobs.apply_cell_batch(spark, scratch, second, boards, 2)
    assert jobs.read_current_cells(spark, scratch).count() == 2


def test_cells_upsert_merges_weeks_and_takes_late_rows(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    raw, boards = read_table(spark, base, "board_cells"), read_table(spark, base, "boards")
    expected = sorted(map(tuple, jobs.latest_cells(jobs.upsert_rows(raw, boards)).collect()))
    for _ in range(2):
        jobs.run_cells_upsert(spark, base, scratch)
        assert sorted(map(tuple, jobs.read_current_cells(spark, scratch).collect())) == expected
    assert committed_versions(spark, f"{scratch}/table") == [1]


def test_points_binning_rerun_gives_same_rows(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    first = sorted(map(tuple, spark.read.parquet(jobs.run_points_binning(spark, base, scratch)).collect()))
    second = sorted(map(tuple, spark.read.parquet(jobs.run_points_binning(spark, base, scratch)).collect()))
    assert first == second
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.where("reason = 'binned'").count() == 0
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"bad_coord", "unmatched_board", "out_of_bounds"}


def test_raster_export_one_file_per_board(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    table = spark.read.parquet(jobs.run_raster_export(spark, base, scratch, (0, 5), (0, 9)))
    expected = {}
    for r in table.collect():
        expected.setdefault(r.board_id, []).append((r.r, r.line))
    text_root = f"{scratch}/text".removeprefix("file:")
    folders = [d for d in os.listdir(text_root) if d.startswith("board_id=")]
    assert len(folders) == len(expected)
    for d in folders:
        files = [f for f in os.listdir(os.path.join(text_root, d)) if f.startswith("part-")]
        assert len(files) == 1
        with open(os.path.join(text_root, d, files[0])) as fh:
            lines = fh.read().splitlines()
        board = d.split("=", 1)[1]
        assert lines == [line for _, line in sorted(expected[board])]


def test_board_verdict_records(spark, data_root, scratch):
    import json

    base = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(jobs.run_board_verdict(spark, base, scratch, 1, "block")).collect()
    for r in rows:
        rec = json.loads(r.record)
        assert rec == {"board_id": r.board_id, "n_rows": r.n_rows, "n_cols": r.n_cols, "passes": 1, "n_cells": r.n_cells, "is_exact": r.is_exact}
    lines = spark.read.text(f"{scratch}/records").count()
    assert lines == len(rows)


def test_request_intake_splits_rejects(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    jobs.run_request_intake(spark, base, scratch)
    ok = spark.read.parquet(f"{scratch}/requests")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    raw_ids = read_table(spark, base, "run_requests").select("request_id").distinct().count()
    assert ok.count() + bad.count() == raw_ids
    assert ok.where("status != 'ok'").count() == 0 and bad.where("status = 'ok'").count() == 0


def test_run_timing_side_output(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    d = spark.read.parquet(jobs.run_run_timing(spark, base, scratch))
    incomplete = spark.read.parquet(f"{scratch}/incomplete")
    assert incomplete.count() == d.where("n_marks < 4").count()
    assert d.where("n_marks = 4 and total_us is null").count() == 0


def test_time_zone_free_durations(spark):
    t = dt.datetime(2026, 3, 8, 1, 59, 59)
    df = spark.createDataFrame([(1, 0, t), (1, 3, t + dt.timedelta(hours=2))], "run_id long, mark int, ts timestamp_ntz")
    from gridlens.functions.timing import phase_durations

    assert phase_durations(df).collect()[0].total_us == 2 * 3600 * 1_000_000
