"""A task holds about as many cells however large the table or one of its boards is."""

import os
import random

import pytest
from pyspark.sql import functions as F

from gridlens import operators as ops
from gridlens import session
from gridlens.plans import grid_queries, jobs


@pytest.fixture()
def large_registry(spark):
    """As if there were too many boards to send them all to every task."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in saved.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _joined_by_band(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any("SortMergeJoin [board_id#" in line and " band#" in line for line in plan.splitlines())


@pytest.mark.parametrize("values", [False, True])
def test_one_large_board_is_dealt_to_many_tasks(spark, large_registry, monkeypatch, values):
    monkeypatch.setattr(session, "PARTITION_ROWS", 500)
    rng = random.Random(5)
    places = {(rng.randrange(5000), rng.randrange(5000)) for _ in range(6000)}
    raw = spark.createDataFrame([("b", r, c, 1) for r, c in places], "board_id string, r long, c long, v long")
    boards = spark.createDataFrame([("b", 5000, 5000)], "board_id string, n_rows long, n_cols long")
    cells = (ops.cell_values if values else ops.clean_cells)(raw, boards)
    held = [x["count"] for x in cells.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(held) == len(places)
    assert max(held) < 2000


def test_values_of_repeated_and_changed_rows(spark):
    """Equal rows count once, other rows of a position add up, and nulls add nothing."""
    rows = [("b", 0, 0, 2, 1), ("b", 0, 0, 2, 1), ("b", 0, 0, 2, None), ("b", 0, 0, None, 1), ("b", 0, 300, None, 1)]
    raw = spark.createDataFrame([*rows, ("b", 0, 0, 2, None), ("b", 9, 0, 1, 1)], "board_id string, r long, c long, v long, load long")
    boards = spark.createDataFrame([("b", 9, 301)], "board_id string, n_rows long, n_cols long")
    assert sorted((x.r, x.c, x.v) for x in ops.cell_values(raw, boards).collect()) == [(0, 0, 4), (0, 300, 0)]


QUERIES = [
    "apply_rule",
    "annotate_neighbors",
    "born_died_counts",
    "boundary_cells",
    "classify_cells",
    "despeckle",
    "dilate_cells",
    "erode_cells",
    "find_gaps",
    "hole_cells",
    "isolated_cells",
    "keep_supported",
    "majority_smooth",
    "neighbor_histogram",
    "open_cells",
]


@pytest.mark.parametrize("name", QUERIES)
def test_large_boards_are_joined_by_many_tasks(spark, data_root, large_registry, name):
    assert _joined_by_band(getattr(grid_queries, name)(spark, os.path.join(data_root, "sf0.001")))


def test_the_first_saved_state_is_dealt_by_its_cells(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_ROWS", 100)
    held, write = [], jobs.write_version

    def noted(df, root, version):
        held.append(df.groupBy(F.spark_partition_id().alias("task")).count().count())
        return write(df, root, version)

    monkeypatch.setattr(jobs, "write_version", noted)
    jobs.run_board_verdict(spark, os.path.join(data_root, "sf0.001"), scratch)
    assert held[0] > 8


def test_very_many_rows_are_dealt_without_sorting(spark):
    """More than 200 partitions would make each task keep the rows that it reads in memory."""
    few = spark.range(10)
    assert session.spread(few, 40_000_000, "id").rdd.getNumPartitions() == 160
    assert session.spread(few, 250_000_000, "id").rdd.getNumPartitions() == 200


def test_saved_cells_are_dealt_again_before_a_pass(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_ROWS", 100)
    held, step = [], ops.step

    def noted(state, rule):
        held.append(state.rdd.getNumPartitions())
        return step(state, rule)

    monkeypatch.setattr(jobs.ops, "step", noted)
    jobs.run_board_verdict(spark, os.path.join(data_root, "sf0.001"), scratch)
    assert held[0] > 20
