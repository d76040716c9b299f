"""Inputs beyond former limits, and reruns into the same folder."""

from pyspark.sql import functions as F

from gridlens import operators as ops
from gridlens.operators.rules import DILATE, LIFE
from gridlens.plans import jobs
from gridlens.sources.points import to_cells


def test_far_coordinates_stay_apart(spark):
    rows = [("b", 9.201e18, 0.0), ("b", 9.21e18, 0.0), ("b", -0.5, 1.5)]
    got = to_cells(spark.createDataFrame(rows, "board_id string, x double, y double")).collect()
    assert sorted((r.r, r.c, r.v) for r in got) == [(-1, 1, 1), (int(9.201e18), 0, 1), (int(9.21e18), 0, 1)]


def test_shape_of_twenty_thousand_cells(spark):
    square = spark.range(20_000).select((F.col("id") / 200).cast("long").alias("r"), (F.col("id") % 200).alias("c"))
    shapes = square.withColumn("shape_id", F.lit("large"))
    boards = spark.createDataFrame([("a", 300, 200), ("b", 300, 200)], "board_id string, n_rows long, n_cols long")
    extent = square.withColumns({"n_rows": F.lit(300).cast("long"), "n_cols": F.lit(200).cast("long")})
    cells = extent.withColumn("board_id", F.lit("a")).withColumn("r", F.col("r") + 200)
    got = {r.board_id: r for r in ops.match_pattern(cells, boards, shapes, "large").collect()}
    assert (got["a"].n_matched, got["a"].is_exact) == (20_000, True)
    assert (got["b"].n_cells, got["b"].n_expected, got["b"].is_exact) == (0, 20_000, False)


def test_rerun_with_another_rule_starts_afresh(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    first = spark.read.parquet(jobs.run_smoothing(spark, base, scratch, LIFE, 1)).count()
    second = spark.read.parquet(jobs.run_smoothing(spark, base, scratch, DILATE, 1)).count()
    fresh = spark.read.parquet(jobs.run_smoothing(spark, base, scratch + "-fresh", DILATE, 1)).count()
    assert second == fresh != first
