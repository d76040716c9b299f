"""Phase durations from wall-clock marks.

Mark 0 is taken before setup, 1 after setup, 2 after the passes and 3 after
the check. A mark's time is its earliest ``ts`` for the run, so repeats
and retries collapse. Durations are whole microseconds; a duration whose
mark is missing is null, and negative values from clock skew are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = (0, 1, 2, 3)
# (name, from mark, to mark)
PHASES = [("init_us", 0, 1), ("comp_us", 1, 2), ("finish_us", 2, 3), ("total_us", 0, 3)]


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def mark_times(marks: DataFrame, run: str = "run_id", mark: str = "mark", ts: str = "ts") -> DataFrame:
    """``run_id, t0..t3, n_marks`` per run with a mark in 0..3."""
    return (
        marks.where(F.col(mark).isin(*MARKS))
        .groupBy(F.col(run).alias("run_id"))
        .agg(
            *[F.min(F.when(F.col(mark) == m, F.col(ts))).alias(f"t{m}") for m in MARKS],
            F.count_distinct(F.col(mark)).alias("n_marks"),
        )
    )


def durations(times: DataFrame) -> DataFrame:
    """Add the four phase durations to a :func:`mark_times` frame."""
    return times.withColumns({name: micros_between(F.col(f"t{a}"), F.col(f"t{b}")) for name, a, b in PHASES})


def phase_durations(marks: DataFrame, run: str = "run_id", mark: str = "mark", ts: str = "ts") -> DataFrame:
    return durations(mark_times(marks, run, mark, ts)).select("run_id", *[p[0] for p in PHASES])


def marks_quality(marks: DataFrame) -> DataFrame:
    """Runs whose marks are incomplete, retried or out of order.

    Two aggregations, each with partial aggregation: per (run, mark) the
    distinct time count and earliest time, then per run.
    """
    rows = marks.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"))
    per_mark = (
        marks.where(F.col("mark").isin(*MARKS))
        .groupBy("run_id", "mark")
        .agg(F.count_distinct("ts").alias("n_ts"), F.min("ts").alias("t"))
    )
    per_run = per_mark.groupBy("run_id").agg(
        F.max(F.col("n_ts") >= 2).alias("has_retry"),
        F.array_sort(F.collect_list(F.struct("mark", "t"))).alias("times"),
    )
    present = F.coalesce(F.transform("times", lambda x: x["mark"]), F.array().cast("array<int>"))
    missing = F.filter(F.array(*[F.lit(m) for m in MARKS]), lambda m: ~F.array_contains(present, m))
    ordered = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size("times") - 1, F.lit(1))),
        lambda i: (F.size("times") < 2) | (F.get(F.col("times"), i)["t"] > F.get(F.col("times"), i - 1)["t"]),
    )
    out = rows.join(per_run, "run_id", "left").select(
        "run_id",
        "n_rows",
        missing.alias("missing_marks"),
        F.coalesce("has_retry", F.lit(False)).alias("has_retry"),
        (~F.coalesce(ordered, F.lit(True))).alias("out_of_order"),
    )
    return out.where((F.size("missing_marks") > 0) | F.col("has_retry") | F.col("out_of_order"))
