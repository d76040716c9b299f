"""Engine outages: stretches of answers in which an engine only failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT = "minute"


def engine_outages(answers: DataFrame, min_failed: int = 2) -> DataFrame:
    """Series of at least ``min_failed`` failures of one engine without a success between them.

    ``answers`` has ``request_id, engine, replied_at, failed``, one row per
    request; rows without a time have no place in the order and are left out.
    ``recovered_at`` is the time of the engine's next success, null while the
    outage lasts.

    A series is named by the number of the engine's successes before it. That
    number is counted within each minute and carried over by the totals of the
    minutes before, so an engine with most of the answers is still spread over
    many tasks. The success that ends a series has the same number, so one
    aggregate gives the whole row.
    """
    timed = answers.where("replied_at is not null").withColumn("slot", F.date_trunc(SLOT, "replied_at"))
    success = F.when(F.col("failed"), 0).otherwise(1)
    earlier = Window.partitionBy("engine").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        timed.groupBy("engine", "slot")
        .agg(F.sum(success).alias("successes"))
        .select("engine", "slot", F.coalesce(F.sum("successes").over(earlier), F.lit(0)).alias("carried"))
    )
    within = Window.partitionBy("engine", "slot").orderBy("replied_at", "request_id")
    counted = timed.withColumn("so_far", F.sum(success).over(within) - success).join(carried, ["engine", "slot"])
    failure = F.when(F.col("failed"), F.struct("replied_at", "request_id"))
    series = counted.groupBy("engine", (F.col("carried") + F.col("so_far")).alias("series")).agg(
        F.min(failure).alias("first"),
        F.max(failure).alias("last"),
        F.max(F.when(~F.col("failed"), F.col("replied_at"))).alias("recovered_at"),
        F.count_if("failed").alias("n_failed"),
    )
    return series.where(F.col("n_failed") >= min_failed).select(
        F.col("first.request_id").alias("first_request_id"),
        "engine",
        F.col("first.replied_at").alias("started_at"),
        F.col("last.replied_at").alias("last_failed_at"),
        "recovered_at",
        "n_failed",
    )
