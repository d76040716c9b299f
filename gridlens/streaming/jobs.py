"""Streaming jobs over arriving request, mark, reply and point files.

Each ``start_*`` function starts a query and returns it; with
``available_now`` it processes what has arrived and stops. Each ``read_*``
function returns the current result table from the job's output folder.
A job's result, once all input has arrived, equals the batch job on the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.functions.connections import unanswered
from gridlens.functions.replies import REPLY_COLUMNS, mpi_output_rows, parse_reply_rows
from gridlens.functions.requests import validate_requests
from gridlens.functions.timing import MARKS, PHASES, micros_between
from gridlens.operators.cells import KEY
from gridlens.sources.points import bin_points, classify_points
from gridlens.streaming.common import latest_per_key, read_batches, read_stream, start, write_batch

REQUEST_COLUMNS = ["request_id", "received_at", "client", "status", "engine", "tamanho", "geracoes"]


def _sub(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


# --- request intake -------------------------------------------------------


def start_request_intake(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Validate arriving requests once per request id; rejects to ``quarantine``, accepted to ``requests``.

    Redeliveries are dropped by streaming de-duplication on ``request_id``,
    whose state lives in the checkpoint, so a copy arriving in any later
    batch is ignored and a restart forgets nothing.
    """
    stream = validate_requests(read_stream(spark, "run_requests", source_dir, files_per_batch).dropDuplicates(["request_id"]))
    stream = stream.select(*REQUEST_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("status") != "ok"), _sub(out_dir, "quarantine"), batch_id)
        write_batch(batch.where(F.col("status") == "ok"), _sub(out_dir, "requests"), batch_id)
        batch.unpersist()

    return start(stream, handle, checkpoint_dir, available_now)


def read_request_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted and quarantined requests together: one row per request id."""
    parts = [read_batches(spark, _sub(out_dir, n)) for n in ("requests", "quarantine")]
    parts = [p.select(*REQUEST_COLUMNS) for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- request counts -------------------------------------------------------


def start_request_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Distinct requests per arrival hour and status, emitted as updated counts.

    No watermark: a late request still updates its hour, as the counts must
    cover every request.
    """
    deduped = read_stream(spark, "run_requests", source_dir, files_per_batch).dropDuplicates(["request_id"])
    counts = (
        validate_requests(deduped)
        .groupBy(F.window("received_at", "1 hour")["start"].alias("window_start"), "status")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, _sub(out_dir, "updates"), batch_id)

    return start(counts, handle, checkpoint_dir, available_now, output_mode="update")


def read_request_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = read_batches(spark, _sub(out_dir, "updates"))
    return latest_per_key(updates, ["window_start", "status"]).select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"), "status", "n_requests"
    )


# --- run timing -----------------------------------------------------------


def start_run_timing(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Per-run earliest mark times, updated as marks arrive, however late.

    The earliest time per mark is a minimum, so retries and repeats arriving
    later change nothing, and every update row is the run's current value.
    """
    marks = read_stream(spark, "run_marks", source_dir, files_per_batch).where(F.col("mark").isin(*MARKS))
    times = marks.groupBy("run_id").agg(
        *[F.min(F.when(F.col("mark") == m, F.col("ts"))).alias(f"t{m}") for m in MARKS]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, _sub(out_dir, "updates"), batch_id)

    return start(times, handle, checkpoint_dir, available_now, output_mode="update")


def read_run_timing(spark: SparkSession, out_dir: str) -> DataFrame:
    current = latest_per_key(read_batches(spark, _sub(out_dir, "updates")), ["run_id"])
    return current.select(
        "run_id", *[micros_between(F.col(f"t{a}"), F.col(f"t{b}")).alias(name) for name, a, b in PHASES]
    )


# --- reply ingest ---------------------------------------------------------


def start_reply_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Parse arriving replies once per request id into ``replies`` and ``mpi_lines``."""
    parsed = parse_reply_rows(read_stream(spark, "run_replies", source_dir, files_per_batch).dropDuplicates(["request_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.select(*REPLY_COLUMNS), _sub(out_dir, "replies"), batch_id)
        write_batch(mpi_output_rows(batch), _sub(out_dir, "mpi_lines"), batch_id)
        batch.unpersist()

    return start(parsed, handle, checkpoint_dir, available_now)


def read_reply_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, _sub(out_dir, "replies")).select(*REPLY_COLUMNS)


# --- unanswered requests --------------------------------------------------

REPLY_LIMIT_SECONDS = 300


def start_unanswered_requests(
    spark: SparkSession, requests_dir: str, replies_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Follow requests and replies together, whichever of the two arrives first.

    Both streams feed one state per request id: the request and its earliest
    reply. Every batch writes the ids that it changed, so a reply that is read later replaces the
    open entry of its request. There is no watermark, as a reply may come at
    any time. Requests with a null or empty body are left out: the gateway
    never answers them.
    """
    asked = read_stream(spark, "run_requests", requests_dir, files_per_batch).where(F.col("body") != "")
    asked = asked.select("request_id", F.struct("received_at", "client").alias("request"), F.lit(None).cast("timestamp_ntz").alias("replied_at"))
    answered = read_stream(spark, "run_replies", replies_dir, files_per_batch)
    answered = answered.select("request_id", F.lit(None).cast(asked.schema["request"].dataType).alias("request"), "replied_at")
    both = asked.unionByName(answered).groupBy("request_id")
    pairs = both.agg(F.min("request").alias("request"), F.min("replied_at").alias("replied_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("request_id", "request.received_at", "request.client", "replied_at"), _sub(out_dir, "updates"), batch_id)

    return start(pairs, handle, checkpoint_dir, available_now, output_mode="update")


def read_unanswered_requests(spark: SparkSession, out_dir: str, limit_seconds: int = REPLY_LIMIT_SECONDS) -> DataFrame:
    """Requests that so far have no reply within the limit; a reply exactly at the limit is in time."""
    return unanswered(latest_per_key(read_batches(spark, _sub(out_dir, "updates")), ["request_id"]), limit_seconds)


# --- point binning --------------------------------------------------------


def start_points_binning(
    spark: SparkSession, source_dir: str, boards: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Bin arriving points into cells; quarantine unusable points; keep the cell counts current.

    Points arrive in ingestion order, so a point's first arrival is its
    earliest row. The streaming state has one entry per point with the times of
    the first and last micro-batch that brought it; they are equal only when
    the point is new. Each batch writes the counts that its new points add to
    their cells, and reading sums them up.
    """
    points = read_stream(spark, "grid_points", source_dir, files_per_batch)
    others = [c for c in points.columns if c not in ("point_id", "ingested_at")]
    arrived = (
        points.withColumn("batch_time", F.current_timestamp())
        .groupBy("point_id")
        .agg(
            F.min(F.struct("ingested_at", *others)).alias("row"),
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_batch") == F.col("last_batch")).select("point_id", "row.*")
        classified = classify_points(new, boards).persist()
        write_batch(classified.where(F.col("reason") != "binned"), _sub(out_dir, "quarantine"), batch_id)
        write_batch(bin_points(classified), _sub(out_dir, "cells"), batch_id)
        classified.unpersist()

    return start(arrived, handle, checkpoint_dir, available_now, output_mode="update")


def read_points_binning(spark: SparkSession, out_dir: str) -> DataFrame:
    added = read_batches(spark, _sub(out_dir, "cells"))
    if added is None:
        raise ValueError("no point has been binned yet")
    return added.groupBy(*KEY).agg(
        F.sum("n_points").cast("long").alias("n_points"), F.sum("weight_sum").alias("weight_sum")
    )
