"""Analyses of engine runs: requests, replies and timing marks.

Each function takes ``(spark, base_dir)`` and reads ``run_requests``,
``run_replies`` and/or ``run_marks`` from ``base_dir``. Requests are
validated once per request id (redeliveries are copies), replies parsed
once per request id, and marks reduced to each mark's earliest time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions import connections, outages
from gridlens.functions.replies import REPLY_COLUMNS, mpi_output_rows as blocks_of, parse_replies
from gridlens.functions.requests import typed_requests, validate_requests as validate
from gridlens.functions.timing import durations, mark_times, marks_quality as marks_report, phase_durations as phases
from gridlens.session import materialize
from gridlens.sources import read_table


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_requests(read_table(spark, base_dir, "run_requests"))


def _ok_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return _requests(spark, base_dir).where(F.col("status") == "ok")


def _replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_replies(read_table(spark, base_dir, "run_replies"))


def _durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return durations(mark_times(read_table(spark, base_dir, "run_marks")))


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw request row with its status and typed fields."""
    return validate(read_table(spark, base_dir, "run_requests")).select(
        "request_id", "status", "engine", "tamanho", "geracoes"
    )


def request_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """One validated row per distinct request."""
    return _requests(spark, base_dir)


def request_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests per arrival day, status and route."""
    return (
        _requests(spark, base_dir)
        .groupBy(F.to_date("received_at").alias("day"), "status", "engine")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


def client_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client: distinct requests, accepted, rejected, redeliveries, first and last seen."""
    raw = read_table(spark, base_dir, "run_requests")
    per_request = (
        validate(raw)
        .groupBy("request_id", "client", "status")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    )
    return per_request.groupBy("client").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") != "ok").alias("n_rejected"),
        F.sum(F.col("n_rows") - 1).cast("long").alias("n_redelivered"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def reply_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per answered request."""
    return _replies(spark, base_dir).select(*REPLY_COLUMNS)


def mpi_output_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parallel engine's per-side output lines as typed rows."""
    return blocks_of(_replies(spark, base_dir))


def parameter_drop_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spark runs whose reply reports another side or pass count than requested."""
    req = _ok_requests(spark, base_dir).where(F.col("engine") == "spark")
    rep = _replies(spark, base_dir).where(F.col("kind") == "spark").select(
        "request_id", F.col("side").alias("reported_side"), F.col("passes").alias("reported_passes")
    )
    joined = req.join(rep, "request_id")
    differs = ~F.col("reported_side").eqNullSafe(F.col("tamanho")) | ~F.col("reported_passes").eqNullSafe(F.col("geracoes"))
    return joined.where(differs).select("request_id", "tamanho", "geracoes", "reported_side", "reported_passes")


def verdict_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of engine self-checks reported correct, per engine and board side."""
    parsed = _replies(spark, base_dir)
    spark_reports = parsed.where(F.col("kind") == "spark").select(
        F.lit("spark").alias("engine"), "side", "correct"
    )
    mpi_reports = blocks_of(parsed).select(F.lit("mpi").alias("engine"), "side", "correct")
    return (
        spark_reports.unionByName(mpi_reports)
        .groupBy("engine", "side")
        .agg(F.count(F.lit(1)).alias("n_reports"), F.count_if(F.col("correct")).alias("n_correct"))
        .withColumn("correct_share", F.col("n_correct") / F.col("n_reports"))
    )


def engine_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error replies counted by error text and details."""
    return (
        _replies(spark, base_dir)
        .where(F.col("kind") == "error")
        .groupBy("error", "details")
        .agg(
            F.count(F.lit(1)).alias("n_replies"),
            F.min("replied_at").alias("first_at"),
            F.max("replied_at").alias("last_at"),
        )
    )


def gateway_overhead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time the gateway added on top of what the engine reported."""
    return (
        _replies(spark, base_dir)
        .where(F.col("kind").isin("spark", "mpi") & F.col("duration_s").isNotNull())
        .select(
            "request_id",
            F.col("kind").alias("engine"),
            "duration_s",
            "engine_s",
            (F.col("duration_s") - F.col("engine_s")).alias("overhead_s"),
        )
    )


def cell_update_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell updates per second of reported compute, per reply and board side."""
    parsed = _replies(spark, base_dir)
    spark_rows = parsed.where(F.col("kind") == "spark").select(
        "request_id", F.lit("spark").alias("engine"), "side", "passes", F.col("spark_comp_s").alias("comp_s")
    )
    mpi_rows = blocks_of(parsed).select(
        "request_id", F.lit("mpi").alias("engine"), "side", (F.lit(4) * (F.col("side") - 3)).alias("passes"), "comp_s"
    )
    rows = spark_rows.unionByName(mpi_rows)
    updates = F.try_multiply(F.try_multiply(F.col("side"), F.col("side")), F.col("passes"))
    return rows.select(
        "request_id",
        "engine",
        "side",
        "passes",
        updates.alias("cell_updates"),
        "comp_s",
        F.when(F.col("comp_s") > 0, updates / F.col("comp_s")).alias("updates_per_s"),
    )


def phase_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return phases(read_table(spark, base_dir, "run_marks"))


def run_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phase durations with the number of distinct marks present."""
    return _durations(spark, base_dir).select(
        "run_id", "init_us", "comp_us", "finish_us", "total_us", F.col("n_marks").cast("long")
    )


def marks_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return marks_report(read_table(spark, base_dir, "run_marks"))


def _runs_with_route(spark: SparkSession, base_dir: str) -> DataFrame:
    ok = _ok_requests(spark, base_dir).select(F.col("request_id").alias("run_id"), "engine", "tamanho", "geracoes")
    return _durations(spark, base_dir).join(ok, "run_id")


def duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute-time count, min, max and mean per route and requested side."""
    return (
        _runs_with_route(spark, base_dir)
        .where(F.col("comp_us").isNotNull())
        .groupBy("engine", "tamanho")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.min("comp_us").alias("min_comp_us"),
            F.max("comp_us").alias("max_comp_us"),
            F.avg("comp_us").cast("double").alias("avg_comp_us"),
        )
    )


def slowest_runs(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Per route, the ``k`` runs with the longest total duration.

    The rank filter becomes a partial group limit below the shuffle, so each
    task forwards at most ``k`` runs per route.
    """
    order = Window.partitionBy("engine").orderBy(F.col("total_us").desc(), "run_id")
    return (
        _runs_with_route(spark, base_dir)
        .where(F.col("total_us").isNotNull())
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= k)
        .select("engine", "rank", "run_id", "total_us")
    )


def approx_duration_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of total run time per route (rank error about 1/accuracy)."""
    q = F.percentile_approx("total_us", [0.5, 0.9, 0.99], accuracy)
    return (
        _runs_with_route(spark, base_dir)
        .where(F.col("total_us").isNotNull())
        .groupBy("engine")
        .agg(F.count(F.lit(1)).alias("n_runs"), q.alias("q"))
        .select(
            "engine",
            "n_runs",
            F.col("q")[0].cast("long").alias("p50_us"),
            F.col("q")[1].cast("long").alias("p90_us"),
            F.col("q")[2].cast("long").alias("p99_us"),
        )
    )


def _training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    x = F.col("tamanho").cast("double") * F.col("tamanho").cast("double") * F.col("geracoes").cast("double")
    return (
        _runs_with_route(spark, base_dir)
        .where(F.col("comp_us").isNotNull() & (F.col("tamanho") >= 1) & (F.col("geracoes") >= 1))
        .select("run_id", "engine", "comp_us", x.alias("x"))
    )


def _fit(training: DataFrame) -> DataFrame:
    y = F.col("comp_us").cast("double")
    return (
        training.groupBy("engine")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.count_distinct("x").alias("n_x"),
            F.regr_intercept(y, F.col("x")).alias("intercept_us"),
            F.regr_slope(y, F.col("x")).alias("slope_us"),
            F.regr_r2(y, F.col("x")).alias("r2"),
            F.var_pop(y).alias("var_y"),
        )
        .where(F.col("n_x") >= 2)
        .select(
            "engine",
            "n_runs",
            "intercept_us",
            "slope_us",
            F.when(F.col("var_y") > 0, F.col("r2")).alias("r2"),
        )
    )


def fit_runtime_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of compute time on requested cell updates, per route."""
    return _fit(_training_rows(spark, base_dir))


def flag_slow_runs(spark: SparkSession, base_dir: str, factor: float = 3.0) -> DataFrame:
    """Runs slower than ``factor`` times the per-route fitted prediction."""
    # One row per run: written once, then used for the fit and for scoring.
    training = materialize(_training_rows(spark, base_dir))
    fit = _fit(training).select("engine", "intercept_us", "slope_us")
    scored = training.join(fit, "engine").withColumn(
        "expected_us", F.col("intercept_us") + F.col("slope_us") * F.col("x")
    )
    return scored.where((F.col("expected_us") > 0) & (F.col("comp_us") > factor * F.col("expected_us"))).select(
        "run_id", "engine", "comp_us", "expected_us", (F.col("comp_us") / F.col("expected_us")).alias("ratio")
    )


def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per accepted request with its reply and phase durations."""
    ok = _ok_requests(spark, base_dir).select("request_id", "engine", "tamanho", "geracoes")
    rep = _replies(spark, base_dir).select(
        "request_id",
        F.col("kind").alias("reply_kind"),
        F.when(F.col("kind") == "spark", F.col("side")).alias("reported_side"),
        F.when(F.col("kind") == "spark", F.col("passes")).alias("reported_passes"),
        "duration_s",
    )
    dur = _durations(spark, base_dir).select(F.col("run_id").alias("request_id"), "comp_us", "total_us")
    return ok.join(rep, "request_id", "left").join(dur, "request_id", "left").select(
        "request_id", "engine", "tamanho", "geracoes", "reply_kind", "reported_side", "reported_passes",
        "comp_us", "total_us", "duration_s",
    )


def peak_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, the most gateway connections open at the same time, for sizing the gateway."""
    requests, replies = read_table(spark, base_dir, "run_requests"), read_table(spark, base_dir, "run_replies")
    return connections.peak_connections(connections.connections(requests, replies))


def engine_outages(spark: SparkSession, base_dir: str, min_failed: int = 2) -> DataFrame:
    """Periods in which an engine answered accepted requests only with failures."""
    asked = _ok_requests(spark, base_dir).select("request_id", "engine")
    failed = ~F.col("kind").isin("spark", "mpi")
    answered = _replies(spark, base_dir).select("request_id", "replied_at", failed.alias("failed"))
    return outages.engine_outages(answered.join(asked, "request_id"), min_failed)
