"""Parsing the reply texts the gateway sent back.

Kinds, first that applies: ``spark`` (a JSON object with ``engine`` equal to
``"spark"``), ``mpi`` (``status`` equal to ``"ok"`` and a string ``message``),
``error`` (an ``error`` key) and ``unparsed``. The parallel engine's message
holds one block per board side: a verdict line followed by a timing line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.json_values import (
    as_boolean,
    as_integer,
    as_number,
    as_string,
    as_text,
    enable_duplicate_keys,
    field,
    has_key,
    is_object,
    strict_json,
)

# Verdict lines and the timing line of the parallel engine's output.
VERDICT_CORRECT = "**RESULTADO CORRETO**"
VERDICT_WRONG = "**RESULTADO ERRADO**"
NUMBER = r"[0-9]+(?:\.[0-9]+)?"
# A whole block: a verdict line, then a timing line with optional trailing
# spaces. (?m) anchors at line boundaries and (?d) makes only "\n" end a line.
BLOCK = (
    r"(?md)^\*\*RESULTADO (?:CORRETO|ERRADO)\*\*\n"
    rf"tam=[0-9]+; tempos: init={NUMBER}, comp={NUMBER}, fim={NUMBER}, tot={NUMBER} *$"
)
BLOCK_TYPE = "array<struct<side:bigint,correct:boolean,init_s:double,comp_s:double,fim_s:double,tot_s:double>>"


def reply_kind(v: Column) -> Column:
    obj = v.isNotNull() & is_object(v)
    return (
        F.when(obj & (as_string(field(v, "engine")) == "spark"), "spark")
        .when(obj & (as_string(field(v, "status")) == "ok") & as_string(field(v, "message")).isNotNull(), "mpi")
        .when(obj & has_key(v, "error"), "error")
        .otherwise("unparsed")
    )


def message_blocks(message: Column) -> Column:
    """Array of block structs ``side, correct, init_s, comp_s, fim_s, tot_s`` in message order.

    One regular-expression scan finds the blocks; each block's five numbers
    (side, then the four times) are read by a second, short scan.
    """

    def block(text: Column) -> Column:
        nums = F.regexp_extract_all(text, F.lit(NUMBER), 0)
        return F.struct(
            F.get(nums, 0).cast("long").alias("side"),
            F.startswith(text, F.lit(VERDICT_CORRECT)).alias("correct"),
            F.get(nums, 1).cast("double").alias("init_s"),
            F.get(nums, 2).cast("double").alias("comp_s"),
            F.get(nums, 3).cast("double").alias("fim_s"),
            F.get(nums, 4).cast("double").alias("tot_s"),
        )

    found = F.transform(F.regexp_extract_all(message, F.lit(BLOCK), 0), block)
    return F.coalesce(found, F.array().cast(BLOCK_TYPE))


def parse_replies(replies: DataFrame) -> DataFrame:
    """One typed row per distinct request id (see module docstring for the fields)."""
    return parse_reply_rows(replies.dropDuplicates(["request_id"]))


def parse_reply_rows(one: DataFrame) -> DataFrame:
    """Typed fields for every reply row (no de-duplication; also works on streams)."""
    enable_duplicate_keys(one.sparkSession)
    v = strict_json(F.col("body"))
    parsed = one.select("request_id", "replied_at", v.alias("v")).withColumn("kind", reply_kind(F.col("v")))
    spark_kind = F.col("kind") == "spark"
    mpi_kind = F.col("kind") == "mpi"
    vv = F.col("v")
    blocks = F.when(mpi_kind, message_blocks(as_string(field(vv, "message"))))
    with_blocks = parsed.withColumn("blocks", blocks)
    return with_blocks.select(
        "request_id",
        "replied_at",
        "kind",
        F.when(F.col("kind") != "unparsed", as_number(field(vv, "duration"))).alias("duration_s"),
        F.when(spark_kind, as_integer(field(vv, "tamanho_tabuleiro"))).alias("side"),
        F.when(spark_kind, as_integer(field(vv, "numero_geracoes"))).alias("passes"),
        F.when(spark_kind, as_integer(field(vv, "celulas_vivas"))).alias("live_cells"),
        F.when(spark_kind, as_boolean(field(vv, "correto"))).alias("correct"),
        F.when(spark_kind, as_number(field(vv, "total_time_s")))
        .when(
            mpi_kind & (F.size("blocks") > 0),
            F.aggregate(F.col("blocks"), F.lit(0.0), lambda acc, b: acc + b["tot_s"]),
        )
        .alias("engine_s"),
        F.when(mpi_kind, F.size("blocks").cast("long")).alias("n_sizes"),
        F.when(mpi_kind, F.size(F.filter("blocks", lambda b: b["correct"])).cast("long")).alias("n_correct"),
        F.when(F.col("kind") == "error", as_text(field(vv, "error"))).alias("error"),
        F.when(F.col("kind") == "error", as_text(field(vv, "details"))).alias("details"),
        F.when(spark_kind, as_number(field(vv, "comp_time_s"))).alias("spark_comp_s"),
        "blocks",
    )


REPLY_COLUMNS = [
    "request_id", "replied_at", "kind", "duration_s", "side", "passes", "live_cells",
    "correct", "engine_s", "n_sizes", "n_correct", "error",
]


def mpi_output_rows(parsed: DataFrame) -> DataFrame:
    """One row per block of the parallel engine's output: ``request_id, seq, side, correct, init_s..tot_s``."""
    return parsed.where(F.col("kind") == "mpi").select("request_id", F.posexplode("blocks").alias("pos", "b")).select(
        "request_id",
        (F.col("pos") + 1).cast("long").alias("seq"),
        "b.side",
        "b.correct",
        "b.init_s",
        "b.comp_s",
        "b.fim_s",
        "b.tot_s",
    )
