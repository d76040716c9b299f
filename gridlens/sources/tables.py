"""Declared schemas and readers for the board, point and run tables.

Reading with a declared schema keeps a job's column types fixed whatever
the files hold, and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOARDS = T.StructType(
    [
        T.StructField("board_id", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_cols", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)

BOARD_CELLS = T.StructType(
    [
        T.StructField("board_id", T.StringType()),
        T.StructField("r", T.LongType()),
        T.StructField("c", T.LongType()),
        T.StructField("v", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

GRID_POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("board_id", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

SHAPES = T.StructType(
    [
        T.StructField("shape_id", T.StringType()),
        T.StructField("r", T.LongType()),
        T.StructField("c", T.LongType()),
    ]
)

RUN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("client", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

RUN_MARKS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("mark", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("host", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

RUN_REPLIES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("replied_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "boards": BOARDS,
    "board_cells": BOARD_CELLS,
    "grid_points": GRID_POINTS,
    "shapes": SHAPES,
    "run_requests": RUN_REQUESTS,
    "run_marks": RUN_MARKS,
    "run_replies": RUN_REPLIES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, base_dir, n) for n in names)
