"""Shared pieces of the streaming jobs.

Sources are folders of arriving Parquet files read with a declared schema.
Sinks are written from ``foreachBatch`` into one folder per micro-batch
(``.../batch_id=N``) in overwrite mode: if a batch is replayed after a
failure, it rewrites its own folder and nothing is doubled. The streaming
checkpoint records which batches are done, so a restarted query resumes
after the last finished one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, table: str, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving in ``source_dir``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """All batch folders under ``root`` with their ``batch_id``; None when nothing was written."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return spark.read.parquet(root) if not schema else reader.parquet(root)
    except AnalysisException:
        return None


def latest_per_key(updates: DataFrame, key: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for each key (the current value of an updated aggregate).

    Keys appear at most once per batch, so the maximum is unique; it is an
    aggregate, not a window, so a key with many updates never gathers them in
    one task beyond the map-side partial maximum.
    """
    others = [c for c in updates.columns if c not in key and c != "batch_id"]
    best = updates.groupBy(*key).agg(F.max(F.struct("batch_id", *others)).alias("b"))
    return best.select(*key, *[F.col(f"b.{c}").alias(c) for c in others])


__all__ = ["Window", "batch_path", "latest_per_key", "read_batches", "read_stream", "start", "write_batch"]
