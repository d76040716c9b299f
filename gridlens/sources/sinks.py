"""Versioned Parquet tables with commit markers.

A table root holds ``v=NNNNNN`` data folders and a ``_commits`` folder with
one small marker per finished version. A version counts only once its
marker is written, so a job stopped while writing resumes from the last
committed version and simply rewrites the unfinished one. Writes use
overwrite mode on a version-specific path, so a retried write is
idempotent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import delete_path


def _data_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:06d}"


def _commit_path(root: str, version: int | None = None) -> str:
    base = f"{root.rstrip('/')}/_commits"
    return base if version is None else f"{base}/v={version:06d}"


def _markers(spark: SparkSession, root: str) -> DataFrame:
    schema = "version long, covers array<long>"
    try:
        return spark.read.schema(schema).json(_commit_path(root))
    except AnalysisException:  # nothing committed yet
        return spark.createDataFrame([], schema)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions whose commit marker exists, ascending."""
    return sorted(int(r.version) for r in _markers(spark, root).select("version").distinct().collect())


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    return not _markers(spark, root).where(F.col("version") == version).isEmpty()


def uncovered_versions(spark: SparkSession, root: str, by: str) -> list[int]:
    """Committed versions of ``root`` that no version of the table ``by`` has taken in."""
    covered = _markers(spark, by).select(F.explode("covers").alias("version"))
    left = _markers(spark, root).select("version").distinct().join(covered, "version", "left_anti")
    return sorted(int(r.version) for r in left.collect())


def latest_version(spark: SparkSession, root: str) -> int | None:
    return _markers(spark, root).agg(F.max("version")).first()[0]


def write_version(df: DataFrame, root: str, version: int, covers: list[int] | None = None) -> None:
    """Write ``df`` as ``version`` of the table, then commit it.

    ``covers`` names versions of another table whose rows ``df`` has taken in.
    """
    df.write.mode("overwrite").parquet(_data_path(root, version))
    marker = df.sparkSession.createDataFrame([(version, covers or [])], "version long, covers array<long>")
    marker.coalesce(1).write.mode("overwrite").json(_commit_path(root, version))


def read_version(spark: SparkSession, root: str, *versions: int) -> DataFrame:
    """The rows of one or several versions."""
    return spark.read.parquet(*(_data_path(root, v) for v in versions))


def remove_versions(spark: SparkSession, root: str, versions: list[int]) -> None:
    """Remove versions that the caller has written itself and no longer needs."""
    for version in versions:
        delete_path(spark, _commit_path(root, version))
        delete_path(spark, _data_path(root, version))
